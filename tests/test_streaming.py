"""Tests that streaming queries restarted from a checkpoint produce the same tables as uninterrupted runs."""

import shutil
from pathlib import Path

import pytest

from creditloom.plans import scoring_sql, streams, streams_sql
from creditloom.sources.exports import HEADER, quarantined_lines
from creditloom.sources.tables import read_table
from creditloom.streaming import jobs
from tests.helpers import assert_matches_sql

EXPECTED_SQL_BY_JOB = {
    streams.stream_csv_ingest: streams_sql.EXPORT_RECONCILIATION,
    streams.stream_customer_aggregates: streams_sql.FEED_AGGREGATES,
    streams.stream_rfm: streams_sql.RFM_WITH_FEED,
    streams.stream_daily_profile: streams_sql.DAILY_FEED_PROFILE,
    streams.stream_score_payments: streams_sql.DELIVERY_SCORES,
    streams.score_requests_stream: scoring_sql.VERSIONED_REQUEST_SCORES,
    streams.stream_hourly_scoring_report: streams_sql.HOURLY_SCORING_REPORT,
}


def delete_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash after the sink write. Return the number of batches run."""
    commits = sorted(
        Path(output_dir, "checkpoint", "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    commits[-1].unlink()
    commits[-1].with_name(f".{commits[-1].name}.crc").unlink()
    return len(commits)


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_micro_batch_replay_is_idempotent(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, tmp_path)
    assert delete_last_commit(tmp_path) >= 3
    assert_matches_sql(job(spark, odd_dir, tmp_path), EXPECTED_SQL_BY_JOB[job], odd_dir)


def test_state_is_recovered_after_crash_and_updated_with_new_rows(
    spark, odd_dir, tmp_path
):
    feed_df = read_table(spark, odd_dir, "payment_feed")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def process_available():
        deliveries_df = spark.readStream.schema(feed_df.schema).parquet(
            str(landing_dir)
        )
        return jobs.live_customer_aggregates(deliveries_df, str(tmp_path)).catch_up()

    assert process_available().count() == 0
    feed_df.filter("delivery_id >= 930").write.mode("append").parquet(str(landing_dir))
    process_available()
    delete_last_commit(tmp_path)
    feed_df.filter("delivery_id < 930").write.mode("append").parquet(str(landing_dir))
    assert_matches_sql(process_available(), streams_sql.FEED_AGGREGATES, odd_dir)


def test_running_stream_ingests_new_export_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    table = jobs.validated_exports(spark, str(landing_dir), str(tmp_path / "out"))
    query = table.start(every="100 milliseconds")
    try:
        # The second line of each export is deliberately malformed.
        for name in ("first.csv", "second.csv"):
            (tmp_path / name).write_text(f"{HEADER}\nnot an id\n1,2,3\n")
            (tmp_path / name).rename(landing_dir / name)
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert table.read().filter("status = 'accepted'").count() == 2
    assert sorted(
        row.file_name for row in quarantined_lines(table.read()).collect()
    ) == ["first.csv", "second.csv"]


def test_scoring_stream_raises_on_missing_model(spark, odd_dir, tmp_path):
    with pytest.raises(LookupError, match="in stage 'Archived'"):
        streams.score_requests_stream(spark, odd_dir, stage="Archived")
    shutil.copy(Path(odd_dir, "score_requests.parquet"), tmp_path)
    with pytest.raises(FileNotFoundError, match="model_versions"):
        streams.score_requests_stream(spark, str(tmp_path))
