"""Integration tests for the built-in jobs and the corpus pipeline, using the sample tables."""

import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from creditloom import cli
from creditloom.llm import jobs, jobs_sql
from tests.helpers import assert_matches_sql
from tests.llm.corpus import row_multiset


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.benchmark_overlap, jobs_sql.BENCHMARK_OVERLAP),
        (jobs.repeated_passages, jobs_sql.REPEATED_PASSAGES),
        (jobs.url_verdicts, jobs_sql.URL_RULE_VERDICTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    assert_matches_sql(job(spark, sample_dir), sql, sample_dir)


@pytest.mark.parametrize(
    "job",
    [
        jobs.source_mix,
        jobs.token_counts,
        jobs.near_duplicate_groups,
        jobs.surrogate_texts,
    ],
)
def test_job_returns_one_row_per_document(spark, sample_dir, job):
    docs_df = jobs.read_corpus_table(spark, sample_dir, "documents")
    assert row_multiset(job(spark, sample_dir), "doc_id") == row_multiset(
        docs_df, "doc_id"
    )


def test_cli_accepts_blocklist_path(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    options = ["--blocklist", f"{sample_dir}/pages.parquet", "--result", str(tmp_path)]
    cli.main(["url_verdicts", sample_dir, *options], jobs.JOBS)
    assert set(
        row_multiset(
            spark.read.parquet(str(tmp_path)).filter("rule IS NULL"),
            "listed",
            "verdict",
        )
    ) == {(True, "block")}


def test_quality_jobs_agree_with_held_out_labels(spark, sample_dir):
    labels = dict(jobs.read_corpus_table(spark, sample_dir, "labels").collect())
    scores = jobs.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    held_out = {
        row.doc_id: row.predicted
        for row in scores
        if row.held_out and row.doc_id in labels
    }
    assert sum(
        labels[i] == predicted for i, predicted in held_out.items()
    ) >= 0.9 * len(held_out)
    verdicts = [
        row
        for row in jobs.quality_verdicts(spark, sample_dir).collect()
        if row.doc_id in held_out
    ]
    assert sum(
        row.kept == (labels[row.doc_id] and row.n_words >= 50) for row in verdicts
    ) >= 0.9 * len(verdicts)


def test_pipeline_applies_all_stages_and_resumes_on_rerun(
    spark, sample_dir, tmp_path, monkeypatch
):
    sequence_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    stage_dfs = (
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:4]
    )
    filtered, deduped, decontaminated, anonymised = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs
    )
    assert set(filtered) == {
        row.doc_id
        for row in jobs.quality_scores(spark, sample_dir).collect()
        if row.predicted
    }
    assert deduped.items() < filtered.items() and len(set(deduped.values())) == len(
        deduped
    )
    contaminated_ids = {
        row.doc_id
        for row in jobs.benchmark_overlap(spark, sample_dir).collect()
        if row.contaminated
    }
    assert set(decontaminated) == set(deduped) - contaminated_ids != set(deduped)
    emails = set(re.findall(r"\S+@\S+", " ".join(decontaminated.values())))
    assert (
        set(anonymised) == set(decontaminated)
        and emails
        and emails.isdisjoint(" ".join(anonymised.values()).split())
    )
    rows = sequence_df.collect()
    assert all(
        row.text == anonymised[row.doc_id] and row.n_chars == len(row.text)
        for row in rows
    )
    assert set(Counter(row.doc_id for row in rows).values()) == {1, 2}

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, sample_dir, str(tmp_path)).count() == len(rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(
    spark, sample_dir, odd, name, stage
):
    null_cols = {"lang": lit(None).cast("string"), "n_chars": lit(None).cast("long")}
    docs_df = odd.withColumns(
        {**null_cols, "source": when(col("doc_id") > 4, "web"), "size": lit("mine")}
    )
    result_df = stage(spark, docs_df, sample_dir)
    extra_cols = (
        ["size", "epoch", "position"] if name == corpus_pipeline.STAGES[-1][0] else []
    )
    assert result_df.columns == [*corpus_pipeline.DOCUMENT_COLUMNS, *extra_cols]
    assert (
        set()
        < set(row_multiset(result_df, "doc_id", "text"))
        <= set(row_multiset(docs_df, "doc_id", "text"))
    )
    assert stage(spark, docs_df.limit(0), sample_dir).collect() == []
