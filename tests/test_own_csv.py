"""Tests for user-supplied CSV input. The malformed files are synthetic."""

import json

import pytest

from creditloom.plans import (
    end_to_end,
    exploration,
    features,
    features_sql,
    ingestion,
    labelling,
)
from creditloom.plans.ingestion_sql import PARTNER_PAYMENTS
from creditloom.plans.labelling_sql import rfm_sql
from creditloom.sources.archives import restore_files
from creditloom.sources.csv import load_saved_csv, read_csv, write_csv
from creditloom.sources.exports import HEADER
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.odd_tables import EDGE_CASE_TEXTS


@pytest.mark.parametrize("schema", [None, "a string, b string"])
@pytest.mark.parametrize(
    ("records", "problem"),
    [
        ("1,000,5\n", "surplus fields"),
        ("1,2\n3,4,\n", "surplus fields"),
        ('1,"two\nlines"\n3,"and\nmore",5\n', "surplus fields"),
        ('1,"open\n3,4\n', "unclosed quote"),
        ('1,"open\n3,"open too\n', "(?i)quote|malformed"),
    ],
)
def test_read_csv_rejects_malformed_records(spark, tmp_path, schema, records, problem):
    (tmp_path / "good.csv").write_text("a,b\n1,2\n")
    (tmp_path / "bad.csv").write_text(f"a,b\n{records}")
    with pytest.raises(Exception, match=problem):
        read_csv(spark, tmp_path, schema)


@pytest.mark.parametrize("multiline", [None, True])
def test_read_csv_accepts_missing_fields_and_embedded_quotes(
    spark, tmp_path, multiline
):
    (tmp_path / "data.csv").write_bytes(
        '﻿a,b,c\r\n1\r\n\r\n"2",5" disk\r\n3,"x,y",1.5'.encode()
    )
    loaded_df = read_csv(spark, tmp_path, multiline=multiline)
    assert loaded_df.dtypes == [("a", "bigint"), ("b", "string"), ("c", "double")]
    assert loaded_df.collect() == [
        (1, None, None),
        (2, '5" disk', None),
        (3, "x,y", 1.5),
    ]


def test_embedded_newlines_round_trip_or_raise_if_multiline_is_disabled(
    spark, table, tmp_path
):
    df = table("n bigint, text string", list(enumerate(EDGE_CASE_TEXTS)))
    write_csv(df, tmp_path)
    assert_same_rows(read_csv(spark, tmp_path, missing=()), df)
    with pytest.raises(ValueError, match="multiline"):
        read_csv(spark, tmp_path, multiline=False)


def test_read_csv_rejects_empty_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="no CSV file"):
        read_csv(spark, tmp_path)


def test_large_archived_file_is_restored_as_part_files_with_headers(
    spark, table, tmp_path
):
    records = [
        ("big", line_no, "n" if line_no == 1 else str(line_no))
        for line_no in range(26, 0, -1)
    ]
    restore_files(
        table("file_name string, no int, text string", records),
        "no",
        "text",
        str(tmp_path),
        10,
    )
    parts = [path.read_text().split() for path in sorted(tmp_path.rglob("part-*"))]
    assert parts == [
        ["n", *map(str, range(start, min(start + 10, 27)))] for start in (2, 12, 22)
    ]


def test_csv_scan_infers_partner_schema_without_data_loss(spark, sample_dir):
    assert_matches_sql(
        ingestion.csv_scan(spark, sample_dir), PARTNER_PAYMENTS, sample_dir
    )


def test_builds_training_table_from_partner_files(
    spark, sample_dir, tmp_path, either_size
):
    labelled_df = end_to_end.custom_csv_to_training_table(spark, sample_dir, tmp_path)
    rfm_query = rfm_sql("payments", "TIMESTAMP '2025-07-15'")
    expected_sql = f"""WITH payments AS ({PARTNER_PAYMENTS})
        SELECT f.*, recency FROM ({features_sql.FEATURE_TABLE}) f LEFT JOIN ({rfm_query}) USING (customer_id)"""
    assert_matches_sql(
        labelled_df.drop("cluster", "is_high_risk"), expected_sql, sample_dir
    )
    high_risk_cluster = json.loads((tmp_path / "report.json").read_text())[
        "high_risk_cluster"
    ]
    distinct_labels = (
        labelled_df.selectExpr("isnull(recency)", "cluster", "is_high_risk")
        .distinct()
        .collect()
    )
    assert set(distinct_labels) == {
        (True, None, None),
        *((False, k, int(k == high_risk_cluster)) for k in range(3)),
    }
    expected_df = labelled_df.drop("recency", "cluster")
    assert_same_rows(
        load_saved_csv(spark, str(tmp_path / "labelled"), expected_df.schema),
        expected_df,
    )
    assert read_csv(spark, tmp_path / "features").columns == expected_df.columns[:-1]
    assert (
        read_csv(spark, tmp_path / "profile").filter("metric = 'row_count'").count()
        == 16
    )


def test_profile_feature_and_label_jobs_accept_csv_path(spark, tmp_path):
    path = str(tmp_path / "own.csv")
    lines = (
        f"T{i},C{i % 4},{i * (i % 4)}.5,{i},2025-01-{i + 1:02d},UGX,256,air,web,p1,2"
        for i in range(12)
    )
    (tmp_path / "own.csv").write_text("\n".join([HEADER, *lines]))
    assert (
        exploration.profile_report(spark, None, csv=path)
        .filter("metric = 'row_count'")
        .first()
        .metric_value
        == 12
    )
    assert {
        row.transaction_count
        for row in features.feature_table(spark, None, csv=path).collect()
    } == {3}
    for job in (labelling.proxy_target, labelling.assign_high_risk):
        rows = job(spark, None, csv=path, snapshot="2025-02-01").collect()
        assert {row.customer_id: row.recency for row in rows} == {
            "C0": 23,
            "C1": 22,
            "C2": 21,
            "C3": 20,
        }
    assert (
        min(
            row.recency
            for row in end_to_end.custom_csv_to_training_table(
                spark, None, csv=path
            ).collect()
        )
        == 1
    )

    (tmp_path / "own.csv").write_text("TransactionId,Amount\n1,2\n")
    with pytest.raises(ValueError, match="own.csv lacks the column.* customer_id"):
        end_to_end.custom_csv_to_training_table(spark, None, csv=path)
