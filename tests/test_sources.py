"""Tests for CSV, export, request and table sources. The malformed lines and request bodies are synthetic."""

import csv
import json
import math
import random
import re
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from creditloom.functions.times import parse_iso_time
from creditloom.sources.csv import MISSING_MARKERS, read_csv, save_csv, write_csv
from creditloom.sources.exports import (
    EXPORT_FIELDS,
    HEADER,
    accepted_payments,
    reconcile_line_counts,
    ingest_exports,
    quarantined_lines,
    split_fields,
    with_payment_names,
)
from creditloom.sources.replay import replay_as_batches
from creditloom.sources.requests import RECORD_COLUMNS, REQUEST_FIELDS, check_requests
from creditloom.sources.tables import read_table
from tests.helpers import assert_same_rows, physical_plan
from tests.odd_tables import EDGE_CASE_TEXTS

NEARLY_WHOLE_NUMBERS = (
    *(
        "9007199254740993.0",
        "123456789012345678.5",
        "1.00000000000000001",
        "1e-400",
        "9223372036854775807.0",
    ),
    *(
        "-9223372036854775808.00",
        "9.223372036854775808e18",
        "1200e-2",
        "1250e-2",
        "-0.0",
        "0e999",
        "0.0012E+4",
        "1e19",
    ),
)


def test_csv_round_trips_with_inferred_schema(spark, tmp_path):
    source = tmp_path / "data.csv"
    source.write_bytes(
        b'Amount,Rate,Category,Blank,Day\r\n100,1,"a ""b""",,2025-01-01\r\nNA,2.5e0,None,nan,7\r\n'
    )
    df = read_csv(spark, source)
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "double",
        "string",
    ]
    assert df.collect() == [
        (100, 1.0, 'a "b"', None, "2025-01-01"),
        (None, 2.5, None, None, "7"),
    ]
    write_csv(df, tmp_path / "new" / "copy")
    assert_same_rows(read_csv(spark, tmp_path / "new" / "copy"), df)


def test_read_csv_enforces_explicit_schema(spark, tmp_path):
    source = tmp_path / "data.csv"
    source.write_text('id,at,note\n1,2025-01-01 10:00:00,"two\nlines"\n')
    df = read_csv(spark, source, "id bigint, at timestamp, note string", multiline=True)
    assert df.toArrow().to_pylist() == [
        {"id": 1, "at": datetime(2025, 1, 1, 10, tzinfo=UTC), "note": "two\nlines"}
    ]
    with pytest.raises(Exception, match="Column note holds a value that is no double"):
        read_csv(
            spark, source, "id bigint, at timestamp, note double", multiline=True
        ).collect()
    with pytest.raises(Exception, match="header"):
        read_csv(
            spark, source, "at string, id string, note string", multiline=True
        ).collect()


@pytest.mark.parametrize(
    "load", [read_csv, lambda spark, path: ingest_exports(spark, path, "unused")]
)
def test_loading_raises_on_missing_input(spark, tmp_path, load):
    with pytest.raises(ValueError, match="path is required"):
        load(spark, None)
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        load(spark, tmp_path / "absent.csv")


def test_save_csv_raises_on_missing_dataframe(tmp_path):
    with pytest.raises(ValueError, match="no table"):
        save_csv(None, tmp_path / "out")


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_write_csv_does_not_overwrite_unrelated_files(table, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(table("x int", [(1,)]), tmp_path / target)
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_save_csv_is_lossless_and_overwrites_previous_output(table, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices('a ,"\\\n\r\t#é', k=rng.randint(1, 6)))
            for _ in range(5_000)
        ),
    ]
    timestamp = datetime(2025, 3, 9, 5, 45, 0, 123_456, tzinfo=UTC)
    rows = [
        (text, rng.lognormvariate(0, 40), -(2**63), timestamp, rng.choice(texts))
        for text in texts
    ]
    df = table(
        "first string, x double, n bigint, at timestamp, last string",
        [*rows, (None,) * 5],
    )
    save_csv(df, tmp_path / "out")
    saved_df = save_csv(df, tmp_path / "out")
    assert sorted(saved_df.toArrow().to_pylist(), key=repr) == sorted(
        df.toArrow().to_pylist(), key=repr
    )


def test_split_fields_matches_stdlib_csv_on_well_formed_lines(table):
    rng = random.Random(2)
    tokens = ["a", " ", ",", ",", '"', '""', "\\", "NA", "#", "\t", "'", ',"', '",']
    lines = ["".join(rng.choices(tokens, k=rng.randint(1, 12))) for _ in range(20_000)]
    parsed_df = split_fields(
        table("line_text string", [(line,) for line in lines])
    ).filter("shape_problem IS NULL")
    rows = parsed_df.select("line_text", *EXPORT_FIELDS).collect()
    assert len(rows) > 2_000
    for line, *fields in rows:
        expected = [
            None if text in MISSING_MARKERS else text
            for text in next(csv.reader([line], strict=True))
        ]
        assert fields == expected + [None] * (len(fields) - len(expected)), line


def test_ingestion_reconciles_line_counts_and_records_rejection_reasons(
    spark, tmp_path
):
    rejected = {
        "1,2,3,4,5,6,7,8,9,10,11,12": "too many fields",
        '1,"2': "broken quoting",
        "1,two": "CustomerId is not a 64-bit integer",
        '1,2,"1,000"': "Amount is not a finite decimal number",
        HEADER: "repeated header",
    }
    (tmp_path / "in").mkdir()
    lines = [HEADER, "1,2,2.5", "", *rejected, "1,2,2.5"]
    (tmp_path / "in" / "a b+c.csv").write_text(
        "".join(f"{line}\r\n" for line in lines), newline=""
    )
    for _ in range(2):
        validated_df = ingest_exports(spark, tmp_path / "in", str(tmp_path / "out"))
    assert accepted_payments(validated_df).collect() == [(1, 2, 2.5, *[None] * 8)] * 2
    assert sorted(quarantined_lines(validated_df).collect()) == sorted(
        ("a b+c.csv", *entry) for entry in rejected.items()
    )
    assert spark.read.parquet(str(tmp_path / "out" / "status=rejected")).count() == len(
        rejected
    )
    assert reconcile_line_counts(validated_df).collect() == [
        ("a b+c.csv", 2, 5, 1, 1, 5.0)
    ]


def test_header_mismatch_quarantines_entire_file(spark, tmp_path):
    swapped_header = HEADER.replace(
        "TransactionId,CustomerId", "CustomerId,TransactionId"
    )
    quoted_header = ",".join(f'"{field}"' for field in EXPORT_FIELDS)
    (tmp_path / "in").mkdir()
    for name, first_line in {
        "swapped": swapped_header,
        "headless": "5,6",
        "quoted": quoted_header,
    }.items():
        (tmp_path / "in" / name).write_text(f"{first_line}\n1,2\n")
    validated_df = ingest_exports(spark, tmp_path / "in", str(tmp_path / "out"))
    counts_by_file = {
        row.file_name: row[1:4] for row in reconcile_line_counts(validated_df).collect()
    }
    assert counts_by_file == {
        "swapped": (0, 2, 0),
        "headless": (0, 2, 0),
        "quoted": (1, 0, 1),
    }
    assert {row.reason for row in quarantined_lines(validated_df).collect()} == {
        "file lacks the expected header"
    }


def test_export_columns_are_renamed_to_payment_schema(table):
    renamed_df = with_payment_names(table("CustomerId string, Value int, x int", []))
    assert renamed_df.columns == ["customer_id", "txn_value", "x"]


def validate_body(body):
    def reject_constant(constant):
        raise ValueError(constant)

    def cast_value(value, field):
        if isinstance(value, str) and re.fullmatch(
            r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", value
        ):
            value = Decimal(value)
        if type(value) not in (int, Decimal) or not math.isfinite(value):
            return None
        if not field.integer:
            return float(value)
        return int(value) if value == int(value) and -(2**63) <= value < 2**63 else None

    try:
        record = json.loads(body, parse_float=Decimal, parse_constant=reject_constant)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return ("body", *[None] * 9)
    values = {
        field: cast_value(record.get(field.name), field) for field in REQUEST_FIELDS
    }
    failed = [
        f.name
        for f, value in values.items()
        if value is None and (f.required or record.get(f.name) is not None)
    ]
    return (",".join(failed), *[None] * 9) if failed else (None, *values.values())


def test_request_validation_matches_strict_json_parser(table):
    valid = (
        '{"CustomerId": 9223372036854775807, "TotalTransactionAmount": -1.5e2, "AvgTransactionAmount": "2.5", '
        '"x": [{"CustomerId": "a\\"b"}], "TransactionCount": 12.0, "TransactionStdAmount": 0, "TransactionDay": null}'
    )
    suffixes = [
        "",
        " ",
        " x",
        "{}",
        ",{}",
        "]}",
        '],"items":[{},{}',
        '],"x":[{}',
        ',{"seal":"1"}]}',
    ]
    rng = random.Random(4)
    bodies = [
        *(valid + suffix for suffix in suffixes),
        f"[{valid}]",
        valid.replace("0,", "NaN,"),
    ]
    for number in (
        *NEARLY_WHOLE_NUMBERS,
        *(f'"{number}"' for number in NEARLY_WHOLE_NUMBERS),
        "1, 2: 3",
    ):
        bodies.append(valid.replace("9223372036854775807", number))
    bodies.append(valid.replace('"x": [', '"x": [' + '1.5, "\\\\", ' * 50_000))
    for _ in range(20_000):
        body = valid.replace("9223372036854775807", "41")
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(body) + 1)
            body = (
                body[:pos]
                + rng.choice(["", *"{}[]\",:\\ \t01.-e'"])
                + body[pos + rng.randint(0, 1) :]
            )
        bodies.append(body)
    validated_df = check_requests(table("body string", [(body,) for body in bodies]))
    for body, actual in zip(
        bodies,
        validated_df.select("failed_fields", *RECORD_COLUMNS).collect(),
        strict=True,
    ):
        assert actual == validate_body(body), body


def test_filtering_valid_requests_parses_each_body_once(spark, sample_dir):
    valid_df = check_requests(read_table(spark, sample_dir, "score_requests")).filter(
        "is_valid"
    )
    assert physical_plan(valid_df).count("from_json") == 1


def test_read_table_reports_missing_table_or_column(spark, table, tmp_path):
    with pytest.raises(FileNotFoundError, match="risk_labels"):
        read_table(spark, tmp_path, "risk_labels")
    table("customer_id bigint", [(1,)]).write.parquet(
        str(tmp_path / "risk_labels.parquet")
    )
    with pytest.raises(ValueError, match="lacks the column.* is_high_risk"):
        read_table(spark, tmp_path, "risk_labels")


@pytest.mark.parametrize("stored_files", [1, 7])
def test_replay_delivers_every_row_exactly_once(spark, odd_dir, tmp_path, stored_files):
    feed_df = read_table(spark, odd_dir, "payment_feed")
    data_dir = tmp_path / "data 100%"
    feed_df.repartition(stored_files).write.parquet(
        str(data_dir / "payment_feed.parquet")
    )
    batches = dict(
        replay_as_batches(
            spark, data_dir, "payment_feed", str(data_dir / "out"), batches=3
        )
    )
    assert len(batches) >= 3 and not list((data_dir / "out").rglob("*.parquet"))
    assert (
        dict(
            replay_as_batches(spark, data_dir, "payment_feed", str(data_dir / "out"), 5)
        ).keys()
        == batches.keys()
    )
    delivered_ids = [
        row.delivery_id for batch_df in batches.values() for row in batch_df.collect()
    ]
    assert sorted(delivered_ids) == sorted(row.delivery_id for row in feed_df.collect())


def test_save_csv_preserves_control_characters_and_extreme_years(table, tmp_path):
    texts = ["\0", "a\0b", "\ufeffmark", "\uffff", "\x1a", "\u2028", "\x85"]
    timestamps = [
        "0001-01-01T00:00:00+05:00",
        "1582-10-10",
        "9999-12-31T23:00:00-05:00",
    ]
    df = table(
        "text string, at string",
        [(text, timestamp) for text in texts for timestamp in timestamps],
    )
    df = df.withColumn("at", parse_iso_time("at"))
    saved_df = save_csv(df, tmp_path / "out")
    assert_same_rows(
        *(frame.selectExpr("text", "unix_micros(at) AS at") for frame in (saved_df, df))
    )
