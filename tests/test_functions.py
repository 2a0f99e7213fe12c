"""Tests for timestamp and numeric column expressions, and for the NumPy kernels."""

import math
import random
import re
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct, timestamp_micros

from creditloom.functions.kernels import count_discordant
from creditloom.functions.numbers import (
    as_double,
    parse_decimal,
    parse_integer,
    signed_log,
    sql_double,
)
from creditloom.functions.times import (
    to_instant,
    parse_formatted_time,
    parse_iso_time,
    utc_date,
    utc_hour,
    utc_hour_start,
    whole_days_between,
)


def evaluate(table, data_type, values, expression):
    return (
        table(f"x {data_type}", [(value,) for value in values])
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


def parse_timestamp(text):
    iso_pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?"
    if not re.fullmatch(iso_pattern, text.strip(" "), re.ASCII):
        return None
    try:
        timestamp = datetime.fromisoformat(text.strip(" "))
    except ValueError:
        return None
    timestamp = timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
    return timestamp if abs(timestamp.utcoffset()) <= timedelta(hours=18) else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_iso_time_matches_stdlib_on_fuzzed_input(table, settings, ansi):
    # Fuzz valid timestamps by replacing, inserting and removing characters.
    valid = [
        "2024-02-29T23:59:59Z",
        "2025-03-09 02:30:00",
        "2025-01-01",
        "1969-12-31T23:00:00.25+18:00",
    ]
    rng = random.Random(3)
    texts = [*valid, "0000-01-01 00:00:00", "0000-01-01"]
    for _ in range(20_000):
        text = rng.choice(valid)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *"0123456789-+:.TZ \t\n٣é"])
                + text[pos + (rng.random() < 0.8) :]
            )
        texts.append(text)
    with settings({"spark.sql.ansi.enabled": ansi}):
        assert evaluate(table, "string", texts, parse_iso_time("x")) == [
            parse_timestamp(text) for text in texts
        ]


def test_parse_formatted_time_requires_valid_timestamp_and_exact_format(table):
    texts = [
        " 03/09/2025 02:30:00 ",
        "02/30/2025 10:00:00",
        "3/9/2025 02:30:00",
        "03/09/2025 24:00:00",
        "03/09/2025",
    ]
    parsed = evaluate(
        table, "string", texts, parse_formatted_time("x", "MM/dd/yyyy HH:mm:ss")
    )
    assert parsed == [datetime(2025, 3, 9, 2, 30, tzinfo=UTC), None, None, None, None]


@pytest.mark.parametrize(
    ("data_type", "value"),
    [
        ("timestamp", datetime(2025, 1, 2, tzinfo=UTC)),
        ("timestamp_ntz", datetime(2025, 1, 2)),
        ("date", date(2025, 1, 2)),
    ],
)
def test_date_and_timestamp_types_are_interpreted_as_utc(table, data_type, value):
    df = table(f"x {data_type}", [(value,)])
    assert df.select(to_instant(df, "x")).toArrow()[0].to_pylist() == [
        datetime(2025, 1, 2, tzinfo=UTC)
    ]


def test_utc_parts_are_correct_before_unix_epoch(table):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    parts = struct(utc_date(col("x")), utc_hour(col("x")), utc_hour_start(col("x")))
    [actual] = evaluate(table, "timestamp", [timestamp], parts)
    assert list(actual.values()) == [
        date(1969, 12, 31),
        23,
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]


def test_whole_days_are_floored(table):
    day_us = 86_400_000_000
    days = whole_days_between(timestamp_micros(lit(0)), timestamp_micros("x"))
    assert evaluate(
        table, "bigint", [-day_us - 1, -1, 0, day_us - 1, day_us, None], days
    ) == [-2, -1, 0, 0, 1, None]


def test_signed_log_is_antisymmetric_and_returns_null_for_missing_values(table):
    logs = evaluate(
        table, "double", [-9.0, 0.0, 9.0, None, math.nan], signed_log(as_double("x"))
    )
    assert logs == pytest.approx([-math.log(10), 0, math.log(10), None, None])


def test_numeric_strings_are_parsed_strictly(table):
    texts = [
        "+7",
        "-07",
        "1.5",
        "1e3",
        ".5",
        " 1",
        "1\n",
        "1,000",
        "1d",
        "NaN",
        "1e999",
        str(2**63),
        "٣",
    ]
    assert evaluate(table, "string", texts, parse_integer("x")) == [7, -7, *[None] * 11]
    assert evaluate(table, "string", texts, parse_decimal("x")) == [
        7,
        -7,
        1.5,
        1000,
        0.5,
        *[None] * 6,
        2.0**63,
        None,
    ]


def test_doubles_round_trip_through_sql_literals(spark):
    values = [
        0.1,
        -1e-300,
        5e-324,
        1.7976931348623157e308,
        math.inf,
        -math.inf,
        None,
        np.float64(1 / 3),
    ]
    assert list(spark.range(1).selectExpr(*map(sql_double, values)).first()) == values


@given(
    st.lists(
        st.tuples(st.integers(0, 12), st.integers(0, 12), st.integers(1, 10**6)),
        min_size=1,
    )
)
def test_weighted_discordant_count_matches_brute_force(cells):
    x, y, weight = zip(*cells)
    actual = count_discordant(
        pa.table({"pair": [0] * len(cells), "x": x, "y": y, "weight": weight})
    )
    expected = sum(
        w1 * w2 for x1, y1, w1 in cells for x2, y2, w2 in cells if x1 < x2 and y1 > y2
    )
    assert actual["discordant"].to_pylist() == [expected]
