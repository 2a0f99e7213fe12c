"""Many-to-one left joins that handle data skew caused by hot keys or null keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from creditloom.columns import quoted
from creditloom.workspace import checkpoint, checkpoint_with_metrics

# Spark's broadcast threshold is conservative because it relies on estimates. This limit applies to measured sizes.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Number of most frequent keys treated as hot. Any other key accounts for less than 1/4096 of the rows.
DEFAULT_HOT_KEYS = 4_096
HOT_KEYS_SETTING = "spark.creditloom.hotKeys"

_SALTS = 32_768
_ROWS = "_rows"

# Maximum number of rows (two longs each) in the bitmap broadcast by prefilter_by_keys.
_FILTER_WORDS = 1 << 20


def bytes_per_row(df: DataFrame) -> Column:
    """Estimate a row's broadcast size in bytes. Arrays, maps and structs take up to four times their string length."""
    size = lit(8 * (len(df.columns) + 2)).cast("long")
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary"):
            size += coalesce(octet_length(quoted(name)), lit(0))
        elif "<" in data_type:
            size += coalesce(
                octet_length(col(quoted(name)).cast("string")).cast("long") * 4, lit(0)
            )
    return size


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_count: str | None = None,
    count_in: DataFrame | None = None,
    table_bytes: int | None = None,
) -> DataFrame:
    """Left join the non-key columns of ``lookup``, which must have one row per join key, onto ``df``.

    The lookup table is checkpointed and measured unless ``table_bytes`` is provided. A small table is broadcast, so
    ``df`` is not shuffled. For a large table, only the hot keys are broadcast and the rest use a shuffle join.

    ``row_count`` names the column of ``lookup`` that holds each key's frequency. If omitted, keys are counted in
    ``count_in``, a cheaper source of the same keys, falling back to ``df``.
    """
    value_cols = [name for name in lookup.columns if name not in keys]
    if table_bytes is None:
        lookup, table_bytes = _checkpoint_and_measure(lookup)
    if table_bytes <= _broadcast_limit(df.sparkSession):
        return df.join(broadcast(lookup), list(keys), "left").select(
            *map(quoted, [*df.columns, *value_cols])
        )
    if row_count is None:
        key_counts = (
            (df if count_in is None else count_in)
            .groupBy(*map(quoted, keys))
            .agg(count("*").alias(_ROWS))
        )
        hot_lookup = _select_hot_keys(key_counts, keys, _ROWS).join(
            lookup, list(keys), "left"
        )
    else:
        hot_lookup = _select_hot_keys(lookup, keys, row_count)
    return _skew_join(df, hot_lookup, lookup, keys, value_cols)


def bucketed_lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, row_count: str
) -> DataFrame:
    """Variant of :func:`lookup_join` for stream-static joins against a stored table bucketed by ``key``.

    Hot keys are selected once. After that, each micro-batch shuffles only ``df`` and requires no sort.
    """
    table_bytes = lookup.agg(F.sum(bytes_per_row(lookup))).first()[0] or 0
    if table_bytes <= _broadcast_limit(df.sparkSession):
        return lookup_join(df, lookup, [key], table_bytes=table_bytes)
    hot_lookup = checkpoint(_select_hot_keys(lookup, [key], row_count))
    value_cols = [c for c in lookup.columns if c != key]
    return _skew_join(df, hot_lookup, lookup.hint("shuffle_hash"), [key], value_cols)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df``, plus a few false positives, without shuffling ``df``.

    The keys are broadcast as a bounded-size bitmap (a Bloom filter) with a false positive rate of about 1/64 per
    million keys. All rows are kept for any key that passes, including false positives.
    """
    word = pmod(xxhash64(quoted(key)), lit(_FILTER_WORDS))
    mask = expr(f"shiftleft(1L, hash({quoted(key)}) & 63)")
    bitmap = keys_df.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return df.join(
        broadcast(bitmap),
        (word == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0),
        "left_semi",
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint one side of a join and add a broadcast hint if its measured size is within the limit."""
    df, table_bytes = _checkpoint_and_measure(df)
    return broadcast(df) if table_bytes <= _broadcast_limit(df.sparkSession) else df


def _checkpoint_and_measure(df: DataFrame) -> tuple[DataFrame, int]:
    df, metrics = checkpoint_with_metrics(df, size=F.sum(bytes_per_row(df)))
    return df, metrics["size"] or 0


def _broadcast_limit(spark: SparkSession) -> int:
    """Return the byte limit for broadcasting a whole table, or -1 if the session disables automatic broadcasts."""
    return (
        -1
        if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
        else MAX_BROADCAST_BYTES
    )


def _select_hot_keys(df: DataFrame, keys: Sequence[str], row_count: str) -> DataFrame:
    max_hot_keys = int(
        df.sparkSession.conf.get(HOT_KEYS_SETTING, str(DEFAULT_HOT_KEYS))
    )
    return df.orderBy(desc(quoted(row_count)), *map(quoted, keys)).limit(max_hot_keys)


def _skew_join(
    df: DataFrame,
    hot_lookup: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Broadcast join the hot keys and shuffle join the rest, salting hot-key and null-key rows to avoid skew."""

    def alias_cols(input_df: DataFrame, prefix: str) -> DataFrame:
        return input_df.selectExpr(
            *(f"{quoted(name)} AS {prefix}_key{i}" for i, name in enumerate(keys)),
            *(
                f"{quoted(name)} AS {prefix}_value{i}"
                for i, name in enumerate(value_cols)
            ),
        )

    def match_sql(left_keys: Sequence[str], prefix: str) -> str:
        return " AND ".join(
            f"{quoted(name)} = {prefix}_key{i}" for i, name in enumerate(left_keys)
        )

    keys_not_null = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in keys)
    # Unlike a random salt, this is deterministic across task retries. The partition ID spreads out duplicate rows.
    salt = f"pmod(hash(spark_partition_id(), {quoted(df.columns[0])}), {_SALTS})"
    key_type = df.schema[keys[-1]].dataType.simpleString()
    return (
        df.join(
            broadcast(alias_cols(hot_lookup, "_hot")),
            expr(match_sql(keys, "_hot")),
            "left",
        )
        .withColumn("_waiting", expr(f"_hot_key0 IS NULL AND {keys_not_null}"))
        .withColumn(
            "_probe",
            expr(f"IF(_waiting, {quoted(keys[-1])}, try_cast({salt} AS {key_type}))"),
        )
        .join(
            alias_cols(lookup, "_cold"),
            expr(f"_waiting AND {match_sql([*keys[:-1], '_probe'], '_cold')}"),
            "left",
        )
        .selectExpr(
            *map(quoted, df.columns),
            *(
                f"coalesce(_hot_value{i}, _cold_value{i}) AS {quoted(name)}"
                for i, name in enumerate(value_cols)
            ),
        )
    )
