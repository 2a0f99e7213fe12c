"""Predefined corpus jobs. Each applies one operator to a full table in a data directory and returns per-row results."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from creditloom.columns import require_columns
from creditloom.llm.decontamination import SEPARATORS, Decontaminator
from creditloom.llm.mixing import cycle_schedules, assign_positions
from creditloom.llm.quality_classifier import QualityClassifier
from creditloom.llm.quality_rules import QualityRules
from creditloom.llm.simhash import NearDuplicates
from creditloom.llm.spans import count_words, count_covered_words, split_words
from creditloom.llm.substring_dedup import remove_repeated_passages
from creditloom.llm.surrogates import replace_personal_data
from creditloom.llm.token_counts import UnigramVocabulary, count_tokens
from creditloom.llm.url_filter import ALLOW, BLOCK, UrlFilter
from creditloom.sources.files import require_path
from creditloom.sources.tables import local_table, table_path
from creditloom.workspace import checkpoint

log = logging.getLogger(__name__)

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url"),
    "conversations": ("conv_id", "turn", "role", "text"),
}

# All sources start with equal weights, then diverge so that their overall weights are 3, 1 and 2.
SCHEDULES = ((2, 4), (2, 0), (2, 2))
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

TOKENIZER_FILE = "piece_bpe_32k.model"

SECRET_SETTING = "spark.creditloom.surrogateSecret"
_PUBLIC_SECRET = "creditloom"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, then validate and select the columns these jobs require."""
    df = spark.read.parquet(require_path(spark, table_path(data_dir, name)))
    require_columns(df, TABLE_COLUMNS[name], f"Table {name}")
    return df.select(*TABLE_COLUMNS[name])


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram, and report the matching items."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return (
        Decontaminator(read_corpus_table(spark, data_dir, "benchmark"))
        .mark(docs)
        .select(
            "doc_id",
            count_words(col("text"), SEPARATORS).alias("n_words"),
            count_covered_words(col("hit_spans")).alias("n_hit"),
            size("item_ids").cast("long").alias("n_items"),
            sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
            (size("hit_spans") > 0).alias("contaminated"),
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality with a classifier trained without the 25% holdout."""
    scored = fit_quality_classifier(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words the curriculum samples from each document, ordered by first training position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scheduled_docs = assign_curriculum_positions(
        checkpoint(
            docs.select("doc_id", "source", count_words(col("text")).alias("size"))
        )
    )
    return scheduled_docs.select(
        *("doc_id", "size", "source_size", "target"),
        (col("size") * size("positions")).alias("taken"),
        "source",
        array_min("positions").alias("first_position"),
        array_max("positions").alias("last_position"),
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; report the removed word count and a hash of what remains."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        count_covered_words(col("removed_spans")).alias("n_removed"),
        sha2(array_join(split_words(col("text")), " "), 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count unigram tokens per document using a SentencePiece model file, by default the one in ``TOKENIZER_DIR``."""
    if not tokenizer and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a SentencePiece model file, or set TOKENIZER_DIR to the folder of {TOKENIZER_FILE}."
        )
    model_path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        UnigramVocabulary.from_sentencepiece(model_path),
    )
    return counts.select("doc_id", "n_tokens", "n_pretokens", "log_probability")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    groups = NearDuplicates(read_corpus_table(spark, data_dir, "documents")).groups()
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(
    spark: SparkSession, data_dir: str, blocklist: DataFrame | str | None = None
) -> DataFrame:
    """Allow or block each page using the longest matching site rule, falling back to the blocklist.

    ``blocklist`` is a DataFrame with a ``url`` column, or the path to an equivalent Parquet table.
    """
    blocklist = (
        spark.read.parquet(blocklist) if isinstance(blocklist, str) else blocklist
    )
    rules = local_table(spark, URL_RULES, "host string, path string, verdict string")
    verdicts = UrlFilter(rules, blocklist).judge(
        read_corpus_table(spark, data_dir, "pages")
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "listed")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned quality rules."""
    docs = read_corpus_table(spark, data_dir, "documents")
    verdicts = QualityRules.fit(docs, _training_labels(spark, data_dir)).judge(docs)
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return verdicts.select("doc_id", *stat_columns, "base_failed", "kept", "score")


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, and report the number and kinds of replacements."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, surrogate_secret(spark)).select(
        "doc_id",
        "text",
        size("pii_kinds").cast("long").alias("n_replaced"),
        array_join(sort_array(array_distinct("pii_kinds")), ",").alias("pii_kinds"),
    )


JOBS = (
    *(benchmark_overlap, quality_scores, source_mix, repeated_passages, token_counts),
    *(near_duplicate_groups, url_verdicts, quality_verdicts, surrogate_texts),
)


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit a classifier on the labelled documents in ``data_dir``, excluding the 25% holdout."""
    return QualityClassifier.fit(
        read_corpus_table(spark, data_dir, "documents"),
        _training_labels(spark, data_dir),
    )


def assign_curriculum_positions(docs: DataFrame) -> DataFrame:
    """Assign training positions using the default schedules, budget and epoch limit. Requires a ``size`` column."""
    return assign_positions(
        docs,
        cycle_schedules(docs, SCHEDULES),
        MIX_BUDGET,
        MAX_EPOCHS,
        identity=docs.columns,
    )


def surrogate_secret(spark: SparkSession) -> str:
    """Return the session's surrogate secret. The public fallback is reproducible but open to dictionary attacks."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        log.warning(
            "%s is not set, so surrogates are drawn with a public key.", SECRET_SETTING
        )
    return secret or _PUBLIC_SECRET


def _is_held_out() -> Column:
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2, lit(False)
    )


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
