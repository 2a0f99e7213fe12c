"""From raw documents to a training sequence: filter, deduplicate, decontaminate, protect privacy and mix.

Each stage takes the session, the previous stage's output, and the data directory containing ``documents``,
``labels`` and ``benchmark``. Every stage except the last returns only the ``documents`` columns. See each stage's
operator for how it handles nulls, ties, duplicate rows and long texts. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from creditloom.llm import jobs
from creditloom.llm.decontamination import Decontaminator
from creditloom.llm.mixing import explode_in_training_order
from creditloom.llm.simhash import NearDuplicates
from creditloom.llm.spans import count_words
from creditloom.llm.surrogates import replace_personal_data
from creditloom.session import build_session
from creditloom.sources.files import is_complete, get_overwrite_writer
from creditloom.workspace import output_folder

DOCUMENT_COLUMNS = jobs.TABLE_COLUMNS["documents"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string."""
    return jobs.fit_quality_classifier(spark, sf_dir).keep_good(
        docs.select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row per SimHash cluster. Duplicate rows collapse to one, as do texts with no words."""
    return NearDuplicates(docs.select(*DOCUMENT_COLUMNS)).deduplicated()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share an n-gram with the benchmark. Null and empty texts are kept."""
    benchmark = jobs.read_corpus_table(spark, sf_dir, "benchmark")
    return Decontaminator(benchmark).drop_documents(docs.select(*DOCUMENT_COLUMNS))


def protect_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` for modified texts. No rows are dropped."""
    pseudonymised = replace_personal_data(
        docs.select(*DOCUMENT_COLUMNS), jobs.surrogate_secret(spark)
    )
    n_chars = when(size("pii_kinds") > 0, length("text")).otherwise(col("n_chars"))
    return pseudonymised.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the curriculum, sorted by ``position``. Empty texts are excluded."""
    mixed = jobs.assign_curriculum_positions(
        docs.select(*DOCUMENT_COLUMNS, count_words(col("text")).alias("size"))
    )
    return explode_in_training_order(mixed.drop("source_size", "target"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_surrogates", protect_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result to Parquet and reading it back for the next stage.

    Pass the ``output_dir`` of an interrupted run to resume from the first incomplete stage. The final stage's files
    are in training order when sorted by name, and sorting by ``position`` restores that order however they are read.
    """
    base_dir = output_folder(spark, "corpus", output_dir)
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{base_dir}/{name}"
        if not is_complete(spark, path):
            get_overwrite_writer(stage(spark, docs, sf_dir), path).parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "sf_dir", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="the folder for each stage's result")
    run(build_session("corpus pipeline"), **vars(parser.parse_args()))
