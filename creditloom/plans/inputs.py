"""Shared helpers that load payments and features for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.features import build_feature_table
from creditloom.sources.archives import restore_files
from creditloom.sources.csv import read_csv
from creditloom.sources.exports import with_payment_names
from creditloom.sources.tables import read_table


def read_payments(
    spark: SparkSession, data_dir: str, csv: str | None = None
) -> DataFrame:
    """Read payments from the file or directory ``csv`` with an inferred schema, or from ``data_dir`` by default."""
    return (
        read_table(spark, data_dir, "payments")
        if csv is None
        else with_payment_names(read_csv(spark, csv))
    )


def restore_partner_files(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Write the archived partner records as CSV files to ``output_dir`` and return that path."""
    restore_files(
        read_table(spark, data_dir, "partner_records"),
        "record_no",
        "record_text",
        output_dir,
    )
    return output_dir


def feature_rows(
    spark: SparkSession, data_dir: str, with_labels: bool = False
) -> DataFrame:
    """Build the feature table from the payment history, optionally joining each customer's reviewed label."""
    labels_df = read_table(spark, data_dir, "risk_labels") if with_labels else None
    return build_feature_table(read_payments(spark, data_dir), labels_df)
