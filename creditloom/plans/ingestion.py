"""Ingestion and export jobs: CSV files, saved tables, timestamp parsing and scoring request validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, isnull, when

from creditloom.columns import START_TIME, TRANSACTION_ID
from creditloom.functions.times import parse_formatted_time, parse_iso_time
from creditloom.plans.inputs import restore_partner_files
from creditloom.sources.csv import MISSING_MARKERS, read_csv, save_csv
from creditloom.sources.exports import (
    accepted_payments,
    infer_export_types,
    ingest_exports,
    restore_exports,
)
from creditloom.sources.requests import RECORD_COLUMNS, check_requests, with_status
from creditloom.sources.tables import read_table, save_table
from creditloom.workspace import output_folder


def csv_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv: str | None = None,
) -> DataFrame:
    """Load CSV files with headers into one DataFrame, inferring the schema from all rows.

    Reads the file or directory ``csv`` if provided; otherwise restores the partner files archived in ``data_dir``.
    """
    if csv is None:
        csv = restore_partner_files(
            spark, data_dir, f"{output_folder(spark, 'csv_scan', output_dir)}/files"
        )
    return read_csv(spark, csv)


def csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exports: str | None = None,
) -> DataFrame:
    """Load CSV exports as typed payments from ``exports``, defaulting to the exports archived in ``data_dir``.

    Writes valid rows to ``lines/status=accepted`` and quarantines invalid rows in ``lines/status=rejected``.
    """
    job_dir = output_folder(spark, "csv_ingest", output_dir)
    if exports is None:
        exports = f"{job_dir}/exports"
        restore_exports(read_table(spark, data_dir, "export_lines"), exports)
    return accepted_payments(ingest_exports(spark, exports, f"{job_dir}/lines"))


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write payments to CSV and read them back as a downstream job would, treating missing-value markers as null."""
    job_dir = output_folder(spark, "csv_export", output_dir)
    return save_csv(
        read_table(spark, data_dir, "payments"),
        f"{job_dir}/payments",
        missing=MISSING_MARKERS,
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each archived export's column types from all of its lines, to detect schema drift between files."""
    return infer_export_types(read_table(spark, data_dir, "export_lines"))


def parse_start_times(
    spark: SparkSession, data_dir: str, second_format: str = "MM/dd/yyyy HH:mm:ss"
) -> DataFrame:
    """Parse each payment's start timestamp and report its status: iso, second_format, missing or unreadable."""
    status = (
        when(isnotnull("iso_time"), "iso")
        .when(isnotnull("start_time"), "second_format")
        .when(isnull(START_TIME), "missing")
        .otherwise("unreadable")
    )
    return (
        read_table(spark, data_dir, "payments")
        .withColumn("iso_time", parse_iso_time(START_TIME))
        .withColumn(
            "start_time",
            coalesce("iso_time", parse_formatted_time(START_TIME, second_format)),
        )
        .select(TRANSACTION_ID, "start_time", status.alias("status"))
    )


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each scoring request and return its typed record or the fields that failed validation.

    Writes valid requests to ``requests/status=accepted`` and quarantines the rest in ``requests/status=rejected``.
    """
    job_dir = output_folder(spark, "validate_requests", output_dir)
    validated_df = with_status(
        check_requests(read_table(spark, data_dir, "score_requests"))
    )
    saved_df = save_table(validated_df, f"{job_dir}/requests", partition_by=["status"])
    return saved_df.select("request_id", "is_valid", "failed_fields", *RECORD_COLUMNS)
