"""Predefined jobs that run on a directory of payment platform tables.

Every job is a function ``(spark, data_dir, ...) -> DataFrame``. Jobs that write output accept an ``output_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module contains DuckDB reference queries
that the tests use to validate the corresponding jobs.
"""
