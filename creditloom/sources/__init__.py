"""Readers and writers for Parquet tables, CSV files, request logs and keyed stores."""
