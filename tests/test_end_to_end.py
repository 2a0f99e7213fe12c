"""Tests for the end-to-end pipeline from CSV exports to risk scores, and for the CLI."""

import math

import pytest

from creditloom import cli
from creditloom.columns import ENGINEERED_FEATURES
from creditloom.plans import exploration_sql
from creditloom.plans.end_to_end import exports_to_risk_scores
from tests.helpers import assert_matches_sql

FEATURES = list(ENGINEERED_FEATURES)


def test_cli_passes_options_to_the_job(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(["top_categories", odd_dir, "--places", "2", "--result", str(tmp_path)])
    top_two_sql = f"FROM ({exploration_sql.TOP_CATEGORIES}) WHERE place <= 2"
    assert_matches_sql(spark.read.parquet(str(tmp_path)), top_two_sql, odd_dir)
