"""End-to-end pipelines from CSV files to a labelled training table, or to a saved model and scored payments."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from creditloom.columns import (
    AMOUNT_COLUMNS,
    CALENDAR_FEATURES,
    CUSTOMER_ID,
    ENGINEERED_FEATURES,
    EXPLORED_CATEGORIES,
    ID_COLUMNS,
    LABEL,
    START_TIME,
    require_columns,
)
from creditloom.models.learners import FAMILIES, Family, find_family
from creditloom.models.registry import BEST_MODEL, PRODUCTION, ModelRegistry
from creditloom.models.scoring import add_scores
from creditloom.models.training import Trainer, best_run, record_runs
from creditloom.operators.features import build_feature_table, labelled_rows
from creditloom.operators.joins import lookup_join
from creditloom.operators.labelling import label_customers
from creditloom.operators.profiling import profile
from creditloom.operators.splitting import stratified_split
from creditloom.plans.inputs import read_payments, restore_partner_files
from creditloom.sources import files
from creditloom.sources.csv import write_csv
from creditloom.sources.exports import (
    accepted_payments,
    ingest_exports,
    restore_exports,
)
from creditloom.sources.tables import read_table, save_table
from creditloom.workspace import checkpoint, run_concurrently, output_folder

logger = logging.getLogger(__name__)

PARTNER_SNAPSHOT = datetime(2025, 7, 15, tzinfo=UTC)

# Transaction IDs in exports may be missing or duplicated, so rows are identified by a composite key.
_ROW_KEYS = (*ID_COLUMNS, *CALENDAR_FEATURES)


@dataclass(frozen=True)
class RiskScoringRun:
    """A five-stage pipeline in which each stage reads the output of earlier stages from ``folder``.

    Each completed stage writes a marker to ``_done``, so an interrupted run resumes at the first incomplete stage.
    """

    spark: SparkSession
    exports: str
    folder: str
    families: Sequence[str | Family] = tuple(FAMILIES)
    seed: int = 42

    def run(self) -> DataFrame:
        """Run the incomplete stages and return the scored payments."""
        for family in self.families:
            find_family(family)
        for stage in (
            self.ingest,
            self.engineer_features,
            self.label,
            self.train,
            self.score,
        ):
            marker = f"{self.folder}/_done/{stage.__name__}"
            if not files.exists(self.spark, marker):
                logger.info("Starting stage %s in %s", stage.__name__, self.folder)
                stage()
                files.touch(self.spark, marker)
        return self._read("scores")

    def ingest(self) -> None:
        """Type the exports into ``lines``, where ``status=rejected`` is the quarantine."""
        ingest_exports(self.spark, self.exports, f"{self.folder}/lines")

    def engineer_features(self) -> None:
        """Write the feature table for the accepted payments to ``features``."""
        save_table(
            build_feature_table(accepted_payments(self._read("lines"))),
            f"{self.folder}/features",
        )

    def label(self) -> None:
        """Write the feature table with cluster and proxy label to ``labelled``, and the counts to ``labels.json``."""
        features = self._read("features")
        labels = label_customers(features, seed=self.seed)
        customers = labels.customers.select(CUSTOMER_ID, "frequency", "cluster", LABEL)
        labelled = lookup_join(
            features, customers, [CUSTOMER_ID], row_count="frequency"
        ).drop("frequency")
        save_table(labelled, f"{self.folder}/labelled")
        files.write_json(self.spark, f"{self.folder}/labels.json", labels.report())

    def train(self) -> None:
        """Tune each model family, record the runs, and idempotently register the best model for production."""
        trainer = Trainer(
            self._examples(), ENGINEERED_FEATURES, keys=_ROW_KEYS, seed=self.seed
        )
        runs = trainer.compare(self.families)
        model = record_runs(
            self.spark, runs, best_run(runs), self.folder, PRODUCTION, once="train"
        )
        files.write_json(
            self.spark, f"{self.folder}/test_metrics.json", trainer.evaluate(model)
        )

    def score(self) -> None:
        """Recreate the seeded train/test split, score both sets with the registered model, and write to ``scores``."""
        model = ModelRegistry(self.spark, self.folder).load(BEST_MODEL, PRODUCTION)
        split = stratified_split(self._examples(), _ROW_KEYS, seed=self.seed).drop(
            "fold", "draw"
        )
        save_table(add_scores(split, model), f"{self.folder}/scores")

    def _examples(self) -> DataFrame:
        return labelled_rows(self._read("labelled")).select(
            *ID_COLUMNS, *ENGINEERED_FEATURES, "cluster", LABEL
        )

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}")


def exports_to_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exports: str | None = None,
    families: Sequence[str] = tuple(FAMILIES),
    seed: int = 42,
) -> DataFrame:
    """Run ingestion, feature engineering, labelling, training and scoring, and return the labelled, scored payments.

    Reads CSV files from the ``exports`` directory if given, otherwise restores the exports archived in ``data_dir``.
    """
    output_path = output_folder(spark, "exports_to_risk_scores", output_dir)
    if exports is None:
        exports = f"{output_path}/exports"
        if not files.is_complete(spark, exports):
            restore_exports(read_table(spark, data_dir, "export_lines"), exports)
    return RiskScoringRun(spark, exports, output_path, families, seed).run()


def custom_csv_to_training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv: str | None = None,
    snapshot: datetime | str | None = None,
    seed: int = 42,
) -> DataFrame:
    """Profile CSV files that have no declared schema, build features and labels, and return the labelled rows.

    Reads the file or directory ``csv``. Recency is measured as of ``snapshot`` (default: a day after the last payment).
    If ``csv`` is omitted, restores the archived partner files, whose snapshot date is 15 July 2025. Writes the
    ``profile``, ``features`` and ``labelled`` tables as CSV, and cluster sizes and label counts to ``report.json``.
    """
    output_path = output_folder(spark, "training_table", output_dir)
    if csv is None:
        csv, snapshot = (
            restore_partner_files(spark, data_dir, f"{output_path}/files"),
            snapshot or PARTNER_SNAPSHOT,
        )
    payments = read_payments(spark, data_dir, csv)
    require_columns(
        payments,
        [*ID_COLUMNS, *AMOUNT_COLUMNS, START_TIME, *EXPLORED_CATEGORIES],
        str(csv),
    )
    # Each downstream step reads only a few columns, so parse the CSV once and save it in a columnar format.
    payments = save_table(payments, f"{output_path}/payments")
    steps = (
        lambda: label_customers(payments, snapshot, seed=seed),
        lambda: build_feature_table(payments),
        lambda: write_csv(
            profile(payments, AMOUNT_COLUMNS, EXPLORED_CATEGORIES).repartition(1),
            f"{output_path}/profile",
        ),
    )
    labels, features, _ = run_concurrently(spark, steps)
    files.write_json(spark, f"{output_path}/report.json", labels.report())
    customers = labels.customers.select(
        CUSTOMER_ID, "frequency", "recency", "cluster", LABEL
    )
    labelled = checkpoint(
        lookup_join(features, customers, [CUSTOMER_ID], row_count="frequency").drop(
            "frequency"
        )
    )
    write_csv(labelled.drop("recency", "cluster", LABEL), f"{output_path}/features")
    write_csv(labelled.drop("recency", "cluster"), f"{output_path}/labelled")
    return labelled
