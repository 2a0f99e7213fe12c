"""Champion/challenger release: promote a challenger only if it beats the production model on held-out customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from creditloom.columns import CUSTOMER_ID, ENGINEERED_FEATURES, ID_COLUMNS, LABEL
from creditloom.models.registry import BEST_MODEL, PRODUCTION, STAGING, ModelRegistry
from creditloom.models.risk_model import BOOSTED_TREES
from creditloom.models.training import Trainer, record_runs
from creditloom.plans.inputs import feature_rows
from creditloom.sources.files import read_or_create_json
from creditloom.workspace import output_folder


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry: str | None = None,
    family: str = BOOSTED_TREES,
    seed: int = 42,
) -> DataFrame:
    """Train a challenger, compare it with the production model on held-out customers, and register it.

    Training uses only the features available in a scoring request. Writes a new registry to the output folder with all
    previous versions and the challenger, which goes to Production if its ROC AUC is strictly higher and to Staging
    otherwise. Both AUCs are saved to ``release.json``, and a rerun does not register another version. Returns every
    labelled payment with the probabilities from both models.
    """
    folder = output_folder(spark, "release", output_dir)
    current_registry = ModelRegistry(spark, registry or data_dir)
    champion = current_registry.load(BEST_MODEL, PRODUCTION)
    input_columns = dict.fromkeys(
        [*ID_COLUMNS, *ENGINEERED_FEATURES, *champion.features, LABEL]
    )
    labelled = feature_rows(spark, data_dir, with_labels=True).select(*input_columns)
    trainer = Trainer(labelled, ENGINEERED_FEATURES, seed=seed, group=CUSTOMER_ID)

    def train_and_register() -> dict:
        champion_auc = trainer.evaluate(champion)["roc_auc"]
        if champion_auc is None:
            raise ValueError(
                f"The target {LABEL} must be binary: both 0 and 1 have to occur in the test rows."
            )
        run = trainer.run(family, tune=False)
        challenger_auc = trainer.evaluate(run.model)["roc_auc"]
        stage = PRODUCTION if challenger_auc > champion_auc else STAGING
        current_registry.copy_to(folder)
        version_id = record_runs(
            spark, [run], run, folder, stage, once="challenger"
        ).version_id
        return dict(
            champion_auc=champion_auc,
            challenger_auc=challenger_auc,
            version_id=version_id,
            stage=stage,
        )

    outcome = read_or_create_json(spark, f"{folder}/release.json", train_and_register)
    challenger = ModelRegistry(spark, folder).load(BEST_MODEL, outcome["stage"])
    return trainer.split.select(
        *(*ID_COLUMNS, LABEL, "side"),
        champion.probability().alias("champion_probability"),
        challenger.probability().alias("challenger_probability"),
        *(
            lit(outcome[name]).alias(name)
            for name in ("champion_auc", "challenger_auc")
        ),
        lit(outcome["version_id"]).cast("bigint").alias("version_id"),
        lit(outcome["stage"]).alias("stage"),
    )
