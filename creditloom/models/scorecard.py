"""A scorecard: logistic regression on Weight of Evidence (WoE) features selected by Information Value."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creditloom.columns import CLASSES, LABEL, column
from creditloom.models.learners import FAMILIES, Examples, Setting
from creditloom.models.risk_model import LOGISTIC_REGRESSION, RiskModel
from creditloom.models.scoring import add_scores
from creditloom.models.training import to_vectors
from creditloom.operators.scaling import ScalingParams
from creditloom.operators.woe import MIN_INFORMATION_VALUE, WoeEncoder
from creditloom.sources import files
from creditloom.workspace import checkpoint


@dataclass(frozen=True)
class Scorecard:
    """A model combining bins, WoE values and coefficients. ``weights`` has one entry per selected feature."""

    encoder: WoeEncoder
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str = LABEL,
        min_information_value: float = MIN_INFORMATION_VALUE,
        c: float = 1.0,
    ) -> Scorecard:
        """Fit on the rows labelled 0 or 1, with an L2 penalty of inverse strength ``c``."""
        labelled = checkpoint(
            df.filter(column(label).isin(*CLASSES)).select(
                *map(column, [*features, label])
            )
        )
        encoder = WoeEncoder(label, features).fit(labelled, CLASSES)
        events, non_events = encoder.class_sizes
        selected = [
            stats.feature
            for stats in encoder.strengths()
            if stats.information_value >= min_information_value
        ]
        if not selected:
            return cls(encoder, math.log(events / non_events), {})
        scalings = _identity_scalings(selected)
        vectors = checkpoint(
            to_vectors(encoder.transform(labelled, selected), scalings, label)
        )
        examples = Examples(vectors, events + non_events, scalings)
        [model] = FAMILIES[LOGISTIC_REGRESSION].fit(examples, [Setting(c=c)], 0)
        return cls(encoder, model.intercept, dict(zip(selected, model.weights)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorecard:
        """Load the scorecard saved at ``path``."""
        coefficients = files.read_json(spark, f"{path}/coefficients.json")
        return cls(WoeEncoder.load(spark, f"{path}/evidence"), **coefficients)

    def save(self, path: str) -> None:
        """Save the WoE encoder, then the coefficients. The scorecard is loadable only once both are written."""
        self.encoder.save(f"{path}/evidence")
        coefficients = {"intercept": self.intercept, "weights": dict(self.weights)}
        files.write_json(
            self.encoder.category_table().sparkSession,
            f"{path}/coefficients.json",
            coefficients,
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the selected features with their WoE values and add ``risk_probability`` and ``risk_label``."""
        selected = list(self.weights)
        model = RiskModel(
            LOGISTIC_REGRESSION,
            _identity_scalings(selected),
            self.intercept,
            list(self.weights.values()),
        )
        return add_scores(self.encoder.transform(df, selected), model)


def _identity_scalings(features: Sequence[str]) -> list[ScalingParams]:
    return [
        ScalingParams(feature, fill=0.0, mean=0.0, scale=1.0) for feature in features
    ]
