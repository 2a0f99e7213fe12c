"""Credit-risk analytics on Spark: from raw payments to features, proxy labels, trained models and risk scores."""

from creditloom.models.registry import ModelRegistry
from creditloom.models.scorecard import Scorecard
from creditloom.models.scoring import add_scores, score_requests
from creditloom.operators.categories import category_diversity
from creditloom.operators.correlation import correlation_matrix
from creditloom.operators.distribution import Distribution
from creditloom.operators.features import (
    add_calendar_features,
    aggregate_customers,
    attach_labels,
    build_feature_table,
    numeric_features,
)
from creditloom.operators.labelling import label_customers
from creditloom.operators.preprocessing import Preprocessor
from creditloom.operators.profiling import overview, profile
from creditloom.operators.rfm import compute_rfm
from creditloom.operators.woe import WoeEncoder
from creditloom.session import build_session, local_session
from creditloom.sources.csv import read_csv, write_csv
from creditloom.sources.exports import with_payment_names

__version__ = "0.2.0"

__all__ = [
    "Distribution",
    "ModelRegistry",
    "Preprocessor",
    "Scorecard",
    "WoeEncoder",
    "add_calendar_features",
    "add_scores",
    "aggregate_customers",
    "attach_labels",
    "build_feature_table",
    "build_session",
    "category_diversity",
    "compute_rfm",
    "correlation_matrix",
    "label_customers",
    "local_session",
    "numeric_features",
    "overview",
    "profile",
    "read_csv",
    "score_requests",
    "with_payment_names",
    "write_csv",
]
