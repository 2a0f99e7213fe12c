"""One-hot encoding, and the preprocessor that turns a feature table into a model-ready matrix."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count_if,
    expr,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from creditloom.columns import (
    ENCODED_CATEGORIES,
    ENGINEERED_FEATURES,
    column,
    quoted,
    require_columns,
)
from creditloom.functions.numbers import is_present
from creditloom.operators.categories import (
    count_categories,
    join_category_table,
    natural_order,
)
from creditloom.operators.distribution import Distribution
from creditloom.operators.joins import bytes_per_row
from creditloom.operators.ordering import OrderedRows
from creditloom.operators.scaling import (
    ScalingParams,
    fit_imputed_scaling_params,
    standardise,
)
from creditloom.sources import files
from creditloom.sources.tables import local_table, save_table
from creditloom.workspace import checkpoint_with_metrics, run_concurrently

# Wider tables are impractical to process in Spark or to inspect; the sparse matrix has no limit.
MAX_FRAME_COLUMNS = 10_000

_STATE_SCHEMA = (
    "position int, feature_name string, source_column string, category string, is_mode boolean, "
    "fill_value double, mean double, scale double"
)
_MAX_NAME_LENGTH = 64


def slot_column(name: str) -> str:
    """Return the name of the column that holds a categorical column's one-hot feature index."""
    return f"{name}_slot"


class Vocabulary:
    """Maps each category to a feature index, ordered by column and then by value.

    It stays a distributed ``table`` of (position, source_column, category, is_mode), so it supports any cardinality.
    """

    def __init__(
        self, table: DataFrame, columns: Sequence[str], summaries: Sequence[Row]
    ):
        self.table = table
        self.columns = list(columns)
        self._summaries = dict(zip(columns, summaries, strict=True))

    @classmethod
    def learn(
        cls, df: DataFrame, columns: Sequence[str], first_position: int = 0
    ) -> Vocabulary:
        """Fit a vocabulary on the non-null values in ``df``."""
        counts_df = count_categories(df, columns).dropna()
        column_no = array_position(
            lit(list(columns)).cast("array<string>"), col("column_name")
        )
        counts_df = counts_df.withColumns(
            {
                "column_no": column_no,
                "number": natural_order(df, columns),
                "slot": lit(1),
            }
        )
        ordered = OrderedRows(counts_df, [], ["column_no", "number", "category"])
        indexed_df = ordered.with_running_totals("slot").selectExpr(
            f"int({first_position} + slot_before) AS position",
            "column_name AS source_column",
            "category",
            "row_count",
        )
        indexed_df, metrics = checkpoint_with_metrics(
            indexed_df, summaries=_summaries(indexed_df, columns, "row_count")
        )
        mode_indices = [
            summary.mode_slot
            for summary in metrics["summaries"]
            if summary.mode_slot is not None
        ]
        table = indexed_df.drop("row_count").withColumn(
            "is_mode", col("position").isin(mode_indices)
        )
        return cls(table, columns, metrics["summaries"])

    @classmethod
    def from_table(cls, table: DataFrame, columns: Sequence[str]) -> Vocabulary:
        """Rebuild a vocabulary from a stored ``table``."""
        return cls(
            table,
            columns,
            table.agg(_summaries(table, columns, "int(is_mode)")).first()[0],
        )

    @property
    def size(self) -> int:
        """The number of one-hot features."""
        return sum(summary.categories for summary in self._summaries.values())

    def add_slots(self, df: DataFrame, fill_with_mode: bool = False) -> DataFrame:
        """Add ``<column>_slot``, the feature index of each row's category.

        The index is null for out-of-vocabulary values, and for missing values unless ``fill_with_mode`` is set.
        """
        require_columns(df, self.columns)
        dtypes = dict(df.dtypes)
        indexed_df = df
        fill_exprs = {}
        for name in self.columns:
            slot = slot_column(name)
            summary = self._summaries[name]
            lookup_df = self.table.filter(col("source_column") == name).select(
                "category", col("position").alias(slot)
            )
            indexed_df = join_category_table(
                indexed_df, name, lookup_df, summary.bytes or 0, source=df
            )
            if fill_with_mode:
                fill_exprs[slot] = when(
                    is_present(name, dtypes[name]), column(slot)
                ).otherwise(summary.mode_slot)
        return indexed_df.withColumns(fill_exprs) if fill_exprs else indexed_df

    def hot_positions(self) -> Column:
        """Return each row's active one-hot indices in ascending order. Requires the columns from :meth:`add_slots`."""
        indices_sql = ", ".join(
            f"coalesce({quoted(slot_column(name))}, -1)" for name in self.columns
        )
        return expr(f"array_remove(CAST(array({indices_sql}) AS array<int>), -1)")


class Preprocessor:
    """Median-imputes and standardises numeric features; mode-imputes and one-hot encodes categorical features.

    Numeric features come first in the matrix, followed by the one-hot features. Unseen categories encode as all zeros.
    """

    def __init__(self, scalings: Sequence[ScalingParams], vocabulary: Vocabulary):
        self.scalings = list(scalings)
        self.vocabulary = vocabulary

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str] = ENGINEERED_FEATURES,
        categorical_cols: Sequence[str] = ENCODED_CATEGORIES,
        distribution_of: Callable[
            [DataFrame, Sequence[str]], Distribution
        ] = Distribution.of,
    ) -> Preprocessor:
        """Fit on ``df``. Pass ``feature_distribution`` as ``distribution_of`` to fit directly on raw payments."""
        steps = (
            lambda: (
                fit_imputed_scaling_params(
                    distribution_of(df, numeric_cols), numeric_cols
                )
                if numeric_cols
                else []
            ),
            lambda: Vocabulary.learn(
                df, categorical_cols, first_position=len(numeric_cols)
            ),
        )
        return cls(*run_concurrently(df.sparkSession, steps))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        """Load the preprocessor saved at ``path``."""
        manifest = files.read_json(spark, f"{path}/manifest.json")
        state_df = spark.read.schema(_STATE_SCHEMA).parquet(f"{path}/positions")
        table = state_df.filter("category IS NOT NULL").select(
            "position", "source_column", "category", "is_mode"
        )
        scalings = [ScalingParams(**scaling) for scaling in manifest["numeric"]]
        return cls(scalings, Vocabulary.from_table(table, manifest["categorical"]))

    def save(self, path: str) -> None:
        """Write :meth:`state` to the ``positions`` table, then write the manifest that :meth:`load` requires."""
        state_df = self.state()
        save_table(state_df, f"{path}/positions")
        manifest = {
            "numeric": [scaling._asdict() for scaling in self.scalings],
            "categorical": self.vocabulary.columns,
        }
        files.write_json(state_df.sparkSession, f"{path}/manifest.json", manifest)

    @property
    def numeric(self) -> list[str]:
        """The numeric feature names, in matrix order."""
        return [scaling.feature for scaling in self.scalings]

    @property
    def slots(self) -> list[str]:
        """The names of the ``<column>_slot`` columns that :meth:`transform` adds."""
        return [slot_column(name) for name in self.vocabulary.columns]

    @property
    def width(self) -> int:
        """The number of features in the matrix."""
        return len(self.scalings) + self.vocabulary.size

    def state(self) -> DataFrame:
        """Return one row per feature index, with its name and either its fill value, mean and scale or its category."""
        numeric_rows = [
            (i, s.feature, s.feature, None, None, s.fill, s.mean, s.scale)
            for i, s in enumerate(self.scalings)
        ]
        one_hot_df = self.vocabulary.table.withColumn(
            "feature_name", expr("concat(source_column, '_', category)")
        )
        return local_table(
            one_hot_df.sparkSession, numeric_rows, _STATE_SCHEMA
        ).unionByName(one_hot_df, True)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace numeric features with standardised values and add ``<column>_slot`` for each categorical column."""
        return self.vocabulary.add_slots(
            standardise(df, self.scalings), fill_with_mode=True
        )

    def write_matrix(
        self, transformed_df: DataFrame, keys: Sequence[str], path: str
    ) -> DataFrame:
        """Write and return the ``keys`` and an MLlib ``features`` vector for each row of :meth:`transform` output."""
        numeric_sql = ", ".join(f"coalesce({quoted(name)}, 0)" for name in self.numeric)
        numeric_indices = lit(list(range(len(self.numeric)))).cast("array<int>")
        # A struct matching the sparse vector storage schema needs no UDF to build, and reads back as a vector.
        vector = struct(
            expr("0Y AS type"),
            lit(self.width).alias("size"),
            concat(numeric_indices, "_hot").alias("indices"),
            expr(
                f"concat(CAST(array({numeric_sql}) AS array<double>), array_repeat(1D, size(_hot))) AS values"
            ),
        )
        matrix_df = transformed_df.withColumn("_hot", self.vocabulary.hot_positions())
        matrix_df = matrix_df.select(*map(quoted, keys), vector.alias("features"))
        files.get_overwrite_writer(matrix_df, path).parquet(path)
        schema = StructType(
            [*matrix_df.schema.fields[:-1], StructField("features", VectorUDT())]
        )
        return matrix_df.sparkSession.read.schema(schema).parquet(path)

    def to_frame(
        self, df: DataFrame, keys: Sequence[str], max_columns: int = MAX_FRAME_COLUMNS
    ) -> DataFrame:
        """Return the matrix as a wide table: ``keys``, the standardised features and one 0/1 column per category.

        One-hot columns are named ``<column>_<category>``. A name that is not a plain identifier, or that collides with
        another case-insensitively, is sanitised and suffixed with its feature index. Raises ValueError if the matrix is
        wider than ``max_columns``.
        """
        if self.width > max_columns:
            raise ValueError(
                f"{self.width} columns are too many; raise max_columns or use write_matrix."
            )
        name = expr(
            f"left(concat(source_column, '_', category), {_MAX_NAME_LENGTH + 1})"
        )
        indicators = sorted(
            self.vocabulary.table.select("position", "source_column", name).collect()
        )
        names = _column_names(
            {position: name for position, _, name in indicators},
            taken=[*keys, *self.numeric],
        )
        return self.transform(df).selectExpr(
            *map(quoted, [*keys, *self.numeric]),
            *(
                f"double({quoted(slot_column(source))} <=> {i}) AS {quoted(names[i])}"
                for i, source, _ in indicators
            ),
        )


def _summaries(table: DataFrame, columns: Sequence[str], frequency_sql: str) -> Column:
    """Build one aggregate over a vocabulary table giving each column's category count, byte size and mode index."""
    summaries = []
    for name in columns:
        in_column = col("source_column") == name
        mode_index = F.min(
            when(in_column, expr(f"struct(-{frequency_sql}, position)"))
        )["position"]
        size = F.sum(when(in_column, bytes_per_row(table)))
        summaries.append(
            struct(
                count_if(in_column).alias("categories"),
                size.alias("bytes"),
                mode_index.alias("mode_slot"),
            )
        )
    return array(*summaries)


def _column_names(raw_names: dict[int, str], taken: Sequence[str]) -> dict[int, str]:
    name_counts = Counter(name.lower() for name in [*raw_names.values(), *taken])
    names = {}
    for position, name in raw_names.items():
        sanitised = re.sub(r"[^A-Za-z0-9]+", "_", name)[:_MAX_NAME_LENGTH].strip("_")
        names[position] = (
            name
            if sanitised == name and name_counts[name.lower()] == 1
            else f"{sanitised}__{position}"
        )
    return names
