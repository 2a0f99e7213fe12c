"""The model registry: a Parquet table with one row per saved version, shared by training and scoring."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, when
from pyspark.sql.pandas.types import from_arrow_schema

from creditloom.models.risk_model import NODE_SCHEMA, RiskModel
from creditloom.operators.scaling import ScalingParams
from creditloom.sources import files
from creditloom.sources.tables import save_table_once, table_path

BEST_MODEL = "best_model"
PRODUCTION, STAGING, ARCHIVED, UNSTAGED = STAGES = (
    "Production",
    "Staging",
    "Archived",
    "None",
)

_SCALING_NUMBERS = ("fill", "centre", "spread")
_INPUT = pa.struct(
    [
        ("feature", pa.string()),
        *((name, pa.float64()) for name in (*_SCALING_NUMBERS, "weight")),
    ]
)
_SCHEMA = pa.schema(
    [
        ("version_id", pa.int64()),
        ("model_name", pa.string()),
        ("stage", pa.string()),
        ("family", pa.string()),
        ("registered_at", pa.timestamp("us", "UTC")),
        ("intercept", pa.float64()),
        ("inputs", pa.list_(_INPUT)),
        ("nodes", pa.list_(pa.struct(NODE_SCHEMA))),
    ]
)


class ModelRegistry:
    """A registry backed by a folder's append-only ``model_versions`` table. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._path = table_path(folder, "model_versions")
        self._steps = f"{folder}/_registrations"

    def load(
        self, name: str = BEST_MODEL, stage: str = PRODUCTION, family: str | None = None
    ) -> RiskModel:
        """Load the latest version matching the name, stage and optional family. Raises LookupError if there is none."""
        matching = self._table().where(
            (col("model_name") == name) & (col("stage") == stage)
        )
        if family is not None:
            matching = matching.where(col("family") == family)
        models = _to_models(matching.orderBy(desc("version_id")).limit(1))
        if not models:
            raise LookupError(
                f"{self._path} has no {family or 'model'} named {name!r} in stage {stage!r}."
            )
        return models[0]

    def load_in_pages(self, page_size: int = 16) -> Iterator[list[RiskModel]]:
        """Yield all versions, oldest first, in pages of ``page_size`` to avoid loading the full history at once."""
        remaining = table = self._table()
        while True:
            page = _to_models(remaining.orderBy("version_id").limit(page_size))
            if page:
                yield page
            if len(page) < page_size:
                return
            remaining = table.where(col("version_id") > page[-1].version_id)

    def register(
        self, *entries: tuple[RiskModel, str, str], once: str | None = None
    ) -> list[int]:
        """Save each (model, name, stage) as a new version in a single write and return the version ids.

        ``once`` is an idempotency key for a step that may be retried. The registration timestamp is persisted before
        the write, so a retry returns the versions already saved instead of adding duplicates.
        """
        unknown_stages = {stage for _, _, stage in entries} - set(STAGES)
        if unknown_stages:
            raise ValueError(
                f"Unknown stage {unknown_stages.pop()!r}; choose one of {', '.join(STAGES)}."
            )
        now, latest_id = datetime.now(UTC), None
        if once:
            now = datetime.fromisoformat(
                files.read_or_create_json(
                    self._spark, f"{self._steps}/{once}.json", now.isoformat
                )
            )
        if files.exists(self._spark, self._path):
            saved_ids_agg = collect_list(
                when(col("registered_at") == now, col("version_id"))
            )
            latest_id, saved_ids = (
                self._table().agg(F.max("version_id"), saved_ids_agg).first()
            )
            if saved_ids:
                return sorted(saved_ids)
        version_ids = [(latest_id or 0) + 1 + offset for offset in range(len(entries))]
        rows = pa.concat_tables(
            _to_row(version_id, now, *entry)
            for version_id, entry in zip(version_ids, entries)
        )
        self._spark.createDataFrame(rows).coalesce(1).write.mode("append").parquet(
            self._path
        )
        return version_ids

    def copy_to(self, folder: str) -> None:
        """Copy all versions to a new registry in ``folder``, unless one already exists there."""
        save_table_once(self._table(), table_path(folder, "model_versions"))

    def promote(
        self, name: str = BEST_MODEL, source: str = STAGING, target: str = PRODUCTION
    ) -> int:
        """Register the latest model in the ``source`` stage as a new version in the ``target`` stage."""
        return self.register((self.load(name, source), name, target))[0]

    def _table(self) -> DataFrame:
        return self._spark.read.schema(from_arrow_schema(_SCHEMA)).parquet(
            files.require_path(self._spark, self._path)
        )


def _to_models(versions: DataFrame) -> list[RiskModel]:
    table = versions.toArrow()
    return [
        RiskModel(
            family=row["family"],
            scalings=[
                ScalingParams(params["feature"], *map(params.get, _SCALING_NUMBERS))
                for params in row["inputs"]
            ],
            intercept=row["intercept"],
            weights=[params["weight"] for params in row["inputs"]],
            nodes=pa.Table.from_struct_array(nodes.values),
            version_id=row["version_id"],
        )
        for row, nodes in zip(table.drop_columns("nodes").to_pylist(), table["nodes"])
    ]


def _to_row(
    version_id: int, registered_at: datetime, model: RiskModel, name: str, stage: str
) -> pa.Table:
    weights = model.weights or [0.0] * len(model.scalings)
    inputs = [
        (*scaling, weight)
        for scaling, weight in zip(model.scalings, weights, strict=True)
    ]
    fields = [values.combine_chunks() for values in model.nodes.columns]
    nodes = pa.ListArray.from_arrays(
        [0, len(model.nodes)], pa.StructArray.from_arrays(fields, NODE_SCHEMA.names)
    )
    values = (
        version_id,
        name,
        stage,
        model.family,
        registered_at,
        model.intercept,
        inputs,
    )
    return pa.table([*([value] for value in values), nodes], schema=_SCHEMA)
