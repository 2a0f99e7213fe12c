"""Upserts by key into plain Parquet folders."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, isnotnull, isnull, lit, rank

from creditloom.sources import files
from creditloom.sources.bucketed import read_bucketed, save_bucketed
from creditloom.workspace import checkpoint, run_concurrently

# A table is compacted once its deltas exceed both this fraction of the snapshot size and this number of bytes.
MAX_CHANGE_SHARE = 0.25
MIN_COMPACTION_BYTES = 32 * 1024 * 1024

# Delta folders are merged into one at this count, which limits how many folders a read has to open.
MAX_CHANGE_FOLDERS = 32

_VERSION = "_version"


class _TableManifest(NamedTuple):
    """The snapshot and delta versions that make up a table, and their sizes in bytes."""

    snapshot: int
    snapshot_bytes: int
    changes: list[int]
    change_bytes: int


class KeyedStore:
    """One or more keyed merge-on-read tables that a single writer updates together in named, atomic batches.

    A table is a snapshot, bucketed by its key, plus deltas of changed rows. A batch writes only its own rows, to
    ``<table>/<version>``, and becomes visible once its marker is in ``_commits``. Reads shuffle the deltas but never
    the snapshot. Committed folders are immutable, so readers are safe during a merge and after a failed one.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Mapping[str, str]):
        self._spark = spark
        self._path = path
        self._keys = dict(keys)

    def versions(self) -> int:
        """Count committed batches, using an exponential search over the commit markers instead of listing them."""
        limit = 1
        while self._is_committed(limit - 1):
            limit *= 2
        return bisect_left(
            range(limit),
            True,
            limit // 2,
            key=lambda version: not self._is_committed(version),
        )

    def has_batch(self, batch: str) -> bool:
        """Return whether a batch with this name has been committed."""
        attempts = map(int, files.list_names(self._spark, self._attempts(batch)))
        return any(
            self._is_committed(version) and self._manifest(version)["batch"] == batch
            for version in attempts
        )

    def read(
        self,
        table: str,
        keys: DataFrame | None = None,
        pending: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table as of the last committed batch.

        ``keys`` filters the result to matching keys. ``pending`` rows are upserted into the result but not committed.
        """
        return self._assemble(table, self._layouts()[table], keys, pending)

    def read_all(self) -> list[DataFrame]:
        """Read all tables at the same version, even if another batch is committed concurrently."""
        manifests = self._layouts()
        return [self._assemble(table, manifests[table]) for table in self._keys]

    def commit(self, batch: str, **changes: DataFrame) -> bool:
        """Upsert the given rows into each table by key. Returns False if the batch was already committed."""
        if changes.keys() != self._keys.keys():
            raise ValueError(
                f"A batch must give the changes of exactly these tables: {', '.join(self._keys)}."
            )
        if self.has_batch(batch):
            return False
        version = self.versions()
        before = self._layouts() if version else {}
        writes = [
            partial(self._write, table, version, before.get(table), rows)
            for table, rows in changes.items()
        ]
        manifests = {
            table: result._asdict()
            for table, result in zip(changes, run_concurrently(self._spark, writes))
        }
        files.write_json(
            self._spark,
            self._folder("_manifests", version),
            {"batch": batch, "tables": manifests},
        )
        files.touch(self._spark, f"{self._attempts(batch)}/{version}")
        files.touch(self._spark, self._folder("_commits", version))
        return True

    def obsolete_folders(self) -> list[str]:
        """List folders that the current tables no longer use. They can be deleted once older readers have finished."""
        return [
            self._folder(table, version)
            for table, manifest in self._layouts().items()
            for version in map(
                int, files.list_names(self._spark, f"{self._path}/{table}")
            )
            if version != manifest.snapshot
            and version < min(manifest.changes, default=manifest.snapshot)
        ]

    def _write(
        self, table: str, version: int, before: _TableManifest | None, rows: DataFrame
    ) -> _TableManifest:
        folder = self._folder(table, version)
        if not before or before.change_bytes > max(
            MAX_CHANGE_SHARE * before.snapshot_bytes, MIN_COMPACTION_BYTES
        ):
            snapshot = (
                self._assemble(table, before, pending=checkpoint(rows))
                if before
                else rows
            )
            save_bucketed(snapshot, folder, self._keys[table])
            return _TableManifest(
                version, files.get_size_bytes(self._spark, folder), [], 0
            )
        rows = rows.withColumn(_VERSION, lit(version))
        if len(before.changes) >= MAX_CHANGE_FOLDERS:
            rows = self._newest(
                table, rows.unionByName(self._changes(table, before, rows))
            )
            before = before._replace(changes=[], change_bytes=0)
        files.get_overwrite_writer(rows, folder).parquet(folder)
        change_bytes = before.change_bytes + files.get_size_bytes(self._spark, folder)
        return before._replace(
            changes=[*before.changes, version], change_bytes=change_bytes
        )

    def _assemble(
        self,
        table: str,
        manifest: _TableManifest,
        keys: DataFrame | None = None,
        pending: DataFrame | None = None,
    ) -> DataFrame:
        key = self._keys[table]
        snapshot = read_bucketed(self._spark, self._folder(table, manifest.snapshot))
        parts = [snapshot.withColumn(_VERSION, lit(manifest.snapshot))]
        if manifest.changes:
            parts.append(self._changes(table, manifest, parts[0]))
        if pending is not None:
            parts.append(
                pending.withColumn(
                    _VERSION, lit(max(manifest.changes, default=manifest.snapshot) + 1)
                )
            )
        if keys is not None:
            parts = [
                part.join(keys.select(key).hint("shuffle_hash"), key, "left_semi")
                for part in parts
            ]
        rows = parts[0]
        if len(parts) > 1:
            changes = reduce(DataFrame.unionByName, parts[1:])
            # A null-safe join cannot use bucketing, so null-key rows are deduplicated with the deltas instead.
            unchanged = rows.filter(isnotnull(key)).join(
                changes.select(key).hint("shuffle_hash"), key, "left_anti"
            )
            rows = unchanged.unionByName(
                self._newest(table, changes.unionByName(rows.filter(isnull(key))))
            )
        return rows.select(*snapshot.columns)

    def _changes(
        self, table: str, manifest: _TableManifest, like: DataFrame
    ) -> DataFrame:
        folders = (self._folder(table, version) for version in manifest.changes)
        return self._spark.read.schema(like.schema).parquet(*folders)

    def _newest(self, table: str, changes: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(self._keys[table]).orderBy(desc(_VERSION))
        return (
            changes.withColumn("_age", rank().over(version_window))
            .filter("_age = 1")
            .drop("_age")
        )

    def _layouts(self) -> dict[str, _TableManifest]:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been stored at {self._path} yet.")
        return {
            table: _TableManifest(**entry)
            for table, entry in self._manifest(versions - 1)["tables"].items()
        }

    def _manifest(self, version: int) -> dict:
        return files.read_json(self._spark, self._folder("_manifests", version))

    def _is_committed(self, version: int) -> bool:
        return files.exists(self._spark, self._folder("_commits", version))

    def _attempts(self, batch: str) -> str:
        """Return the folder that holds a marker file for each version at which the batch attempted to commit."""
        return f"{self._path}/_batches/name={quote(batch, safe='')}"

    def _folder(self, table: str, version: int) -> str:
        return f"{self._path}/{table}/{version:09d}"
