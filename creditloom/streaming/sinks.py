"""Streaming sinks that append to an output table or upsert into it by key."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from creditloom.sources import files
from creditloom.sources.store import KeyedStore


class StreamingSink(ABC):
    """Base class for writing a stream to a table. ``folder`` holds both the table and the stream's checkpoint."""

    def __init__(self, stream: DataFrame, folder: str):
        self._stream = stream
        self._table = f"{folder}/table"
        self._checkpoint = f"{folder}/checkpoint"

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, such as ``"1 minute"``, or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._writer()
            .option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, and return the table."""
        self.start().awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer, without a trigger or checkpoint location configured."""


class AppendSink(StreamingSink):
    """Appends each row exactly once, using Spark's Parquet sink and its commit log."""

    def __init__(
        self, stream: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ):
        super().__init__(stream, folder)
        self._partition_by = list(partition_by)

    def read(self) -> DataFrame:
        return self._stream.sparkSession.read.schema(self._stream.schema).parquet(
            self._table
        )

    def _writer(self) -> DataStreamWriter:
        return (
            self._stream.writeStream.format("parquet")
            .option("path", self._table)
            .partitionBy(*self._partition_by)
        )


class ForeachBatchSink(StreamingSink):
    """Applies a batch operator to each micro-batch and writes to ``batch=<id>``, which is overwritten on replay."""

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        operator: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str],
    ):
        super().__init__(stream, folder)
        self._operator = operator
        self._partition_by = list(partition_by)

    def read(self) -> DataFrame:
        spark = self._stream.sparkSession
        if not files.exists(spark, f"{self._table}/batch=*/{self._partition_by[0]}=*"):
            return self._operator(spark.createDataFrame([], self._stream.schema))
        return spark.read.parquet(self._table).drop("batch")

    def _writer(self) -> DataStreamWriter:
        return self._stream.writeStream.foreachBatch(self._write)

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        folder = f"{self._table}/batch={batch_id}"
        files.get_overwrite_writer(self._operator(batch_df), folder).partitionBy(
            *self._partition_by
        ).parquet(folder)


class UpsertSink(StreamingSink):
    """Upserts the results of a streaming aggregation by ``key``. Each micro-batch writes only the changed rows.

    Spark keeps one state row per key. High-cardinality keys need the RocksDB state store, which ``build_session`` sets.
    """

    def __init__(self, aggregation: DataFrame, folder: str, key: str):
        super().__init__(aggregation, folder)
        self._store = KeyedStore(aggregation.sparkSession, self._table, {"rows": key})

    def read(self) -> DataFrame:
        if not self._store.versions():
            return self._stream.sparkSession.createDataFrame([], self._stream.schema)
        return self._store.read("rows")

    def _writer(self) -> DataStreamWriter:
        return self._stream.writeStream.outputMode("update").foreachBatch(self._commit)

    def _commit(self, changes: DataFrame, batch_id: int) -> None:
        if not self._store.commit(f"micro-batch-{batch_id}", rows=changes):
            # This micro-batch was committed before a restart, but must still run to update the aggregation state.
            changes.write.format("noop").mode("append").save()
