"""Persisted customer aggregates and feature tables, updated incrementally from new deliveries without a rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, isnotnull, lit, row_number

from creditloom.columns import AMOUNT, CUSTOMER_ID, DELIVERY_ID, TRANSACTION_ID
from creditloom.functions.numbers import number_sql
from creditloom.operators.features import (
    add_customer_features,
    aggregate_customers,
    payment_features,
)
from creditloom.operators.joins import prefilter_by_keys
from creditloom.sources.store import KeyedStore
from creditloom.workspace import checkpoint

HISTORY_BATCH = "history"


class CustomerAggregateStore:
    """Store of mergeable per-customer aggregates: count, sum, sum of squared deviations, min and max."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = KeyedStore(spark, path, {"customers": CUSTOMER_ID})

    def is_merged(self, batch_id: str) -> bool:
        """Return whether this batch has already been merged."""
        return self._store.has_batch(batch_id)

    def load_history(self, payments: DataFrame) -> bool:
        """Backfill the aggregates from historical payments. Return False if the history is already loaded."""
        return self.merge(HISTORY_BATCH, payments)

    def merge(self, batch_id: str, payments: DataFrame) -> bool:
        """Merge a batch of payments, upserting only the affected customers. Return False if it was already merged."""
        if self.is_merged(batch_id):
            return False
        updates = _summarise(payments)
        if self._store.versions():
            updates = checkpoint(updates)
            updates = _merge_summaries(
                self._store.read("customers", keys=updates).unionByName(updates)
            )
        return self._store.commit(batch_id, customers=updates)

    def read(self) -> DataFrame:
        """Return the four customer features across all merged batches."""
        return self._store.read("customers").selectExpr(
            CUSTOMER_ID,
            "total AS total_transaction_amount",
            "try_divide(total, amounts) AS avg_transaction_amount",
            "transaction_count",
            "IF(lowest < highest, sqrt(squared_deviations / (amounts - 1)), 0) AS std_transaction_amount",
        )


class FeatureStore:
    """Feature table that is updated incrementally with new, late-arriving and corrected payments.

    One new payment changes the aggregates on all of its customer's rows, which can be a third of the table. Payments
    and customer aggregates are therefore stored separately, committed together and joined at read time, so a merge
    writes only the rows affected by its batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = KeyedStore(
            spark, path, {"payments": TRANSACTION_ID, "customers": CUSTOMER_ID}
        )

    def is_merged(self, batch_id: str) -> bool:
        """Return whether this batch has already been merged."""
        return self._store.has_batch(batch_id)

    def load_history(self, payments: DataFrame) -> bool:
        """Backfill the features from historical payments. Return False if the store is already initialised."""
        features_df = payment_features(payments).withColumn(
            DELIVERY_ID, lit(None).cast("bigint")
        )
        return self._store.commit(
            HISTORY_BATCH, payments=features_df, customers=aggregate_customers(payments)
        )

    def merge(self, batch_id: str, deliveries: DataFrame) -> bool:
        """Upsert the latest delivery for each transaction. Return False if the batch was already merged.

        Stored rows keep their ``delivery_id``, so batches may arrive out of order. Three columns of the history are
        scanned twice, for the batch's transactions and for their customers, but the history is never shuffled.
        """
        if self.is_merged(batch_id):
            return False
        latest = checkpoint(payment_features(_get_latest_deliveries(deliveries)))
        existing = self._store.read("payments", keys=latest)
        existing_keys = checkpoint(
            existing.select(TRANSACTION_ID, CUSTOMER_ID, DELIVERY_ID)
        )
        upserts = _drop_stale_deliveries(latest, existing_keys).select(
            *existing.columns
        )
        affected_ids = existing_keys.select(CUSTOMER_ID).union(
            latest.select(CUSTOMER_ID)
        )
        aggregates = aggregate_customers(
            prefilter_by_keys(
                self._store.read("payments", pending=upserts), affected_ids, CUSTOMER_ID
            )
        )
        return self._store.commit(batch_id, payments=upserts, customers=aggregates)

    def read(self) -> DataFrame:
        """Return the feature table as of the last committed merge."""
        payments, customers = self._store.read_all()
        return add_customer_features(payments.drop(DELIVERY_ID), customers)


def _summarise(payments: DataFrame) -> DataFrame:
    amount = number_sql(AMOUNT)
    return (
        payments.filter(isnotnull(CUSTOMER_ID))
        .groupBy(CUSTOMER_ID)
        .agg(
            expr(f"count({TRANSACTION_ID}) AS transaction_count"),
            expr(f"count({amount}) AS amounts"),
            expr(f"coalesce(sum({amount}), 0) AS total"),
            expr(
                f"coalesce(var_pop({amount}) * count({amount}), 0) AS squared_deviations"
            ),
            expr(f"min({amount}) AS lowest"),
            expr(f"max({amount}) AS highest"),
        )
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge up to two summaries per customer using the pairwise variance update of Chan, Golub and LeVeque."""
    mean = "try_divide(total, amounts)"
    correction = f"try_divide(power(max({mean}) - min({mean}), 2) * min(amounts) * max(amounts), sum(amounts))"
    return summaries.groupBy(CUSTOMER_ID).agg(
        *(
            expr(f"sum({name}) AS {name}")
            for name in ("transaction_count", "amounts", "total")
        ),
        expr(
            f"sum(squared_deviations) + coalesce({correction}, 0) AS squared_deviations"
        ),
        expr("min(lowest) AS lowest"),
        expr("max(highest) AS highest"),
    )


def _get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    dedup_window = Window.partitionBy(TRANSACTION_ID).orderBy(desc(DELIVERY_ID))
    return (
        deliveries.withColumn("_age", row_number().over(dedup_window))
        .filter("_age = 1")
        .drop("_age")
    )


def _drop_stale_deliveries(latest: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop deliveries whose transaction is already stored with the same or a newer delivery ID."""
    applied = existing.selectExpr(
        f"{TRANSACTION_ID} AS _id", f"{DELIVERY_ID} AS _applied"
    ).filter("_applied IS NOT NULL")
    return latest.join(
        applied,
        expr(f"{TRANSACTION_ID} = _id AND {DELIVERY_ID} <= _applied"),
        "left_anti",
    )
