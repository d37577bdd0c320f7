"""Deduplication of repeated deliveries and latest-version selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """One row per key: the row with the largest ``order_by`` (ties arbitrary).

    Rows are shuffled by key and ranked within it; Spark pushes the ``rank = 1`` limit
    below the shuffle, so each task forwards at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).desc())
    return (df.withColumn("__rank", F.row_number().over(w))
            .where(F.col("__rank") == 1).drop("__rank"))


def raw_delivery_dedup(raw: DataFrame) -> DataFrame:
    """Collapse exact repeat deliveries: one row per (id, fetched_at)."""
    return raw.dropDuplicates(["id", "fetched_at"])


def current_records(raw: DataFrame) -> DataFrame:
    """Each activity's current source record: its row with the latest ``fetched_at``."""
    return latest_per_key(raw, ["id"], "fetched_at")


def notification_dedup(notifications: DataFrame) -> DataFrame:
    """One row per message id; redelivered copies are identical."""
    return notifications.dropDuplicates(["msg_id"])
