"""Order versions: the landing zone receives each order id possibly many
times (a file landed twice, or a later status update).  The current state of
an order is its row with the latest ``received_at``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.cleaning import clean_orders


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """One row per key, the one with the greatest ``order_by``.

    Written as ``row_number() = 1`` so Spark applies a partial group limit
    before the shuffle (only each task's latest row per key is sent) and the
    final pick after it.  Rows tied on the ordering column are assumed equal.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def current_orders(raw_orders: DataFrame) -> DataFrame:
    """One cleaned row per order id, taken from its latest arrival only."""
    return clean_orders(latest_per_key(raw_orders, ["id"], "received_at"))


def distinct_records(raw_orders: DataFrame) -> DataFrame:
    """Exact repeats of landed records dropped (all columns compared, NULLs
    equal)."""
    return raw_orders.dropDuplicates()


def distinct_arrivals(raw_orders: DataFrame) -> DataFrame:
    """One row per (id, received_at).  Landed rows that agree on both are
    copies of one record, so this equals :func:`distinct_records` while
    shuffling on two columns only."""
    return raw_orders.dropDuplicates(["id", "received_at"])
