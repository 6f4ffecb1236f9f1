"""Exact positions in a global sort order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the sort keys (so every partition
holds one contiguous slice of the order), sorted inside each partition, and
numbered there; a prefix sum over the per-partition sizes (one row per
partition) turns local numbers into global positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def ordinal_positions(
    df: DataFrame,
    order_by: Sequence["Column | str"],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row when sorted by
    ``order_by``, which must be a total order (add a unique tie-breaker).

    The numbered rows feed two branches (partition sizes and the rows
    themselves), which must agree on the range partitioning, so they are
    checkpointed to the cluster's checkpoint folder first.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    numbered = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    numbered = numbered.checkpoint().select(
        *cols,
        F.shiftright("_mid", _LOCAL_BITS).alias("_part"),
        F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_local"),
    )
    sizes = numbered.groupBy("_part").agg((F.max("_local") + 1).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # one row per partition: bounded by the partition count
    return numbered.join(F.broadcast(offsets), "_part").select(
        *cols, (F.col("_offset") + F.col("_local")).alias(name)
    )


def positions_within(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence["Column | str"],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row inside its ``keys``
    group when sorted by ``order_by`` (a total order within the group).

    A window partitioned by the keys would send a hot group to one task.
    Instead rows are range-partitioned on (keys, order), so a large group
    spans several partitions; each row's local position is offset by the
    number of rows of its group in earlier partitions, a prefix sum over
    one row per (partition, group).  NULL keys form one group.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    sort_cols = [*[F.col(k).asc_nulls_first() for k in keys], *order_by]
    numbered = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    numbered = numbered.checkpoint().select(
        *cols,
        F.shiftright("_mid", _LOCAL_BITS).alias("_part"),
        F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_local"),
    )
    firsts = numbered.groupBy("_part", *keys).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col("_part").alias("_p"),
        "_first",
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_before"),
    )
    cond = [F.col("_part") == F.col("_p")] + [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    return numbered.join(firsts, cond).select(
        *cols, (F.col("_before") + F.col("_local") - F.col("_first")).alias(name)
    )
