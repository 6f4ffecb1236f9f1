"""Primary-key checks of a batch, against itself and against stored rows.

The ids a table already holds lie in buckets.  A check counts the batch's ids,
deals only those counts into the same buckets, and reads each stored bucket where
it lies, so its cost follows the batch and not the stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_BUCKETS = 64


def store_keys(df: DataFrame, key: Column, name: str, location: str, buckets: int = KEY_BUCKETS) -> DataFrame:
    """Writes the distinct non-NULL keys of ``df`` as the bucketed table ``name``."""
    keys = df.select(key.cast("long").alias("key")).where("key is not null").distinct()
    # Dealt like the buckets, each of them is one file.
    writer = keys.repartition(buckets, "key").write.format("parquet").option("path", location)
    writer.bucketBy(buckets, "key").sortBy("key").saveAsTable(name)
    return df.sparkSession.table(name)


def key_violations(batch: DataFrame, key: Column, stored: DataFrame | None = None, buckets: int = KEY_BUCKETS) -> DataFrame:
    """``(key, rule, rows)``: each key of ``batch`` that breaks a rule, and how
    many rows of the batch hold it.

    ``id_null``: no key.  ``id_repeated``: more than one row.  ``id_stored``: the
    table of :func:`store_keys` holds it already.  A key can break the last two."""
    counts = batch.select(key.cast("long").alias("key")).groupBy("key").agg(F.count("*").alias("rows"))
    broken = {"id_null": F.col("key").isNull(), "id_repeated": F.col("key").isNotNull() & (F.col("rows") > 1)}
    if stored is not None:
        held = stored.select("key", F.lit(True).alias("held"))
        counts = counts.repartition(buckets, "key").join(held, "key", "left")
        broken["id_stored"] = F.col("held").isNotNull()
    names = F.array_compact(F.array(*(F.when(test, F.lit(name)) for name, test in broken.items())))
    return counts.select("key", F.explode(names).alias("rule"), "rows")
