"""Connected components of a bipartite item-key graph, as Spark joins.

Items that share a key are linked, and links chain.  Each item starts with
its own id as label; every round, each key takes the smallest label among
its items and each item the smallest label among its keys, then labels
jump to their label's label (pointer jumping), which cuts the number of
rounds on long chains.  Rounds repeat until no label changes, so chains of
any length resolve.  Each round's labels are checkpointed to keep the plan
short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(items: DataFrame, links: DataFrame) -> DataFrame:
    """``items(id)`` and ``links(id, key)`` -> ``(id, component)`` where the
    component is the smallest id in the item's connected group."""
    links = links.where(F.col("key").isNotNull()).select("id", "key").distinct().checkpoint()
    labels = items.select("id", F.col("id").alias("label")).distinct().checkpoint()
    while True:
        key_label = links.join(labels, "id").groupBy("key").agg(F.min("label").alias("key_label"))
        via_keys = links.join(key_label, "key").groupBy("id").agg(F.min("key_label").alias("via"))
        stepped = labels.join(via_keys, "id", "left").select(
            "id", F.least("label", F.coalesce("via", "label")).alias("label")
        )
        parent = stepped.select(F.col("id").alias("label"), F.col("label").alias("grand"))
        jumped = stepped.join(parent, "label", "left").select(
            "id", F.least("label", F.coalesce("grand", "label")).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "id").where(
            F.col("label") != F.col("old")
        )
        labels = jumped
        if changed.isEmpty():
            return labels.withColumnRenamed("label", "component")
