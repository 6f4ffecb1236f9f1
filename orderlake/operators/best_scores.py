"""The items with the highest scores for every user, where a score is the inner
product of their vectors; exact, without scoring every user against every item.

Items are dealt into blocks of similar vectors.  Most item vectors point in much the
same direction, so what a block can score at most follows from two numbers: how far
its vectors reach along their common direction, and how far apart from it.  Each user
is scored on the two most promising blocks first.  After that only blocks count that
may still hold a higher score than the ones found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.ranking import ordinal_positions
from orderlake.operators.spread import spread

ITEMS_PER_BLOCK = 1024
USERS_PER_GROUP = 4096
USERS_PER_TASK = 50_000
ROUNDING = 1e-9


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype("float64").reshape(len(vectors), -1)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _common_direction(items: DataFrame) -> np.ndarray:
    means = items.select(F.posexplode("features").alias("at", "x")).groupBy("at").agg(F.avg("x").alias("x")).orderBy("at").collect()
    mean = np.array([r.x for r in means])
    length = np.linalg.norm(mean)
    return mean / length if length > 0 else np.eye(len(mean))[0]


def _in_blocks(items: DataFrame, common: np.ndarray, per_block: int) -> DataFrame:
    """``items`` with their reach ``along`` and ``apart`` from the common direction, and
    a ``block`` of items that are alike in both."""
    axis = F.array(*[F.lit(float(x)) for x in common])
    items = items.withColumn("along", _sum(F.zip_with("features", axis, lambda x, c: x * c)))
    items = items.withColumn("apart", F.sqrt(_sum(F.zip_with("features", axis, lambda x, c: F.pow(x - F.col("along") * c, F.lit(2))))))
    items = items.withColumn("size", F.when(F.col("apart") > 0, F.floor(F.log2("apart"))).otherwise(-2000))
    placed = ordinal_positions(items, [F.desc("size"), F.desc("along"), F.asc("item")], "place")
    return placed.select("item", "features", "along", "apart", F.expr(f"int(place div {per_block})").alias("block"))


class _Bounds:
    """What each block can score at most, from one row of figures per block."""

    def __init__(self, items: DataFrame, common: np.ndarray):
        figures = [F.min("along"), F.max("along"), F.max("apart"), *[F.avg(F.get("features", F.lit(i))) for i in range(len(common))]]
        rows = np.array([r[1:] for r in items.groupBy("block").agg(*figures).orderBy("block").collect()])
        self.common, self.least, self.most, self.apart, self.centres = common, rows[:, 0], rows[:, 1], rows[:, 2], rows[:, 3:]

    def highest(self, users: np.ndarray) -> np.ndarray:
        along = users @ self.common
        apart = np.linalg.norm(users - np.outer(along, self.common), axis=1)
        reach = np.maximum(np.outer(along, self.least), np.outer(along, self.most)) + np.outer(apart, self.apart)
        return reach + ROUNDING * np.outer(np.abs(along) + apart, np.maximum(np.abs(self.least), np.abs(self.most)) + self.apart)

    def promising(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        users = _matrix(batch["features"])
        pairs = zip(self.highest(users).argmax(1), (users @ self.centres.T).argmax(1), strict=True)
        return [np.unique(p) for p in pairs]

    def remaining(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Blocks not seen yet that may hold a score of at least ``floor``; all if it is null."""
        floor = batch["floor"].fill_null(-np.inf).to_numpy(zero_copy_only=False)
        open_blocks = self.highest(_matrix(batch["features"])) >= floor[:, None]
        for row, seen in zip(open_blocks, batch["seen"].to_pylist(), strict=True):
            row[seen] = False
        return [np.flatnonzero(row) for row in open_blocks]


def _with_blocks(users: DataFrame, choose: Callable[[pa.RecordBatch], list[np.ndarray]], name: str) -> DataFrame:
    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                blocks = pa.array(choose(part), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part["user"], part["features"], blocks], ["user", "features", name])

    return users.mapInArrow(chosen, f"user int, features array<float>, {name} array<int>").checkpoint()


def _scores(pairs: DataFrame, items: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """The ``k`` best new items of each ``pairs(user, features, block)``, and those that
    score the same as the last.  Users of one block meet its items in groups of limited size."""
    sizes = pairs.groupBy("block").agg(F.count("*").alias("users")).checkpoint()
    total = sizes.agg(F.sum("users")).first()[0] or 0
    # One row for each block.
    groups = F.broadcast(sizes.select("block", F.ceil(F.col("users") / USERS_PER_GROUP).cast("int").alias("groups")))
    left = pairs.join(known, ["user", "block"], "left").join(groups, "block").withColumn("group", F.pmod(F.xxhash64("user"), F.col("groups")).cast("int"))
    right = items.join(groups, "block").select("block", "item", "features", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"))

    def best(users: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by("item")
        ids, names = items["item"].to_numpy(), users["user"].to_numpy()
        scores = _matrix(users["features"]) @ _matrix(items["features"]).T
        bought = users["known"].combine_chunks()
        counts = bought.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        scores[np.repeat(np.arange(len(names)), counts), np.searchsorted(ids, bought.flatten().to_numpy(zero_copy_only=False))] = -np.inf
        last = np.partition(scores, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(names), -np.inf)
        user, item = np.nonzero((scores >= last[:, None]) & (scores > -np.inf))
        return pa.table({"user": names[user], "item": ids[item], "score": scores[user, item]})

    left, right = (spread(side, total, USERS_PER_TASK, "block", "group").groupBy("block", "group") for side in (left, right))
    return left.cogroup(right).applyInArrow(best, "user int, item int, score double").checkpoint()


def best_new_items(users: DataFrame, items: DataFrame, known: DataFrame, k: int, per_block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """For each of ``users(user, features)`` at least the ``k`` of ``items(item, features)``
    with the highest scores, as (user, item, score), without those in ``known(user,
    item)``.  Users with fewer new items get all of them.

    The work follows the users as long as few blocks can beat a user's best scores;
    vectors without any common direction or difference in length need more."""
    common = _common_direction(items)
    items = _in_blocks(items, common, per_block).checkpoint()
    bounds = _Bounds(items, common)
    known = known.join(items.select("item", "block"), "item").groupBy("user", "block").agg(F.collect_set("item").alias("known")).checkpoint()

    users = _with_blocks(users.select("user", "features"), bounds.promising, "seen")
    first = _scores(users.select("user", "features", F.explode("seen").alias("block")), items, known, k)
    floors = first.groupBy("user").agg(F.get(F.sort_array(F.collect_list("score"), asc=False), F.lit(k - 1)).alias("floor"))
    users = _with_blocks(users.join(floors, "user", "left"), bounds.remaining, "open")
    return first.unionByName(_scores(users.select("user", "features", F.explode("open").alias("block")), items, known, k))
