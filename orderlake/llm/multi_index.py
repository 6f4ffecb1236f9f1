"""Approximate nearest vectors by inner product, through an inverted multi-index.

Both halves of the vectors are quantised separately, so k centroids for each half
give k * k cells.  A query's inner product with a cell's centroid is the sum of two
numbers, one for each half.  With both lists sorted, a heap yields the cells from
the best sum down.  The vectors in the first cells are ranked by their exact inner
product.

How many cells a query visits is measured when the index is fitted: on a sample,
the visited share of cells must hold the wanted part of the true neighbours.
Vectors with clear clusters need few cells, those without structure a large part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.storage import stored

SAMPLE = 8_000  # distinct vectors that the index is fitted on, about
TRIED = 500  # of them, those that serve as queries to choose the share of cells
BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 1_024
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of the two halves, and the share of occupied cells to visit."""

    halves: tuple[np.ndarray, np.ndarray]
    share: float

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The cell of every vector."""
        first, second = (
            np.argmin((c**2).sum(axis=1) - 2 * part @ c.T, axis=1) for part, c in zip(np.split(x, [self.halves[0].shape[1]], axis=1), self.halves)
        )
        return first * len(self.halves[1]) + second

    def visited(self, query: np.ndarray, held: np.ndarray, enough: int) -> list[int]:
        """Occupied cells in falling order of their centroids' inner product with
        the query: the index's share of them, and on until they hold ``enough``
        vectors.  ``held`` is the number of vectors in each cell."""
        cut = self.halves[0].shape[1]
        return _best_pairs(self.halves[0] @ query[:cut], self.halves[1] @ query[cut:], held, int(np.ceil(self.share * (held > 0).sum())), enough)


def _best_pairs(first: np.ndarray, second: np.ndarray, held: np.ndarray, wanted: int, enough: int) -> list[int]:
    rows, columns = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    a, b, held = (-first[rows]).tolist(), (-second[columns]).tolist(), held.tolist()
    base, step = (rows * len(columns)).tolist(), columns.tolist()
    heap, found, seen = [(a[0] + b[0], 0, 0)], [], 0
    while heap and (len(found) < wanted or seen < enough):
        _, i, j = heappop(heap)
        # The next pair of this row, and with a row's first pair the next row.
        if j + 1 < len(b):
            heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if not j and i + 1 < len(a):
            heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        cell = base[i] + step[j]
        if held[cell]:
            found.append(cell)
            seen += held[cell]
    return found


def _quantised(part: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """``k`` centroids of the rows, by Lloyd's rounds; fewer, if there are fewer rows."""
    centroids = part[rng.choice(len(part), min(k, len(part)), replace=False)]
    for _ in range(10):
        nearest = np.argmin((centroids**2).sum(axis=1) - 2 * part @ centroids.T, axis=1)
        size = np.bincount(nearest, minlength=len(centroids))
        total = np.zeros_like(centroids)
        np.add.at(total, nearest, part)
        centroids = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centroids)
    return centroids


def searchable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, x)`` in double precision.  Vectors that are null, zero or empty, or
    hold a null or non-finite component, and rows without a vec_id are left out."""
    x = F.col("embedding").cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    return vectors.where("vec_id is not null").where(usable).select(F.col("vec_id").cast("long"), x.alias("x"))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled up with zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    size = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width))
    out[np.arange(width) < size[:, None]] = lists.flatten().to_numpy()
    return out


def fit(vectors: DataFrame, centroids: int = 64, found: float = 0.95, k: int = 20, sample: int = SAMPLE) -> MultiIndex | None:
    """An index for ``vectors(vec_id, x)`` that finds about the share ``found`` of the
    ``k`` nearest, or None without vectors.

    It is fitted on about ``sample`` distinct vectors, drawn by the hash of their
    components.  In a larger table the same share of cells finds more."""
    about = vectors.agg(F.count("*").alias("n"), F.max(F.size("x")).alias("width")).first()
    if not about.n:
        return None
    drawn = F.pmod(F.xxhash64("x"), F.lit(1 << 40)) < int(min(1.0, sample / about.n) * (1 << 40))
    rows = vectors.where(drawn).select("x").distinct().toArrow()
    if not len(rows):  # a few distinct vectors, each repeated many times
        rows = vectors.select("x").limit(1).toArrow()
    x = _matrix(rows["x"], about.width)
    x = x[np.lexsort(x.T)]
    rng = np.random.default_rng(11)
    halves = tuple(_quantised(part, centroids, rng) for part in np.split(x, [about.width // 2], axis=1))
    index = MultiIndex(halves, 1.0)
    cell = index.cells(x)
    held = np.bincount(cell, minlength=len(halves[0]) * len(halves[1]))
    needed = []
    for query in rng.choice(len(x), min(TRIED, len(x)), replace=False):
        others = np.delete(np.arange(len(x)), query)
        best = others[np.argsort(-(x[others] @ x[query]), kind="stable")[:k]]
        rank = np.zeros(len(held), int)
        order = index.visited(x[query], held, 0)
        rank[order] = np.arange(1, len(order) + 1)
        needed.append(rank[cell[best]])
    needed = np.concatenate(needed)
    return MultiIndex(halves, float(np.quantile(needed, found, method="higher") / (held > 0).sum()) if len(needed) else 1.0)


def _placer(index: MultiIndex, width: int):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            cell = index.cells(_matrix(batch.column("x"), width)).astype(np.int32)
            turn = np.arange(before, before + len(cell))
            before += len(cell)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(turn), *batch.columns], ["cell", "turn", *batch.schema.names])

    return place


def _router(index: MultiIndex, width: int, held: np.ndarray, starts: np.ndarray, enough: int):
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every query with its cells, as bits, and the blocks that hold them."""
        for batch in batches:
            cells, blocks = [], []
            for query in _matrix(batch.column("x"), width):
                found = np.array(index.visited(query, held, enough))
                bits = np.zeros(len(held), bool)
                bits[found] = True
                cells.append(np.packbits(bits).tobytes())
                first, last = starts[found] // BLOCK_VECTORS, (starts[found] + held[found] - 1) // BLOCK_VECTORS
                edges = np.bincount(first, minlength=last.max() + 2) - np.bincount(last + 1, minlength=last.max() + 2)
                blocks.append(np.flatnonzero(np.cumsum(edges)))
            columns = [pa.array(cells, pa.binary()), pa.array(blocks, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "cells", "blocks"])

    return route


def _searcher(width: int, k: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        """The ``k`` best vectors of a block for every query, among the cells it visits."""
        if not len(queries) or not len(vectors):
            return FOUND.empty_table()
        vectors = vectors.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
        x, asked = _matrix(vectors["x"], width), _matrix(queries["x"], width)
        ids, cell = vectors["vec_id"].to_numpy(), vectors["cell"].to_numpy()
        visits = np.unpackbits(np.array([np.frombuffer(c, np.uint8) for c in queries["cells"].to_pylist()]), axis=1)
        score = np.full((len(asked), len(x)), -np.inf)
        edges = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1], True])
        for a, b in zip(edges[:-1], edges[1:]):
            row = np.flatnonzero(visits[:, cell[a]])
            score[row, a:b] = asked[row] @ x[a:b].T
        # Matrix products round by the place in the matrix, so close scores are summed anew.
        slack = 1e-12 * np.linalg.norm(asked, axis=1) * np.linalg.norm(x, axis=1).max()
        found = []
        for i, query_id in enumerate(queries["vec_id"].to_pylist()):
            score[i, ids == query_id] = -np.inf
            least = np.partition(score[i], -k)[-k] if len(x) > k else -np.inf
            near = np.flatnonzero((score[i] >= least - slack[i]) & (score[i] > -np.inf))
            exact = np.cumsum(x[near] * asked[i], axis=1)[:, -1]
            best = np.lexsort((ids[near], -exact))[:k]
            found.append((np.full(len(best), query_id), ids[near[best]], exact[best]))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], schema=FOUND)

    return search


def nearest(vectors: DataFrame, queries: DataFrame, index: MultiIndex | None, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for every vector of ``queries`` the ``k``
    best vectors that the index finds, without its own; all, if there are fewer.

    Equal scores go to the smaller vec_id.  Both inputs come from ``searchable``.  A
    repeated id counts once for queries and as often as it occurs among vectors;
    shorter vectors count as filled up with zeros."""
    if index is None:
        return vectors.selectExpr("vec_id as query_id", "1 as rank", "vec_id", "0D as score").limit(0)
    width = sum(h.shape[1] for h in index.halves)
    indexed = stored(vectors.mapInArrow(_placer(index, width), "cell int, turn long, vec_id long, x array<double>"), "multi-index")
    held = np.zeros(len(index.halves[0]) * len(index.halves[1]), np.int64)
    for r in indexed.groupBy("cell").count().collect():  # one row for each cell
        held[r["cell"]] = r["count"]
    own = queries.groupBy("vec_id").count().agg(F.max("count")).first()[0] or 0  # rows with the query's id, which it passes over
    starts = np.cumsum(held) - held

    # Cells lie one after another in blocks of equal size; a large one spans several.
    offsets = vectors.sparkSession.createDataFrame([(i, int(starts[i]), int(held[i])) for i in np.flatnonzero(held).tolist()], "cell int, first long, size long")
    block = F.floor((F.col("first") + F.pmod(F.xxhash64("vec_id", "turn"), F.col("size"))) / BLOCK_VECTORS)
    query_blocks = queries.count() // BLOCK_QUERIES + 1
    each = F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)).cast("array<bigint>"))
    right = indexed.join(F.broadcast(offsets), "cell").select(block.alias("block"), each.alias("query_block"), "cell", "vec_id", "x")
    routed = queries.dropDuplicates(["vec_id"]).mapInArrow(
        _router(index, width, held, starts, k + own), "vec_id long, x array<double>, cells binary, blocks array<long>"
    )
    left = routed.select(F.explode("blocks").alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).alias("query_block"), "vec_id", "x", "cells")
    pairs = left.groupBy("query_block", "block").cogroup(right.groupBy("query_block", "block"))
    found = pairs.applyInArrow(_searcher(width, k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def near_vectors_job(spark, source_dir: str) -> DataFrame:
    """Nearest vectors found for every 20th id of the whole ``embeddings`` table."""
    vectors = searchable(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), fit(vectors))
