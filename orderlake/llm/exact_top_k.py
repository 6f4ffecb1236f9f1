"""Exact nearest vectors by integer inner product, for a stated set of queries.

Vectors become sparse integer rows.  The vectors to search are dealt into
blocks of bounded size, stored as postings: per dimension, the rows and their
weights.  A block of queries meets every block of vectors; each term of a query
scatters its weighted postings into a dense array of scores, a partition
selection keeps the best of the block, and the blocks' results are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 4096
FOUND = "query_id long, vec_id long, score long"


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, weights)`` with every component x as floor(scale * x).  Vectors
    that are null, or hold a null or non-finite component, are left out."""
    x = F.col("embedding").cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where("vec_id is not null and embedding is not null").where(usable).select(
        F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("weights")
    )


def _dense(weights: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(weights), width), np.int64)
    for i, w in enumerate(weights):
        out[i, : len(w)] = w
    return out


def _searcher(k: int):
    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(vectors):
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})
        vectors = vectors.sort_values("vec_id", kind="stable")
        ids = vectors.vec_id.to_numpy()
        width = max(vectors.weights.map(len).max(), queries.weights.map(len).max())
        columns = np.ascontiguousarray(_dense(vectors.weights, width).T)
        rows = [np.flatnonzero(c) for c in columns]
        full = [len(r) == len(ids) for r in rows]
        postings = [c if f else c[r] for c, r, f in zip(columns, rows, full)]
        found = []
        for query_id, weights in zip(queries.vec_id, queries.weights):
            scores = np.zeros(len(ids), np.int64)
            for term in np.flatnonzero(weights):
                if full[term]:
                    scores += weights[term] * postings[term]
                else:
                    scores[rows[term]] += weights[term] * postings[term]
            other = np.flatnonzero(ids != query_id)
            own = scores[other]
            if len(own) > k:
                # All rows that reach the k-th best score, so that ties go to the smaller id.
                least = np.partition(own, len(own) - k)[len(own) - k]
                other = other[own >= least]
            best = other[np.argsort(-scores[other], kind="stable")[:k]]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": scores[best]}))
        return pd.concat(found, ignore_index=True)

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for every vector of ``queries`` its
    ``k`` best other vectors, or all if there are fewer.  Equal scores go to the
    smaller vec_id.  Both inputs come from ``quantised``.  Ids name vectors: a
    repeated id counts once for queries and as often as it occurs among vectors."""
    queries = queries.dropDuplicates(["vec_id"])
    blocks = vectors.count() // BLOCK_VECTORS + 1
    query_blocks = queries.count() // BLOCK_QUERIES + 1

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        placed = df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(count)))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<bigint>")))

    left = dealt(queries, "query_block", query_blocks, "block", blocks).groupBy("query_block", "block")
    right = dealt(vectors, "block", blocks, "query_block", query_blocks).groupBy("query_block", "block")
    found = left.cogroup(right).applyInPandas(_searcher(k), FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark, source_dir: str) -> DataFrame:
    """Nearest vectors for every 50th id of the whole ``embeddings`` table."""
    vectors = quantised(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
