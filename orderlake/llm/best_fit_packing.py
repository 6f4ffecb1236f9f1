"""Packs documents into training sequences of several permitted lengths.

Documents are dealt over packing groups by a hash, so each group holds a like
mix of lengths and packs on its own.  Within a group, pieces go from long to
short into the open bin with the least room that still takes them.  When none
does, a new bin opens at the permitted length with the least cost: the cost of
a length is what it leaves empty after the pieces still waiting are set against
it.  At the end, each bin shrinks to the smallest permitted length that holds
its contents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTHS = (512, 1024, 2048, 4096)
GROUP_TOKENS = 20_000_000
BINS = "capacity int, used int, pieces array<struct<doc_id: long, part: int, start: int, tokens: int>>"


def pack(sizes: np.ndarray, lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """``(bin of each piece, permitted length of each bin)``.  Every size must be
    between 1 and the largest length."""
    lengths = tuple(sorted(lengths))
    top = lengths[-1]
    waiting = np.bincount(sizes, minlength=top + 1)
    room: list[list[int]] = [[] for _ in range(top + 1)]  # open bins by the room they have left
    open_rooms = 0  # bit r is set where room[r] has bins
    used: list[int] = []
    capacity: list[int] = []
    where = np.empty(len(sizes), np.int64)

    def unfilled(size: int, length: int) -> float:
        """Share of the length that stays empty when the largest waiting pieces
        that fit follow ``size``."""
        left = length - size
        for _ in range(3):
            fits = np.flatnonzero(waiting[1 : left + 1])
            if not len(fits):
                break
            left -= int(fits[-1]) + 1
        return left / length

    cheapest: dict[int, int] = {}
    for count, i in enumerate(np.argsort(-sizes, kind="stable")):
        size = int(sizes[i])
        waiting[size] -= 1
        fitting = open_rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            b = room[left].pop()
            if not room[left]:
                open_rooms &= ~(1 << left)
        else:
            if count % 1024 == 0:
                cheapest.clear()  # costs follow the pieces still waiting
            if size not in cheapest:
                cheapest[size] = min((x for x in lengths if x >= size), key=lambda x: (unfilled(size, x), -x))
            left, b = cheapest[size], len(used)
            used.append(0)
            capacity.append(left)
        used[b] += size
        where[i] = b
        left -= size
        if left:
            room[left].append(b)
            open_rooms |= 1 << left
    held = np.array(used, np.int64)
    return where, np.array(lengths)[np.searchsorted(lengths, held)] if len(held) else held


def _packer(lengths: tuple[int, ...]):
    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "part", "start", "tokens"], kind="stable")
        where, capacity = pack(rows.tokens.to_numpy(), lengths)
        order = np.argsort(where, kind="stable")
        records = rows[["doc_id", "part", "start", "tokens"]].to_dict("records")
        for r in records:
            r["doc_id"] = None if pd.isna(r["doc_id"]) else int(r["doc_id"])
        cuts = np.cumsum(np.bincount(where, minlength=len(capacity)))
        bins, first = [], 0
        for last in cuts:
            bins.append([records[i] for i in order[first:last]])
            first = last
        return pd.DataFrame({"capacity": capacity, "used": [sum(p["tokens"] for p in b) for b in bins], "pieces": bins})

    return pack_group


def packed_sequences(lengths_of: DataFrame, lengths: tuple[int, ...] = LENGTHS, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Bins for the documents in ``lengths_of(doc_id, tokens)``.

    Each row is one sequence: its permitted length, the tokens it holds and its
    pieces, with each piece's part of the document and first token.  A document
    longer than the largest permitted length is cut into parts of that length
    and a rest.  Documents with null or no tokens take no room and are left
    out; repeated rows are packed as often as they occur."""
    top = max(lengths)
    sized = lengths_of.select(F.col("doc_id").cast("long"), F.col("tokens").cast("long")).where("tokens > 0")
    total = sized.agg(F.sum("tokens")).first()[0] or 0
    groups = total // group_tokens + 1
    parts = sized.withColumn("part", F.explode(F.sequence(F.lit(0), F.expr(f"cast((tokens - 1) div {top} as int)"))))
    start = F.col("part") * top
    pieces = parts.select(
        "doc_id", "part", start.cast("int").alias("start"), F.least(F.lit(top), F.col("tokens") - start).cast("int").alias("tokens"),
        F.pmod(F.xxhash64("doc_id", "part", "tokens"), F.lit(groups)).alias("group"),
    )
    return pieces.groupBy("group").applyInPandas(_packer(tuple(lengths)), BINS)


def word_lengths(docs: DataFrame) -> DataFrame:
    """``(doc_id, tokens)``: the words of each whole text and one end mark."""
    words = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    return docs.select("doc_id", F.when(F.col("text").isNotNull(), words + 1).alias("tokens"))


def packed_documents_job(spark, source_dir: str) -> DataFrame:
    """Training sequences for the whole ``documents`` table, in words."""
    return packed_sequences(word_lengths(spark.read.parquet(f"{source_dir}/documents.parquet")))
