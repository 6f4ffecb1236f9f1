"""Texts as pieces of a SentencePiece vocabulary, by a max-plus parallel scan.

A text becomes the run of pieces with the highest sum of weights.  Texts longer
than a chunk are cut at fixed places.  What a chunk does to the sum depends only
on how far a piece reaches over its two borders, so each chunk yields a matrix:
from every reach at its start to every reach at its end, the best sum between.
Max-plus products of these matrices are associative; they fix the best reach at
each border, and then every chunk is cut into pieces on its own.

Weights come from ``lattice.read_vocabulary``.  For a vocabulary built by merges
this is the most probable cutting, not the one that repeating the merges gives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.lattice import SPACE, Lattice, Vocabulary, lattice, piece_bytes, read_vocabulary
from orderlake.llm.storage import stored
from orderlake.llm.words import Words, distinct_words, range_hashes, slices, text_bytes

CHUNK = 50_000  # characters
CUTS = 20_000


def _best(graph: Lattice, weights: np.ndarray, ahead: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best sum to every node from the given start sums, and the last edge there."""
    back = np.full(graph.nodes, -1)
    for a, b in zip(graph.steps[:-1], graph.steps[1:]):
        target = graph.target[a:b]
        value = ahead[graph.source[a:b]] + weights[graph.piece[a:b]].reshape((-1,) + (1,) * (ahead.ndim - 1))
        group = np.flatnonzero(np.r_[True, target[1:] != target[:-1]])
        best = np.maximum.reduceat(value, group, axis=0)
        node = target[group]
        if ahead.ndim == 1:
            size = np.diff(np.r_[group, b - a])
            hit = np.flatnonzero(value == np.repeat(best, size))
            back[target[hit][::-1]] = hit[::-1] + a
        ahead[node] = np.maximum(ahead[node], best)
    return ahead, back


def _runs(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs that start at a space mark or a border; no piece goes across."""
    mark = np.zeros(len(data) + 1, bool)
    if len(data) >= 3:
        mark[: len(data) - 2] = (data[:-2] == SPACE[0]) & (data[1:-1] == SPACE[1]) & (data[2:] == SPACE[2])
    mark[borders] = True
    mark[len(data)] = False
    start = np.flatnonzero(mark)
    return start, np.r_[start[1:], len(data)] if len(start) else start


def encode(data: np.ndarray, borders: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, offsets)`` of the texts that start at ``borders`` in ``data``."""
    start, end = _runs(data, borders[:-1][np.diff(borders) > 0])
    kinds, kind = distinct_words(Words(data, start, start, end, range_hashes(data, start, end), borders[:-1], len(start)))
    pieces, sizes = [], []
    for a in range(0, kinds.rows, CUTS):
        b = min(a + CUTS, kinds.rows)
        zero = kinds.start[a]
        graph = lattice(kinds.data[zero : kinds.end[b - 1]], kinds.start[a:b] - zero, kinds.end[a:b] - zero, vocabulary)
        ahead = np.full(graph.nodes, -np.inf)
        ahead[graph.first] = 0
        _, back = _best(graph, vocabulary.weights, ahead)
        # All runs are followed from their ends to their starts, one piece at a time.
        at, which, found = graph.last.copy(), np.arange(b - a), []
        while len(which):
            edge = back[at]
            found.append((which, graph.piece[edge]))
            at = graph.source[edge]
            open_ = at > graph.first[which]
            at, which = at[open_], which[open_]
        owner, piece = (np.concatenate([f[k] for f in found[::-1]]) for k in (0, 1))
        pieces.append(vocabulary.ids[piece[np.argsort(owner, kind="stable")]])
        sizes.append(np.bincount(owner, minlength=b - a))
    if not pieces:
        return np.zeros(0, np.int32), np.zeros(len(borders), np.int32)
    pieces, sizes = np.concatenate(pieces), np.concatenate(sizes)
    first = np.cumsum(sizes) - sizes
    count = sizes[kind]
    ends = np.cumsum(count)
    ids = pieces[np.repeat(first[kind] - (ends - count), count) + np.arange(ends[-1])]
    return ids.astype(np.int32), np.r_[0, ends][np.searchsorted(start, borders)].astype(np.int32)


class Decoder:
    """Turns the ids of many texts into their bytes at once."""

    def __init__(self, pieces: list[bytes]):
        self.data = np.frombuffer(b"".join(pieces), np.uint8)
        self.size = np.array([len(p) for p in pieces])
        self.start = np.cumsum(self.size) - self.size

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(data, borders)`` of the texts whose ids start at ``offsets``."""
        size = self.size[ids]
        ends = np.r_[0, np.cumsum(size)]
        return self.data[np.repeat(self.start[ids] - ends[:-1], size) + np.arange(ends[-1])], ends[offsets]


def _same(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Which texts are alike in two pairs of ``(data, borders)``."""
    own, other = (zip(borders[:-1], borders[1:]) for _, borders in (a, b))
    return np.array([np.array_equal(a[0][i:j], b[0][k:m]) for (i, j), (k, m) in zip(own, other)], bool)


def transfer(data: np.ndarray, inner: int, vocabulary: Vocabulary) -> np.ndarray:
    """Best sums from each reach into a chunk of ``inner`` bytes to each reach
    beyond it; ``data`` goes on after the chunk."""
    reach = vocabulary.longest
    out = np.full((reach, reach), -np.inf)
    start, _ = _runs(data, np.zeros(1, int))
    # Within the chunk, all ways meet at every space: only its first and last runs can matter.
    marks = start[(start >= reach) & (start < inner)]
    spans = [(0, inner)] if not len(marks) else [(0, marks[0]), (marks[-1], inner)]
    sums = []
    for a, b in spans:
        stop = min(len(data), b + reach - 1) if b == inner else b
        graph = lattice(data[a:stop], np.zeros(1, int), np.array([stop - a]), vocabulary)
        entries = reach if a == 0 else 1
        ahead = np.full((graph.nodes, entries), -np.inf)
        ahead[np.arange(min(entries, len(ahead))), np.arange(min(entries, len(ahead)))] = 0
        kept = np.flatnonzero(graph.source < b - a)  # later pieces belong to the next chunk
        place = graph.target[kept]
        steps = np.r_[np.flatnonzero(np.r_[True, place[1:] != place[:-1]]), len(place)] if len(place) else np.zeros(1, int)
        own = Lattice(graph.first, graph.last, graph.source[kept], graph.target[kept], graph.piece[kept], steps, graph.nodes)
        ahead, _ = _best(own, vocabulary.weights, ahead)
        sums.append(ahead[b - a :][:reach].T)
    if len(sums) == 1:
        out[:, : sums[0].shape[1]] = sums[0]
    else:
        out[:, : sums[1].shape[1]] = sums[0][:, :1] + sums[1]
    return out


def _matrices(vocabulary: Vocabulary):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                inner, _ = text_bytes(batch.column("chunk")[i : i + 1])
                after, _ = text_bytes(batch.column("after")[i : i + 1])
                found = transfer(np.r_[inner, after], len(inner), vocabulary)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_key")[i : i + 1], batch.column("part")[i : i + 1], pa.array([found.ravel().tolist()])], ["text_key", "part", "sums"]
                )

    return scan


def _borders(reach: int):
    def choose(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """The reach at each border on the best way through all chunks."""
        rows = rows.sort_values("part")
        matrices = [np.array(s).reshape(reach, reach) for s in rows.sums]
        best, chosen = np.where(np.arange(reach) == 0, 0.0, -np.inf), []
        for m in matrices:
            ways = best[:, None] + m
            chosen.append(ways.argmax(axis=0))
            best = ways.max(axis=0)
        at, ends = 0, []  # nothing reaches beyond the text
        for back in chosen[::-1]:
            ends.append((int(back[at]), at))
            at = int(back[at])
        enter, leave = zip(*ends[::-1])
        return pd.DataFrame({"text_key": rows.text_key, "part": rows.part, "enter": enter, "leave": leave})

    return choose


def _encoder(vocabulary: Vocabulary, pieces: list[bytes]):
    decoder = Decoder(pieces)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("chunk")):
                rows = batch.slice(a, b - a)
                data, borders = text_bytes(rows.column("chunk"))
                after, ahead = text_bytes(rows.column("after"))
                enter, leave = rows.column("enter").to_numpy(), rows.column("leave").to_numpy()
                if enter.any() or leave.any():
                    own = [np.r_[data[borders[i] + enter[i] : borders[i + 1]], after[ahead[i] : ahead[i] + leave[i]]] for i in range(b - a)]
                    data, borders = np.concatenate(own), np.r_[0, np.cumsum([len(x) for x in own])]
                ids, offsets = encode(data, borders, vocabulary)
                exact = _same((data, borders), decoder.decode(ids, offsets)) & ~rows.column("marked").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("part"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)), pa.array(exact)],
                    ["doc_id", "part", "ids", "exact"],
                )

    return cut


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, pieces: list[bytes], chunk: int = CHUNK) -> DataFrame:
    """``(doc_id, part, ids, exact)``: the pieces of every text, in parts of about
    ``chunk`` characters.  Every part is decoded again, with ``pieces`` from
    ``lattice.piece_bytes``; ``exact`` tells whether that gives its text back.  It
    does not for texts that hold the space mark itself.

    Null and empty texts have one part without pieces; repeated rows repeat their
    parts; other columns are ignored."""
    marked = F.when(F.col("text") != "", F.concat(F.lit("▁"), F.replace(F.col("text"), F.lit(" "), F.lit("▁")))).otherwise("")
    docs = docs.select(F.col("doc_id").cast("long"), marked.alias("text"), F.coalesce(F.contains("text", F.lit("▁")), F.lit(False)).alias("marked"))
    last = F.greatest(F.ceil(F.length("text") / chunk) - 1, F.lit(0)).cast("int")
    short = docs.where(F.length("text") <= chunk).select("doc_id", F.lit(0).alias("part"), F.col("text").alias("chunk"), F.lit("").alias("after"), F.lit(0).alias("enter"), F.lit(0).alias("leave"), "marked")
    part = F.col("part")
    long = (
        docs.where(F.length("text") > chunk)
        .select("doc_id", "text", "marked", F.xxhash64("doc_id", "text").alias("text_key"), F.explode(F.sequence(F.lit(0), last)).alias("part"))
        .select("doc_id", "text_key", "part", "marked", F.substring("text", part * chunk + 1, F.lit(chunk)).alias("chunk"), F.substring("text", (part + 1) * chunk + 1, F.lit(vocabulary.longest)).alias("after"))
    )
    long = stored(long, "long-text-chunks")
    sums = long.dropDuplicates(["text_key", "part"]).mapInArrow(_matrices(vocabulary), "text_key long, part int, sums array<double>")
    borders = sums.groupBy("text_key").applyInPandas(_borders(vocabulary.longest), "text_key long, part int, enter int, leave int")
    placed = long.join(borders, ["text_key", "part"]).select(short.columns)
    return short.unionByName(placed).mapInArrow(_encoder(vocabulary, pieces), "doc_id long, part int, ids array<int>, exact boolean")


def decode_parts(parts: DataFrame, pieces: list[bytes]) -> DataFrame:
    """``(doc_id, text)`` from ``encode_texts``.  The text is exact, unless it holds
    the space mark itself.  Repeated rows give one text; doc_id must name no more."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(pieces)
        for batch in batches:
            ids = batch.column("ids")
            data, borders = decoder.decode(ids.flatten().to_numpy(), np.r_[0, np.cumsum(ids.value_lengths().to_numpy())])
            raw = [data[a:b].tobytes() for a, b in zip(borders[:-1], borders[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(raw, pa.binary())], ["doc_id", "part", "bytes"])

    raw = parts.select("doc_id", "part", "ids").mapInArrow(join, "doc_id long, part int, bytes binary")
    ordered = F.transform(F.sort_array(F.collect_set(F.struct("part", "bytes"))), lambda p: F.hex(p.bytes))
    text = F.decode(F.unhex(F.array_join(ordered, "")), "UTF-8")
    return raw.groupBy("doc_id").agg(text.alias("text")).select("doc_id", F.replace(F.substring("text", 2, 2**31 - 1), F.lit("▁"), F.lit(" ")).alias("text"))


def encode_texts_job(spark, source_dir: str) -> DataFrame:
    """Pieces of the whole ``documents`` table, each part decoded again."""
    return encode_texts(spark.read.parquet(f"{source_dir}/documents.parquet"), read_vocabulary(), piece_bytes())
