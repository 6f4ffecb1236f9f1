"""How far the sources of a language differ in the terms they use.

A language's kept terms get ids, and each source's counts form a segment tree over
them.  The trees are hash-consed: equal subtrees of counts are one node, whichever
source they belong to.  Since most terms are rare, most subtrees are the same few.
Two sources are compared by walking both trees at once, level by level.  Equal pairs
of nodes are kept once with the number of places they stand for, so each is
followed, and in the end priced, only once.

The ids are dealt into segments, each the range of one subtree.  A segment is one
task, which holds all sources' counts of its terms, and the segments' sums add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.storage import stored
from orderlake.llm.words import LOWER, slices, text_bytes

UNIT = 1_000_000_000  # shares of a source's terms are counted in billionths
MIN_DOCUMENTS = 3
TOP_TERMS = 200
SEGMENT_COUNTS = 500_000  # counts (sources times terms) in one segment, on average
SLICE_BYTES = 8_000_000
WIDEST = 9_000_000_000  # counts up to this size fit 64 bits when multiplied by UNIT
NOTHING = -1  # fills the tree up behind the last term, and costs nothing

IN_TERM = np.zeros(256, bool)  # letters A to Z, and all bytes of characters beyond ASCII
IN_TERM[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True

COUNTED = "lang string, source string, term string, count long, documents long"
PRICED = "lang string, source string, part string, item string, value long"


def _terms(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The text of every term and the terms themselves, in text order."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    inside = IN_TERM[data]
    text_first = np.zeros(len(data) + 1, bool)
    text_first[offsets] = True
    begins = inside & (text_first[:-1] | ~np.r_[False, inside[:-1]])
    start = np.flatnonzero(begins)
    # Without the bytes between terms, each one ends where the next begins.
    ends = np.r_[(np.cumsum(inside) - 1)[start], inside.sum()].astype(np.int64)
    terms = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data[inside])))
    return np.searchsorted(offsets[1:], start, side="right"), terms.dictionary_encode()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each source's terms with their occurrences and documents, by slices of the
    texts.  The empty term stands for the source itself."""
    for batch in batches:
        for a, b in slices(batch.column("text"), SLICE_BYTES):
            part = batch.slice(a, b - a)
            lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
            pair = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            groups, group = np.unique(pair, return_inverse=True)
            row, terms = _terms(part.column("text"))
            size = max(len(terms.dictionary), 1)
            in_row, times = np.unique(row * size + terms.indices.to_numpy(), return_counts=True)
            held, place = np.unique(group[in_row // size] * size + in_row % size, return_inverse=True)
            count = np.bincount(place, weights=times, minlength=len(held)).astype(np.int64)
            at = np.r_[groups[held // size], groups]
            yield pa.RecordBatch.from_arrays(
                [
                    lang.dictionary.take(pa.array(at // len(source.dictionary))),
                    source.dictionary.take(pa.array(at % len(source.dictionary))),
                    pa.concat_arrays([terms.dictionary.take(pa.array(held % size)).cast(pa.string()), pa.array([""] * len(groups), pa.string())]),
                    pa.array(np.r_[count, np.zeros(len(groups), np.int64)]),
                    pa.array(np.r_[np.bincount(place, minlength=len(held)), np.zeros(len(groups), np.int64)]),
                ],
                ["lang", "source", "term", "count", "documents"],
            )


class SegmentTrees:
    """Segment trees over rows of counts, with one node for all equal subtrees.

    ``roots`` holds each row's root.  ``children`` holds, from the roots down, the
    two halves of every node of a level; the nodes of the last level index ``counts``."""

    def __init__(self, rows: np.ndarray):
        width = 1 << max(rows.shape[1] - 1, 0).bit_length()
        filled = np.full((len(rows), width), NOTHING, rows.dtype)
        filled[:, : rows.shape[1]] = rows
        self.counts, nodes = np.unique(filled, return_inverse=True)
        nodes, self.children = nodes.reshape(filled.shape), []
        while nodes.shape[1] > 1:
            size = nodes.max() + 1
            both, parents = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            self.children.insert(0, np.stack([both // size, both % size]))
            nodes = parents.reshape(len(rows), -1)
        self.roots = nodes[:, 0]

    def common_places(self, one: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every pair of counts that row ``one`` and a row of ``others`` have at the
        same places: which other row, both leaves, and the number of places."""
        other, left = np.arange(len(others)), np.full(len(others), self.roots[one])
        right, times = self.roots[others], np.ones(len(others), np.int64)
        for halves in self.children:
            other, times = np.tile(other, 2), np.tile(times, 2)
            left, right = halves[:, left].ravel(), halves[:, right].ravel()
            seen, left = np.unique(left, return_inverse=True)
            size = right.max() + 1
            key, place = np.unique((other * len(seen) + left) * size + right, return_inverse=True)
            times = np.bincount(place, weights=times).astype(np.int64)
            key, right = np.divmod(key, size)
            other, left = np.divmod(key, len(seen))
            left = seen[left]
        return other, left, right, times


def _shares(counts: np.ndarray, total: int, kept: int) -> np.ndarray:
    """Smoothed shares of terms with these counts, in whole billionths and above 0."""
    wide = max(int(counts.max(initial=0)), total) > WIDEST
    return (1 + UNIT * ((counts.astype(object) if wide else counts) + 1) // (total + kept)).astype(np.int64)


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compare(top: int):
    def compare(rows: pa.Table) -> pa.Table:
        """Values of all pairs of sources within a segment, and each source's terms
        with the highest values."""
        about = rows.filter(pc.is_null(rows["term"])).sort_by("source")
        held = rows.filter(pc.is_valid(rows["term"]))
        sources, lang, kept = about["source"].combine_chunks(), about["lang"][0].as_py(), about["kept"][0].as_py()
        n = len(sources)
        # The commonest terms come first, so that rare ones share subtrees without any count.
        terms = held.select(["term", "in_lang"]).group_by(["term", "in_lang"]).aggregate([]).sort_by([("in_lang", "descending"), ("term", "ascending")])
        counts = np.zeros((n + 1, len(terms)), np.int64)
        counts[n] = terms["in_lang"].to_numpy()
        place = pc.index_in(held["term"], terms["term"].combine_chunks()).to_numpy()
        counts[pc.index_in(held["source"], sources).to_numpy(), place] = held["count"].to_numpy()

        value = np.zeros((n, n), np.int64)
        found = []
        if len(terms):
            trees = SegmentTrees(counts)
            totals = [*about["count"].to_pylist(), about["in_lang"][0].as_py()]
            price = np.stack([_shares(trees.counts, total, kept) for total in totals])
            price[:, trees.counts == NOTHING] = 1
            at_once = max(1, 2 * SEGMENT_COUNTS // len(terms))
            for one in range(n):
                for first in range(one + 1, n, at_once):
                    others = np.arange(first, min(first + at_once, n))
                    other, left, right, times = trees.common_places(one, others)
                    p, q = price[one, left], price[others[other], right]
                    np.add.at(value[one], others[other], times * _distance(p, q))
                    np.add.at(value[:, one], others[other], times * _distance(q, p))
            leaf = np.searchsorted(trees.counts, counts)
            by_name = pc.sort_indices(terms["term"]).to_numpy()
            name = np.empty(len(terms), np.int64)
            name[by_name] = np.arange(len(terms))
            for one in range(n):
                p, q = price[one, leaf[one]], price[n, leaf[n]]
                more = np.flatnonzero((counts[one] > 0) & (p > q))
                worth = _distance(p[more], q[more])
                best = np.lexsort((name[more], -worth))[:top]
                found.append((np.full(len(best), one), more[best], worth[best]))
        one, other = np.nonzero(~np.eye(n, dtype=bool))
        source, term, worth = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int),) * 3
        return pa.table({
            "lang": pa.array([lang] * (len(one) + len(source)), pa.string()),
            "source": sources.take(pa.array(np.r_[one, source])),
            "part": pa.array(["pair"] * len(one) + ["term"] * len(source), pa.string()),
            "item": pa.concat_arrays([sources.take(pa.array(other)), terms["term"].combine_chunks().take(pa.array(term))]),
            "value": np.r_[value[one, other], worth],
        })

    return compare


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, count, documents)`` over all texts; terms are runs of
    letters and characters beyond ASCII, with A-Z lower-cased."""
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counted = texts.mapInArrow(_count_terms, COUNTED).groupBy("lang", "source", "term")
    return counted.agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for ``docs(text, lang, source)``.

    Of each language, terms in fewer than ``min_documents`` documents are left out.  A
    term's share p in a source is 1 + floor(10^9 (count + 1) / (all counts + number of
    terms)).  Rows of part ``pair`` give, for each other source of the language, the sum
    over all terms of floor((p - q)^2 / q), with its shares q.  Rows of part ``term`` give
    the ``top`` terms that the source has and uses more than the language as a whole.

    Null columns count as empty text.  A source without terms is compared as one
    with no counts; a language without kept terms has pairs of value 0.  Repeated
    rows are documents of their own.  An empty table gives no rows."""
    counts = stored(term_counts(docs), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("count").alias("in_lang"))
    held = counts.join(kept.where((F.col("term") != "") & (F.col("documents") >= min_documents)).drop("documents"), ["lang", "term"])
    held = stored(held.select("lang", "source", "term", "count", "in_lang"), "kept-terms")

    sources = counts.where("term = ''").select("lang", "source").join(held.groupBy("lang", "source").agg(F.sum("count").alias("count")), ["lang", "source"], "left")
    terms = held.select("lang", "term", "in_lang").distinct().groupBy("lang").agg(F.count("*").alias("kept"), F.sum("in_lang").alias("in_lang"))
    langs = sources.groupBy("lang").agg(F.count("*").alias("n")).join(terms, "lang", "left").fillna(0)
    langs = stored(langs.withColumn("segments", 1 + F.floor((F.col("n") + 1) * F.col("kept") / SEGMENT_COUNTS)), "term-segments")
    # Every segment gets one row for each source, with the source's total in place of a count.
    about = sources.fillna(0, "count").join(langs, "lang").withColumn("segment", F.explode(F.sequence(F.lit(0).cast("long"), F.col("segments") - 1)))
    columns = ["lang", "segment", "source", "count", "in_lang", "kept"]
    dealt = held.join(langs.select("lang", "segments"), "lang").withColumn("segment", F.pmod(F.xxhash64("term"), "segments"))
    dealt = dealt.select("term", *columns[:-1], F.lit(None).cast("long").alias("kept"))
    rows = about.select(F.lit(None).cast("string").alias("term"), *columns).unionByName(dealt)
    priced = stored(rows.groupBy("lang", "segment").applyInArrow(_compare(top), PRICED), "term-values")

    pairs = priced.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = lambda df: df.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(priced.where("part = 'term'")).where(F.col("rank") <= top))


def source_divergence_job(spark, source_dir: str) -> DataFrame:
    """Divergence of the sources of the whole ``documents`` table."""
    return divergence(spark.read.parquet(f"{source_dir}/documents.parquet"))
