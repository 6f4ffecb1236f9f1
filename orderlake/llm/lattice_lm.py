"""Probability of whole texts under a subword model that sums over all cuttings.

A text is a run of pieces drawn one by one until its end.  Its probability is
the sum over all ways to cut it into pieces of an existing vocabulary.  No piece
crosses a space, so this is a product over the words, each found by a forward
recursion over its lattice.  The vocabulary stays as it is; its scores are the
starting weights, and the training texts' words re-estimate them by their
expected uses.

Counts of words cover all training texts.  The most frequent words, a fixed
number, go to every task; all other words of a text meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.language_crf import held_out
from orderlake.llm.lattice import SPACE, Vocabulary, expected_pieces, lattice, log_likelihoods, read_vocabulary, reweighted
from orderlake.llm.storage import stored
from orderlake.llm.words import Words, distinct_words, slices, words_of

FREQUENT_WORDS = 100_000
CUTS = 20_000  # words whose lattices are built at once
PART = "row long, doc_id long, held_out boolean, word long, uses long, n_tokens long, log10 double"


def _spaced(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' bytes with the space mark before each, and their borders."""
    length = words.end - words.start + len(SPACE)
    end = np.cumsum(length)
    start = end - length
    data = np.tile(SPACE, len(words.data) + 1)[: end[-1] if len(end) else 0].copy()
    inner = np.ones(len(data), bool)
    for k, byte in enumerate(SPACE):
        data[start + k] = byte
        inner[start + k] = False
    data[inner] = words.data
    return data, start, end


def _lattices(words: Words, vocabulary: Vocabulary):
    """``(range of words, lattice)`` for words that hold their bytes alone."""
    data, start, end = _spaced(words)
    for a in range(0, len(start), CUTS):
        b = min(a + CUTS, len(start))
        yield slice(a, b), lattice(data[start[a] : end[b - 1]], start[a:b] - start[a], end[a:b] - start[a], vocabulary)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each task's distinct words with their counts, joined over its slices."""
    held: dict[int, list] = {}
    for batch in batches:
        for a, b in slices(batch.column(0)):
            kinds, kind = distinct_words(words_of(batch.column(0)[a:b], lower=True))
            raw = kinds.data.tobytes()
            for key, n, start, end in zip(kinds.hash.view(np.int64).tolist(), np.bincount(kind, minlength=kinds.rows).tolist(), kinds.start.tolist(), kinds.end.tolist()):
                if key in held:
                    held[key][0] += n
                else:
                    held[key] = [n, raw[start:end]]
            if len(held) > 1_000_000:
                yield _counted(held)
                held = {}
    if held:
        yield _counted(held)


def _counted(held: dict[int, list]) -> pa.RecordBatch:
    uses, texts = zip(*held.values())
    return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.int64()), pa.array(uses, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())], ["word", "count", "text"])


def _use_counter(vocabulary: Vocabulary):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary.weights))
        for batch in batches:
            for a, b in slices(batch.column(0)):
                words = words_of(batch.column(0)[a:b])  # one word each
                length = words.end - words.start
                data = words.data
                plain = Words(data, words.row, np.cumsum(length) - length, np.cumsum(length), words.hash, words.text_start, b - a)
                counts = batch.column(1)[a:b].to_numpy()
                for part, graph in _lattices(plain, vocabulary):
                    total += expected_pieces(graph, vocabulary.weights, counts[part])
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "uses"])

    return count


def _scorer(vocabulary: Vocabulary, frequent: np.ndarray, frequent_log10: np.ndarray, end_log10: float):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for a, b in slices(batch.column(2)):
                words = words_of(batch.column(2)[a:b], lower=True)
                kinds, kind = distinct_words(words)
                likely = np.zeros(kinds.rows)
                place = np.minimum(np.searchsorted(frequent, kinds.hash), max(len(frequent) - 1, 0))
                known = frequent[place] == kinds.hash if len(frequent) else np.zeros(kinds.rows, bool)
                for part, graph in _lattices(kinds, vocabulary):
                    likely[part] = log_likelihoods(graph, vocabulary.weights)[1] / np.log(10)
                n = np.bincount(words.row, minlength=b - a)
                log10 = np.bincount(words.row, weights=likely[kind], minlength=b - a) + end_log10
                rows = np.arange(row, row + b - a)
                row += b - a
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows), batch.column(0)[a:b], batch.column(1)[a:b], pa.nulls(b - a, pa.int64()), pa.nulls(b - a, pa.int64()), pa.array(n + 1), pa.array(log10)],
                    ["row", "doc_id", "held_out", "word", "uses", "n_tokens", "log10"],
                )
                # Frequent words leave as one row of a text, all others as one row each.
                pair, uses = np.unique(words.row * kinds.rows + kind, return_counts=True)
                text, used = pair // max(kinds.rows, 1), pair % max(kinds.rows, 1)
                often = known[used]
                base = np.bincount(text[often], weights=uses[often] * frequent_log10[place[used[often]]], minlength=b - a) if often.any() else np.zeros(b - a)
                count = np.bincount(text[often], weights=uses[often], minlength=b - a).astype(np.int64)
                some = np.flatnonzero(count)
                rare = ~often
                keys = np.r_[np.zeros(len(some), np.int64), kinds.hash[used[rare]].view(np.int64)]
                missing = np.r_[np.ones(len(some), bool), np.zeros(rare.sum(), bool)]
                size = len(keys)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[np.r_[some, text[rare]]]), pa.nulls(size, pa.int64()), pa.nulls(size, pa.bool_()), pa.array(keys, mask=missing),
                     pa.array(np.r_[count[some], uses[rare]]), pa.nulls(size, pa.int64()), pa.array(np.r_[base[some], np.zeros(rare.sum())], mask=~missing)],
                    ["row", "doc_id", "held_out", "word", "uses", "n_tokens", "log10"],
                )

    return score


def _most_frequent(counts: DataFrame) -> DataFrame:
    """At most ``FREQUENT_WORDS`` words, those with the highest counts.  The cut is
    found from the number of words in each size class, so no task sends others."""
    size = F.floor(F.log2("count") * 8).alias("size")  # eight classes for each doubling
    cut, held = None, 0
    for r in counts.groupBy(size).agg(F.count("*").alias("n")).orderBy(F.desc("size")).collect():
        held += r.n
        if held > FREQUENT_WORDS:
            break
        cut = r["size"]
    return counts.where(size >= cut) if cut is not None else counts.limit(0)


def score_texts(docs: DataFrame, vocabulary: Vocabulary, passes: int = 2) -> DataFrame:
    """One row per row of ``docs(doc_id, text, held_out)``: its tokens, how many of
    them the training texts know, the training tokens, and two log10
    probabilities: of single words with counts raised by one, and of the lattice.

    Rows that are not held out train both.  A token is a word, A-Z lower-cased, or
    the end of a text; null and empty texts are an end alone."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("held_out").cast("boolean"), F.col("text").cast("string"))
    training = docs.where("not held_out").select("text")
    counts = training.mapInArrow(_count_words, "word long, count long, text string")
    counts = stored(counts.groupBy("word").agg(F.sum("count").alias("count"), F.first("text").alias("text")), "word-counts")
    ends = training.count()
    total, kinds = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total, kinds = total + ends, kinds + (ends > 0)
    for _ in range(passes if ends else 0):
        used = counts.select("text", "count").mapInArrow(_use_counter(vocabulary), "piece long, uses double")
        uses = np.zeros(len(vocabulary.weights))
        for r in used.groupBy("piece").agg(F.sum("uses").alias("uses")).collect():
            uses[r.piece] = r.uses
        vocabulary = reweighted(vocabulary, uses, ends)

    top = _most_frequent(counts).select("word", "count").toPandas()
    keys = top.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    room = total + kinds + 1
    frequent_log10 = np.log10((top["count"].to_numpy(np.float64)[order] + 1) / room)
    parts = docs.select("doc_id", "held_out", "text").mapInArrow(_scorer(vocabulary, keys[order], frequent_log10, vocabulary.end / np.log(10)), PART)
    # Three kinds of rows: a text's own, its frequent words', and one for each other word.
    own, rare = F.col("n_tokens").isNotNull(), F.col("word").isNotNull()
    count = F.coalesce("count", F.lit(0))
    known = F.when(own, F.lit(int(ends > 0))).when(rare, F.when(count > 0, F.col("uses")).otherwise(0)).otherwise(F.col("uses"))
    base = F.when(own, F.log10(F.lit((ends + 1) / room))).when(rare, F.col("uses") * F.log10((count + 1) / F.lit(float(room)))).otherwise(F.col("log10"))
    return (
        parts.join(counts.select("word", "count"), "word", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
            F.sum(known).cast("long").alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
            F.sum(base).alias("base_score"), F.max(F.when(own, F.col("log10"))).alias("score"),
        )
        .drop("row")
    )


def score_texts_job(spark, source_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table; a seventh takes no part in training."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return score_texts(docs.withColumn("held_out", held_out(docs, 7, 2)), read_vocabulary())
