"""Language of every word in code-switched texts, by a linear-chain CRF.

A word's features are itself (the lexicon), its first and last letters and all
its letter n-grams, hashed into one table of weights per language; learned
transitions link neighbouring words.  Forward-backward gives each word's
probability of each language, and a text takes the language with the largest
share of its letters.

Training sequences alternate between passages of labelled texts in different
languages, so the transitions learn where switches happen.  Prediction treats
all texts of a batch as one chain that starts afresh at each text, and runs
equal blocks of it side by side: first each block's transfer matrix, then the
states at the block borders, then the words within.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from orderlake.llm.words import U64, Words, distinct_words, mix, slices, words_of

TABLE_BITS = 16
LONGEST_GRAM = 4
SAMPLE_PER_LANGUAGE = 600
SAMPLE_PASSAGES, PASSAGE_CHARS = 8, 1_000  # of a longer text, this many passages are learned from
UNKNOWN = "und"


@dataclass(frozen=True)
class Model:
    languages: tuple[str, ...]
    weights: np.ndarray  # hashed feature x language
    moves: np.ndarray  # language x language, log scale


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """``(feature, word)`` pairs of the words' letters; all characters beyond ASCII
    are taken for letters here."""
    letter = np.flatnonzero((words.data >= 97) & (words.data <= 122) | (words.data >= 128))
    word = np.searchsorted(words.end, letter, side="right")
    letters = np.bincount(word, minlength=len(words.row))
    first = np.cumsum(letters) - letters
    place = np.arange(len(word)) - first[word]
    last = (place == letters[word] - 1).astype(U64) << U64(55)
    value = words.data[letter].astype(U64) + U64(1)
    keys, owners, gram = [], [], np.zeros(len(word), U64)
    for width in range(1, LONGEST_GRAM + 1):
        gram = np.r_[U64(0), gram[:-1]][: len(word)] * U64(257) + value
        inside = place >= width - 1
        opening = (place == width - 1).astype(U64) << U64(54)
        keys.append((gram + (U64(width) << U64(50)) + opening + last)[inside])
        owners.append(word[inside])
    spelt = np.flatnonzero(letters)
    if len(spelt):
        keys.append(np.add.reduceat(mix(value + (place.astype(U64) << U64(9))), first[spelt]))
        owners.append(spelt)
    return (mix(np.concatenate(keys)) >> U64(64 - TABLE_BITS)).astype(np.int64), np.concatenate(owners)


def _letters(words: Words) -> np.ndarray:
    """The number of letters, of any script, in each of the distinct words."""
    offsets = np.r_[words.start, len(words.data)].astype(np.int64)
    text = pa.LargeStringArray.from_buffers(words.rows, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(words.data)))
    return pc.count_substring_regex(text, r"\p{L}").to_numpy()


def _emissions(weights: np.ndarray, feature: np.ndarray, owner: np.ndarray, words: int) -> np.ndarray:
    scale = np.sqrt(np.maximum(np.bincount(owner, minlength=words), 1))
    return np.column_stack([np.bincount(owner, weights=w[feature], minlength=words) / scale for w in weights.T])


def posteriors(emit: np.ndarray, moves: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Each word's language probabilities by forward-backward; ``begins`` marks
    the words that start a text."""
    n, k = emit.shape
    if not n:
        return emit
    steps = max(1, int(np.sqrt(n)))
    blocks = -(-n // steps)
    weight = np.ones((blocks * steps, k))
    weight[:n] = np.exp(emit - emit.max(axis=1, keepdims=True))
    fresh = np.ones(blocks * steps, bool)
    fresh[:n] = begins
    weight, fresh = weight.reshape(blocks, steps, k), fresh.reshape(blocks, steps)
    link, restart = np.exp(moves), np.ones((k, k))

    def scaled(x, axes):
        return x / np.maximum(x.sum(axis=axes, keepdims=True), 1e-300)

    # Transfer matrix of each block, then the state vector at each border.
    whole = np.broadcast_to(np.eye(k), (blocks, k, k))
    for t in range(steps):
        step = np.where(fresh[:, t, None, None], restart, link) * weight[:, t, None, :]
        whole = scaled(whole @ step, (1, 2))
    ahead, behind = np.ones((blocks, k)), np.ones((blocks, k))
    for b in range(1, blocks):
        ahead[b] = scaled(ahead[b - 1] @ whole[b - 1], 0)
        behind[-b - 1] = scaled(whole[-b] @ behind[-b], 0)
    # Within the blocks.
    forward = np.empty((blocks, steps, k))
    for t in range(steps):
        moved = np.where(fresh[:, t, None], ahead.sum(axis=1, keepdims=True), ahead @ link)
        ahead = forward[:, t] = scaled(moved * weight[:, t], 1)
    backward = np.empty((blocks, steps, k))
    for t in reversed(range(steps)):
        backward[:, t] = behind
        after = behind * weight[:, t]
        behind = scaled(np.where(fresh[:, t, None], after.sum(axis=1, keepdims=True), after @ link.T), 1)
    return scaled((forward * backward).reshape(-1, k)[:n], 1)


def _passages(texts: list[str], labels: np.ndarray, rng: np.random.Generator) -> tuple[pa.Array, np.ndarray]:
    """Runs of 5 to 60 words of the texts in random order, and their labels."""
    runs, owner = [], []
    for text, label in zip(texts, labels):
        words = text.split()
        at = 0
        while at < len(words):
            size = int(rng.integers(5, 60))
            runs.append(" ".join(words[at : at + size]))
            owner.append(label)
            at += size
    order = rng.permutation(len(runs))
    return pa.array([runs[i] for i in order], pa.string()), np.array(owner)[order]


def fit(texts: list[str], labels: list[str], passes: int = 4, rate: float = 0.3) -> Model:
    """Maximises the sequences' conditional likelihood by AdaGrad."""
    languages = tuple(sorted(set(labels)))
    k = len(languages)
    weights, moves = np.zeros((1 << TABLE_BITS, k)), np.zeros((k, k))
    if not languages:
        return Model(languages, weights, moves)
    rng = np.random.default_rng(7)
    runs, label = _passages(texts, np.array([languages.index(x) for x in labels]), rng)
    seen_w, seen_m = np.full_like(weights, 1e-3), np.full_like(moves, 1e-3)
    for _ in range(passes):
        for at in range(0, len(runs), 400):
            words = words_of(runs[at : at + 400], lower=True)
            n = len(words.row)
            if not n:
                continue
            kinds, kind = distinct_words(words)
            feature, owner = _features(kinds)
            truth = label[at : at + 400][words.row]
            begins = np.arange(n) % 200 == 0
            chance = posteriors(_emissions(weights, feature, owner, kinds.rows)[kind], moves, begins)
            error = chance - np.eye(k)[truth]
            scale = np.sqrt(np.maximum(np.bincount(owner, minlength=kinds.rows), 1))
            error = [np.bincount(kind, weights=e, minlength=kinds.rows) / scale for e in error.T]
            slope = np.column_stack([np.bincount(feature, weights=e[owner], minlength=len(weights)) for e in error])
            seen_w += slope**2
            weights -= rate * slope / np.sqrt(seen_w)
            # Expected less true transitions, from neighbouring posteriors under the present moves.
            inner = ~begins[1:]
            joint = chance[:-1, :, None] * np.exp(moves) * chance[1:, None, :] / np.maximum((chance[:-1] @ np.exp(moves))[:, None, :], 1e-300)
            joint = joint / np.maximum(joint.sum(axis=(1, 2), keepdims=True), 1e-300)
            real = np.zeros((k, k))
            np.add.at(real, (truth[:-1][inner], truth[1:][inner]), 1)
            slope = joint[inner].sum(axis=0) - real
            seen_m += slope**2
            moves -= rate * slope / np.sqrt(seen_m)
    return Model(languages, weights.astype(np.float32), moves)


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """A model from ``docs(text, lang)``.  It is fitted on about ``per_language``
    distinct labelled texts of each language, drawn by the hash of the text.  Of
    texts beyond 8,000 characters it learns from eight passages, spread evenly from
    the start to the end."""
    order = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    labelled = docs.where("text is not null and lang is not null").select("text", "lang", order.alias("order"))
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct("order").alias("n")).collect()  # one row for each language
    if not sizes:
        return fit([], [])
    cuts = {r.lang: int(min(1.0, per_language / r.n) * (1 << 40)) for r in sizes}
    cut = F.element_at(F.create_map(*(F.lit(x) for pair in cuts.items() for x in pair)), F.col("lang"))
    step = (F.length("text") - PASSAGE_CHARS) / (SAMPLE_PASSAGES - 1)
    spread = F.transform(F.sequence(F.lit(0), F.lit(SAMPLE_PASSAGES - 1)), lambda i: F.substring(F.col("text"), (1 + i * step).cast("int"), F.lit(PASSAGE_CHARS)))
    passages = F.when(F.length("text") > SAMPLE_PASSAGES * PASSAGE_CHARS, F.array_join(spread, " ")).otherwise(F.col("text"))
    drawn = labelled.where(F.col("order") < cut).select("lang", "order", passages.alias("text")).distinct().collect()
    drawn.sort(key=lambda r: (r.lang, r.order, r.text))
    return fit([r.text for r in drawn], [r.lang for r in drawn])


def predict(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """The language (-1: none) and its share of each text's letters."""
    words = words_of(texts, lower=True)
    kinds, kind = distinct_words(words)
    feature, owner = _features(kinds)
    letters = _letters(kinds)
    begins = np.r_[True, words.row[1:] != words.row[:-1]][: len(words.row)]
    chance = posteriors(_emissions(model.weights, feature, owner, kinds.rows)[kind], model.moves, begins)
    share = np.column_stack([np.bincount(words.row, weights=c * letters[kind], minlength=len(texts)) for c in chance.T])
    total = share.sum(axis=1)
    best = np.where(total > 0, share.argmax(axis=1), -1)
    return best, np.where(total > 0, share.max(axis=1) / np.maximum(total, 1e-300), 0.0).clip(0, 1)


def label_languages(docs: DataFrame, model: Model) -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred`` and ``score`` from the
    whole ``text`` alone.  A null text, or one without a letter, is ``und`` with
    score 0; columns of these names are replaced."""
    docs = docs.drop("lang_pred", "score")
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                if model.languages:
                    best, score = predict(batch.column("text")[a:b], model)
                else:
                    best, score = np.full(b - a, -1), np.zeros(b - a)
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names[best], pa.string()), pa.array(score)], [*part.schema.names, "lang_pred", "score"]
                )

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return docs.mapInArrow(label, StructType(docs.schema.fields + added))


def held_out(docs: DataFrame, folds: int, fold: int):
    """Whether a row belongs to the fold kept out of training, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages_job(spark, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = train(docs.where(~held_out(docs, 4, 2)))
    texts = docs.select("doc_id", "text")
    return label_languages(texts, model).select("doc_id", held_out(docs, 4, 2).alias("held_out"), "lang_pred", "score")
