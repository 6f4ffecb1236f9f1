"""Keeps texts that read more like trusted documents than like the raw corpus.

Words and word pairs are hashed into a fixed number of buckets.  One multinomial
over the buckets comes from the trusted documents, one from the whole corpus.
A text's score is the mean log ratio of the two over its n-grams, so long and
short texts compare.  The threshold is a low percentile of the scores of all
trusted documents; every text is decided by it alone, without sampling.

Texts are dealt into two folds by their content, and each is scored by the trusted
documents of the other fold.  So all trusted documents count, and none is scored
by its own words.

All work is DataFrame expressions.  The bucket tables have a fixed size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import stored

BUCKETS = 8192
PRIOR = 20_000
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def _length_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _words(text: Column) -> Column:
    """The hash of every word; all that follows works on these numbers."""
    return F.transform(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w))


def _fold(text: Column) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(2)).cast("int")


def _ngrams(words: Column) -> Column:
    """Bucket of every word and every word pair."""
    single = F.transform(words, lambda w: F.pmod(w, F.lit(BUCKETS)).cast("int"))
    pairs = F.zip_with(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), words, lambda b, a: F.pmod(F.hash(a, b), F.lit(BUCKETS)))
    return F.concat(single, F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0))))


def _repeated_words(words: Column) -> tuple[Column, Column]:
    """Steps to count the words inside three-word windows found more than once:
    each window's hash with its position in the low bits, sorted; then the count."""
    n = F.size(words)
    bits = F.ceil(F.log2(n + F.lit(1))).cast("int")
    windows = F.when(
        n >= 3,
        F.transform(
            F.sequence(F.lit(1), n - 2),
            lambda i: F.call_function("shiftleft", F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)), bits).bitwiseOR(i.cast("long")),
        ),
    )
    return F.sort_array(windows), bits


def _covered(ordered: Column, bits: Column) -> Column:
    def hashed(x: Column) -> Column:
        return F.call_function("shiftrightunsigned", x, bits)

    again = F.filter(ordered, lambda x, i: (hashed(x) == hashed(F.get(ordered, i - 1))) | (hashed(x) == hashed(F.get(ordered, i + 1))))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    places = F.sort_array(F.transform(again, lambda x: x.bitwiseAND(mask)))
    # Each window adds the words up to the next one, three at most.
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-9).cast("long").alias("last"))
    total = F.aggregate(places, start, lambda s, p: F.struct((s.words + F.least(F.lit(3), p - s["last"])).alias("words"), p.alias("last")))
    return F.coalesce(total.words, F.lit(0).cast("long"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` with word, symbol and repetition counts, whether the
    fixed limits fail a text, its fold and its words.  Null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    with_words = docs.select("doc_id", text.alias("text")).withColumn("words", _words(F.col("text")))
    ordered, bits = _repeated_words(F.col("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.translate(line, SPACES, "") != "")
    counted = with_words.withColumns({"ordered": ordered, "bits": bits, "lines": lines}).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        _length_without(F.col("text"), SPACES).cast("long").alias("word_chars"),
        (F.length("text") - _length_without(F.col("text"), SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _covered(F.col("ordered"), F.col("bits")).alias("n_repeat_words"),
        _fold(F.col("text")).alias("fold"),
        "words",
    )
    return counted.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> tuple[list[float], list[float]]:
    """For the texts of each fold, the log ratio of trusted to raw probability of
    every bucket.  Raw counts are those of all ``docs``; trusted ones are those of
    the other fold's texts in ``trusted(doc_id)``, raised by ``PRIOR`` n-grams spread
    as in the corpus."""
    # Both tables grow with the corpus, so neither is sent to every task whole.
    marked = docs.join(trusted.withColumn("trusted", F.lit(True)).hint("shuffle_hash"), "doc_id", "left")
    group = F.when(F.col("trusted"), _fold(F.col("text"))).otherwise(2)  # 2: not trusted
    ngrams = marked.select((group * BUCKETS).alias("first"), "text").select("first", F.explode(_ngrams(_words(F.col("text")))).alias("bucket"))
    counts = [0] * (3 * BUCKETS)
    for r in ngrams.groupBy((F.col("first") + F.col("bucket")).alias("place")).agg(F.count("*").alias("n")).collect():
        counts[r.place] = r.n
    first, second, others = (counts[i * BUCKETS : (i + 1) * BUCKETS] for i in range(3))
    raw = [sum(n) for n in zip(first, second, others, strict=True)]
    total = sum(raw)

    def ratios(target: list[int]) -> list[float]:
        n = sum(target) + PRIOR
        return [math.log((t + PRIOR * r / total) / n / (r / total)) if r else 0.0 for t, r in zip(target, raw, strict=True)]

    return ratios(second), ratios(first)


def _score(words: Column, ratios: list[float]) -> Column:
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in ratios)), ",").cast("array<double>")
    total = F.aggregate(_ngrams(words), F.lit(0.0), lambda s, bucket: s + F.get(table, bucket))
    return total / F.greatest(2 * F.size(words) - 1, F.lit(1))


def judge_quality(docs: DataFrame, labels: DataFrame, lost: float = 0.002) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: its statistics, its score and
    whether it is kept.

    Trusted are all documents that ``labels(doc_id, quality)`` gives quality 1.  The
    threshold is the score that a share ``lost`` of them falls below.  Without
    trusted documents, only the fixed limits decide."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    good = labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").cast("long")).distinct()
    first, second = log_ratios(docs, good)
    score = F.when(F.col("fold") == 0, _score(F.col("words"), first)).otherwise(_score(F.col("words"), second))
    scored = stored(text_statistics(docs).withColumn("score", score).drop("fold", "words"), "text-quality")
    of_trusted = scored.where("n_words >= 50").join(good, "doc_id", "left_semi")
    threshold = of_trusted.select(F.percentile_approx("score", lost, 10_000)).first()[0]
    threshold = -math.inf if threshold is None else threshold
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("score") >= F.lit(threshold))).alias("kept"), "score",
    )


def judge_quality_job(spark, source_dir: str) -> DataFrame:
    """Quality of the whole ``documents`` table, by its labelled part."""
    return judge_quality(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/labels.parquet"))
