"""Prepares a text corpus for training in five stages.

Each stage takes all rows that the stage before it kept.  The first four return
the columns of ``documents``; the last returns packed training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.best_fit_packing import packed_sequences, word_lengths
from orderlake.llm.language_crf import UNKNOWN, label_languages, train
from orderlake.llm.ngram_jaccard import similar_documents
from orderlake.llm.paragraph_dedup import without_repeats
from orderlake.llm.secret_scan import mask_secrets
from orderlake.llm.storage import stored


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` set to the length of the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without a letter; texts in several languages stay.  Without
    labelled texts no language is known, and all texts stay."""
    model = train(docs)
    if not model.languages:
        return docs
    return label_languages(docs, model).where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each near-duplicate group,
    and one of several rows with the same doc_id and text.  Rows that share only
    the doc_id are documents of their own; rows without a doc_id stay."""
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    named = keyed.where("doc_id is not null")
    groups = similar_documents(named.select(F.col("row_key").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    rows = stored(named.groupBy("doc_id", "row_key").agg(F.count("*").alias("n")).join(groups, "row_key"), "similar-documents")
    first = rows.groupBy("component_id").agg(F.min(F.struct("doc_id", "row_key")).alias("first"))
    others = rows.join(first, "component_id").where("row_key != first.row_key").select("doc_id", "row_key")
    kept = stored(keyed.join(stored(others, "similar-others"), ["doc_id", "row_key"], "left_anti"), "similar-kept")
    repeated = rows.where("n > 1").select("doc_id", "row_key")
    once = kept.join(repeated, ["doc_id", "row_key"], "left_semi").dropDuplicates(["doc_id", "row_key"])
    return kept.join(repeated, ["doc_id", "row_key"], "left_anti").unionByName(once).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages out of all documents but the first that has them."""
    return _measured(without_repeats(docs))


def mask_secrets_in_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces every secret by its kind."""
    return _measured(mask_secrets(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs all documents into sequences of the permitted lengths."""
    return packed_sequences(word_lengths(docs))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets_in_texts),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, storing each one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
