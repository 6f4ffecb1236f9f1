"""Stages that choose the documents of a corpus, on made-up texts."""

import random

from corpus_pipeline import keep_known_languages, keep_one_of_similar
from tests.llm.test_similarity import prose


def test_repeated_rows_stay_once_and_a_shared_id_removes_nothing_else(spark, documents):
    rng = random.Random(12)
    a, b, c = (prose(rng, 60) for _ in range(3))
    rows = documents([a, a, a + " more", b, c, c, None, None], ids=[1, 1, 2, 2, None, None, 3, 3])
    kept = keep_one_of_similar(spark, rows, "")
    assert kept.columns == rows.columns
    assert sorted(((r.doc_id or 0, r.text or "") for r in kept.collect())) == sorted([(1, a), (2, b), (0, c), (0, c), (3, "")])


def test_mixed_and_unlabelled_texts_stay(spark, documents):
    rng = random.Random(13)
    stems = {"aa": ["kol", "mik", "tak"], "bb": ["zeva", "ruva", "niva"], "cc": ["shoo", "phee", "whoo"]}
    text = {x: [" ".join(rng.choice(s) + rng.choice(s) for _ in range(40)) for _ in range(20)] for x, s in stems.items()}
    mixed = " ".join(text[x][0] for x in stems)
    rows = [(i, t, x) for x in stems for i, t in enumerate(text[x])] + [(100, mixed, None), (101, "12 .. 7", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = [r.doc_id for r in keep_known_languages(spark, table, "").collect()]
    assert len(kept) == 61 and 100 in kept
    unlabelled = table.selectExpr("doc_id", "text", "cast(null as string) as lang")
    assert keep_known_languages(spark, unlabelled, "").count() == 62
