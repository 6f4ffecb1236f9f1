"""Sequence packing, URL rules and exact vector search."""

import random

import numpy as np

from orderlake.llm.best_fit_packing import pack, packed_sequences, word_lengths
from orderlake.llm.exact_top_k import nearest, quantised
from orderlake.llm.url_filter import judge_urls, train

LENGTHS = (16, 32, 64)


def test_bins_hold_their_pieces_and_shrink_to_fit():
    sizes = np.random.default_rng(1).integers(1, 65, 3000)
    where, capacity = pack(sizes, LENGTHS)
    held = np.bincount(where, weights=sizes)
    assert (held <= capacity).all() and set(capacity) <= set(LENGTHS)
    assert all(c == min(x for x in LENGTHS if x >= h) for c, h in zip(capacity, held))
    assert held.sum() / capacity.sum() > 0.97


def test_every_token_is_packed_once(spark):
    rng = random.Random(2)
    lengths = [None, 0, 1, 64, 65, 300] + [rng.randrange(1, 90) for _ in range(200)]
    table = spark.createDataFrame(list(enumerate(lengths)) + [(3, 64), (None, 7)], "doc_id long, tokens long")
    bins = packed_sequences(table, LENGTHS, group_tokens=2000).collect()
    placed = {}
    for b in bins:
        assert b.used == sum(p.tokens for p in b.pieces) <= b.capacity
        for p in b.pieces:
            placed.setdefault(p.doc_id, []).append((p.start, p.tokens))
    for i, n in enumerate(lengths):
        copies = 2 if i == 3 else 1
        assert sum(t for _, t in placed.get(i, [])) == (n or 0) * copies
    assert sorted(placed[5]) == [(0, 64), (64, 64), (128, 64), (192, 64), (256, 44)] and placed[None] == [(0, 7)]
    assert packed_sequences(table.limit(0), LENGTHS).count() == 0


def test_word_lengths(documents):
    rows = word_lengths(documents(["a b\n c ", "", None])).collect()
    assert {r.doc_id: r.tokens for r in rows} == {0: 4, 1: 1, 2: None}


def test_urls_follow_the_longest_rule_and_else_the_model(spark):
    labelled = spark.createDataFrame([(f"https://{w}{i}.test/a", int(w == "casino")) for w in ("casino", "garden") for i in range(8)], "url string, blocked int")
    urls = {
        "https://A.example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://a.example.net/de/1": ("a.example.net", "/de/1", "net/", "block"),
        "http://example.com/de/#top": ("example.com", "/de/", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "http://casino.example.org": ("casino.example.org", "", None, "block"),
        "http://garden.example.org?q=casino": ("garden.example.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, score string")
    rows = {r.page_id: r for r in judge_urls(pages, train(labelled)).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert verdict in (None, rows[i].verdict)


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (120, 6)) / 256
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(200, None), (201, [None, 1.0]), (202, [float("nan")]), (203, [float("inf")])]
    table = quantised(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = [tuple(r) for r in nearest(table, table.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect()]
    whole = np.floor(vectors * 256).astype(int)
    expected = []
    for q in range(0, 120, 10):
        scores = whole @ whole[q]
        best = sorted((-int(scores[i]), i) for i in range(120) if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert found == expected
    few = table.where("vec_id < 3")
    assert nearest(few, few).count() == 6 and nearest(few.limit(0), few.limit(0)).count() == 0
