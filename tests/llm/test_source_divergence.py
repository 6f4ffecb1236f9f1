"""Divergence of sources against brute force over all terms."""

import random
import re
from collections import Counter

import numpy as np

from orderlake.llm import source_divergence
from orderlake.llm.source_divergence import SegmentTrees, _shares, divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "text string, lang string, source string"


def brute_force(rows, top=200):
    texts = {}
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        texts.setdefault(lang or "", []).append((source or "", terms))
    out = set()
    for lang, docs in texts.items():
        spread = Counter(t for _, terms in docs for t in set(terms))
        kept = [t for t, n in spread.items() if n >= 3]

        def shares(chosen):
            count = Counter(t for terms in chosen for t in terms)
            total = sum(count[t] for t in kept)
            return count, {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        sources = {s: shares([terms for o, terms in docs if o == s]) for s, _ in docs}
        _, whole = shares([terms for _, terms in docs])
        worth = lambda p, q: (p - q) ** 2 // q
        for source, (count, own) in sources.items():
            pairs = [(-sum(worth(own[t], other[t]) for t in kept), s.encode()) for s, (_, other) in sources.items() if s != source]
            used = [(-worth(own[t], whole[t]), t.encode()) for t in kept if count[t] and own[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(used)[:top])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def made_up(seed, n):
    rng = random.Random(seed)
    words = [w + s for w in ("Haus", "été", "can't", "x1y", "ñ", "東京") for s in ("", "a", "B", "ß", "-c")]
    rows = [(" ".join(rng.choices(words, weights=range(1, 31), k=rng.randrange(40))), rng.choice(["de", "fr"]), rng.choice("ABCD")) for _ in range(n)]
    rows += [(None, "de", "silent"), ("", "xx", "only"), ("12 !", "xx", None), ("Haus " * 5000, "fr", "A"), ("Haus été", None, None), ("One text", "en", "A")]
    return rows + rows[:30]  # repeated rows are documents of their own


def test_values_equal_brute_force(spark, monkeypatch):
    rows = made_up(1, 300)
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as term", "1 as segment", "2 as count").repartition(3)
    found = [tuple(r) for r in divergence(table).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(rows)
    monkeypatch.setattr(source_divergence, "SEGMENT_COUNTS", 40)  # several segments for each language
    assert {tuple(r) for r in divergence(table, top=7).collect()} == brute_force(rows, top=7)


def test_empty_table(spark):
    assert divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_pairs_are_followed_once():
    rng = np.random.default_rng(2)
    rows = rng.integers(0, 3, (4, 37))
    rows[:, 8:16] = rows[:, :8]
    trees = SegmentTrees(rows)
    other, left, right, times = trees.common_places(1, np.array([0, 3]))
    assert len(set(zip(other, left, right))) == len(other)
    for i, row in enumerate((0, 3)):
        own = other == i
        found = {(trees.counts[a], trees.counts[b]): n for a, b, n in zip(left[own], right[own], times[own])}
        found.pop((-1, -1))
        assert found == Counter(zip(rows[1], rows[row]))
    same = SegmentTrees(np.zeros((2, 64), np.int64))
    assert all(halves.shape[1] == 1 for halves in same.children)


def test_shares_of_huge_counts_are_exact():
    counts = np.array([0, 10**12, 3 * 10**12])
    assert _shares(counts, 4 * 10**12, 3).tolist() == [1 + 10**9 * (int(c) + 1) // (4 * 10**12 + 3) for c in counts]
