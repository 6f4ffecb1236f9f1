"""Pair counting against brute force; models against held-out data and
their output rules."""

import datetime as dt

import numpy as np
import pytest

from orderlake.operators import best_scores


def test_best_scores_are_exact_without_scoring_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    items = (np.ones(4) + rng.normal(0, 0.2, (400, 4))) * rng.uniform(0.1, 2, (400, 1))
    users = np.ones(4) + rng.normal(0, 0.5, (60, 4))
    users[0] = -1
    known = [(u, int(i)) for u in range(60) for i in np.argsort(-(items @ users[u]))[: 3 if u else 395]]
    scored, score = [], best_scores._scores

    def counted(pairs, *rest):
        scored.append(pairs.count())
        return score(pairs, *rest)

    monkeypatch.setattr(best_scores, "_scores", counted)
    vectors = [spark.createDataFrame(list(enumerate(v.tolist())), f"{name} int, features array<float>") for name, v in (("user", users), ("item", items))]
    best = best_scores.best_new_items(*vectors, spark.createDataFrame(known, "user int, item int"), k=5, per_block=10).collect()
    expected = items.astype("float32").astype(float) @ users.astype("float32").astype(float).T
    for u in range(60):
        new = sorted(set(range(400)) - {i for v, i in known if v == u}, key=lambda i: -expected[i, u])[:5]
        assert [r.item for r in sorted((r for r in best if r.user == u), key=lambda r: -r.score)[:5]] == new
    assert sum(scored) < 60 * 40 / 3
