"""Clusters and approximate search of vectors, against brute force."""

import hashlib

import numpy as np

from orderlake.llm.centroid_clusters import clustered, integer_vectors, nearest_centroids
from orderlake.llm.multi_index import BLOCK_VECTORS, _best_pairs, fit, nearest, searchable

ODD = [(901, None), (902, [None] * 4), (903, [float("nan"), 1.0, 1.0, 1.0]), (904, [float("inf"), 0.0, 0.0, 0.0]), (905, [])]


def table(spark, rows):
    # Columns whose names the operators use themselves must do no harm.
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as cluster", "2 as cell", "'y' as x").repartition(3)


def test_outward_scan_finds_the_nearest_centroid():
    rng = np.random.default_rng(1)
    for size in (2, 50, 10**7):
        centroids, x = rng.integers(-size, size, (40, 6)), rng.integers(-size, size, (500, 6))
        centroids[7] = centroids[3]
        x[:40] = centroids
        distance = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        found, least = nearest_centroids(x, centroids)
        assert (found == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()


def expected_clusters(rows, clusters, rounds):
    x = {i: [int(np.floor(1024 * c)) for c in v] for i, v in rows}
    centroids = [x[i] for i in sorted(x, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:clusters]]
    apart = lambda a, b: sum((p - q) ** 2 for p, q in zip(a, b))
    nearest_of = lambda v: min((apart(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for v in x.values():
            members.setdefault(nearest_of(v)[1], []).append(v)
        centroids = [[sum(c) // len(members[n]) for c in zip(*members[n])] if n in members else old for n, old in enumerate(centroids)]
    placed = {i: nearest_of(v) for i, v in x.items()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    within = {n: sum(d for d, m in placed.values() if m == n) for n in range(clusters)}
    return {i: (n, d, within[n], sum(within.values()), digest[n]) for i, (d, n) in placed.items()}


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(0, 0.2, (200, 4)).round(2))]
    rows += [(300 + i, rows[0][1]) for i in range(90)]  # a vector that holds a third of all rows
    found = clustered(integer_vectors(table(spark, rows + ODD), components=4), clusters=5, rounds=4)
    assert {r.vec_id: tuple(r)[1:] for r in found.collect()} == expected_clusters(rows, 5, 4)


def test_clusters_of_few_or_no_vectors(spark):
    few = table(spark, [(1, [0.5, 0.5]), (1, [0.5, 0.5]), (None, [0.0, 0.0]), (2, None)])
    rows = clustered(integer_vectors(few, components=2)).collect()
    assert len(rows) == 3 and {r.inertia for r in rows} == {0}
    assert clustered(integer_vectors(few.limit(0))).count() == 0


def test_cells_come_in_falling_order():
    rng = np.random.default_rng(3)
    first, second, held = rng.normal(size=9), rng.normal(size=7), rng.integers(0, 3, 63)
    order = np.argsort(-(first[:, None] + second).ravel())
    assert _best_pairs(first, second, held, 63, 0) == [c for c in order if held[c]]
    some = _best_pairs(first, second, held, 2, 10)
    assert held[some].sum() >= 10 > held[some[:-1]].sum()


def exact_scores(rows, query, k):
    scores = [(-float(np.cumsum(np.multiply(query[1], v))[-1]), i) for i, v in rows if i != query[0]]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def searched(spark, rows, k=20, every=20):
    vectors = searchable(table(spark, rows + ODD + [(906, [0.0] * 4)]))
    found = {}
    for r in nearest(vectors, vectors.where(f"vec_id % {every} = 0"), fit(vectors), k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def test_search_finds_most_of_the_nearest(spark):
    rng = np.random.default_rng(4)
    loose = rng.normal(size=(1500, 16))
    tight = rng.normal(size=(10, 16))[rng.integers(0, 10, 1500)] + rng.normal(0, 0.1, (1500, 16))
    for x in (loose, tight):
        rows = [(i, v.tolist()) for i, v in enumerate(x)]
        found = searched(spark, rows)
        hits = []
        for i, v in rows[::20]:
            best = dict(exact_scores(rows, (i, v), 20))
            assert len(found[i]) == 20 and found[i] == sorted(found[i], key=lambda f: (-f[1], f[0]))
            assert all(score == best[other] for other, score in found[i] if other in best)
            hits.append(len(best.keys() & dict(found[i]).keys()) / 20)
        assert np.mean(hits) >= 0.9


def test_copies_of_one_vector_tie_by_id(spark):
    rows = [(i, [0.1, 0.2, 0.3, 0.4]) for i in range(BLOCK_VECTORS + 500)] + [(10_000 + i, [1.0, -0.5, 0.1, i / 7]) for i in range(50)]
    found = searched(spark, rows, k=3, every=4_000)
    assert [i for i, _ in found[0]] == [10_049, 10_048, 10_047]
    assert found[4_000] == exact_scores(rows, (4_000, [0.1, 0.2, 0.3, 0.4]), 3)


def test_search_of_few_or_no_vectors(spark):
    found = searched(spark, [(20, [1.0, 0.0]), (20, [1.0, 0.0]), (40, [1.0, 1.0, 1.0]), (3, [-1.0, 0.0])])
    assert found == {20: [(40, 1.0), (3, -1.0)], 40: [(20, 1.0), (20, 1.0), (3, -1.0)]}
    assert searched(spark, []) == {}
