"""Nearest neighbours against a comparison with every vector. Vectors are made up for these tests."""

import tracemalloc

import numpy as np

from graphwright.llm import nearest


def compare_all(vectors, ids, query, own, k):
    scores = (vectors * query).sum(1)
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != own][:k]
    return [(int(ids[i]), float(scores[i])) for i in order]


def test_most_true_neighbours_are_found(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LEAF", 100)
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(40, 12))[rng.integers(0, 40, 4000)] + 0.4 * rng.normal(size=(4000, 12))).astype(np.float32)
    vectors *= rng.uniform(0.5, 2, (4000, 1)).astype(np.float32)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect()
    assert len(found) == 200 * 10
    hits = 0
    for q in range(0, 4000, 20):
        got = [(r.vec_id, r.score) for r in found if r.query_id == q]
        true = compare_all(vectors.astype(float), np.arange(4000), vectors[q].astype(float), q, 10)
        assert got == sorted(got, key=lambda x: (-x[1], x[0])) and [r.rank for r in found if r.query_id == q] == list(range(1, 11))
        assert all(abs(s - vectors[v].astype(float) @ vectors[q].astype(float)) < 1e-12 for v, s in got)
        hits += len({v for v, _ in got} & {v for v, _ in true})
    assert hits >= 0.9 * 2000


def test_visits_reach_the_wanted_share():
    rng = np.random.default_rng(5)
    sample = rng.normal(size=(2000, 6)).astype(np.float32)
    tree = nearest.Tree.fit(sample, 30)
    leaf, order = tree.leaf_of(sample), tree.visits(sample[:50], len(tree.place) - 1)
    assert all(sorted(row) == list(range(len(tree.place) - 1)) for row in order.tolist())
    near = [(q, int(leaf[x])) for q in range(50) for x in np.argsort(-sample @ sample[q])[:10]]
    visits = nearest.needed_visits(tree, sample[:50], near, 0.9)
    share = lambda count: np.mean([x in order[q][:count] for q, x in near])
    assert share(visits) >= 0.9 > share(visits - 1)


def test_odd_vectors_ties_and_small_tables(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(k, [1.0, 2.0]) for k in range(1, 41)] + [(20, [1.0, 2.0]), (50, [1.0]), (51, [-1.0, 0.0])]
    rows += [(60, None), (61, [0.0, 0.0]), (62, [nan, 1.0]), (63, [inf, 1.0]), (64, [None, 1.0]), (None, [9.0, 9.0]), (65, [])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, leaf int, id string")
    found = nearest.nearest_neighbours(table, table.where("vec_id in (20, 60, 61)"), k=30).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [k for k in range(1, 32) if k != 20] and {r.query_id for r in found} == {20}
    assert {r.score for r in found} == {5.0}
    few = nearest.nearest_neighbours(table, table.where("vec_id = 50"), k=60).orderBy("rank").collect()
    assert [r.vec_id for r in few] == [*range(1, 41), 51] and few[-1].score == -1.0
    none = table.limit(0)
    assert nearest.nearest_neighbours(none, none).count() == nearest.nearest_neighbours(table, none).count() == 0


def test_many_queries_walk_the_tree_in_bounded_memory():
    rng = np.random.default_rng(11)
    tree = nearest.Tree.fit(rng.normal(size=(3000, 6)).astype(np.float32), 90)
    queries = rng.normal(size=(6_000, 6)).astype(np.float32)
    tracemalloc.start()
    order = tree.visits(queries, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20
    assert (order[-1:] == tree.visits(queries[-1:], 3)).all() and (order[5000:5001] == tree.visits(queries[5000:5001], 3)).all()
