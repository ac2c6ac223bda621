"""Estimates stay within their stated error of exact answers."""

import math

import pytest

from graphwright.operators import paths, profile, sketches
from graphwright.plans import tables


@pytest.fixture(scope="module", params=["tiny", "odd"])
def folder(request, tiny_dir, odd_dir):
    return tiny_dir if request.param == "tiny" else odd_dir


def rel(a, b):
    return abs(a - b) / max(abs(b), 1e-300)


def test_distinct_estimates(spark, folder):
    lines = tables.follow_lines(spark, folder)
    edges = tables.follow_edges(spark, folder)
    exact_tokens = profile.count_distinct_tokens(lines).first()[0]
    exact_vertices = profile.count_vertices(edges).first()[0]
    assert rel(sketches.approx_distinct_tokens(lines).first()[0], exact_tokens) <= 0.02
    assert rel(sketches.approx_vertex_count(edges).first()[0], exact_vertices) <= 0.02


def test_degree_quantiles_within_rank_error(spark, folder):
    edges = tables.follow_edges(spark, folder)
    degrees = sorted(r["degree"] for r in profile.in_degrees(edges).collect())
    n = len(degrees)
    for row in sketches.degree_quantiles(edges).collect():
        target = math.ceil(row["q"] * n)
        places = [i + 1 for i, d in enumerate(degrees) if d == row["degree"]]
        assert min(abs(p - target) for p in places) <= 0.01 * n


def test_heavy_hitters(spark, folder):
    edges = tables.follow_edges(spark, folder)
    total = edges.count()
    exact = {r["id"]: r["degree"] for r in profile.in_degrees(edges).collect()}
    got = {r["id"]: r["degree_estimate"] for r in sketches.heavy_hitters(edges).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * total} <= set(got)
    assert all(exact[k] >= 0.009 * total and abs(v - exact[k]) <= 0.001 * total for k, v in got.items())


def test_distance_histogram_estimate(spark, tiny_dir):
    edges = tables.follow_edges(spark, tiny_dir)
    exact = [tuple(r) for r in paths.distance_histogram(edges, 8).collect()]
    loops = profile.self_loops(edges).count()
    within, running = {}, 0
    for h in range(1, 9):
        running += dict(exact).get(h, 0) - (loops if h == 1 else 0)
        within[h] = running
    est = [tuple(r) for r in paths.approx_distance_histogram(edges, 8).collect()]
    assert [h for h, _ in est] == list(range(1, 9))
    assert all(b >= a for (_, a), (_, b) in zip(est, est[1:]))
    for h, v in est:
        assert rel(v, within[h]) <= 0.10


def test_exact_histogram_equals_breadth_first_search(spark, tiny_dir):
    from collections import Counter, deque

    edges = tables.follow_edges(spark, tiny_dir)
    pairs = [(r.src, r.dst) for r in edges.collect()]
    nb = {}
    for s, d in pairs:
        if s != d:
            nb.setdefault(s, set()).add(d)
            nb.setdefault(d, set()).add(s)
    hist = Counter()
    for s in nb:
        dist, q = {s: 0}, deque([s])
        while q:
            u = q.popleft()
            if dist[u] == 8:
                continue
            for v in nb[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        hist.update(h for t, h in dist.items() if s < t)
    hist[1] += len({s for s, d in pairs if s == d})
    got = {r["hops"]: r["pairs"] for r in paths.distance_histogram(edges, 8).collect()}
    assert got == dict(hist)
