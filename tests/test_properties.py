"""Operators agree with brute-force Python on small random graphs."""

from collections import Counter, deque

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from graphwright.operators import paths, profile

IDS = st.sampled_from(["1", "01", "2", "10", "9", "a-1", "A", "a", "b", "16777217"])
GRAPHS = st.lists(st.tuples(IDS, IDS), min_size=1, max_size=25)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def to_df(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string")


def neighbours(edges):
    nb = {}
    for s, d in edges:
        if s != d:
            nb.setdefault(s, set()).add(d)
            nb.setdefault(d, set()).add(s)
    return nb


def bfs_pairs(edges, limit):
    nb = neighbours(edges)
    out = {}
    for s in nb:
        dist, q = {s: 0}, deque([s])
        while q:
            u = q.popleft()
            if limit is not None and dist[u] == limit:
                continue
            for v in nb[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        for t, h in dist.items():
            if s < t:
                out[(s, t)] = h
    for s, d in edges:
        if s == d:
            out[(s, s)] = 1
    return out


@SETTINGS
@given(GRAPHS)
def test_degrees_sum_to_edge_count(spark, edges):
    df = to_df(spark, edges)
    out = profile.out_degrees(df).agg({"degree": "sum"}).first()[0]
    inn = profile.in_degrees(df).agg({"degree": "sum"}).first()[0]
    assert out == inn == len(edges)


@SETTINGS
@given(GRAPHS)
def test_distances_equal_breadth_first_search(spark, edges):
    df = to_df(spark, edges)
    got = {(r["a"], r["b"]): r["hops"] for r in paths.shortest_paths(df, 3).collect()}
    assert got == bfs_pairs(edges, 3)
    hist = Counter(bfs_pairs(edges, 8).values())
    assert {r["hops"]: r["pairs"] for r in paths.distance_histogram(df, 8).collect()} == dict(hist)


@SETTINGS
@given(GRAPHS)
def test_frontier_rounds_equal_repeated_extension(spark, edges):
    df = to_df(spark, edges)
    adj = paths.adjacency(df)
    rounds = [paths.symmetrize(df)]
    for _ in range(3):
        rounds.append(paths.extend_paths(rounds[-1], adj))
    brute = paths.min_distances(paths.union_paths(*rounds)).where("a < b")
    fast = paths.shortest_paths(df, 4).where("a < b")
    assert sorted(map(tuple, brute.collect())) == sorted(map(tuple, fast.collect()))


def test_grouped_positions_restart_per_group(spark):
    from pyspark.sql import functions as F

    from graphwright.operators.positions import number_rows

    base = spark.range(500).select(
        (F.col("id") % 3).cast("string").alias("g"), ((F.col("id") * 37) % 101).alias("v"), F.col("id")
    )
    for n in (1, 4, 9):
        got = number_rows(base.repartition(n), [F.col("v").desc(), F.col("id")], within="g").collect()
        for g in ("0", "1", "2"):
            rows = sorted((r for r in got if r["g"] == g), key=lambda r: r["position"])
            assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
            assert [(r["v"], r["id"]) for r in rows] == sorted(((r["v"], r["id"]) for r in rows), key=lambda t: (-t[0], t[1]))


def _python_pair(a: str, b: str) -> tuple[str, str]:
    import re

    def as_int(x):
        return int(x) if re.fullmatch(r"[+-]?[0-9]+", x) else None

    x, y = as_int(a), as_int(b)
    if x is not None and y is not None and x != y:
        return (a, b) if x < y else (b, a)
    # UTF-8 byte order equals code-point order
    return (a, b) if a <= b else (b, a)


NUMERIC_IDS = st.one_of(
    st.integers(min_value=-(10**45), max_value=10**45).map(str),
    st.tuples(st.sampled_from(["", "0", "00", "+", "-", "-0"]), st.integers(0, 10**20)).map(lambda t: t[0] + str(t[1])),
    st.sampled_from(["#", "shard", "user_mó3000772192", "16777216", "16777217", "1e5", "1.0"]),
)


@SETTINGS
@given(st.lists(st.tuples(NUMERIC_IDS, NUMERIC_IDS), min_size=1, max_size=30))
def test_numeric_pair_order_matches_python(spark, pairs):
    df = spark.createDataFrame(pairs, "src string, dst string")
    got = [tuple(r) for r in profile.canonical_pairs(df, "numeric").collect()]
    assert sorted(got) == sorted(_python_pair(a, b) for a, b in pairs)
