"""Small hand-worked graphs with known results."""

import pytest
from conftest import edges_df, lines_df, links_df
from pyspark.sql import functions as F

from graphwright.operators import paths, profile
from graphwright.sources.edges import parse_edges

SOCIAL = "1 2 / 2 1 / 2 10 / 10 2 / 1 10 / 10 3 / 10 3 / 3 4 / 4 4 / 20 21 / 21 20"


@pytest.fixture(scope="module")
def social(spark):
    return edges_df(spark, SOCIAL)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_social_counts(social):
    assert profile.count_lines(social.select(F.lit("f").alias("file_name"), F.lit("x").alias("value"))).first()[0] == 11
    assert profile.count_vertices(social).first()[0] == 7
    assert paths.symmetrize(social).count() == 22


def test_social_degree_orders(social):
    out = profile.rank_by_degree(profile.out_degrees(social)).orderBy("position")
    assert rows(out, "id", "degree") == [("10", 3), ("1", 2), ("2", 2), ("20", 1), ("21", 1), ("3", 1), ("4", 1)]
    inn = profile.rank_by_degree(profile.in_degrees(social)).orderBy("position")
    assert rows(inn, "id", "degree") == [("10", 2), ("2", 2), ("3", 2), ("4", 2), ("1", 1), ("20", 1), ("21", 1)]
    assert rows(inn, "position") == [(i,) for i in range(1, 8)]


def test_social_friend_pairs_sorted_as_strings(social):
    pairs = profile.friend_pairs(social).orderBy("a", "b")
    assert rows(pairs, "a", "b") == [("1", "2"), ("2", "10"), ("20", "21"), ("3", "10")]


def test_social_distances(social):
    d = paths.shortest_paths(social, 8)
    by_hops = {}
    for a, b, h in rows(d, "a", "b", "hops"):
        by_hops.setdefault(h, set()).add((a, b))
    assert by_hops[1] == {("1", "10"), ("1", "2"), ("10", "2"), ("10", "3"), ("20", "21"), ("3", "4"), ("4", "4")}
    assert by_hops[2] == {("1", "3"), ("10", "4"), ("2", "3")}
    assert by_hops[3] == {("1", "4"), ("2", "4")}
    assert rows(paths.path_length_histogram(d), "hops", "pairs") == [(1, 7), (2, 3), (3, 2)]
    assert rows(paths.distance_histogram(social, 8), "hops", "pairs") == [(1, 7), (2, 3), (3, 2)]


def test_chain_stops_at_eight_hops(spark):
    chain = edges_df(spark, " / ".join(f"{i} {i + 1}" for i in range(1, 11)))
    hist = rows(paths.path_length_histogram(paths.shortest_paths(chain, 8)), "hops", "pairs")
    assert hist == [(1, 10), (2, 9), (3, 8), (4, 7), (5, 6), (6, 5), (7, 4), (8, 3)]
    full = rows(paths.path_length_histogram(paths.shortest_paths(chain, None)), "hops", "pairs")
    assert full[-2:] == [(9, 2), (10, 1)]


LINKS = "1: 2 3 / 2: 3 5 / 3: 1 / 4: 1 3"
EXPECTED = {
    # id: (one untaxed round, 25 untaxed, 25 taxed, 25 after a bomb on 3)
    "1": (0.375, 0.019643783569, 0.171091306002, 0.119798544237),
    "2": (0.125, 0.011102676392, 0.110241207205, 0.041388128157),
    "3": (0.375, 0.017377853394, 0.157109207014, 0.231172429400),
    "5": (0.125, 0.006275177002, 0.084367999810, 0.014298814424),
}


@pytest.fixture(scope="module")
def web(spark):
    return links_df(spark, LINKS)


def test_messy_text(spark):
    # made-up messy lines: a comment, a blank line, a tab, a third field, a double space, a leading zero
    lines = lines_df(spark, "# demo graph\n1 2\n\n2\t3\n3 4 99\n4  5\n01 1")
    assert profile.count_lines(lines).first()[0] == 7
    assert profile.count_distinct_tokens(lines).first()[0] == 10
    with pytest.raises(Exception, match="malformed edge line"):
        parse_edges(lines, "raise").collect()
    dropped = rows(parse_edges(lines, "drop"), "src", "dst")
    assert dropped == [("#", "demo"), ("1", "2"), ("2", "3"), ("3", "4"), ("4", "5"), ("01", "1")]


def test_order_by_degree_ties_by_id_bytes(spark):
    degrees = spark.createDataFrame([("2", 3), ("10", 3), ("9", 5), ("1", 1)], "id string, degree long")
    assert rows(profile.order_by_degree(degrees), "id") == [("9",), ("10",), ("2",), ("1",)]
