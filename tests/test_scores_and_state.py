"""Core numbers, hub scores, saved rounds of other input, and hand-worked link and friend reports."""

import random

import numpy as np
import pytest

from conftest import edges_df
from graphwright.operators import paths, profile


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def peeled(edges):
    """Core numbers by removing the least connected vertex again and again."""
    near = {v: set() for e in edges for v in e}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    core, level = {}, 0
    while near:
        v = min(near, key=lambda x: len(near[x]))
        level = max(level, len(near[v]))
        core[v] = level
        for other in near.pop(v):
            near[other].discard(v)
    return core


def test_saved_distances_respect_the_limit_and_the_input(spark, tmp_path):
    state = str(tmp_path / "state")
    chain = edges_df(spark, " / ".join(f"{k} {k + 1}" for k in range(1, 9)))
    whole = rows(paths.shortest_paths(chain, 8, state))
    assert rows(paths.shortest_paths(chain, 3, state)) == [r for r in whole if r[2] <= 3]
    with pytest.raises(ValueError, match="another run"):
        paths.shortest_paths(edges_df(spark, "1 2"), 8, state)


def test_distances_from_a_hub(spark):
    spokes = [("hub", f"s{k}") for k in range(50)] + [("s3", "far"), ("far", "farther"), ("x", "y")]
    found = dict(rows(paths.distances_from(spark.createDataFrame(spokes, "src string, dst string"), "hub", 2)))
    assert found == {f"s{k}": 1 for k in range(50)} | {"far": 2}


def test_hand_worked_friend_reports(spark):
    edges = edges_df(spark, "1 2 / 2 1 / 2 3 / 2 3 / 3 4 / 4 3 / 5 5 / 1 6 / 6 3")
    assert rows(profile.reciprocal_pairs(edges).select("a", "b")) == [("1", "2"), ("3", "4")]
    # 1 reaches 3 over both 2 and 6
    assert rows(paths.suggestions_for(edges, "1")) == [("3", 2)]
