"""Connected components, strict reading and exact wedge counts."""

import random

import pytest

from conftest import lines_df
from graphwright.operators import profile
from graphwright.operators.components import connected_components
from graphwright.sources.edges import parse_edges
from graphwright.sources.links import parse_links


def test_components_of_a_chain_a_star_and_a_loop(spark):
    chain = [(f"c{k:03}", f"c{k + 1:03}") for k in range(60)]
    random.Random(4).shuffle(chain)
    rows = chain + [("s", f"t{k}") for k in range(40)] + [("o", "o"), ("t1", "s"), (None, "n")]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(rows, "src string, dst string")).collect()}
    assert len(found) == 61 + 41 + 1
    assert {found[f"c{k:03}"] for k in range(61)} == {"c000"} and found["t39"] == "s" and found["o"] == "o"


def test_no_edges_have_no_components(spark):
    assert connected_components(spark.createDataFrame([], "src string, dst string")).count() == 0


def test_strict_reading_fails_whatever_is_read(spark):
    # made-up lines, one of them deliberately malformed
    edges = parse_edges(lines_df(spark, "1 2\nalone"))
    links = parse_links(lines_df(spark, "1: 2\nalone"))
    for read in (edges.count, profile.in_degrees(edges).collect, links.count, links.select("targets").collect):
        with pytest.raises(Exception, match="malformed"):
            read()
