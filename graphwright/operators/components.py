"""Connected components of an undirected graph by randomised contraction.

In each round every vertex joins the neighbour (or itself) that comes first in an
order drawn anew for the round, and the graph shrinks to the vertices that were
joined. A fresh order keeps long chains from needing long rounds: the expected
number of rounds grows with the logarithm of the number of vertices. Rounds only
join and aggregate, so a hub's edges are combined before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphwright.session import cut_lineage


def connected_components(
    edges: DataFrame, finish: Callable[[DataFrame], DataFrame] | None = None, finish_below: int = 0
) -> DataFrame:
    """``(id, component)`` for every vertex of ``edges(src, dst)``; the component is its smallest id.

    Loops and repeated edges do no harm; a vertex with loops only is its own
    component. Edges with a null end are ignored. A graph with fewer than
    ``finish_below`` edges left may be handed to ``finish``, which returns
    ``(id, root)`` for its vertices.
    """
    known = edges.where("src is not null and dst is not null")
    vertices = cut_lineage(known.select(F.explode(F.array("src", "dst")).alias("id")).distinct())
    left = cut_lineage(known.where("src != dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())
    rounds: list[DataFrame] = []
    while size := left.count():
        if finish and size < finish_below:
            rounds.append(cut_lineage(finish(left)))
            break
        turn = len(rounds)
        both = left.unionByName(left.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        place = lambda c, turn=turn: F.struct(F.xxhash64(F.lit(turn), c).alias("place"), F.col(c).alias("id"))
        first = both.groupBy("src").agg(F.min(place("dst")).alias("near"))
        joined = cut_lineage(first.select(F.col("src").alias("id"), F.least("near", place("src"))["id"].alias("root")))
        rounds.append(joined)
        for end in ("src", "dst"):
            left = left.join(joined.select(F.col("id").alias(end), F.col("root").alias("to")), end).drop(end).withColumnRenamed("to", end)
        left = cut_lineage(left.where("src != dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())
    roots = None
    for joined in reversed(rounds):
        if roots is None:
            roots = joined
            continue
        later = roots.select(F.col("id").alias("root"), F.col("root").alias("last"))
        roots = joined.join(later, "root", "left").select("id", F.coalesce("last", "root").alias("root"))
    if roots is None:
        return vertices.select("id", F.col("id").alias("component"))
    roots = cut_lineage(vertices.join(roots, "id", "left").select("id", F.coalesce("root", "id").alias("root")))
    least = cut_lineage(roots.groupBy("root").agg(F.min("id").alias("component")))
    return roots.join(least, "root").select("id", "component")
