"""Communities by modularity: local moves, then coarsening, in the manner of the Louvain method.

In each round half of the vertices, drawn anew, look at the communities of their
neighbours and join the one that raises modularity most. When moves hardly help any
more, every community becomes one vertex of a smaller graph and the moves start
again there. As vertices move at once, a community may fall apart; its pieces are
told apart at the end, which never lowers modularity.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphwright.operators.components import connected_components
from graphwright.operators.paths import simple_adjacency
from graphwright.session import cut_lineage

#: Rounds of moves on one level, and the least gain in modularity for which another round or level is worth while.
MOST_ROUNDS = 16
LEAST_GAIN = 0.01


def _with_groups(links: DataFrame, groups: DataFrame, end: str, name: str) -> DataFrame:
    return links.join(groups.select(F.col("id").alias(end), F.col("community").alias(name)), end)


def _modularity(links: DataFrame, groups: DataFrame, total: float) -> float:
    """Share of the weight inside communities, less the share to expect by chance."""
    ends = _with_groups(_with_groups(links, groups, "src", "a"), groups, "dst", "b")
    sums = ends.groupBy("a").agg(F.sum("weight").alias("degree"), F.sum(F.when(F.expr("a = b"), F.col("weight")).otherwise(0)).alias("inside"))
    return sums.agg(F.sum(F.col("inside") / total - (F.col("degree") / total) ** 2)).first()[0]


def _moved(links: DataFrame, degrees: DataFrame, groups: DataFrame, total: float, turn: int) -> DataFrame:
    """``(id, community)`` after the drawn vertices have joined their best neighbouring community."""
    members = groups.join(degrees, "id")
    sizes = members.groupBy("community").agg(F.sum("degree").alias("all"))
    drawn = members.where(F.pmod(F.xxhash64(F.lit(turn), "id"), F.lit(2)) == 0).withColumnRenamed("community", "own")
    # a vertex's links to itself go wherever it goes
    ties = _with_groups(links.where("src != dst"), groups, "dst", "community").groupBy(F.col("src").alias("id"), "community").agg(F.sum("weight").alias("tied"))
    # its own community counts as well, even without a link to it
    choices = ties.unionByName(drawn.select("id", F.col("own").alias("community"), F.lit(0.0).alias("tied")))
    choices = choices.groupBy("id", "community").agg(F.sum("tied").alias("tied")).join(drawn, "id").join(sizes, "community")
    others = F.col("all") - F.when(F.expr("community = own"), F.col("degree")).otherwise(0)
    gain = F.col("tied") - F.col("degree") * others / total
    best = choices.groupBy("id").agg(F.max_by("community", F.struct(gain, F.expr("community = own"), "community")).alias("to"))
    return groups.join(best, "id", "left").select("id", F.coalesce("to", "community").alias("community"))


def communities(edges: DataFrame) -> DataFrame:
    """``(id, community, vertices)`` for every end of an edge: its community's smallest id and its size.

    Directions, repeats and loops don't count. The members of a community are linked
    by paths inside it, so an id with loops only is alone. Edges with a null end are
    ignored; an empty table has no ids.
    """
    edges = edges.where("src is not null and dst is not null")
    vertices = cut_lineage(edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct())
    adj = cut_lineage(simple_adjacency(edges))
    links, found = adj.withColumn("weight", F.lit(1.0)), vertices.select("id", F.col("id").alias("community"))
    total, quality = float(adj.count()), None
    while total:
        links = links.repartition("src").persist(StorageLevel.MEMORY_AND_DISK)
        degrees = cut_lineage(links.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("degree")))
        groups = degrees.select("id", F.col("id").alias("community"))
        start = before = _modularity(links, groups, total)
        for turn in range(0, MOST_ROUNDS, 2):
            halves = _moved(links, degrees, groups, total, turn)
            groups = cut_lineage(_moved(links, degrees, cut_lineage(halves), total, turn + 1))
            quality = _modularity(links, groups, total)
            if quality - before < LEAST_GAIN:
                break
            before = quality
        further = groups.select(F.col("id").alias("community"), F.col("community").alias("to"))
        found = cut_lineage(found.join(further, "community", "left").select("id", F.coalesce("to", "community").alias("community")))
        ends = _with_groups(_with_groups(links, groups, "src", "a"), groups, "dst", "b")
        smaller = cut_lineage(ends.groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.sum("weight").alias("weight")))
        links.unpersist()
        links = smaller
        if quality - start < LEAST_GAIN:
            break
    # written out before they are compared, so that the comparison takes no part in the joins
    ends = cut_lineage(_with_groups(_with_groups(adj, found, "src", "a"), found, "dst", "b"))
    inside = ends.where("a = b").select("src", "dst")
    alone = vertices.select(F.col("id").alias("src"), F.col("id").alias("dst"))
    pieces = cut_lineage(connected_components(inside.unionByName(alone)))
    sizes = pieces.groupBy("component").agg(F.count(F.lit(1)).alias("vertices"))
    return pieces.join(sizes, "component").select("id", F.col("component").alias("community"), "vertices")
