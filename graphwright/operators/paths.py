"""Hop distances in the undirected view of an edge list.

The distance job treats every edge as undirected: ``symmetrize`` emits both
directions as one-hop path records, rounds extend the records by one
neighbour, and the least hop count per unordered pair is kept, up to a hop
limit (8 by default). A loop ``v v`` survives as the pair ``(v, v, 1)``.

``shortest_paths`` runs the rounds level by level: the pairs first reached in
round ``h`` are the extensions of round ``h - 1``'s new pairs that were not
already reached in rounds ``h - 1`` or ``h - 2`` (in an undirected graph an
extension can only be one or two hops short). Only the frontier is extended,
and each round's pairs are checkpointed, or saved in ``state_dir`` so that a
stopped run resumes after its last finished round.

For whole large graphs, where listing all pairs is quadratic,
``distance_histogram`` counts pairs exactly with bitsets of source blocks,
and ``approx_distance_histogram`` estimates them with HyperLogLog sketches
(HyperANF); neither lists pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphwright.operators.positions import number_rows
from graphwright.session import claim_state, commit_attempt, committed_units, cut_lineage, rows_identity

PATH_COLUMNS = ("src", "dst", "hops")


def symmetrize(edges: DataFrame) -> DataFrame:
    """``(src, dst, hops=1)``: exactly two records per edge, nothing merged."""
    both = F.array(
        F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return edges.select(F.inline(both)).withColumn("hops", F.lit(1))


def joined_pairs(edges: DataFrame) -> DataFrame:
    """``(u, v)``: each pair of ids that an edge joins in either direction, once, the smaller id first.

    The pairs are dealt out before repeats go. Most edges occur once, so a task that
    looked for repeats among the edges it reads would hold nearly all of them in memory.
    """
    turned = F.coalesce(F.col("src") > F.col("dst"), F.col("dst").isNull())
    pairs = edges.select(
        F.when(turned, F.col("dst")).otherwise(F.col("src")).alias("u"), F.when(turned, F.col("src")).otherwise(F.col("dst")).alias("v")
    )
    return pairs.repartition("u", "v").distinct()


def adjacency(edges: DataFrame) -> DataFrame:
    """``(src, dst)``: distinct pairs of both directions; a loop gives ``(v, v)``."""
    both = F.array(
        F.struct(F.col("u").alias("src"), F.col("v").alias("dst")),
        F.struct(F.col("v").alias("src"), F.col("u").alias("dst")),
    )
    return joined_pairs(edges).select(F.inline(F.array_distinct(both)))


def simple_adjacency(edges: DataFrame) -> DataFrame:
    """``(src, dst)``: distinct neighbour pairs of both directions, loops removed."""
    return adjacency(edges).where(F.col("src") != F.col("dst"))


def extend_paths(paths: DataFrame, adj: DataFrame) -> DataFrame:
    """One extension round: ``(s, m, h)`` becomes ``(s, n, h + 1)``.

    ``n`` ranges over the distinct neighbours of ``m`` other than ``s``. The
    result is a multiset: repeated records and different midpoints give
    repeated rows.
    """
    a = adj.select(F.col("src").alias("_m"), F.col("dst").alias("_n")).distinct()
    return (
        paths.join(a, paths["dst"] == a["_m"])
        .where(F.col("src") != F.col("_n"))
        .select("src", F.col("_n").alias("dst"), (F.col("hops") + 1).alias("hops"))
    )


def union_paths(*paths: DataFrame) -> DataFrame:
    """UNION ALL of path tables."""
    return reduce(DataFrame.unionByName, paths)


def min_distances(paths: DataFrame, both_directions: bool = False) -> DataFrame:
    """Least ``hops`` per unordered pair.

    One ``(a, b, hops)`` row per pair with ``a <= b``, or, with
    ``both_directions``, ``(src, dst, hops)`` rows in both directions.
    """
    best = paths.groupBy(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).agg(F.min("hops").alias("hops"))
    if not both_directions:
        return best
    mirrored = F.array(
        F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
        F.struct(F.col("b").alias("src"), F.col("a").alias("dst")),
    )
    return best.select(F.inline(F.array_distinct(mirrored)), "hops")


def path_length_histogram(distances: DataFrame) -> DataFrame:
    """``(hops, pairs)``: pair rows per distance, ascending."""
    return distances.groupBy("hops").agg(F.count(F.lit(1)).alias("pairs")).orderBy("hops")


_PAIR_SCHEMA = T.StructType(
    [T.StructField("src", T.StringType(), False), T.StructField("dst", T.StringType(), False)]
)


def _level_name(hops: int) -> str:
    return f"hops={hops:03d}"


def saved_levels(spark, state_dir: str) -> dict[int, str]:
    """``{hops: path}`` of the distance levels committed under ``state_dir``."""
    return {
        int(name[len("hops="):]): path
        for name, path in committed_units(spark, state_dir).items()
        if name.startswith("hops=")
    }


def distance_levels(edges: DataFrame, max_hops: int | None = 8, state_dir: str | None = None) -> DataFrame:
    """``(src, dst, hops)``: every ordered pair of different ids within the limit.

    Both directions of each pair are present, at their shortest distance.
    ``max_hops=None`` runs until no new pair appears. The number of pairs grows
    with the square of a component's size. With ``state_dir``, each finished
    level is saved there and a rerun continues after the last one; saved levels
    beyond the limit are left out, and levels of other edges are an error.
    """
    spark = edges.sparkSession
    adj = cut_lineage(simple_adjacency(edges))
    a = adj.select(F.col("src").alias("_m"), F.col("dst").alias("_n"))
    levels: dict[int, DataFrame] = {}
    start = 1
    if state_dir is not None:
        claim_state(spark, state_dir, {"neighbours": rows_identity(adj)[1]})
        saved = saved_levels(spark, state_dir)
        done = sorted(h for h in saved if max_hops is None or h <= max_hops)
        # resume needs consecutive finished levels from 1
        while done and done != list(range(1, done[-1] + 1)):
            done.pop()
        previous = {h: spark.read.schema(_PAIR_SCHEMA).parquet(saved[h]) for h in done}
        for h in done[-2:]:
            levels[h] = previous[h]
        start = done[-1] + 1 if done else 1
    else:
        previous = {}

    def save(h: int, df: DataFrame) -> DataFrame:
        if state_dir is None:
            return cut_lineage(df)
        return spark.read.schema(_PAIR_SCHEMA).parquet(commit_attempt(df, state_dir, _level_name(h)))

    h = start
    while max_hops is None or h <= max_hops:
        if h == 1:
            level = save(1, adj)
        else:
            frontier = levels[h - 1]
            seen = levels[h - 1] if h - 2 < 1 else levels[h - 1].unionByName(levels[h - 2])
            reached = (
                frontier.join(a, frontier["dst"] == a["_m"])
                .where(F.col("src") != F.col("_n"))
                .select("src", F.col("_n").alias("dst"))
                .distinct()
                .join(seen, ["src", "dst"], "left_anti")
            )
            level = save(h, reached)
        levels[h] = level
        previous[h] = level
        levels.pop(h - 2, None)
        if level.isEmpty():
            break
        h += 1
    parts = [df.withColumn("hops", F.lit(k)) for k, df in sorted(previous.items())]
    if not parts:
        return spark.createDataFrame([], "src string, dst string, hops int")
    return union_paths(*parts).select("src", "dst", F.col("hops").cast("int").alias("hops"))


def shortest_paths(edges: DataFrame, max_hops: int | None = 8, state_dir: str | None = None) -> DataFrame:
    """``(a, b, hops)``: one row per unordered pair within ``max_hops``, ``a < b``.

    Each id with a loop edge also has the row ``(v, v, 1)``. Farther and
    disconnected pairs are absent.
    """
    pairs = distance_levels(edges, max_hops, state_dir).where(F.col("src") < F.col("dst"))
    loops = (
        edges.where(F.col("src") == F.col("dst"))
        .select(F.col("src").alias("a"))
        .distinct()
        .select("a", F.col("a").alias("b"), F.lit(1).alias("hops"))
    )
    return pairs.select(F.col("src").alias("a"), F.col("dst").alias("b"), "hops").unionByName(loops)


#: Partitions that the neighbours of one vertex are dealt to.
NEIGHBOUR_PARTS = 8


def _dealt_adjacency(edges: DataFrame) -> DataFrame:
    """``(src, part, dst)`` kept in memory, hash-partitioned by source and part of its neighbours."""
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        simple_adjacency(edges)
        .withColumn("part", F.pmod(F.xxhash64("dst"), F.lit(NEIGHBOUR_PARTS)))
        .repartition(partitions, "src", "part")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )


def distances_from(edges: DataFrame, source: str, max_hops: int | None = 8) -> DataFrame:
    """``(id, hops)``: undirected hop distance from ``source`` to each reached id.

    The neighbours are partitioned once; each hop only sends the ids reached
    last to them. A hub's neighbours lie in several partitions, so every
    reached id goes to all parts of its neighbours.
    """
    spark = edges.sparkSession
    adj = _dealt_adjacency(edges)
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(NEIGHBOUR_PARTS - 1).cast("long")))
    levels: dict[int, DataFrame] = {0: spark.createDataFrame([(source,)], "id string")}
    found = []
    h = 1
    while max_hops is None or h <= max_hops:
        frontier = levels[h - 1]
        seen = levels[h - 1] if h < 2 else levels[h - 1].unionByName(levels[h - 2])
        reached = (
            frontier.select(F.col("id").alias("src"), parts.alias("part"))
            .join(adj, ["src", "part"])
            .select(F.col("dst").alias("id"))
            .distinct()
            .join(seen, "id", "left_anti")
        )
        reached = cut_lineage(reached)
        if reached.isEmpty():
            break
        levels[h] = reached
        levels.pop(h - 2, None)
        found.append(reached.withColumn("hops", F.lit(h)))
        h += 1
    adj.unpersist()
    if not found:
        return spark.createDataFrame([], "id string, hops int")
    return union_paths(*found).select("id", F.col("hops").cast("int").alias("hops"))


def suggestions_for(edges: DataFrame, vertex: str) -> DataFrame:
    """``(id, common)``: non-neighbours two hops from ``vertex`` with shared neighbours."""
    adj = simple_adjacency(edges)
    own = edges.where((F.col("src") == vertex) | (F.col("dst") == vertex))
    mine = simple_adjacency(own).where(F.col("src") == vertex).select(F.col("dst").alias("m"))
    two_hop = (
        mine.join(adj, mine["m"] == adj["src"])
        .select(F.col("dst").alias("id"))
        .where(F.col("id") != vertex)
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("common"))
    )
    return two_hop.join(mine.select(F.col("m").alias("id")), "id", "left_anti")


def indexed_adjacency(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Simple adjacency on dense integer ids, and the id table.

    Returns ``(src, dst)`` as 0-based longs for every neighbour pair of both
    directions (loops removed), and ``(id, idx)`` mapping each vertex to its
    index. Rounds that join the adjacency many times then hash and shuffle
    longs instead of strings.
    """
    adj = simple_adjacency(edges)
    ids = cut_lineage(
        number_rows(adj.select(F.col("src").alias("id")).distinct(), ["id"], "idx").select(
            "id", (F.col("idx") - 1).alias("idx")
        )
    )
    s = ids.select(F.col("id").alias("src"), F.col("idx").alias("s"))
    d = ids.select(F.col("id").alias("dst"), F.col("idx").alias("d"))
    indexed = cut_lineage(adj.join(s, "src").join(d, "dst").select(F.col("s").alias("src"), F.col("d").alias("dst")))
    return indexed, ids


def distance_histogram(edges: DataFrame, max_hops: int = 8) -> DataFrame:
    """``(hops, pairs)``: exact unordered pairs at each shortest distance.

    Sources are numbered densely and cut into 64-bit words. A sparse bitset
    row ``(word, id, bits)`` marks which sources of that word lie exactly at
    the current distance from ``id``; rows whose bits are all zero are never
    stored. A round joins the frontier rows to the adjacency, ORs the bits
    arriving at each (word, vertex) with Spark's ``bit_or`` aggregate
    (combined map-side) and clears the bits already seen in the two previous
    rounds (in an undirected graph a neighbour of a vertex at distance
    ``h - 1`` lies at ``h - 2``, ``h - 1`` or ``h``). Popcounts of the new
    bits give the histogram; each id with a loop adds one pair at distance 1.
    No pair is ever listed.
    """
    spark = edges.sparkSession
    loops = edges.where(F.col("src") == F.col("dst")).select("src").distinct().count()
    adj, ids = indexed_adjacency(edges)
    start = cut_lineage(
        ids.select(
            F.expr("CAST(idx DIV 64 AS BIGINT)").alias("word"),
            F.col("idx").alias("id"),
            F.expr("shiftleft(CAST(1 AS BIGINT), CAST(idx % 64 AS INT))").alias("bits"),
        )
    )
    prev2: DataFrame | None = None
    prev1 = start
    counts: list[tuple[int, int]] = []
    for h in range(1, max_hops + 1):
        spread = (
            prev1.join(adj, prev1["id"] == adj["src"])
            .groupBy("word", F.col("dst").alias("id"))
            .agg(F.bit_or("bits").alias("bits"))
        )
        fresh = F.col("bits")
        for k, old in enumerate([prev1, prev2]):
            if old is None:
                continue
            spread = spread.join(old.select("word", "id", F.col("bits").alias(f"_seen{k}")), ["word", "id"], "left")
            fresh = fresh.bitwiseAND(F.bitwise_not(F.coalesce(F.col(f"_seen{k}"), F.lit(0).cast("long"))))
        cur = cut_lineage(spread.select("word", "id", fresh.alias("bits")).where(F.col("bits") != 0))
        total = cur.agg(F.sum(F.bit_count("bits").cast("long"))).first()[0]
        if not total:
            break
        counts.append((h, int(total) // 2))
        prev2, prev1 = prev1, cur
    rows = [(h, n + (loops if h == 1 else 0)) for h, n in counts]
    if not counts and loops:
        rows = [(1, loops)]
    return spark.createDataFrame(rows, "hops int, pairs bigint")


def approx_distance_histogram(edges: DataFrame, max_hops: int = 8, lg_k: int = 12) -> DataFrame:
    """``(hops, pairs_within)``: estimated pairs joined within each hop limit.

    HyperANF on Spark's HyperLogLog sketches: each vertex holds a sketch of
    the ids within ``h`` hops; a round unions the neighbours' sketches
    (``hll_union_agg``, combined map-side). The estimate for ``h`` is
    ``(sum of estimates - |V|) / 2``, made non-decreasing in ``h``.
    """
    spark = edges.sparkSession
    adj, table = indexed_adjacency(edges)
    ids = table.select(F.col("idx").alias("id"))
    n = ids.count()
    closed = cut_lineage(adj.unionByName(ids.select(F.col("id").alias("src"), F.col("id").alias("dst"))))
    sketches = cut_lineage(ids.groupBy("id").agg(F.hll_sketch_agg("id", lg_k).alias("sk")))
    rows, best = [], 0.0
    for h in range(1, max_hops + 1):
        sketches = cut_lineage(
            closed.join(sketches, closed["src"] == sketches["id"])
            .groupBy(F.col("dst").alias("id"))
            .agg(F.hll_union_agg("sk", True).alias("sk"))
        )
        total = sketches.agg(F.sum(F.hll_sketch_estimate("sk"))).first()[0] or 0
        best = max(best, (float(total) - n) / 2.0)
        rows.append((h, best))
    return spark.createDataFrame(rows, "hops int, pairs_within double")
