"""Graph profile: line, token, edge and vertex counts, degrees, friend pairs.

Inputs are raw line tables ``(file_name, value)`` or edge lists
``(src, dst)``. Every aggregate is a plain Spark aggregation, so partial
aggregation combines map-side before the shuffle; a hot vertex that holds a
large share of all edges is reduced to one row per map task before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphwright.functions.order import integer_parts, numeric_first_from_parts
from graphwright.functions.text import node_tokens
from graphwright.operators.positions import number_rows
from graphwright.sources.records import write_records


def count_edges(lines: DataFrame) -> DataFrame:
    """``edges``: every line counted, blanks, comments and repeats included.

    The edge-count job counts lines, not distinct or well-formed edges;
    :func:`count_distinct_edges` counts distinct edges. Always one row.
    """
    return lines.agg(F.count(F.lit(1)).alias("edges"))


def count_edges_by_file(lines: DataFrame) -> DataFrame:
    """``(file_name, lines)``: line count per input file; the counts sum to
    :func:`count_edges`."""
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))


count_lines = count_edges
count_lines_by_file = count_edges_by_file


def distinct_tokens(lines: DataFrame) -> DataFrame:
    """``token``: distinct whitespace-separated tokens from any position.

    The delimiters are space, tab, LF, CR and FF; third fields, comment words
    and junk lines all contribute tokens.
    """
    return lines.select(F.explode(node_tokens("value")).alias("token")).distinct()


def count_distinct_nodes(lines: DataFrame) -> DataFrame:
    """``nodes``: number of distinct tokens (0 for no tokens)."""
    return distinct_tokens(lines).agg(F.count(F.lit(1)).alias("nodes"))


count_distinct_tokens = count_distinct_nodes


def vertices(edges: DataFrame) -> DataFrame:
    """``id``: distinct ids among the two endpoint columns."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def count_vertices(edges: DataFrame) -> DataFrame:
    """``vertices``: number of distinct endpoint ids."""
    return vertices(edges).agg(F.count(F.lit(1)).alias("vertices"))


def count_distinct_edges(edges: DataFrame) -> DataFrame:
    """``edges``: number of distinct ordered (src, dst) pairs."""
    return edges.select("src", "dst").distinct().agg(F.count(F.lit(1)).alias("edges"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(id, degree)``: edges per source; repeats and loops count."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """``(id, degree)``: edges per target; repeats and loops count."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("degree"))


def degree_order() -> list:
    """Degree descending, then id ascending (byte order)."""
    return [F.col("degree").desc(), F.col("id").asc()]


def order_by_degree(degrees: DataFrame) -> DataFrame:
    """Degrees sorted by degree descending, then id ascending (byte order)."""
    return degrees.orderBy(*degree_order())


def rank_by_degree(degrees: DataFrame) -> DataFrame:
    """``(id, degree, position)`` with the 1-based place in degree order."""
    return number_rows(degrees, degree_order())


def degree_rankings(edges: DataFrame) -> DataFrame:
    """``(direction, id, degree, position)`` for 'out' and 'in' degrees.

    Both directions are numbered by one distributed sort; positions restart
    for each direction.
    """
    both = out_degrees(edges).select(F.lit("out").alias("direction"), "id", "degree").unionByName(
        in_degrees(edges).select(F.lit("in").alias("direction"), "id", "degree")
    )
    return number_rows(both, degree_order(), within="direction").select("direction", "id", "degree", "position")


def write_degree_ranking(degrees: DataFrame, path: str) -> None:
    """Write ``id<TAB>degree`` lines in degree order; the files follow each other by name."""
    write_records(order_by_degree(degrees).select("id", "degree"), path)


def top_in_degrees(edges: DataFrame, k: int = 100) -> DataFrame:
    """``(position, id, degree)``: the ``k`` most-followed vertices.

    Spark plans ``orderBy().limit(k)`` as a distributed top-k: each task keeps
    its best ``k`` rows, so only ``k`` rows per task move.
    """
    top = in_degrees(edges).orderBy(*degree_order()).limit(k)
    # numbering the k survivors in one task is bounded by k
    return top.select(
        F.row_number().over(Window.orderBy(*degree_order())).cast("long").alias("position"), "id", "degree"
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """``(direction, degree, vertices)``: how many vertices have each degree."""
    out_hist = out_degrees(edges).groupBy("degree").agg(F.count(F.lit(1)).alias("vertices"))
    in_hist = in_degrees(edges).groupBy("degree").agg(F.count(F.lit(1)).alias("vertices"))
    return out_hist.select(F.lit("out").alias("direction"), "degree", "vertices").unionByName(
        in_hist.select(F.lit("in").alias("direction"), "degree", "vertices")
    )


def canonical_pairs(edges: DataFrame, order: str = "numeric") -> DataFrame:
    """``(a, b)``: each edge with its smaller endpoint first, one row per edge.

    ``order='numeric'`` compares ids as exact decimal integers (string order
    when either is not an integer or both are numerically equal), as the
    friend-pair job does; ``order='string'`` compares UTF-8 bytes, as the
    distance and wedge jobs do.
    """
    s, d = F.col("src"), F.col("dst")
    if order == "numeric":
        parts = edges.select("src", "dst", *integer_parts(s, "_s"), *integer_parts(d, "_d"))
        first = numeric_first_from_parts(s, d, "_s", "_d")
        return parts.select(F.when(first, s).otherwise(d).alias("a"), F.when(first, d).otherwise(s).alias("b"))
    if order == "string":
        return edges.select(F.least(s, d).alias("a"), F.greatest(s, d).alias("b"))
    raise ValueError("order must be 'numeric' or 'string'")


def friend_pairs(edges: DataFrame) -> DataFrame:
    """``(a, b)``: numeric canonical pairs that come from two or more edges.

    A reciprocal follow, a repeated one-way line and a repeated loop all
    qualify. Sort with ``orderBy('a', 'b')`` for the written list.
    """
    return (
        canonical_pairs(edges, "numeric")
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("a", "b")
    )


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """``(a, b)``: pairs of different ids that follow each other both ways."""
    directed = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    return (
        canonical_pairs(directed, "numeric")
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == 2)
        .select("a", "b")
    )


def repeated_edges(edges: DataFrame) -> DataFrame:
    """``(src, dst, copies)``: directed edges on two or more lines."""
    return (
        edges.groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def self_loops(edges: DataFrame) -> DataFrame:
    """``(id, loops)``: vertices with loop edges and how many."""
    return (
        edges.where(F.col("src") == F.col("dst"))
        .groupBy(F.col("src").alias("id"))
        .agg(F.count(F.lit(1)).alias("loops"))
    )
