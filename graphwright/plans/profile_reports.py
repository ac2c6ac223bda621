"""Profile reports of the follow graph, one function per report.

Each function takes a session and a data folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphwright.operators import communities, components, cores, profile, sketches
from graphwright.plans import tables
from graphwright.session import cut_lineage, scratch_path
from graphwright.sources.edges import malformed_edge_lines as _malformed, parse_edges
from graphwright.sources.titles import read_titles


def edge_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the follow edge list, blanks, comments and repeats included."""
    return profile.count_lines(tables.follow_lines(spark, folder))


def edges_and_vertices_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Line count per input file of the follow edge list."""
    return profile.count_lines_by_file(tables.follow_lines(spark, folder))


def distinct_node_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct whitespace-separated tokens from any position of any line."""
    return profile.count_distinct_tokens(tables.follow_lines(spark, folder))


def vertex_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ids among the two endpoint fields of the edges."""
    return profile.count_vertices(tables.follow_edges(spark, folder))


def vertex_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct vertex ids of the follow graph."""
    return profile.vertices(tables.follow_edges(spark, folder))


def distinct_edge_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct directed edges, repeated lines counted once."""
    return profile.count_distinct_edges(tables.follow_edges(spark, folder))


def parse_edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The edge table ``(src, dst, file_name)``; short lines set aside."""
    return parse_edges(tables.follow_lines(spark, folder), "drop")


def malformed_edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with fewer than two tokens, with file name and token count."""
    return _malformed(tables.follow_lines(spark, folder))


def degree_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Out- and in-degree rankings with 1-based positions."""
    return profile.degree_rankings(tables.follow_edges(spark, folder))


def written_degree_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Both degree rankings written as text, read back line by line in file order."""
    edges = tables.follow_edges(spark, folder)
    base = scratch_path(spark, "degrees")
    written = []
    for direction, degrees in (("out", profile.out_degrees(edges)), ("in", profile.in_degrees(edges))):
        profile.write_degree_ranking(degrees, f"{base}/{direction}")
        lines = read_titles(spark, f"{base}/{direction}")
        written.append(
            lines.select(F.lit(direction).alias("direction"), F.col("id").cast("long").alias("position"), F.col("title").alias("line"))
        )
    return written[0].unionByName(written[1])


def core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Core number of every vertex: high for densely knit accounts, not for merely popular ones."""
    return cores.core_numbers(tables.follow_edges(spark, folder))


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many vertices have each out-degree and each in-degree."""
    return profile.degree_distribution(tables.follow_edges(spark, folder))


def top_in_degree_100(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most-followed vertices."""
    return profile.top_in_degrees(tables.follow_edges(spark, folder), 100)


def friend_network(spark: SparkSession, folder: str) -> DataFrame:
    """Friend pairs (unordered pairs on two or more edge lines), sorted."""
    return profile.friend_pairs(tables.follow_edges(spark, folder)).orderBy("a", "b")


def reciprocal_friend_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of different ids that follow each other both ways."""
    return profile.reciprocal_pairs(tables.follow_edges(spark, folder))


def repeated_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Directed edges on two or more lines, with their multiplicity."""
    return profile.repeated_edges(tables.follow_edges(spark, folder))


def self_loop_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices that follow themselves and their number of loop lines."""
    return profile.self_loops(tables.follow_edges(spark, folder))


def numeric_canonical_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each edge with the numerically smaller id first."""
    return profile.canonical_pairs(tables.follow_edges(spark, folder), "numeric")


def string_canonical_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each edge with the smaller id in byte order first."""
    return profile.canonical_pairs(tables.follow_edges(spark, folder), "string")


def approx_distinct_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the distinct token count, in one pass."""
    return sketches.approx_distinct_tokens(tables.follow_lines(spark, folder))


def approx_vertex_count(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the vertex count, in one pass."""
    return sketches.approx_vertex_count(tables.follow_edges(spark, folder))


def approx_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50/90/99/99.9% quantiles of the in-degrees."""
    return sketches.degree_quantiles(tables.follow_edges(spark, folder))


def heavy_hitter_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Targets holding at least 1% of all follow edges."""
    return sketches.heavy_hitters(tables.follow_edges(spark, folder), 0.01)


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every vertex of the undirected follow graph, and how many vertices it holds."""
    found = components.connected_components(tables.follow_edges(spark, folder))
    sizes = cut_lineage(found.groupBy("component").agg(F.count("*").alias("vertices")))
    return found.join(sizes, "component").select("id", "component", "vertices")


def follow_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Community of every account of the follow graph, tied more closely inside than to the rest."""
    return communities.communities(tables.follow_edges(spark, folder))
