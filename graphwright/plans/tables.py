"""Loading the line tables of one data folder.

A data folder holds Parquet tables of raw lines: ``follow_lines`` (the social
edge list), ``small_graph_lines`` (a small edge list for all-pairs
distances), ``link_lines`` (page out-links) and ``title_lines`` (page
titles). Paths are always arguments; nothing here names a fixed folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphwright.sources.edges import edges_of
from graphwright.sources.lines import read_line_table, read_title_table
from graphwright.sources.links import links_of
from graphwright.sources.titles import number_titles


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def follow_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_line_table(spark, table_path(folder, "follow_lines"))


def small_graph_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_line_table(spark, table_path(folder, "small_graph_lines"))


def link_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_line_table(spark, table_path(folder, "link_lines"))


def title_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_title_table(spark, table_path(folder, "title_lines"))


def follow_edges(spark: SparkSession, folder: str) -> DataFrame:
    """``(src, dst)`` of the follow graph, malformed lines skipped."""
    return edges_of(follow_lines(spark, folder))


def small_edges(spark: SparkSession, folder: str) -> DataFrame:
    """``(src, dst)`` of the small graph, malformed lines skipped."""
    return edges_of(small_graph_lines(spark, folder))


def links(spark: SparkSession, folder: str) -> DataFrame:
    """``(src, targets)`` of the valid link lines."""
    return links_of(link_lines(spark, folder))


def titles(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, title)``: titles with their line-number page ids."""
    return number_titles(title_lines(spark, folder))
