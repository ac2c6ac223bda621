"""Edge lists: lines of ``SRC DST`` text.

A line that splits on runs of ASCII whitespace into two or more tokens is one
edge: the first token is the source, the second the target, later tokens are
ignored. Ids stay exact strings ('01' is not '1', '#' is an id), and repeated
lines stay separate edges. A line with fewer than two tokens is malformed: by
default reading it fails; ``on_malformed='drop'`` skips it, and
:func:`split_edge_lines` sets such lines aside with their file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphwright.functions.text import first_token, second_token, token_count

MALFORMED_MODES = ("raise", "drop")


def parse_edges(lines: DataFrame, on_malformed: str = "raise") -> DataFrame:
    """``(src, dst, file_name)`` for every edge line of a raw line table."""
    if on_malformed not in MALFORMED_MODES:
        raise ValueError(f"on_malformed must be one of {MALFORMED_MODES}")
    src = first_token("value")
    dst = second_token("value")
    parsed = lines.select(src.alias("src"), dst.alias("dst"), F.col("file_name"))
    if on_malformed == "drop":
        return parsed.where(F.col("src") != "")
    message = F.concat(F.lit("malformed edge line (fewer than two tokens) in "), F.col("file_name"), F.lit(": "), F.col("value"))
    # a filter stays in the plan even when no column is read, so counting fails too
    return lines.where(F.when(src == "", F.raise_error(message).cast("boolean")).otherwise(F.lit(True))).select(
        src.alias("src"), dst.alias("dst"), F.col("file_name")
    )


def edges_of(lines: DataFrame) -> DataFrame:
    """Tolerant ``(src, dst)`` edge list, the input of the graph operators."""
    return parse_edges(lines, "drop").select("src", "dst")


def malformed_edge_lines(lines: DataFrame) -> DataFrame:
    """Lines with fewer than two tokens: ``file_name, value, tokens``."""
    return lines.where(first_token("value") == "").select(
        "file_name", "value", token_count("value").cast("int").alias("tokens")
    )


def split_edge_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges and the quarantined malformed lines, from one line table."""
    return parse_edges(lines, "drop"), malformed_edge_lines(lines)


def read_edge_list(spark, paths, on_malformed: str = "raise") -> DataFrame:
    """``(src, dst, file_name)`` from text files of ``SRC DST`` lines."""
    from graphwright.sources.lines import read_text_lines

    return parse_edges(read_text_lines(spark, paths), on_malformed)
