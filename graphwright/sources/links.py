"""Link lists: lines of ``SRC: T1 T2 ...`` text.

A line is valid when it contains ': ', the text before the first ': ' is not
empty after trimming ASCII whitespace, and the text after it holds at least
one token. The source is the trimmed text before the separator; the targets
are the tokens after it, in line order, repeats kept. Repeated valid lines
stay separate rows: a page on two lines has two rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwright.functions.text import tokens, trim_whitespace

SEPARATOR = ": "


def _parts() -> tuple[Column, Column, Column]:
    has_sep = F.instr(F.col("value"), SEPARATOR) > 0
    src = trim_whitespace(F.substring_index(F.col("value"), SEPARATOR, 1))
    after = F.expr("substr(value, instr(value, ': ') + 2)")
    return has_sep, src, tokens(after)


def _reason() -> Column:
    has_sep, src, targets = _parts()
    return (
        F.when(~has_sep, F.lit("no_separator"))
        .when(src == "", F.lit("no_source"))
        .when(F.size(targets) == 0, F.lit("no_targets"))
    )


def parse_links(lines: DataFrame, on_malformed: str = "raise") -> DataFrame:
    """``(src, targets)`` for every valid link line."""
    if on_malformed not in ("raise", "drop"):
        raise ValueError("on_malformed must be 'raise' or 'drop'")
    _, src, targets = _parts()
    reason = _reason()
    if on_malformed == "raise":
        message = F.concat(F.lit("malformed link line ("), reason, F.lit(") in "), F.col("file_name"), F.lit(": "), F.col("value"))
        # a filter stays in the plan even when no column is read, so counting fails too
        valid = lines.where(F.when(reason.isNotNull(), F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    else:
        valid = lines.where(reason.isNull())
    return valid.select(src.alias("src"), targets.alias("targets"))


def links_of(lines: DataFrame) -> DataFrame:
    """Tolerant ``(src, targets)`` table, the input of the ranking operators."""
    return parse_links(lines, "drop")


def malformed_link_lines(lines: DataFrame) -> DataFrame:
    """Invalid link lines with ``file_name, value, reason``.

    The reason is the first failing check: 'no_separator', 'no_source' or
    'no_targets'.
    """
    return lines.select("file_name", "value", _reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def split_link_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid links and the quarantined malformed lines (with file name)."""
    return parse_links(lines, "drop"), malformed_link_lines(lines)


def read_link_lists(spark, paths, on_malformed: str = "raise") -> DataFrame:
    """``(src, targets)`` from text files of ``SRC: T1 T2 ...`` lines."""
    from graphwright.sources.lines import read_text_lines

    return parse_links(read_text_lines(spark, paths), on_malformed)
