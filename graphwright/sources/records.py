"""Saved results as delimited text.

Results are written as unquoted, header-less text lines whose fields are
joined by a separator (a tab by default). Reading splits each line on runs of
ASCII whitespace and casts the fields to the given schema, so results saved
by earlier runs, in one folder or several, read back as one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphwright.functions.text import tokens

PATH_SCHEMA = T.StructType(
    [
        T.StructField("src", T.StringType(), False),
        T.StructField("dst", T.StringType(), False),
        T.StructField("hops", T.IntegerType(), False),
    ]
)
DISTANCE_SCHEMA = T.StructType(
    [
        T.StructField("a", T.StringType(), False),
        T.StructField("b", T.StringType(), False),
        T.StructField("hops", T.IntegerType(), False),
    ]
)
WEDGE_SCHEMA = T.StructType(
    [
        T.StructField("a", T.StringType(), False),
        T.StructField("center", T.StringType(), False),
        T.StructField("b", T.StringType(), False),
    ]
)


def record_lines(df: DataFrame, sep: str = "\t") -> DataFrame:
    """One ``value`` string per row: the fields joined by ``sep``."""
    return df.select(F.concat_ws(sep, *[F.col(c).cast("string") for c in df.columns]).alias("value"))


def write_records(df: DataFrame, path: str, sep: str = "\t", single_file: bool = False, mode: str = "error") -> None:
    """Write ``df`` as unquoted delimited text lines under ``path``."""
    lines = record_lines(df, sep)
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode(mode).text(path)


def write_value(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write a one-row, one-column result as a single line of text."""
    write_records(df, path, single_file=True, mode=mode)


def read_records(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """Read saved records from one or several folders with ``schema``.

    Fields are whitespace-separated; a missing or unparsable field fails the
    read (ANSI casts), so a corrupt record never passes silently.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.schema("value string").text(paths)
    fields = tokens("value")
    cols = []
    for i, field in enumerate(schema.fields):
        v = F.element_at(fields, i + 1)
        if not isinstance(field.dataType, T.StringType):
            v = v.cast(field.dataType)
        cols.append(v.alias(field.name))
    return raw.where(F.size(fields) > 0).select(*cols)
