"""Raw line tables.

Every graph input starts as a table of raw text lines with the file each
line came from: ``file_name string, value string``. Lines come either from
text files (one row per line) or from a Parquet table that already holds
them in that shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

TITLE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of the text files under ``paths``.

    ``file_name`` is the full path of the file. A trailing CR stays in the
    value, as does any other character; only LF ends a line.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.format("text").option("lineSep", "\n").load(paths)
    return raw.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value")
    )


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of raw lines with the explicit ``LINE_SCHEMA``."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_title_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of title lines (file_name, line_no, value)."""
    return spark.read.schema(TITLE_LINE_SCHEMA).parquet(path)
