"""Positions in a total order, computed without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by Spark, each row gets its
index within its sorted partition, the (small) table of partition sizes is
turned into running offsets, and the offsets are joined back. The numbering
is fixed once by a reliable checkpoint, so a retried task cannot renumber.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphwright.session import cut_lineage

_PART = "_gw_part"
_MONO = "_gw_mono"
_BASE = "_gw_base"


def number_rows(
    df: DataFrame, order: list[Column | str], name: str = "position", within: str | None = None
) -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order``.

    ``order`` should be a total order (end it with a unique column) so that
    the numbering is deterministic. With ``within``, places restart at 1 for
    each value of that column, which then leads the sort, so all groups
    share one sort.
    """
    spark = df.sparkSession
    keys = ([F.col(within).asc()] if within else []) + list(order)
    tagged = (
        df.orderBy(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_MONO, F.monotonically_increasing_id())
    )
    tagged = cut_lineage(tagged)
    group = [within] if within else []
    # one row per (partition, group): bounded by partitions times groups
    stats = tagged.groupBy(_PART, *group).agg(F.count(F.lit(1)).alias("n"), F.min(_MONO).alias("first")).collect()
    stats = sorted(stats, key=lambda r: r[_PART])
    seen: dict = {}
    rows = []
    for r in stats:
        g = r[within] if within else None
        before = seen.get(g, 0)
        rows.append((r[_PART], g, before - r["first"]))
        seen[g] = before + r["n"]
    fields = [T.StructField(_PART, T.IntegerType(), False)]
    if within:
        fields.append(df.schema[within])
    fields.append(T.StructField(_BASE, T.LongType(), False))
    base = spark.createDataFrame([row if within else (row[0], row[2]) for row in rows], T.StructType(fields))
    return (
        tagged.join(F.broadcast(base), [_PART, *group])
        .withColumn(name, F.col(_BASE) + F.col(_MONO) + F.lit(1))
        .drop(_PART, _MONO, _BASE)
    )
