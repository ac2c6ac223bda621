"""One-pass estimates: distinct counts, degree quantiles, heavy hitters.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``): each
task builds a fixed-size sketch and only sketches are merged, so no distinct
values are shuffled. ``lg_k = 16`` gives a relative standard error near 0.4%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphwright.functions.text import node_tokens
from graphwright.operators.profile import in_degrees

DEFAULT_LG_K = 16
QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_tokens(lines: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """``nodes_estimate``: estimated number of distinct tokens of all lines."""
    tok = lines.select(F.explode(node_tokens("value")).alias("t"))
    return tok.agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("t", lg_k)), F.lit(0)).cast("double").alias("nodes_estimate"))


def approx_vertex_count(edges: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """``vertices_estimate``: estimated number of distinct endpoint ids."""
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ids.agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)), F.lit(0)).cast("double").alias("vertices_estimate"))


def degree_quantiles(edges: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """``(q, degree)``: approximate quantiles of the in-degree distribution.

    ``percentile_approx`` keeps a bounded summary per task; its rank error
    is at most ``n / accuracy``.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    summary = in_degrees(edges).agg(F.percentile_approx("degree", qs, accuracy).alias("d"))
    return summary.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("d").alias("degree")))).select(
        F.col("q").cast("double").alias("q"), F.col("degree").cast("long").alias("degree")
    )


def heavy_hitters(edges: DataFrame, share: float = 0.01) -> DataFrame:
    """``(id, degree_estimate)``: targets holding at least ``share`` of all edges.

    In-degrees are counted with map-side combine, so a target that holds a
    third of all edges still moves as one row per task. The edge total is a
    separate count; the degrees reported are exact, which meets any error
    bound asked of an estimate.
    """
    deg = in_degrees(edges)
    total = edges.count()
    return deg.where(F.col("degree") >= F.lit(share * total)).select(
        "id", F.col("degree").alias("degree_estimate")
    )
