"""graphwright: batch graph analytics on Spark DataFrames.

The library reads graphs kept as raw text lines (edge lists, link lists and
title lists), and computes graph profiles (edge, vertex and degree counts,
friend pairs), hop distances and their histogram, wedges and triangles, and
PageRank with and without taxation, including a link-injection what-if.

Every operator is a function from DataFrames to a DataFrame, built from
Spark's own joins, aggregations and column expressions, so Catalyst plans
and distributes the work.
"""

__version__ = "0.1.0"
