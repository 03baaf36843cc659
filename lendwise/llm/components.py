"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.session import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Give every node of ``links(a, b)`` the smallest node it is connected with: ``(node, component)``.

    Each pass points nodes at the smallest neighbour of a neighbour, first
    for larger and then for smaller neighbours, so chains shorten by halves
    and a few passes suffice. A pass is one aggregate with partial sums and one
    join, both of which split hot nodes; its result is written to the shared
    folder, so lineage stays short.
    """
    edges = materialize(spark, _downhill(links), "components")
    seen = None
    while seen != (state := _state(edges)):
        seen = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = _downhill(both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")))
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        joined = edges.join(least, "u")
        edges = _downhill(joined.select(F.col("v").alias("a"), F.col("m").alias("b"))
                          .union(least.select(F.col("u").alias("a"), F.col("m").alias("b"))))
        edges = materialize(spark, edges, "components")
    least = edges.groupBy("u").agg(F.min("v").alias("component"))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return least.withColumnRenamed("u", "node").union(roots)


def _downhill(links: DataFrame) -> DataFrame:
    """Distinct links as (u, v) with u > v; links of a node with itself go."""
    return links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
