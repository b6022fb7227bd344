"""Connected components of a graph given as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label every vertex of the edges between ``a`` and ``b`` with the least vertex it is connected to.

    Each round links every vertex's greater neighbours, then its lesser ones, to the least vertex
    around it, which about halves the length of chains; it goes on until no edge changes. Rounds are
    aggregations and joins on the edge list, so no vertex' neighbours meet in one row, and each
    one's result is cut off from its lineage with ``checkpoint()``. Edges with a NULL are ignored.

    Returns (``vertex``, ``component``), one row for each vertex.
    """
    def tidy(e: DataFrame) -> DataFrame:
        return e.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()

    given = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u IS NOT NULL AND v IS NOT NULL").distinct().checkpoint()
    now, state = tidy(given).checkpoint(), None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        greater = tidy(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        least = greater.groupBy("u").agg(F.min("v").alias("m"))
        lesser = greater.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.withColumnRenamed("m", "v"))
        now = tidy(lesser).checkpoint()
        was, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == was:
            break
    vertices = given.select("u").union(given.select("v")).distinct()
    return vertices.join(now, "u", "left").select(F.col("u").alias("vertex"), F.coalesce("v", "u").alias("component"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every ``left`` vertex with the least ``left`` vertex of its connected component.

    Edges join ``left`` and ``right`` vertices. Returns (``left``, ``component``).
    """
    e = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).where("l IS NOT NULL AND r IS NOT NULL").distinct()
    hubs = e.groupBy("r").agg(F.min("l").alias("hub"))
    found = connected_components(e.join(hubs, "r"), "l", "hub")
    return found.select(F.col("vertex").alias(left), "component")
