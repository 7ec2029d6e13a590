"""Connected components of a large graph, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.tables import saved


def _starred(pairs: DataFrame, keep: str) -> DataFrame:
    """Point the neighbours of each ``a`` that ``keep`` selects at the least of
    them all. The least ones are written first: Spark splits a crowded ``a``
    only where both sides of the join are plain tables."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
    return pairs.join(saved(least, "least-neighbours"), F.col("a") == F.col("k")).filter(keep)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (long columns a, b): root is
    the smallest node that links lead to.

    Each round points every node's larger neighbours, then its smaller ones,
    at the smallest node next to it; rounds grow with the logarithm of a
    component's width. Only counts reach the driver.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _starred(both, "b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _starred(large, "true")
        edges = small.select("a", F.col("m").alias("b")).union(small.select(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = saved(edges.filter("a <> b").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct()
            )
        before = now
