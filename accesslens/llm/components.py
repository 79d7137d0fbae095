"""Connected components of a graph given as pairs of 64-bit node numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.tables import kept


def _hung(edges: DataFrame, upward: bool) -> DataFrame:
    """Hangs the neighbours of every node on the smallest node around it: the
    larger neighbours if ``upward``, else the smaller ones and the node itself."""
    if upward:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = edges.join(least, "a")
    if upward:
        out = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``); a component
    is named after its smallest node.

    Alternates two star operations until each component is one star, which takes
    a number of rounds that grows with the logarithm of the component sizes. Each
    round is a grouped minimum and a join, written to the scratch folder."""
    edges = edges.where(F.col("a") != F.col("b")).select("a", "b").distinct()
    before = None
    while True:
        edges = kept(_hung(_hung(edges, upward=True), upward=False), "components")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
