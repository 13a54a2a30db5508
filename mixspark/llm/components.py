"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixspark.llm.common import stored


def _to_lowest(edges: DataFrame, name: str) -> DataFrame:
    """`edges` (a, b) with `low`, the smallest node among a and all its b.

    The lows are stored first, so that a node with very many edges meets them in
    a plain join, which adaptive execution can split.
    """
    low = stored(edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")), name)
    return edges.join(low, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """node, root for every node in `edges` (a, b: long); the root is the smallest node of the component.

    Alternates large-star and small-star steps until the edges form stars. Both
    keep the number of edges from growing, whatever the number of neighbours.
    """
    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_lowest(both, "large-star").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = stored(large.where("a <> b").distinct(), "edges")  # every edge points to the smaller node
        small = _to_lowest(down, "small-star")
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(small.select("a", F.col("low").alias("b")))
        edges = stored(small.where("a <> b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
