"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is its smallest node.

    Alternates two steps until every component is a star around its smallest node. First each node
    hands its smallest neighbour to its larger ones, then to its smaller ones. Every step is one grouped
    minimum and one join, however large a component is; the number of steps grows with the logarithm
    of the longest path.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ends = both.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"))
        ends = stored(ends.select("*", F.least("a", "low").alias("m")), "neighbours")
        # In a star, the nodes with a smaller neighbour have no other.
        if not ends.where("low < a AND low < high").limit(1).count():
            return ends.select(F.col("a").alias("node"), F.col("m").alias("component"))
        handed = both.where("b > a").join(ends.select("a", "m"), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = handed.groupBy("a").agg(F.min("b").alias("m"))
        down = handed.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(down.unionByName(least.select("a", F.col("m").alias("b"))).where("a != b").distinct(), "components")
