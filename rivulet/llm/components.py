"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.texts import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable, for every node with an edge.

    ``edges`` has two comparable columns, ``a`` and ``b``. Each pass ties the
    neighbours of every node to the smallest of them, first the larger
    neighbours and then the smaller ones, until each component is a star
    around its smallest node; the number of passes grows with the logarithm of
    the longest path. Minima are combined before each shuffle, so a node with
    very many neighbours is no single task's burden.
    """
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                 F.least("a", "b").alias("b")).distinct(),
                    "components")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("n"), F.least("a", "low").alias("low"))
        large = both.join(smallest, F.col("a") == F.col("n")).where("b > a").select(
            F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "n")
        small = large.join(least, F.col("a") == F.col("n"))
        edges = written(small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select("n", "low")).where("a <> b").distinct(), "components")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
