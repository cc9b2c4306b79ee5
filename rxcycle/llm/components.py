"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxcycle.workspace import checkpoint_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Nodes of the undirected edges ``a, b`` with the smallest node they reach: ``node, component``.

    Alternates two steps until nothing changes: every node hands its larger neighbours to the
    smallest node around it, then its smaller ones. The number of steps grows with the logarithm
    of the number of nodes, and no step gathers a node's neighbours in one place. Loops, repeated
    edges and edges with a null end add nothing.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    edges = edges.distinct().checkpoint()
    seen = None
    while True:
        ways = _both_ways(edges)
        least = ways.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        larger = (ways.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")))
        larger = larger.where("a <> b").distinct()
        root = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(root, "a").select(
            F.explode(F.array(F.struct(F.col("a"), F.col("root").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e"))
        edges = smaller.select("e.*").where("a <> b").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    pairs = edges.groupBy("a").agg(F.min("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.withColumnRenamed("a", "node").unionByName(roots)
