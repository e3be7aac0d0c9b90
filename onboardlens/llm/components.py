"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onboardlens.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for the nodes of the links (a, b).

    ``component`` is the smallest node that links reach.  Each pass hangs every
    node on the smallest node near it, first for larger then for smaller
    neighbours, so the number of passes grows with the logarithm of a chain's
    length.  Passes end when they change nothing; every pass is checkpointed.
    Links with a null end and links of a node to itself say nothing and are
    left out.  Without links the result is empty.
    """
    checkpoint_root(edges.sparkSession)
    edges = (edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = (edges.join(lowest, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.*").where("a != b").distinct().checkpoint())
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if after == before:
            break
        before = after
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select(F.col("b"), F.col("b"))).distinct())
