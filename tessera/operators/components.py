"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """Give every node of ``links(a, b)`` the smallest node it can reach: ``node, root``.

    Each round, all neighbours of a node that lie above it move to the smallest neighbour, first
    for larger and then for smaller ones, until every group is a star around its root. The number of rounds
    grows with the logarithm of the longest chain. Rounds are checkpointed, so a lost executor
    repeats one round at most. Nodes without a link to another one are left out."""
    checkpoint_dir(links.sparkSession)
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state, before = None, ()
    while state != before:
        before = state
        both = edges.unionAll(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        upper = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        nearest = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(nearest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = lower.unionAll(nearest).distinct().checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(edges.select("b", "b").distinct())
