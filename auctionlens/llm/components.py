"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auctionlens.sources.workspace import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("root").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours, and the node, to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("root"))
    moved = links.join(least, "high").where("low <> root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.union(least.select("high", "root")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node but the components themselves; component is its smallest reachable node.

    `links` has two bigint columns whose names don't matter; direction,
    repeats and self-links have no effect.  Stars are contracted in turns
    until the table stops changing, each turn written to the shared folder;
    links never leave the executors.
    """
    a, b = links.columns
    now = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    seen = None
    while True:
        now = materialize(now, "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.toDF("node", "component")
        seen = state
        now = _small_star(_large_star(now))
