"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.tables import store


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it can reach.

    Alternating stars: each node's neighbours are hooked to the smallest node
    in its neighbourhood, first the larger neighbours, then the smaller ones,
    until nothing changes; the number of steps grows with the logarithm of the
    longest path.  Minima are aggregates joined back, so that a node with very
    many neighbours is pre-aggregated and its join can be split.  Each step is
    a table under ``folder``.  Returns (node, component).
    """
    stars = store(
        edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("hub")).distinct(),
        f"{folder}/step-0",
    )
    before, step = None, 0
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "hub").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, step = state, step + 1
        both = stars.union(stars.select("hub", "node"))
        least = both.groupBy("node").agg(F.min("hub").alias("least"))
        larger = (
            both.join(least, "node").where("hub > node")
            .select(F.col("hub").alias("node"), F.least("least", "node").alias("hub")).distinct()
        )
        larger = store(larger, f"{folder}/step-{step}-larger")
        least = larger.groupBy("node").agg(F.min("hub").alias("least"))
        smaller = larger.join(least, "node").select(F.col("hub").alias("node"), F.col("least").alias("hub"))
        stars = store(
            smaller.union(least.toDF("node", "hub")).where("node != hub").distinct(),
            f"{folder}/step-{step}",
        )
    return stars.select("node", F.col("hub").alias("component")).union(stars.select("hub", "hub").distinct())
