"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.llm.tables import broadcast_if_small, stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); the smallest node names it.

    Each round takes the smallest label among a node's neighbours and then that label's own
    label, so long chains shorten quickly. Rounds are written to shared storage.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct()
    both = stored(both, "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(
            broadcast_if_small(labels.select(F.col("node").alias("b"), F.col("component").alias("near"))), "b"
        )
        near = near.groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        own = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        jump = broadcast_if_small(labels.select(F.col("node").alias("next"), F.col("component").alias("far")))
        labels = stored(own.join(jump, "next").select("node", "old", F.least("next", "far").alias("component")), "labels")
        if labels.where("old <> component").isEmpty():
            return labels.select("node", "component")
