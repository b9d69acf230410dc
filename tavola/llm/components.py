"""Connected components of a link table, without moving links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.scratch import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``node, component``: the smallest node that each linked node can reach.

    Each round gives a node the smallest label among its own and its
    neighbours', then lets it adopt the label of that label, so the distance
    that a label travels doubles. Nodes with many links are no hot spot:
    minima are taken before the shuffle. Null ends are ignored; an empty
    table gives an empty table.
    """
    links = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    edges = stored(links.select(F.col(a).alias("node"), F.col(b).alias("near"))
                   .union(links.select(F.col(b), F.col(a))).distinct())
    labels = stored(edges.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("component")))
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "near"), "near")
                .groupBy("node").agg(F.min("component").alias("offer")))
        better = labels.join(near, "node").select(
            "node", F.col("component").alias("was"), F.least("component", "offer").alias("component"))
        target = labels.select(F.col("node").alias("component"), F.col("component").alias("beyond"))
        jumped = stored(better.join(target, "component", "left").select(
            "node", "was", F.least("component", "beyond").alias("component")))
        changed = jumped.where(F.col("was") != F.col("component")).limit(1).count()
        labels = jumped.select("node", "component")
        if not changed:
            return labels
