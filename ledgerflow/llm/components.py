"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node reachable.

    Every node repeatedly takes the smallest label among its neighbours and
    then that label's own label, so long chains shorten by half each time.
    Rows stay two numbers wide and each step is checkpointed; nothing is
    gathered per component.  Null ends and self-links are ignored.
    """
    links = links.where("a != b").select("a", "b")
    both = reliable_checkpoint(links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("label")).withColumnRenamed("a", "node")
    labels, total = reliable_checkpoint(labels), None
    while True:
        # Labels only ever fall, so an unchanged sum means that none has changed.
        now = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels.withColumnRenamed("label", "component")
        total = now
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        near = near.join(labels, near["a"] == labels["node"]).select("node", F.least("near", "label").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = reliable_checkpoint(near.join(jump, "label").select("node", F.least("label", "next").alias("label")))
