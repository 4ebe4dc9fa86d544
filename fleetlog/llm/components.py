"""Connected components of a table of links, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.llm.common import Scratch


def connected(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is
    its smallest node.

    Each round a node takes the smallest label among its neighbours and then
    that label's own label, so labels travel twice as far each time.  All
    steps are joins and combinable minimums: neither a component nor a hub
    with many links has to fit one task."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = scratch.save(both.where("a <> b").distinct())
    labels = scratch.save(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
        "node", F.least("node", "near").alias("component")))
    while True:
        near = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        taken = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("was"), F.least("component", "near").alias("label"))
        further = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        labels = scratch.save(taken.join(further, "label").select(
            "node", "was", F.least("label", "next").alias("component")))
        if labels.where("was <> component").isEmpty():
            return labels.select("node", "component")
