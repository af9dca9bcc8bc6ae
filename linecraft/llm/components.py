"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linecraft.session import write_intermediate


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``edges`` (columns ``a`` and ``b``).

    ``component`` is the smallest node reachable. Every round each node takes
    the smallest label around it and then the label of that label, so the
    number of rounds follows the logarithm of a chain's length. Neighbours are
    combined by a minimum before the shuffle, so a node with very many edges
    makes no long group. Each round is written to the shared checkpoint folder.
    No edges give an empty table.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
    both = write_intermediate(both.where("a <> b").distinct(), "edges")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    labels = labels.select("node", F.least("node", "low").alias("component"))
    labels = write_intermediate(labels, "components")
    while True:
        around = (
            both.join(labels, F.col("b") == F.col("node"))
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("low"))
        )
        lower = labels.join(around, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "low").alias("via")
        )
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("next"))
        after = lower.join(jump, "via", "left").select(
            "node", F.least("via", "next").alias("component"), "before"
        )
        seen = Observation(f"components-{uuid.uuid4().hex}")
        changed = F.count(F.when(F.col("component") != F.col("before"), 1)).alias("changed")
        labels = write_intermediate(after.observe(seen, changed).drop("before"), "components")
        if not seen.get["changed"]:
            return labels
