"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.common import stash


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``: the smallest node it reaches.

    Each round takes the smallest label among the neighbours and then the label's own label,
    so long chains shrink by halves. Every round is written out before the next one reads it.
    """
    both = stash(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct())
    labels = stash(both.groupBy("a").agg(F.min("b").alias("b"))
                   .select(F.col("a").alias("node"), F.least("a", "b").alias("component")))
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lowered = labels.join(near, F.col("node") == F.col("a"), "left").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("further"))
        step = stash(lowered.join(jump, F.col("component") == F.col("via"), "left").select(
            "node", "old", F.least("component", "further").alias("component")))
        labels = step.select("node", "component")
        if step.filter("component < old").isEmpty():
            return labels
