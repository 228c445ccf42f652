"""Connected components of an undirected graph as a few rounds of joins and minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlane.llm.tables import staged, tidy


@tidy
def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b): the smallest node it is connected with.

    Each round takes the smallest label among neighbours and then the label of that label, so long
    chains shrink fast. Labels are written out every round. No links give an empty result.
    """
    both = links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct()
    both = staged(both, "links")
    labels = staged(both.groupBy("a").agg(F.min("b").alias("b")).selectExpr(
        "a AS node", "least(a, b) AS component"), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(
            F.min("component").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.least("component", "near").alias("next"), "component")
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        new = staged(lower.join(jump, "next", "left").select(
            "node", F.coalesce(F.least("next", "beyond"), "next").alias("component"),
            F.col("component").alias("old")), "labels")
        labels = new.select("node", "component")
        if new.filter("component != old").isEmpty():
            return labels
