"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach.

    edges: a and b, of one type that can be ordered; direction, repeats and loops don't matter.
    Returns node and component for every node of an edge. Each step takes the smallest label among
    a node's neighbours and then that label's own label, so that long chains halve with each step.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b")
    both = stored(both.distinct(), "edges")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).selectExpr("node", "least(node, b) AS component")
    labels, changed = stored(labels, "labels"), True
    while changed:
        near = both.join(labels.selectExpr("node AS b", "component"), "b").groupBy(F.col("a").alias("node"))
        best = labels.selectExpr("node", "component AS before").join(near.agg(F.min("component").alias("near")), "node")
        best = best.selectExpr("node", "before", "least(before, near) AS component")
        above = labels.selectExpr("node AS component", "component AS above")
        step = best.join(above, "component", "left").selectExpr("node", "before", "least(component, above) AS component")
        step = stored(step, "labels")
        changed = not step.where("component <> before").isEmpty()
        labels = step.select("node", "component")
    return labels
