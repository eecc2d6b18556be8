"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; a component is named by its smallest node.

    Every round points each label at the smallest label next to it and follows the pointers to
    their ends, in doubling steps, until both ends of every edge agree. Self-loops and repeated edges do no harm.
    """
    edges = cut_lineage(edges.select("a", "b").distinct())
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = cut_lineage(nodes.withColumn("component", F.col("node")))
    while True:
        ends = (edges.join(labels.toDF("a", "x"), "a").join(labels.toDF("b", "y"), "b")
                .where("x <> y").select(F.greatest("x", "y").alias("label"), F.least("x", "y").alias("next")))
        lower = cut_lineage(ends.groupBy("label").agg(F.min("next").alias("next")))
        if lower.isEmpty():
            return labels
        while not lower.join(lower.toDF("next", "after"), "next").isEmpty():
            further = lower.toDF("next", "after")
            lower = cut_lineage(lower.join(further, "next", "left")
                                .select("label", F.coalesce("after", "next").alias("next")))
        labels = cut_lineage(labels.join(lower, labels["component"] == lower["label"], "left")
                             .select("node", F.coalesce("next", "component").alias("component")))
