"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with its component: (id, root).

    ``root`` is the lowest id of the component. Each round links every node
    to the lowest one that it or a neighbour knows of, which shortens long
    paths by half, and ends when no label changed. A node's neighbours are
    never gathered; they are only aggregated.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.distinct().checkpoint()
    labels = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root")).withColumnRenamed("a", "id").checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").select(F.col("a").alias("id"), "root")
        # The root of a node's root is known too, and the node tells its root what it has learned.
        lower = near.unionByName(labels).groupBy("id").agg(F.min("root").alias("root"))
        jumped = lower.join(labels.select(F.col("id").alias("root"), F.col("root").alias("top")), "root").select(
            "id", "root", "top")
        told = jumped.select("id", F.least("root", "top").alias("root")).unionByName(
            labels.join(lower.withColumnRenamed("root", "low"), "id").select(F.col("root").alias("id"), F.col("low").alias("root")))
        following = told.groupBy("id").agg(F.min("root").alias("root")).join(
            labels.withColumnRenamed("root", "was"), "id").checkpoint()
        labels = following.select("id", "root")
        if not following.where("root <> was").take(1):
            return labels
