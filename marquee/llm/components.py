"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.scratch import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (two columns of longs).

    Each round merges every node into its smallest neighbour, if that is smaller
    than itself, and keeps only links between what is left. A star around its
    smallest node takes one round. Node numbers should be hashes: then chains
    shrink by a constant share per round as well."""
    a, b = links.columns
    edges = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), "links")
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        merged = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                        .select("node", F.least("node", "b").alias("into")), "merged")
        rounds.append(merged)
        left = merged.select(F.col("node").alias("a"), F.col("into").alias("x"))
        right = merged.select(F.col("node").alias("b"), F.col("into").alias("y"))
        edges = stored(edges.join(left, "a").join(right, "b").where("x <> y")
                       .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = rounds[-1].select("node", F.col("into").alias("component"))
    for merged in reversed(rounds[:-1]):
        later = labels.select(F.col("node").alias("into"), "component")
        labels = merged.join(later, "into", "left").select("node", F.coalesce("component", "into").alias("component"))
    return labels
