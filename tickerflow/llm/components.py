"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (``a long, b long``).

    ``component`` is the smallest node that links lead to. In each round every
    node joins its smallest neighbour, chains of such joins are shortened, and
    the links are rewritten between the merged nodes, until none is left. Each
    round at least halves the nodes that still have links. All state lies in
    tables on shared storage. Links with a null end count for nothing.
    """
    def between(pairs: DataFrame) -> DataFrame:
        return (pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                .distinct())

    links = stored(between(links), "links")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merged = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("into")), "merged")
        for _ in range(2):
            ahead = merged.select(F.col("a").alias("into"), F.col("into").alias("further"))
            merged = merged.join(ahead, "into").select("a", F.col("further").alias("into"))
        merged = stored(merged, "merged")
        renamed = merged.select(F.col("a").alias("b"), F.col("into").alias("to_b"))
        links = stored(between(links.join(merged, "a").join(renamed, "b")
                               .select(F.col("into").alias("a"), F.col("to_b").alias("b"))), "links")
        steps = merged.select(F.col("a").alias("component"), "into")
        labels = stored(labels.join(steps, "component", "left")
                        .select("node", F.coalesce("into", "component").alias("component")), "labels")
    return labels
