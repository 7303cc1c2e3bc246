"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.staging import settled


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node to the smaller one."""
    return links.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    ).distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """Label every node that has a link with the smallest node it is connected to.

    ``links`` has the long columns ``node`` and ``other``.  Returns ``node``
    and ``component``.

    Each round attaches all larger neighbours of a node to the smallest node
    next to it, then does the same with the smaller neighbours.  Chains
    shrink to stars in a number of rounds that grows with the logarithm of
    their length.  Links stay distributed; only a count and a checksum come
    to the driver.
    """
    links = settled(_downward(links))
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        larger = both.join(least, "node").where("other > node").select(
            F.col("other").alias("node"), F.col("least").alias("other")
        ).distinct()
        least = larger.groupBy("node").agg(F.min("other").alias("least"))
        smaller = larger.join(least, "node").where("other <> least").select(
            F.col("other").alias("node"), F.col("least").alias("other")
        )
        links = settled(_downward(smaller.unionByName(least.withColumnRenamed("least", "other"))))
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.withColumnRenamed("other", "component").unionByName(roots)
