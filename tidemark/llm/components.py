"""Connected components of a graph of links, by alternating large-star and small-star rounds.

Each round points every node's neighbours at the smallest node known around it, until all links lead
straight to the smallest node of their component. Links stay distributed throughout; only two totals
per round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Links per partition. Rounds are many, and each of their shuffles writes files per partition it reads.
LINKS_PER_PARTITION = 500_000


def _downward(edges: DataFrame) -> DataFrame:
    return edges.where("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in links (a, b) but the smallest one of each component, its name.

    Repeated links, links to oneself and links in either direction are fine; null ends are ignored.
    """
    edges = _downward(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                      .where("a IS NOT NULL AND b IS NOT NULL")).checkpoint()
    before = None
    while True:
        totals = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if totals == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = totals
        edges = edges.coalesce(1 + totals[0] // LINKS_PER_PARTITION)
        around = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
        smallest = around.groupBy("node").agg(F.min("other").alias("smallest"))
        large = _downward(around.join(smallest, "node").where("other > node").select(
            F.col("other").alias("high"), F.least("node", "smallest").alias("low")))
        lowest = large.groupBy("high").agg(F.min("low").alias("lowest"))
        pointed = large.join(lowest, "high")
        edges = _downward(pointed.select(F.col("low").alias("high"), F.col("lowest").alias("low")).union(
            lowest.select("high", F.col("lowest").alias("low")))).checkpoint()
