"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.tables import stored


def _to_smallest(links: DataFrame, towards: str) -> DataFrame:
    """For every node, tie its neighbours to the smallest node around it.

    ``towards`` is "larger" to tie the neighbours larger than the node, or
    "smaller" to tie the node itself and those smaller.
    """
    if towards == "larger":
        pairs = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = pairs.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    tied = pairs.join(lowest, "a")
    if towards == "larger":
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest.select("a", F.col("m").alias("b")))
    return tied.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node of its component: (node, root).

    ``links`` has two long columns ``a`` and ``b``. Nodes are tied to ever
    smaller ones in alternating star steps until every component is one star,
    which takes a number of steps that grows with the logarithm of the longest
    chain. Each step works on at most as many links as there were at first.
    """
    links = stored(links.where("a <> b").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or now[0] == 0:
            return links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        state = now
        links = stored(_to_smallest(_to_smallest(links, "larger"), "smaller"), "links")
