"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (``a``, ``b``) the smallest node it can reach.

    Returns ``node`` and ``root``, without the roots themselves. Each round links the
    larger neighbours of a node to its smallest one, then the smaller ones; rounds
    needed grow with the logarithm of the nodes. No node's edges meet in one task.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .distinct(), "links")
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")))
    before, now = None, links.agg(mark).first()[0]
    while now != before:
        both = links.union(links.select("root", "node"))
        low = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (both.join(low, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.least("low", "node").alias("root")).distinct())
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        links = stored(small.union(low).distinct(), "links")
        before, now = now, links.agg(mark).first()[0]
    return links
