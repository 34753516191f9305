"""Connected components of a large set of links, as repeated joins on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node in ``links`` (columns ``a``, ``b``) to the smallest node it reaches.

    Returns ``node`` and ``component``; the smallest node of a component maps to itself.
    Each round links every node's neighbours to the smallest one around it, first the
    larger neighbours, then the smaller ones, until only stars are left.  The number of
    rounds grows with the logarithm of the longest chain.  No link set leaves the cluster.
    Links from a node to itself and repeated links change nothing.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(small.union(least).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))
