"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.llm.common import kept


def _lowest(links: DataFrame) -> DataFrame:
    """(u, v, low) of links in both directions; low is the smallest of u and its neighbours."""
    both = links.union(links.select("v", "u"))
    low = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))
    return both.join(low, "u")


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node; root is the smallest node of its component.

    ``links`` has two columns of one orderable type.  In turn, each node's
    larger and smaller neighbours are linked to the smallest one, until every
    component is a star around its root.  Only minima are computed for a node,
    so one with many neighbours needs no large group.  Links with a null are
    ignored, and a node linked only to itself is not returned.
    """
    links = links.toDF("u", "v").where("u <> v").distinct()
    links, before = kept(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        larger = _lowest(links).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        down = larger.where("u <> v").distinct().select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        down = kept(down)
        low = down.groupBy("u").agg(F.min("v").alias("low"))
        smaller = down.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u <> v")
        links = kept(smaller.union(low.select("u", F.col("low").alias("v"))).distinct())
