"""Connected components of a graph of ids, by joins and groupings only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import stored

#: The links of an id are dealt to this many tasks, since one id may be linked to a large part of all others.
SHARES = 8


def _with_least(links: DataFrame, least: DataFrame) -> DataFrame:
    """``links`` with the smallest id ``m`` that their end ``a`` knows."""
    dealt = links.withColumn("share", F.pmod(F.xxhash64("b"), F.lit(SHARES)))
    copies = least.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))))
    return dealt.join(copies, ["a", "share"]).drop("share")


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in ``links`` (``a``, ``b``).

    Each round replaces the links of an id by links to the smallest id it knows:
    first those to larger ids, then those to smaller ones. Paths halve in length
    each time, and no id ever gathers the members of its component in one row.
    The rounds end when every link leads straight to a component's smallest id.
    """
    pairs = lambda a, b: F.struct(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = stored(links.select(pairs(F.col("a"), F.col("b")).alias("p")).select("p.*").where("a <> b").distinct(), "links")
    before = None
    while True:
        both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select("p.*")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        outward = _with_least(both.where("b > a"), least).select(F.col("b").alias("a"), F.col("m").alias("b"))
        outward = outward.where("a <> b").distinct()
        least = outward.groupBy("a").agg(F.min("b").alias("m"))
        inward = _with_least(outward, least).select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("p"))
        links = stored(inward.select("p.*").where("a <> b").distinct(), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == before:
            break
        before = state
    return links.groupBy("a").agg(F.min("b").alias("component")).select(F.col("a").alias("id"), "component").unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
