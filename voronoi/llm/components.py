"""Connected components of a table of links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voronoi.llm.storage import stored


def connected_components(links: DataFrame, rounds: int | None = None) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is its smallest node.

    After a given number of ``rounds`` the search stops early. Nodes with the same ``component``
    are connected even then, but large components may still be in several parts.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then itself and its smaller neighbours to the smallest.
    Both keep the components and turn each into a star. The tables of links never
    grow, and each round is written to the shared folder. The smallest neighbour is found by an aggregate
    that combines before the shuffle, so a node with very many links is no hot spot.
    """
    links = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    for number in count(1):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")) \
            .select("a", F.least("a", "low").alias("low"))
        larger = stored(both.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").where("b > low").select(
            F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(smaller.unionByName(least.select("a", F.col("low").alias("b"))).distinct(),
                       "links")
        if number == rounds:
            break
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    pairs = F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("component")),
                    F.struct(F.col("b").alias("node"), F.col("b").alias("component")))
    return links.select(F.inline(pairs)).groupBy("node").agg(F.min("component").alias("component"))
