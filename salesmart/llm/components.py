"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.keys import stage


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) that is not its component's smallest node.

    Each round hangs neighbours on the smallest node they know, first the
    larger ones, then the smaller ones, until every component is one star.
    Rounds grow with the logarithm of a component's size. Every round is
    staged in the checkpoint folder, so a lost executor costs one round, and
    only a count and a checksum reach the driver.
    """
    links = stage(links.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct(), "links")
    before = _state(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        least = stage(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "large-star")
        links = both.join(least, "a").where("b > a").selectExpr("b a", "m b").distinct()
        links = stage(links, "links")
        least = stage(links.groupBy("a").agg(F.min("b").alias("m")), "small-star")
        moved = links.join(least, "a").where("b <> m").selectExpr("b a", "m b")
        links = stage(moved.union(least.selectExpr("a", "m b")).distinct(), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.selectExpr("a node", "b root")
