"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every end of a link (``a``, ``b``).

    Two steps take turns until nothing changes: each node tells its larger
    neighbours about its smallest one, then each node tells its smaller ones.
    A component of any shape ends as a star around its smallest node after a
    number of turns that grows with the logarithm of its size. Neighbours are
    never gathered in a list: the smallest one is an aggregate, stored before it
    is joined back so that a node with very many links can be split.
    """
    stars = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = cut_lineage(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")))
        large = cut_lineage(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), "low")
                            .distinct())
        least = cut_lineage(large.groupBy("a").agg(F.min("low").alias("least")))
        small = large.join(least, "a").select(F.col("low").alias("a"), F.col("least").alias("b"))
        stars = cut_lineage(small.where("a <> b")
                            .unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
