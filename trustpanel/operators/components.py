"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustpanel.session import materialize


def _smallest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.min("b").alias("low"))


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Each linked node and the smallest node it can reach: columns node, component.

    Alternates two steps until the links stay the same: every node's larger
    neighbours are tied to its smallest one, then its smaller neighbours are. What
    remains is a star around each component's smallest node. The number of rounds
    grows with the logarithm of the longest chain, links never grow in number
    beyond their start, and each step combines before it shuffles, so a node with
    very many links is no bottleneck. Links with a null end are ignored; links of a
    node to itself keep it as a component of its own.
    """
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    nodes = ends.where("a = b").select("a").distinct()
    # a is the larger end of each link.
    links = materialize(ends.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        wide = both.join(_smallest(both).select("a", F.least("low", "a").alias("low")), "a").where("b > a") \
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _smallest(wide)
        tight = wide.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .union(low.select("a", F.col("low").alias("b"))).distinct()
        links = materialize(tight)
        before, state = state, links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    own = links.select("b").union(nodes).distinct().join(links.select("a"), F.col("b") == F.col("a"), "left_anti")
    return stars.union(own.select(F.col("b").alias("node"), F.col("b").alias("component")))
