"""Connected components of a graph given as pairs of linked nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import materialize


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    Reads ``a`` and ``b``; a link counts in both directions. Returns ``node`` and
    ``root`` for every node that is not a root itself. Each round hangs the
    neighbours of every node onto its smallest neighbour, first the larger ones,
    then the smaller ones, until every component is a star around its smallest
    node; that takes about the logarithm of the longest chain in rounds. Minima
    are aggregated before the shuffle, and a node with very many neighbours is
    only a large join key, which Spark splits.
    """
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    stars = materialize(ordered.distinct())
    before = None
    while True:
        ways = stars.union(stars.select("root", "node"))
        least = ways.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        larger = ways.join(least, "node").where("root > node").select(F.col("root").alias("node"), "least")
        lowest = larger.groupBy("node").agg(F.min("least").alias("lowest"))
        smaller = larger.join(lowest, "node").select(
            F.explode(F.array("node", "least")).alias("node"), F.col("lowest").alias("root")
        )
        stars = materialize(smaller.where("node != root").distinct())
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before:
            return stars
        before = now
