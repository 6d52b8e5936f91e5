"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): component is its smallest reachable node.

    Each round hangs the larger neighbours of a node under its smallest neighbour, then does the same
    among the smaller ones.  The links are stars when a round changes nothing; rounds grow with the
    logarithm of the longest chain.  Every round is checkpointed.  Links with a null end are ignored.
    """
    ends = lambda a, b: (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    now = materialize(links.where("a <> b").select(*ends(F.col("a"), F.col("b"))).distinct())
    before = None
    while (state := _state(now)) != before:
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a and b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(*ends(F.col("b"), F.col("m"))).unionByName(
            least.select("a", F.col("m").alias("b")))
        now = materialize(small.distinct())
    roots = now.select(F.col("b").alias("node")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))


def _state(edges: DataFrame) -> tuple:
    """The number of links and an order-free checksum of them."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first())
