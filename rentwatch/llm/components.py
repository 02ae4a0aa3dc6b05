"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwatch.config import stored


def _state(links: DataFrame) -> tuple:
    """A fingerprint of the set of links: their number and the sum of their hashes."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a``, ``b``) is connected to.

    Returns ``node`` and ``component``, one row per node that has a link to another one. Links are
    rewired in two alternating steps until every node hangs on the smallest of its component: first
    the larger neighbours of a node are tied to its smallest neighbour, then the smaller ones. A
    step is a sum of minima and a join, so no task holds all links of a node.
    """
    links = stored(
        links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        small = small.select("a", F.col("low").alias("b")).unionByName(
            small.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        )
        links = stored(small.distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
