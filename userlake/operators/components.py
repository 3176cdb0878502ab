"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlake.settle import settle


def _least_neighbour(links: DataFrame) -> DataFrame:
    """``links`` with the least ``b`` of each ``a`` as ``least``."""
    least = settle(links.groupBy("a").agg(F.min("b").alias("least")), "least")
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Maps each node of ``links`` (columns ``a`` and ``b`` of one orderable
    type) to the least node reachable from it: columns ``node`` and ``root``.

    Alternating star contraction: the larger neighbours of each node, then the
    smaller ones, are linked to its least neighbour, until every component is a
    star around its least node. No component is gathered in one task, and the
    number of passes grows with the logarithm of the longest path."""
    links = settle(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        small = _least_neighbour(settle(large.distinct(), "links"))
        links = settle(
            small.select("a", F.col("least").alias("b"))
            .unionByName(small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct(),
            "links",
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
