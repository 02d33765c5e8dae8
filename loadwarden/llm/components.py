"""Connected components of a graph given as links, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwarden.session import checkpoint


def _smallest(links: DataFrame) -> DataFrame:
    """Each end with all it links to and the smallest of these and itself."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return links.join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` (the smallest id it can reach) for every id in ``links`` (a, b).

    Links move to the smallest neighbour, alternately from both sides and from the larger side,
    until each id points to its root. A node with many links is an aggregate and a join key,
    never a collected group. An id linked only with itself is left out.
    """
    links = checkpoint(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        near = _smallest(links.where("a > b").distinct())
        links = near.select("a", F.col("least").alias("b")).union(near.select("b", "least")).where("a > b").distinct()
        links = checkpoint(links)
        after = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct()
            )
        before = after
