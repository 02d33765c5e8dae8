"""A seeded random weighted hierarchy, the workload the path-product methods are timed on.

Ids run from 1 to ``n``; each picks a parent uniformly among 1..n and a weight
``max(round(u, 2), 0.01)`` for a uniform ``u``; then every node on a cycle loses its
parent, which leaves a forest. Random numbers come from an MD5 hash of (seed, id, use),
so the graph depends only on ``n`` and ``seed``, not on how Spark splits the work, and
SQL engines with ``md5`` can draw the same graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.operators.hierarchy import break_cycles

_SPAN = 1 << 48


def _uniform(seed: int, use: str) -> Column:
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string"), F.lit(use)))
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("decimal(20,0)") / F.lit(_SPAN)


def random_edges(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """The raw random parent graph, cycles included."""
    ids = spark.range(1, n + 1)
    parent = (F.floor(_uniform(seed, "parent") * n) + 1).cast("bigint")
    weight = F.greatest(F.round(_uniform(seed, "yield"), 2), F.lit(0.01)).cast("decimal(3,2)")
    return ids.select(F.col("id"), parent.alias("prior_id"), weight.alias("yield"))


def random_hierarchy(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """A random forest of ``n`` nodes drawn from ``seed``."""
    return break_cycles(random_edges(spark, n, seed))
