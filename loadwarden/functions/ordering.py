"""Global row positions without moving every row into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwarden.session import checkpoint as _cut

_SHIFT = 33


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in ``order``.

    A window ``row_number()`` with no partition would sort every row in one task. This
    range-partitions on the order instead, numbers rows within each sorted partition,
    and adds the row counts of the partitions before it; only the per-partition counts,
    one row per partition, pass through a single task. The order must be total for the
    result to be deterministic.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = _cut(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumns({
        "_part": F.shiftright(F.col("_mid"), _SHIFT),
        "_local": F.col("_mid").bitwiseAND(F.lit((1 << _SHIFT) - 1)),
    })
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local") + F.lit(1))
        .drop("_mid", "_part", "_local", "_before")
    )


def with_running_total(df: DataFrame, position: str, value: Column, name: str, block: int = 1 << 16) -> DataFrame:
    """Add the sum of ``value`` over all rows with a smaller ``position`` (1, 2, ... without gaps).

    Sums run within blocks of positions and then over the blocks, so no task sorts all rows.
    """
    rows = df.withColumns({"_block": F.floor((F.col(position) - 1) / block), "_value": value})
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("_block").agg(F.sum("_value").alias("_sum")).select("_block", F.sum("_sum").over(before).alias("_before"))
    inside = Window.partitionBy("_block").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum("_value").over(inside), F.lit(0)) + F.coalesce("_before", F.lit(0))
    return rows.join(F.broadcast(blocks), "_block").withColumn(name, total).drop("_block", "_value", "_before")
