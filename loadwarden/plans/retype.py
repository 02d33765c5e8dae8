"""Column retyping: convert one column of a table, only if no value would be lost, and
the type-consistency job that retypes minority columns to their name's usual type.

Parquet tables cannot change a column's type in place, so a retype writes the table
with the column converted as a new version and publishes it; the old version stays
readable until then, and a failed or lossy retype publishes nothing.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwarden.functions.columns import type_spec
from loadwarden.operators import catalog as cat
from loadwarden.plans.storage import TableStore

_BOUNDED_TEXT = re.compile(r"^\s*(?:var)?char\s*\(\s*(\d+)\s*\)\s*$", re.IGNORECASE)

REPORT_SCHEMA = (
    "table_name string, column_name string, old_type string, new_type string, rows bigint, "
    "lost_values bigint, status string, message string"
)


def conversion(column: str, old_type: T.DataType, new_type: str) -> tuple[Column, Column]:
    """The converted column and a flag that is true where a value would be lost.

    A value is lost if it cannot be converted, does not convert back to itself, or is
    longer than a bounded text type allows.
    """
    src = F.col(f"`{column}`")
    bounded = _BOUNDED_TEXT.match(new_type)
    target = "string" if bounded else new_type
    converted = src.try_cast(target)
    back = converted.try_cast(old_type)
    lost = src.isNotNull() & (converted.isNull() | back.isNull() | (back != src))
    if bounded:
        lost = lost | (src.isNotNull() & (F.length(converted) > int(bounded.group(1))))
    return converted, lost


@dataclass
class RetypeResult:
    table: str
    column: str
    old_type: str
    new_type: str
    rows: int
    lost: int
    status: str
    message: str | None = None

    def row(self):
        return (self.table, self.column, self.old_type, self.new_type, self.rows, self.lost, self.status, self.message)


def retype_column(store: TableStore, table: str, column: str, new_type: str) -> RetypeResult:
    """Publish ``table`` with ``column`` converted to ``new_type`` unless a value would be lost.

    The loss check is one aggregate over the table; an empty table changes its schema only.
    """
    old_type = "?"
    try:
        df = store.read(table)
        old = df.schema[column].dataType
        old_type = old.simpleString()
        converted, lost = conversion(column, old, new_type)
        stats = df.agg(F.count(F.lit(1)).alias("n"), F.sum(lost.cast("long")).alias("lost")).first()
        rows, n_lost = int(stats["n"]), int(stats["lost"] or 0)
        if n_lost:
            return RetypeResult(table, column, old_type, new_type, rows, n_lost, "kept", f"{n_lost} values would be lost")
        out = df.select(*[converted.alias(c) if c == column else F.col(f"`{c}`") for c in df.columns])
        store.replace(table, out)
        return RetypeResult(table, column, old_type, new_type, rows, 0, "retyped")
    except Exception as exc:
        return RetypeResult(table, column, old_type, new_type, 0, 0, "error", f"{type(exc).__name__}: {exc}")


def retype_report(spark: SparkSession, results: list[RetypeResult]) -> DataFrame:
    return spark.createDataFrame([r.row() for r in results], REPORT_SCHEMA)


DESCRIPTION = ("data_type", "data_length", "data_precision", "data_scale", "char_used")


def fix_type_issues(columns: DataFrame, objects: DataFrame, types: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The type-consistency job on an exported catalog.

    Returns the report (one row per user-table column whose type disagrees with its
    name's most-used type: ``retype`` to that type, or ``tie`` / ``custom_type`` left as
    is) and the catalog's columns with every ``retype`` applied: the column takes the
    type description of the most-used type's representative table.
    """
    user = cat.user_table_columns(columns, objects)
    usage = cat.type_usage(user)
    fixes = cat.column_fixes(usage, types)
    typed = user.withColumn("full_data_type", type_spec())
    reps = typed.groupBy("column_name", "full_data_type").agg(
        F.min_by(F.struct(*DESCRIPTION), F.struct("owner", "table_name")).alias("desc")
    )
    retypes = fixes.where(F.col("action") == "retype").join(
        reps.withColumnRenamed("full_data_type", "to_type"), ["column_name", "to_type"]
    ).select("owner", "table_name", "column_name", "desc")
    base = columns.select(*cat.COLUMN_FIELDS).distinct()
    j = base.join(retypes, ["owner", "table_name", "column_name"], "left")
    fixed = j.select(
        *[
            F.when(F.col("desc").isNotNull(), F.col(f"desc.{c}")).otherwise(F.col(c)).alias(c) if c in DESCRIPTION else F.col(c)
            for c in cat.COLUMN_FIELDS
        ]
    )
    report = fixes.withColumn("applied", F.col("action") == "retype")
    return report, fixed
