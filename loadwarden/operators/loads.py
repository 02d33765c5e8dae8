"""Pure forms of the configuration-driven loads: each returns a table's new contents.

The writing forms in :mod:`loadwarden.plans.loads` publish these results and log them.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwarden.functions.columns import norm_name
from loadwarden.functions.ordering import with_positions, with_running_total
from loadwarden.schemas import CONFIG_COLUMNS

PURGE_OPERATORS = ("<", ">", "<=", ">=", "<>")


class LoadError(ValueError):
    """A load that cannot run as configured; nothing was changed."""


def conform(source: DataFrame, target_schema: T.StructType) -> DataFrame:
    """The source's columns that the target has, by name ignoring case, in target order.

    Extra source columns are dropped; a target column the source lacks fails the load.
    """
    by_name = {c.lower(): c for c in source.columns}
    missing = [f.name for f in target_schema.fields if f.name.lower() not in by_name]
    if missing:
        raise LoadError(f"source lacks target columns {missing}")
    out = []
    for f in target_schema.fields:
        src = by_name[f.name.lower()]
        col = F.col(f"`{src}`")
        if source.schema[src].dataType != f.dataType:
            col = col.cast(f.dataType)
        out.append(col.alias(f.name))
    return source.select(*out)


def load_refresh(target: DataFrame, source: DataFrame) -> DataFrame:
    """Refresh: the target's new contents are the source's rows, conformed."""
    return conform(source, target.schema)


def load_append(target: DataFrame, source: DataFrame) -> DataFrame:
    """Append: every target row plus every source row, no deduplication."""
    return target.unionByName(conform(source, target.schema))


def purge_condition(column: str, op: str, value: str | Column) -> Column:
    """``column op value``. The operator is one of five; a text value is a SQL literal or
    expression from the configuration, so it must come from a trusted table."""
    if op not in PURGE_OPERATORS:
        raise LoadError(f"purge operator {op!r} is not one of {PURGE_OPERATORS}")
    rhs = F.expr(value) if isinstance(value, str) else value
    lhs = F.col(f"`{column}`")
    return {
        "<": lhs < rhs, ">": lhs > rhs, "<=": lhs <= rhs, ">=": lhs >= rhs, "<>": lhs != rhs,
    }[op]


def kept_after_purge(target: DataFrame, column: str, op: str, value: str | Column) -> DataFrame:
    """Target rows that survive the purge; rows where the comparison is NULL survive."""
    return target.where(~F.coalesce(purge_condition(column, op, value), F.lit(False)))


def load_append_purge(target: DataFrame, source: DataFrame, column: str, op: str, value: str | Column) -> DataFrame:
    """Delete target rows matching ``column op value``, then append every source row;
    incoming rows that match the purge survive because the purge runs first."""
    return kept_after_purge(target, column, op, value).unionByName(conform(source, target.schema))


def purge_cutoff(as_of: _dt.datetime, days: float) -> _dt.datetime:
    """Midnight of the day ``ceil(days)`` days before ``as_of``."""
    if days <= 0:
        raise LoadError("retention days must be positive")
    day = as_of - _dt.timedelta(days=math.ceil(days))
    return day.replace(hour=0, minute=0, second=0, microsecond=0)


def purge_older_than(df: DataFrame, column: str, as_of: _dt.datetime, days: float = 100) -> DataFrame:
    """Rows at or after the cutoff, and rows whose time is NULL."""
    from loadwarden.operators.monitoring import ntz

    cutoff = purge_cutoff(as_of, days)
    c = F.col(column)
    return df.where(c.isNull() | (c >= ntz(cutoff)))


PLAN_ORDER = ("load_category", "load_order", "target_own", "target_obj")
PLAN_COLUMNS = (
    "load_category", "load_order", "target_own", "target_obj", "load_method", "source_db", "source_own", "source_obj",
)


def normalise_config(conf: DataFrame, keep_text: Sequence[str] = ()) -> DataFrame:
    """Config rows with text trimmed and upper-cased (except ``keep_text``); NULL stays NULL."""
    out = []
    for f in conf.schema.fields:
        if f.name in CONFIG_COLUMNS and isinstance(f.dataType, T.StringType) and f.name not in keep_text:
            out.append(norm_name(f.name).alias(f.name))
        else:
            out.append(F.col(f.name))
    return conf.select(*out)


def load_plan(
    conf: DataFrame, category: str | None = None, resume_at: int | None = None, keep_text: Sequence[str] = (),
) -> DataFrame:
    """Active configuration rows in the order a batch load runs them, numbered by ``step``.

    Sorted by category (NULL last), order, target, then the other columns; duplicates
    after normalisation count once; rows for one target twice both stay. Columns in
    ``keep_text`` stay as stored.
    """
    rows = normalise_config(conf.select(*CONFIG_COLUMNS), keep_text).distinct().where(F.col("is_active") == "Y")
    if category is not None:
        rows = rows.where(F.col("load_category") == category.strip(" ").upper())
    if resume_at is not None:
        rows = rows.where(F.col("load_order") >= F.lit(int(resume_at)))
    rest = [c for c in CONFIG_COLUMNS if c not in PLAN_ORDER]
    order = [F.col(c).asc_nulls_last() for c in (*PLAN_ORDER, *rest)]
    return with_positions(rows, order, "step").withColumn("step", F.col("step").cast("int"))


def load_plan_report(conf: DataFrame, category: str | None = None, resume_at: int | None = None) -> DataFrame:
    """The load plan's step, ordering and source columns."""
    return load_plan(conf, category, resume_at).select("step", *PLAN_COLUMNS)


def forecast_schedule(plan: DataFrame, stats: DataFrame) -> DataFrame:
    """When each step of a load plan starts and ends, in seconds from the start of the batch.

    Loads run one after another, each for the time that ``stats`` (load statistics) predicts for it;
    a load without a prediction counts as 0.
    """
    expected = stats.where(F.col("is_success") == "Y").select(
        F.col("load_owner").alias("target_own"), F.col("load_object").alias("target_obj"),
        F.col("pred_exec_time_sec").alias("expected_sec"),
    )
    steps = plan.select("step", "load_category", "target_own", "target_obj").join(expected, ["target_own", "target_obj"], "left")
    length = F.coalesce(F.col("expected_sec").cast("decimal(28,2)"), F.lit(0).cast("decimal(28,2)"))
    timed = with_running_total(steps, "step", length, "start")
    return timed.select(
        "step", "load_category", "target_own", "target_obj", "expected_sec",
        F.col("start").cast("double").alias("start_sec"), (F.col("start") + length).cast("double").alias("end_sec"),
    )
