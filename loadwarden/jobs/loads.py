"""Load-planning jobs over the configuration of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.functions.columns import norm_name, qualified_name
from loadwarden.jobs.monitoring import LOAD_STATS_SQL
from loadwarden.operators import loads as ops
from loadwarden.operators.monitoring import load_stats
from loadwarden.schemas import CONFIG_COLUMNS, LOAD_CONFIG
from loadwarden.session import as_of as _as_of
from loadwarden.sources.tables import read_table

_NORM = ", ".join(
    c if c == "load_order" else f"upper(trim({c})) AS {c}" for c in CONFIG_COLUMNS
)
_REST = [c for c in CONFIG_COLUMNS if c not in ops.PLAN_ORDER]

LOAD_PLAN_SQL = f"""
WITH n AS (SELECT DISTINCT {_NORM} FROM load_config)
SELECT CAST(row_number() OVER (ORDER BY {", ".join(c + " NULLS LAST" for c in (*ops.PLAN_ORDER, *_REST))}) AS INTEGER) AS step,
       {", ".join(ops.PLAN_COLUMNS)}
FROM n WHERE is_active = 'Y'
"""

FORECAST_BATCH_SCHEDULE_SQL = f"""
WITH plan AS ({LOAD_PLAN_SQL}), stats AS ({LOAD_STATS_SQL}), timed AS (
  SELECT plan.*, stats.pred_exec_time_sec AS expected_sec, CAST(coalesce(stats.pred_exec_time_sec, 0) AS DECIMAL(28,2)) AS length
  FROM plan LEFT JOIN stats ON load_owner = target_own AND load_object = target_obj AND is_success = 'Y'
)
SELECT step, load_category, target_own, target_obj, expected_sec,
       CAST(sum(length) OVER (ORDER BY step) - length AS DOUBLE) AS start_sec,
       CAST(sum(length) OVER (ORDER BY step) AS DOUBLE) AS end_sec
FROM timed
"""

CONFORM_TO_TARGET_SQL = f"SELECT {', '.join(CONFIG_COLUMNS)} FROM config_snapshots"


def load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active configuration rows in batch-load order, all categories, from the start."""
    return ops.load_plan_report(read_table(spark, data_dir, "load_config"))


def forecast_batch_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each target of the next batch load starts and ends, by the predicted durations."""
    stats = load_stats(read_table(spark, data_dir, "load_runs"), _as_of(spark))
    return ops.forecast_schedule(ops.load_plan(read_table(spark, data_dir, "load_config")), stats)


def conform_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configuration snapshots shaped to the configuration table's columns."""
    return ops.conform(read_table(spark, data_dir, "config_snapshots"), LOAD_CONFIG)


def source_catalog_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each configured source would be read: its qualified name, whether it is local or
    behind a link, and what the catalog says about it (VALID, INVALID or missing)."""
    conf = read_table(spark, data_dir, "load_config")
    objects = read_table(spark, data_dir, "catalog_objects")
    src = conf.select(
        norm_name("source_db").alias("source_db"), norm_name("source_own").alias("source_own"),
        norm_name("source_obj").alias("source_obj"),
    ).distinct()
    from loadwarden.operators.quality import _source_lookup

    look = _source_lookup(objects).select(
        F.col("owner").alias("l_own"), F.col("object_name").alias("l_obj"), F.col("link_prefix").alias("l_link"), "any_valid"
    )
    j = src.join(
        look,
        (src.source_own == look.l_own) & (src.source_obj == look.l_obj)
        & (F.coalesce(src.source_db, F.lit("")) == look.l_link),
        "left",
    )
    return j.select(
        "source_db", "source_own", "source_obj",
        qualified_name("source_own", "source_obj", "source_db").alias("source_name"),
        F.when(F.col("source_db").isNull(), F.lit("local")).otherwise(F.lit("link")).alias("access"),
        F.when(F.col("any_valid").isNull(), F.lit("missing")).when(F.col("any_valid"), F.lit("VALID"))
        .otherwise(F.lit("INVALID")).alias("catalog_status"),
    )
