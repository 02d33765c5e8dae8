"""Monitoring analytics over the run log, the error log and hourly metric samples.

How long does each load take, how long will the next one take, and how do the
database metrics move? Every operator here is a lazy DataFrame transformation; the
aggregations are plain ``groupBy`` aggregates with map-side partial aggregation, so a
target that owns a large share of the run log does not concentrate raw rows in one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwarden.functions.columns import SECONDS_TYPE, interval_seconds

RUN_GROUP = ("load_owner", "load_object", "is_success")
TARGET = ("load_owner", "load_object")


def ntz(value: _dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal, free of any session time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def with_seconds(runs: DataFrame, source: str = "elapsed_time", out: str = "elapsed_sec") -> DataFrame:
    """Add the run duration in seconds, parsed from the interval text, unless already present."""
    if out in runs.columns:
        return runs
    return runs.withColumn(out, interval_seconds(source))


def elapsed_seconds(runs: DataFrame) -> DataFrame:
    """Each run with its duration text and the same duration as ``decimal(20,6)`` seconds."""
    return runs.select(
        "load_inst", "load_owner", "load_object", "elapsed_time",
        interval_seconds("elapsed_time").alias("elapsed_sec"),
    )


def _age_seconds(as_of: _dt.datetime | str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col("load_inst"), ntz(as_of)) / F.lit(1_000_000.0)


def run_aggregates(runs: DataFrame, as_of: _dt.datetime | str, keys: Sequence[str] = RUN_GROUP) -> DataFrame:
    """Per-group running totals from which every load statistic is finished.

    Works on a batch or a streaming DataFrame: only non-distinct aggregates are used,
    so Structured Streaming can keep them as state.
    """
    runs = with_seconds(runs)
    dur = F.col("elapsed_sec")
    has_dur = dur.isNotNull()
    rate = F.when(has_dur & (dur != 0), (F.col("num_inserted") + F.col("num_deleted")) / dur)
    x = F.when(has_dur, _age_seconds(as_of))
    y = dur.cast("double")
    return runs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_entries"),
        F.sum(F.col("num_inserted").cast("decimal(38,0)")).alias("sum_inserted"),
        F.count("num_inserted").alias("cnt_inserted"),
        F.sum(F.col("num_deleted").cast("decimal(38,0)")).alias("sum_deleted"),
        F.count("num_deleted").alias("cnt_deleted"),
        F.count(dur).alias("n_points"),
        F.min(dur).alias("min_sec"),
        F.max(dur).alias("max_sec"),
        F.avg(dur).alias("avg_sec"),
        F.stddev_samp(dur).alias("std_sec"),
        F.avg(rate).alias("avg_rate"),
        F.min(x).alias("min_age"),
        F.max(x).alias("max_age"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"),
        F.max(F.when(F.col("is_success") == "Y", F.col("load_inst"))).alias("last_success"),
    )


def _ceil_div(total: str, count: str) -> Column:
    t, c = F.col(total), F.col(count).cast("decimal(38,0)")
    q = F.expr(f"{total} div {count}")
    r = t - q.cast("decimal(38,0)") * c
    return F.when(F.col(count) > 0, q + F.when(r > 0, 1).otherwise(0)).cast("bigint")


def _r2(c: str) -> Column:
    return F.round(F.col(c), 2).cast("double")


def _prediction(avg_sec: Column) -> Column:
    spread = F.col("min_age") < F.col("max_age")
    intercept = F.round(F.col("intercept"), 2)
    return F.when(
        F.col("is_success") == "Y",
        F.when(spread & (intercept > 0), intercept).otherwise(avg_sec),
    ).cast("double")


def finish_load_stats(agg: DataFrame, keys: Sequence[str] = RUN_GROUP, extra: Sequence[Column] = ()) -> DataFrame:
    """Turn :func:`run_aggregates` totals into the published load statistics, plus any
    ``extra`` columns computed from the same totals."""
    avg_sec = _r2("avg_sec")
    return agg.select(
        *keys,
        F.col("num_entries").cast("bigint").alias("num_entries"),
        _ceil_div("sum_inserted", "cnt_inserted").alias("avg_num_rows_inserted"),
        _ceil_div("sum_deleted", "cnt_deleted").alias("avg_num_rows_deleted"),
        _r2("min_sec").alias("min_elapsed_time_sec"),
        avg_sec.alias("avg_elapsed_time_sec"),
        _r2("max_sec").alias("max_elapsed_time_sec"),
        F.when(F.col("n_points") == 1, F.lit(0.0)).otherwise(_r2("std_sec")).alias("std_elapsed_time_sec"),
        _prediction(avg_sec).alias("pred_exec_time_sec"),
        _r2("avg_rate").alias("avg_rows_per_sec"),
        *extra,
    )


def load_stats(runs: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """Per (owner, object, outcome): run count, mean rows moved, duration spread and prediction.

    The prediction regresses duration on the run's age, so the intercept is the duration
    expected for a run started at ``as_of``; a non-positive intercept falls back to the mean.
    """
    return finish_load_stats(run_aggregates(runs, as_of))


def duration_trend(runs: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """Least-squares fit of duration on age per group, with the prediction load_stats uses.

    Slope, intercept and fit are NULL unless the ages take at least two values."""
    agg = run_aggregates(runs, as_of)
    spread = F.col("min_age") < F.col("max_age")
    return agg.select(
        *RUN_GROUP,
        F.col("n_points").cast("bigint").alias("n_points"),
        F.when(spread, F.col("slope")).alias("slope"),
        F.when(spread, F.col("intercept")).alias("intercept"),
        F.when(spread, F.col("r2")).alias("r2"),
        _prediction(_r2("avg_sec")).alias("prediction"),
    )


def success_stats(runs: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """load_stats of the successful group only, plus the last successful start, per target.

    Filtering on the outcome first lets the scan skip failed runs.
    """
    ok = runs.where(F.col("is_success") == "Y")
    agg = run_aggregates(ok, as_of)
    return finish_load_stats(agg, extra=[F.col("last_success").alias("last_successful_load")]).drop("is_success")


def latest_durations(runs: DataFrame, n: int = 5) -> DataFrame:
    """Durations of each target's ``n`` latest successful runs as columns, newest first.

    ``row_number`` with ``rn <= n`` plans as a window group limit, which keeps at most
    ``n`` rows per target in each task before the shuffle, so a hot target stays cheap.
    """
    ok = with_seconds(runs).where(F.col("is_success") == "Y")
    w = Window.partitionBy(*TARGET).orderBy(F.col("load_inst").desc(), F.col("elapsed_sec").desc_nulls_last())
    ranked = ok.select(*TARGET, "elapsed_sec", F.row_number().over(w).alias("rn")).where(F.col("rn") <= n)
    return ranked.groupBy(*TARGET).agg(
        *[F.max(F.when(F.col("rn") == i, F.col("elapsed_sec"))).cast(SECONDS_TYPE).alias(f"elapsed_time_sec_{i}")
          for i in range(1, n + 1)]
    )


def load_history(conf: DataFrame, runs: DataFrame, changes: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """Every distinct config row with its last success, typical durations and last change.

    Each log is aggregated to one row per target before any join, so the joins stay at
    config size however long the logs grow. Never-loaded targets keep NULLs.
    """
    from loadwarden.functions.columns import norm_name
    from loadwarden.schemas import CONFIG_COLUMNS

    cfg = conf.select(*CONFIG_COLUMNS).distinct().withColumns(
        {"_own": norm_name("target_own"), "_obj": norm_name("target_obj")}
    )
    ok = success_stats(runs, as_of).select(
        F.col("load_owner").alias("_own"), F.col("load_object").alias("_obj"),
        "last_successful_load", "avg_elapsed_time_sec", "pred_exec_time_sec",
        "avg_num_rows_inserted", "avg_num_rows_deleted",
    )
    changed = changes.groupBy(
        norm_name("target_own").alias("_own"), norm_name("target_obj").alias("_obj")
    ).agg(F.max("modified_on").alias("last_modified"))
    return (
        cfg.join(ok, ["_own", "_obj"], "left")
        .join(changed, ["_own", "_obj"], "left")
        .select(*CONFIG_COLUMNS, "last_successful_load", "avg_elapsed_time_sec", "pred_exec_time_sec",
                "avg_num_rows_inserted", "avg_num_rows_deleted", "last_modified")
    )


RECENT_CONFIG = (
    "source_db", "source_own", "source_obj", "target_own", "target_obj", "load_order", "load_method",
    "load_category",
)


def recent_loads(conf: DataFrame, runs: DataFrame, as_of: _dt.datetime | str, n: int = 5) -> DataFrame:
    """Per configured target that has loaded: last success, duration range, prediction and
    its ``n`` latest successful durations."""
    from loadwarden.functions.columns import norm_name

    cfg = conf.select(
        *[norm_name(c).alias(c) if c != "load_order" else F.col(c) for c in RECENT_CONFIG]
    ).distinct()
    runs = with_seconds(runs)
    ok = success_stats(runs, as_of)
    last = latest_durations(runs, n)
    return (
        cfg.join(ok, (cfg.target_own == ok.load_owner) & (cfg.target_obj == ok.load_object))
        .join(last, ["load_owner", "load_object"])
        .select(
            *RECENT_CONFIG, "last_successful_load", "min_elapsed_time_sec", "max_elapsed_time_sec",
            "avg_elapsed_time_sec", "pred_exec_time_sec", *[f"elapsed_time_sec_{i}" for i in range(1, n + 1)],
        )
    )


def recent_errors(errors: DataFrame, as_of: _dt.datetime | str, window: _dt.timedelta = _dt.timedelta(hours=1)) -> DataFrame:
    """Error rows logged at or after ``as_of - window``, newest first. There is no upper bound."""
    start = (as_of if isinstance(as_of, _dt.datetime) else _dt.datetime.fromisoformat(str(as_of))) - window
    return errors.where(F.col("created_on") >= ntz(start)).orderBy(F.col("created_on").desc())


def duration_percentiles(runs: DataFrame, quantiles: Sequence[float] = (0.5, 0.95), accuracy: int = 10000) -> DataFrame:
    """Approximate duration quantiles of successful runs per target.

    ``percentile_approx`` keeps a mergeable sketch per group, so partial sketches are
    combined after the shuffle instead of sorting each target's runs in one task.
    Rank error is at most ``runs / accuracy``.
    """
    ok = with_seconds(runs).where((F.col("is_success") == "Y") & F.col("elapsed_sec").isNotNull())
    qs = F.percentile_approx(F.col("elapsed_sec").cast("double"), list(quantiles), accuracy)
    agg = ok.groupBy(*TARGET).agg(F.count(F.lit(1)).alias("runs"), qs.alias("_q"))
    names = [f"p{int(round(q * 100))}_sec" for q in quantiles]
    return agg.select(*TARGET, "runs", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


# Wide metric columns, in dashboard order. Each reads the samples whose metric_name is the
# column name with underscores as spaces and every word capitalised.
METRIC_COLUMNS = (
    "worker_sessions_busy", "worker_sessions_idle", "mean_active_sessions", "block_read_wait_mean",
    "checkpoints_per_second", "index_splits_per_txn", "cache_hit_percent", "network_bytes_per_second",
    "consistent_changes_per_txn", "consistent_gets_per_txn", "processor_time_per_txn",
    "undo_records_per_txn", "logged_on_sessions", "open_cursors", "host_load_average",
    "disk_read_bytes_per_second", "direct_writes_per_txn", "disk_writes_per_txn",
    "disk_write_bytes_per_second", "coordinator_sessions", "helper_sessions",
    "fanout_trimmed_25_per_second", "fanout_trimmed_50_per_second", "fanout_trimmed_75_per_second",
    "fanout_trimmed_99_per_second", "fanout_serialized_per_second", "fanout_kept_per_second",
    "parallel_queries_per_second", "nested_calls_per_txn", "journal_buffer_hit_percent",
    "journal_bytes_per_txn", "response_time_per_txn", "dictionary_hit_percent", "rows_per_sort",
    "session_total", "shared_memory_free_percent", "service_response_time", "temp_space_used",
    "user_calls_ratio", "user_commits_percent",
)

# Metrics stored in centiseconds and shown in milliseconds.
CENTISECOND_METRICS = ("processor_time_per_txn", "response_time_per_txn", "service_response_time")
# Downgrade buckets merged into one column, and the name of their sum.
FANOUT_BUCKETS = (
    "fanout_trimmed_25_per_second", "fanout_trimmed_50_per_second", "fanout_trimmed_75_per_second",
    "fanout_trimmed_99_per_second", "fanout_serialized_per_second",
)
FANOUT_SUM = "fanout_trimmed_per_second"
DROPPED_METRICS = ("user_calls_ratio",)


def metric_label(column: str) -> str:
    """Metric name a wide column reads: 'worker_sessions_busy' -> 'Worker Sessions Busy'."""
    return " ".join(w[:1].upper() + w[1:] for w in column.split("_"))


def pivot_metrics(
    samples: DataFrame,
    as_of: _dt.datetime | str,
    days: int = 365,
    metrics: Sequence[str] = METRIC_COLUMNS,
    keys: Sequence[str] = ("db_name", "begin_time"),
) -> DataFrame:
    """Long hourly samples to one wide row per database and hour over a trailing window.

    Each metric is the largest non-NULL average of the rows whose name matches exactly.
    The time filter is a literal comparison, so it reaches the Parquet scan; the pivot is
    one hash aggregate with one conditional ``max`` per listed metric, so no extra job is
    needed to discover pivot values.
    """
    start = (as_of if isinstance(as_of, _dt.datetime) else _dt.datetime.fromisoformat(str(as_of))) - _dt.timedelta(days=days)
    kept = samples.where(F.col("begin_time") > ntz(start))
    return pivot_wide(kept, metrics, keys)


def pivot_wide(samples: DataFrame, metrics: Sequence[str] = METRIC_COLUMNS, keys: Sequence[str] = ("db_name", "begin_time")) -> DataFrame:
    return samples.groupBy(*keys).agg(
        *[F.max(F.when(F.col("metric_name") == metric_label(m), F.col("average"))).alias(m) for m in metrics]
    )


def derive_metrics(wide: DataFrame) -> DataFrame:
    """Dashboard form of the wide metrics: centiseconds to milliseconds, the downgrade
    buckets replaced by their sum (NULL if any is NULL) and the unused ratio dropped."""
    out = []
    for c in wide.columns:
        if c in CENTISECOND_METRICS:
            out.append((F.col(c) * F.lit(10.0)).alias(c))
        elif c == FANOUT_BUCKETS[0]:
            total = F.col(FANOUT_BUCKETS[0])
            for b in FANOUT_BUCKETS[1:]:
                total = total + F.col(b)
            out.append(total.alias(FANOUT_SUM))
        elif c in FANOUT_BUCKETS or c in DROPPED_METRICS:
            continue
        else:
            out.append(F.col(c))
    return wide.select(*out)


def throughput_by_week(runs: DataFrame) -> DataFrame:
    """Rows moved per second per target and week (weeks start on Monday), over successful
    runs with a known duration, to spot loads that slow down before they fail.

    ``rows_per_sec`` is the week's rows moved over its seconds, rounded to 2 places; NULL
    when the week's runs took no measurable time.
    """
    ok = with_seconds(runs).where((F.col("is_success") == "Y") & F.col("elapsed_sec").isNotNull())
    week = F.date_trunc("week", F.col("load_inst")).cast("date")
    agg = ok.groupBy(*TARGET, week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(F.col("num_inserted") + F.col("num_deleted")).alias("rows_moved"),
        F.sum("elapsed_sec").alias("seconds"),
    )
    return agg.select(
        *TARGET, "week_start", "runs", F.col("rows_moved").cast("bigint"),
        F.col("seconds").cast(SECONDS_TYPE).alias("seconds"),
        F.round(F.try_divide(F.col("rows_moved"), F.nullif(F.col("seconds"), F.lit(0))), 2).cast("double").alias("rows_per_sec"),
    )


def error_bursts(errors: DataFrame) -> DataFrame:
    """Errors per code and hour with the first and last message of the hour and the number
    of sessions hit, to see which failures come in bursts.

    First and last are by time, ties broken by message text, so the result does not
    depend on row order.
    """
    hour = F.date_trunc("hour", F.col("created_on")).cast("timestamp_ntz")
    timed = errors.where(F.col("created_on").isNotNull() & F.col("code").isNotNull())
    agg = timed.groupBy("code", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("errors"),
        F.count_distinct("session_id").alias("sessions"),
        F.min(F.struct("created_on", "message")).alias("_first"),
        F.max(F.struct("created_on", "message")).alias("_last"),
    )
    return agg.select(
        "code", "hour", "errors", "sessions",
        F.col("_first.message").alias("first_message"), F.col("_last.message").alias("last_message"),
    )


def metric_outliers(wide: DataFrame, deviations: float = 3.0, keys: Sequence[str] = ("db_name", "begin_time")) -> DataFrame:
    """Hours in which a metric was over ``deviations`` standard deviations from its mean.

    Every column but ``keys`` is a metric, judged per database (the first key). NULL, NaN and infinite
    values are left out, and a metric needs two values that differ.
    """
    long = wide.unpivot(list(keys), [c for c in wide.columns if c not in keys], "metric", "value")
    value = F.col("value")
    long = long.where(value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf")))
    usual = long.groupBy(keys[0], "metric").agg(
        F.avg(value).alias("mean_value"), F.stddev_samp(value).alias("_spread"), (F.min(value) < F.max(value)).alias("_varies")
    ).where("_varies")
    away = (value - F.col("mean_value")) / F.col("_spread")
    return (
        long.join(usual, [keys[0], "metric"])
        .where(F.abs(value - F.col("mean_value")) > deviations * F.col("_spread"))
        .select(*keys, "metric", "value", "mean_value", away.alias("deviations"))
    )
