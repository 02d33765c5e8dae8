"""Writing forms of the loads: publish a target's new contents and log every run.

Each load is one Spark write job into a new version of the target (see
:mod:`loadwarden.plans.storage`), so readers see the old or the new contents and a
failed load leaves the old ones. Row counts are observed while the write runs, so no
extra pass over the data is needed to report them. Only the small run-log and
error-log rows are built on the driver.
"""

from __future__ import annotations

import datetime as _dt
import time
import traceback
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwarden.operators import loads as ops
from loadwarden.plans.storage import TableStore
from loadwarden.schemas import LOAD_RUNS, RUN_ERRORS

RUN_LOG = "load_runs"
ERROR_LOG = "run_errors"
CHANGE_LOG = "config_changes"


def interval_text(seconds: float) -> str:
    """Seconds as day-to-second interval text, e.g. ``+00 00:00:10.418876``."""
    sign = "-" if seconds < 0 else "+"
    micros = round(abs(seconds) * 1_000_000)
    s, us = divmod(micros, 1_000_000)
    d, s = divmod(s, 86400)
    h, s = divmod(s, 3600)
    m, s = divmod(s, 60)
    return f"{sign}{d:02d} {h:02d}:{m:02d}:{s:02d}.{us:06d}"


@dataclass
class LoadResult:
    owner: str
    table: str
    inserted: int
    deleted: int
    success: bool
    seconds: float
    error: str | None = None


class RunLogger:
    """Appends run-log and error-log rows to the tables of a store.

    ``batch_rows`` rows are written together; call :meth:`flush` at the end to write the rest.
    """

    def __init__(self, store: TableStore, user: str = "loadwarden", batch_rows: int = 1):
        self.store = store
        self.user = user
        self.batch_rows = batch_rows
        self._waiting = {RUN_LOG: [], ERROR_LOG: []}

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def run(self, result: LoadResult, started: _dt.datetime) -> None:
        row = (started, result.owner, result.table, int(result.inserted), int(result.deleted),
               "Y" if result.success else "N", interval_text(result.seconds))
        self._add(RUN_LOG, row)

    def error(self, code: int, message: str, trace: str) -> None:
        row = (_dt.datetime.now(), self.user, code, message, None, None, message, trace,
               None, None, "loadwarden", None, None)
        self._add(ERROR_LOG, row)

    def _add(self, table: str, row: tuple) -> None:
        self._waiting[table].append(row)
        if sum(map(len, self._waiting.values())) >= self.batch_rows:
            self.flush()

    def flush(self) -> None:
        for table, schema in ((RUN_LOG, LOAD_RUNS), (ERROR_LOG, RUN_ERRORS)):
            if self._waiting[table]:
                self.store.append(table, self.spark.createDataFrame(self._waiting[table], schema))
                self._waiting[table] = []


def _count(obs: Observation) -> int:
    return int(obs.get.get("rows", 0) or 0)


def _counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def run_load(
    store: TableStore,
    owner: str,
    table: str,
    source: DataFrame,
    method: str,
    purge: tuple[str, str, str] | None = None,
    logger: RunLogger | None = None,
    new_target_schema: T.StructType | None = None,
) -> LoadResult:
    """Refresh (``REF``), append (``APD``) or append with purge one target and log the run.

    The whole change is one published version: an append adds a delta version, a
    refresh or a purge writes a new base. On failure nothing is published, an error row
    and a failed run row are logged, and the result says why. A target with no version
    yet fails the load, unless ``new_target_schema`` is given: then it starts empty
    with that schema and the load creates it.
    """
    logger = logger or RunLogger(store)
    name = f"{owner}.{table}".lower()
    started = _dt.datetime.now()
    t0 = time.perf_counter()
    try:
        created = new_target_schema is not None and not store.exists(name)
        if created:
            target = store.spark.createDataFrame([], new_target_schema)
        else:
            target = store.read(name)
        src, src_obs = _counted(ops.conform(source, target.schema))
        if method == "REF":
            old_rows = 0 if created else target.count()
            store.replace(name, src)
            inserted, deleted = _count(src_obs), old_rows
        elif method == "APD" and purge is None:
            store.append(name, src)
            inserted, deleted = _count(src_obs), 0
        elif method == "APD":
            col, op, value = purge
            counted_old, old_obs = _counted(target)
            kept, kept_obs = _counted(ops.kept_after_purge(counted_old, col, op, value))
            store.replace(name, kept.unionByName(src))
            inserted = _count(src_obs)
            deleted = _count(old_obs) - _count(kept_obs)
        else:
            raise ops.LoadError(f"unknown load method {method!r}")
        result = LoadResult(owner, table, inserted, deleted, True, time.perf_counter() - t0)
    except Exception as exc:
        result = LoadResult(owner, table, 0, 0, False, time.perf_counter() - t0, f"{type(exc).__name__}: {exc}")
        logger.error(-20000, f"load of {owner}.{table} failed: {result.error}", traceback.format_exc())
    logger.run(result, started)
    return result


@dataclass
class PurgeResult:
    log_name: str
    cutoff: _dt.datetime
    rows_before: int
    rows_deleted: int
    rows_kept: int
    success: bool


def purge_log(
    store: TableStore, log_name: str, time_column: str, as_of: _dt.datetime, days: float = 100,
    logger: RunLogger | None = None,
) -> PurgeResult:
    """Rewrite one log with only rows at or after the cutoff and log the purge as
    ``ETL.<LOG>/CLEANUP``. A failure is logged and reported, not raised."""
    logger = logger or RunLogger(store)
    cutoff = ops.purge_cutoff(as_of, days)
    started = _dt.datetime.now()
    t0 = time.perf_counter()
    try:
        counted, before_obs = _counted(store.read(log_name))
        kept, kept_obs = _counted(ops.purge_older_than(counted, time_column, as_of, days))
        store.replace(log_name, kept)
        before, kept_n = _count(before_obs), _count(kept_obs)
        res = PurgeResult(log_name, cutoff, before, before - kept_n, kept_n, True)
    except Exception as exc:
        logger.error(-20001, f"purge of {log_name} failed: {exc}", traceback.format_exc())
        res = PurgeResult(log_name, cutoff, 0, 0, 0, False)
    logger.run(
        LoadResult("ETL", f"{log_name.upper()}/CLEANUP", 0, res.rows_deleted, res.success, time.perf_counter() - t0),
        started,
    )
    return res


LOG_TIME_COLUMNS = {RUN_LOG: "load_inst", CHANGE_LOG: "modified_on", ERROR_LOG: "created_on"}


def purge_logs(store: TableStore, as_of: _dt.datetime, days: float = 100) -> list[PurgeResult]:
    """Retention purge of the run, change and error logs; one failure does not stop the others."""
    ops.purge_cutoff(as_of, days)
    return [purge_log(store, name, col, as_of, days) for name, col in LOG_TIME_COLUMNS.items()]


PURGE_REPORT_SCHEMA = "log_name string, cutoff timestamp_ntz, rows_before bigint, rows_deleted bigint, rows_kept bigint"


def purge_report(spark: SparkSession, results: list[PurgeResult]) -> DataFrame:
    rows = [(r.log_name, r.cutoff, r.rows_before, r.rows_deleted, r.rows_kept) for r in results]
    return spark.createDataFrame(rows, PURGE_REPORT_SCHEMA)
