"""The multi-table batch load: check every source, load each target in plan order, then
purge the logs.

Only configuration rows reach the driver (the plan is one row per configured target);
each load is its own Spark write job and table data stays on the executors. The batch
stops at the first failed load; targets loaded before it stay loaded, and a later run
can resume at the step that failed. Purge settings that cannot work are found before
anything loads: their rows are rejected and do not stop the others.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import cache

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwarden.operators.loads import LoadError, load_plan, purge_condition
from loadwarden.operators.quality import invalid_sources
from loadwarden.plans import loads as pl
from loadwarden.plans.storage import TableStore
from loadwarden.sources.resolver import SourceResolver

REPORT_SCHEMA = (
    "step int, load_category string, load_order int, target_own string, target_obj string, load_method string, "
    "status string, num_inserted bigint, num_deleted bigint, message string"
)


@dataclass
class StepOutcome:
    step: int
    category: str | None
    order: int | None
    owner: str | None
    table: str | None
    method: str | None
    status: str
    inserted: int = 0
    deleted: int = 0
    message: str | None = None

    def row(self):
        return (self.step, self.category, self.order, self.owner, self.table, self.method, self.status,
                self.inserted, self.deleted, self.message)


def purge_settings(row: Row) -> tuple[str, str, str] | None:
    """The row's purge column, operator and value; None if none is set."""
    found = (row.archive_col_name, row.archive_col_oper, row.archive_col_value)
    return None if found == (None, None, None) else found


def purge_fault(purge: tuple[str | None, str | None, str | None], target_schema: T.StructType | None) -> str | None:
    """Why a purge cannot work as configured, or None.

    It needs all three settings, a known operator, a column of the target, and a value that
    compares with it.
    """
    spark = SparkSession.active()
    if None in purge:
        return "purge settings are incomplete"
    if target_schema is None:
        return None
    column, op, value = purge
    kinds = {f.name.lower(): f.dataType for f in target_schema.fields}
    if column.lower() not in kinds:
        return f"target has no purge column {column}"
    try:
        spark.createDataFrame([], target_schema).where(purge_condition(column, op, value)).schema
        spark.range(1).select(F.expr(value).cast(kinds[column.lower()])).first()
    except (LoadError, PySparkException) as exc:
        return f"purge settings do not work: {str(exc).splitlines()[0]}"
    return None


def step_faults(plan: list[Row], store: TableStore, new_target_schema: T.StructType | None = None) -> list[str | None]:
    """Why each plan step cannot run as configured, or None."""
    # Many targets share their purge settings and columns; each kind is tried once.
    tried, faults = cache(purge_fault), []
    for r in plan:
        name, purge, fault = f"{r.target_own}.{r.target_obj}".lower(), purge_settings(r), None
        if r.load_method not in ("REF", "APD"):
            fault = f"unknown load method {r.load_method}"
        elif r.load_method == "APD" and purge is not None:  # a refresh replaces every row and purges nothing
            fault = tried(purge, store.read(name).schema if store.exists(name) else new_target_schema)
        faults.append(fault)
    return faults


def _place(category, order, owner, table) -> tuple:
    """Sort key of a plan step: NULL last, as the plan has it."""
    return tuple((v is None, v) for v in (category, order, owner, table))


def load_all(
    spark: SparkSession,
    conf: DataFrame,
    objects: DataFrame,
    store: TableStore,
    sources: SourceResolver,
    as_of: _dt.datetime,
    category: str | None = None,
    resume_at: int | None = None,
    purge_days: float = 100,
    new_target_schema: T.StructType | None = None,
    resume_from: tuple | None = None,
) -> DataFrame:
    """Run the batch and return one report row per plan step (and per log purge).

    If any configured source, inactive rows included, is missing or invalid, nothing is
    loaded: the batch is blocked, an error row is logged and every step reports it.
    ``new_target_schema`` lets the first load of a target create it. ``resume_from``, a
    step's (category, order, target owner, target name), leaves out all steps before it;
    ``resume_at`` leaves out lower load orders.
    """
    logger = pl.RunLogger(store, batch_rows=100)
    plan = load_plan(conf, category, resume_at, keep_text=["archive_col_value"]).orderBy("step").collect()
    if resume_from is not None:
        start = _place(*resume_from)
        plan = [r for r in plan if _place(r.load_category, r.load_order, r.target_own, r.target_obj) >= start]
    outcomes = [StepOutcome(r.step, r.load_category, r.load_order, r.target_own, r.target_obj, r.load_method, "skipped")
                for r in plan]
    n_bad = invalid_sources(conf, objects).count()
    if n_bad:
        logger.error(-20010, f"batch blocked: {n_bad} configured sources are missing or invalid", "")
        logger.flush()
        for out in outcomes:
            out.status, out.message = "blocked", f"{n_bad} invalid sources"
        return spark.createDataFrame([o.row() for o in outcomes], REPORT_SCHEMA)
    for r, out, fault in zip(plan, outcomes, step_faults(plan, store, new_target_schema)):
        if fault:
            out.status, out.message = "rejected", fault
            logger.error(-20012, f"configuration of {r.target_own}.{r.target_obj} rejected: {fault}", "")
    stopped = False
    try:
        for r, out in zip(plan, outcomes):
            if out.status == "rejected":
                continue
            try:
                source = sources.read(r.source_own, r.source_obj, r.source_db)
                res = pl.run_load(store, r.target_own, r.target_obj, source, r.load_method, purge_settings(r), logger,
                                  new_target_schema)
                out.status = "loaded" if res.success else "failed"
                out.inserted, out.deleted, out.message = res.inserted, res.deleted, res.error
            except Exception as exc:
                logger.error(-20011, f"source of {r.target_own}.{r.target_obj} unreadable: {exc}", "")
                out.status, out.message = "failed", f"{type(exc).__name__}: {exc}"
            if out.status == "failed":
                stopped = True
                break
    finally:
        logger.flush()
    if not stopped:
        for p in pl.purge_logs(store, as_of, purge_days):
            outcomes.append(StepOutcome(len(outcomes) + 1, None, None, "ETL", f"{p.log_name.upper()}/CLEANUP", "PURGE",
                                        "purged" if p.success else "failed", 0, p.rows_deleted))
    return spark.createDataFrame([o.row() for o in outcomes], REPORT_SCHEMA)
