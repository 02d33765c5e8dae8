from __future__ import annotations

import datetime as dt
import functools
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from loadwarden.plans import ingest
from loadwarden.plans.ingest import RUN_LOG_TABLE, STORED_ROW, fingerprint, ingest_distinct, ingest_run_rows, on_days, with_reasons
from loadwarden.plans.storage import TableStore
from loadwarden.schemas import LOAD_RUNS, RUN_ERRORS
from loadwarden.sources.tables import read_table
from tests.conftest import sf_dir


def _split_files(src: str, dest: str, parts: int, name: str) -> list[str]:
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    out = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        out.append(path)
    return out


class Stopped(Exception):
    pass


class StoppingStore(TableStore):
    """Fails right after it has published so many tables."""

    def __init__(self, spark, root, steps):
        super().__init__(spark, root)
        self.steps = steps

    def _count(self, version):
        self.steps -= 1
        if self.steps == 0:
            raise Stopped
        return version

    def append(self, name, df, by=None):
        return self._count(super().append(name, df, by))

    def replace(self, name, df, by=None):
        return self._count(super().replace(name, df, by))


@pytest.mark.parametrize("steps", [1, 2, 3, 4])
def test_run_log_ingest_survives_a_stop(spark, fresh_work, steps):
    runs = read_table(spark, sf_dir("sf0.001"), "load_runs")
    root = os.path.join(fresh_work, "stopped")
    with pytest.raises(Stopped):
        ingest_run_rows(StoppingStore(spark, root, steps), runs)
    stopped, whole = TableStore(spark, root), TableStore(spark, os.path.join(fresh_work, "whole"))
    ingest_run_rows(stopped, runs)
    ingest_run_rows(whole, runs)
    for table in ("load_runs", "load_runs_quarantine"):
        a, b = stopped.read(table), whole.read(table)
        assert b.count() > 0 and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


class PlanStore(TableStore):
    """Keeps the plan of the last write of each table."""

    def __init__(self, spark, root):
        super().__init__(spark, root)
        self.plans = {}

    def _write(self, name, kind, df, by):
        self.plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return super()._write(name, kind, df, by)


@pytest.mark.parametrize("broadcast_keys", [500_000, 0])
def test_run_log_conflicts_across_batches(spark, fresh_work, monkeypatch, broadcast_keys):
    """A key leaves the run log when a later batch has another row of it, and stays out."""
    monkeypatch.setattr(ingest, "BROADCAST_KEYS", broadcast_keys)
    store = PlanStore(spark, os.path.join(fresh_work, "conflicts"))
    at = dt.datetime(2026, 1, 1, 12)

    def batch(*rows):
        return spark.createDataFrame([(at, "ETL", name, n, 0, "Y", "+00 00:00:01.000000") for name, n in rows], LOAD_RUNS)

    def state():
        rejected = store.read("load_runs_quarantine", with_reasons(LOAD_RUNS)).collect()
        kept = store.read("load_runs", RUN_LOG_TABLE).collect()
        return sorted((r.load_object, r.num_inserted) for r in kept), sorted((r.load_object, r.num_inserted, r.reasons) for r in rejected)

    ingest_run_rows(store, batch(("A", 1), ("B", 1), ("B", 1), ("C", 1), ("C", 2), ("D", -1)))
    lost = [("C", 1, "key_conflict"), ("C", 2, "key_conflict"), ("D", -1, "num_inserted_nonnegative")]
    assert state() == ([("A", 1), ("B", 1)], lost)
    # A first load writes both tables from rows that were gathered once.
    if broadcast_keys:
        assert not any(word in store.plans[t] for t in ("load_runs", "load_runs_landing") for word in ("hashpartitioning", "REBALANCE"))
    ingest_run_rows(store, batch(("A", 2), ("D", 1), ("E", 1)))
    lost = [("A", 1, "key_conflict"), ("A", 2, "key_conflict"), *lost]
    assert state() == ([("B", 1), ("D", 1), ("E", 1)], lost)
    ingest_run_rows(store, batch(("A", 1), ("C", 3), ("E", 1)))
    assert state() == ([("B", 1), ("D", 1), ("E", 1)], sorted([*lost, ("C", 3, "key_conflict")]))


def test_a_batch_reads_only_its_own_days(spark, fresh_work):
    """Three days and a row without a time are stored; a batch of one day reads one day's folder."""
    store = TableStore(spark, os.path.join(fresh_work, "days"))
    errors = read_table(spark, sf_dir("sf0.001"), "run_errors").where("created_on IS NOT NULL").limit(1)
    days = ["2026-01-01", "2026-01-02", "2026-01-03"]
    history = functools.reduce(lambda a, b: a.union(b), [errors.withColumn("created_on", F.lit(f"{d} 12:00:00.000001").cast("timestamp_ntz")) for d in days])
    undated = errors.withColumn("created_on", F.lit(None).cast("timestamp_ntz"))
    ingest_distinct(store, "errors", history.union(undated), RUN_ERRORS, "created_on")
    stored = on_days(store.read("errors", STORED_ROW), [dt.date(2026, 1, 2)])
    assert stored.count() == 1
    plan = stored._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(stored_day" in plan and "ReadSchema: struct<row_fingerprint:binary>" in plan
    # One microsecond later is another row; the same row again is not, with or without a time.
    later = history.withColumn("created_on", F.col("created_on") + F.expr("INTERVAL 1 MICROSECOND")).limit(1)
    ingest_distinct(store, "errors", history.union(undated).union(later), RUN_ERRORS, "created_on")
    assert store.read("errors", RUN_ERRORS).count() == 5


def test_fingerprints_agree_with_distinct(spark):
    rows = [(None, "a", 0.0), ("", "a", 0.0), ("a", "", 0.0), ("a", None, -0.0), ("a", None, 0.0), ("1:a", "-", float("nan")), ("1", ":a-", float("nan"))]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    assert df.select(fingerprint(df)).distinct().count() == df.distinct().count() == 6
