from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from loadwarden.operators import monitoring as mon


RUN_COLS = "load_inst timestamp_ntz, load_owner string, load_object string, num_inserted bigint, num_deleted bigint, is_success string, elapsed_time string"


def _runs(spark, rows):
    return spark.createDataFrame(rows, RUN_COLS)


def _iv(sec: float) -> str:
    d, rem = divmod(sec, 86400)
    h, rem = divmod(rem, 3600)
    m, s = divmod(rem, 60)
    return f"+{int(d):02d} {int(h):02d}:{int(m):02d}:{s:09.6f}"


def test_hand_worked_stats(spark):
    as_of = dt.datetime(2024, 1, 31)

    def r(target, ok, age_days, sec, ins, dele):
        return (as_of - dt.timedelta(days=age_days), "S", target, ins, dele, ok, _iv(sec))

    rows = [
        r("T1", "Y", 3, 10, 100, 0), r("T1", "Y", 2, 20, 100, 0), r("T1", "Y", 1, 30, 101, 1),
        r("T2", "Y", 3, 50, 100, 0), r("T2", "Y", 2, 20, 100, 0), r("T2", "Y", 1, 5, 100, 0),
        r("T3", "Y", 1, 0, 7, 0),
        r("T1", "N", 4, 2, 0, 0),
    ]
    out = {(x.load_object, x.is_success): x for x in mon.load_stats(_runs(spark, rows), as_of).collect()}
    t1 = out[("T1", "Y")]
    assert (t1.avg_num_rows_inserted, t1.avg_num_rows_deleted) == (101, 1)
    assert (t1.avg_elapsed_time_sec, t1.std_elapsed_time_sec, t1.pred_exec_time_sec, t1.avg_rows_per_sec) == (20.0, 10.0, 40.0, 6.13)
    t2 = out[("T2", "Y")]
    assert (t2.avg_num_rows_inserted, t2.avg_elapsed_time_sec, t2.std_elapsed_time_sec) == (100, 25.0, 22.91)
    assert t2.pred_exec_time_sec == 25.0  # intercept is negative, so the mean is the prediction
    assert t2.avg_rows_per_sec == 9.0
    t3 = out[("T3", "Y")]
    assert (t3.std_elapsed_time_sec, t3.pred_exec_time_sec, t3.avg_rows_per_sec) == (0.0, 0.0, None)
    t1n = out[("T1", "N")]
    assert (t1n.pred_exec_time_sec, t1n.std_elapsed_time_sec, t1n.avg_rows_per_sec) == (None, 0.0, 0.0)


def test_latest_durations_newest_first(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(base + dt.timedelta(hours=i), "S", "T1", 1, 0, "Y", _iv(10 * (i + 1))) for i in range(3)]
    rows.append((base + dt.timedelta(hours=9), "S", "T1", 1, 0, "N", _iv(999)))
    got = mon.latest_durations(_runs(spark, rows)).collect()[0]
    assert [got[f"elapsed_time_sec_{i}"] for i in range(1, 6)] == [Decimal("30.000000"), Decimal("20.000000"), Decimal("10.000000"), None, None]


def test_interval_seconds_days_and_sign(spark):
    from loadwarden.functions.columns import interval_seconds

    df = spark.createDataFrame([("+02 00:00:00.000000",), ("-00 00:01:01.500000",), (None,), ("junk",)], "t string")
    got = [r[0] for r in df.select(interval_seconds("t")).collect()]
    assert got == [Decimal("172800.000000"), Decimal("-61.500000"), None, None]
