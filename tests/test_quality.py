from __future__ import annotations

import datetime as dt

import pytest

from loadwarden.jobs import quality as jobs
from loadwarden.operators import quality as q
from loadwarden.schemas import LOAD_CONFIG
from tests.conftest import sf_dir
from tests.helpers import assert_same_rows

CASES = [
    (jobs.target_tables_exist, jobs.TARGET_TABLES_EXIST_SQL),
    (jobs.config_rule_violations, jobs.CONFIG_RULE_VIOLATIONS_SQL),
    (jobs.run_log_rule_violations, jobs.RUN_LOG_RULE_VIOLATIONS_SQL),
    (jobs.change_log_rule_violations, jobs.CHANGE_LOG_RULE_VIOLATIONS_SQL),
    (jobs.duplicate_config_keys, jobs.DUPLICATE_CONFIG_KEYS_SQL),
    (jobs.duplicate_run_log_keys, jobs.DUPLICATE_RUN_LOG_KEYS_SQL),
    (jobs.duplicate_change_log_keys, jobs.DUPLICATE_CHANGE_LOG_KEYS_SQL),
    (jobs.dangling_config_references, jobs.DANGLING_CONFIG_REFERENCES_SQL),
    (jobs.invalid_load_sources, jobs.INVALID_LOAD_SOURCES_SQL),
    (jobs.config_validation_report, jobs.CONFIG_VALIDATION_REPORT_SQL),
    (jobs.config_column_changes, jobs.CONFIG_COLUMN_CHANGES_SQL),
    (jobs.config_drift_summary, jobs.CONFIG_DRIFT_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    assert_same_rows(job(spark, sf_dir(scale)), sql, sf_dir(scale))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_change_log_matches_sql_and_reruns_add_nothing(spark, scale, fresh_work):
    first = jobs.config_change_log(spark, sf_dir(scale))
    assert_same_rows(first, jobs.CONFIG_CHANGE_LOG_SQL, sf_dir(scale))
    from loadwarden.plans.storage import job_store

    n = job_store(spark, "config_change_log", sf_dir(scale)).read("config_change_log").count()
    jobs.config_change_log(spark, sf_dir(scale))
    assert job_store(spark, "config_change_log", sf_dir(scale)).read("config_change_log").count() == n == first.count()


def _cfg(**kw):
    base = dict(source_db=None, source_own="SRC", source_obj="V1", target_own="DW", target_obj="T1", load_order=1,
                load_method="REF", load_category="MASTER", is_active="Y", archive_col_name=None,
                archive_col_oper=None, archive_col_value=None)
    base.update(kw)
    return tuple(base[f.name] for f in LOAD_CONFIG.fields)


def test_hand_worked_change_audit(spark):
    t0, t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    snaps = spark.createDataFrame(
        [(t0,) + _cfg(target_obj="OLD")] + [(t1,) + _cfg(target_obj="OLD"), (t1,) + _cfg()], "snap_ts timestamp_ntz, " +
        ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LOAD_CONFIG.fields)
    )
    current = spark.createDataFrame([_cfg(source_db="R", load_order=2)], LOAD_CONFIG)
    log = {(r.modified_on, r.modification_type, r.target_obj, r.modifications)
           for r in q.change_log(q.config_versions(snaps, current, t2)).collect()}
    assert log == {
        (t1, "INSERT", "T1", "NULL,SRC,V1,DW,T1,1,REF,MASTER,Y,NULL,NULL,NULL"),
        (t2, "UPDATE", "T1", "SOURCE_DB: NULL>R,LOAD_ORDER: 1>2"),
        (t2, "DELETE", "OLD", "NULL,SRC,V1,DW,OLD,1,REF,MASTER,Y,NULL,NULL,NULL"),
    }


def test_rules_null_check_passes(spark):
    df = spark.createDataFrame([_cfg(is_active=None, load_method="UPD", archive_col_oper="=")], LOAD_CONFIG)
    rules = sorted(r.rule for r in q.rule_violations(df, q.config_rules()).collect())
    assert rules == ["archive_fields", "archive_oper_value", "load_method_value", "not_null_is_active"]


def test_config_merge_keeps_rejected_keys_and_audits_changes(spark, fresh_work):
    """Config rows and catalog below are made up for the test."""
    from loadwarden.plans import config_audit
    from loadwarden.plans.storage import TableStore
    from loadwarden.schemas import CATALOG_OBJECTS

    store = TableStore(spark)
    # T2 is stored in another spelling, which is no change.
    before = [_cfg(target_obj="T1"), _cfg(target_obj="t2 "), _cfg(target_obj="T3")]
    store.replace(config_audit.CONFIG_TABLE, spark.createDataFrame(before, LOAD_CONFIG))
    batch = spark.createDataFrame(
        [_cfg(target_obj="t1 ", load_order=7),          # accepted update, names normalised
         _cfg(target_obj="T2", load_method="UPD"),      # breaks a rule: keeps the stored row
         _cfg(target_obj="T4", load_order=9)],          # new key; T3 is missing from the batch
        LOAD_CONFIG,
    )
    objects = spark.createDataFrame(
        [(None, "SRC", "V1", "VIEW", "VALID", None)]
        + [(None, "DW", t, "TABLE", "VALID", None) for t in ("T1", "T2", "T3", "T4")],
        CATALOG_OBJECTS,
    )
    as_of = dt.datetime(2024, 2, 1)
    merged = config_audit.merge_config(store, batch, objects, as_of)
    got = {(r.target_obj, r.load_order, r.load_method) for r in merged.collect()}
    assert got == {("T1", 7, "REF"), ("T2", 1, "REF"), ("T4", 9, "REF")}
    audit = {(r.target_obj, r.modification_type, r.modifications) for r in store.read(config_audit.CHANGE_LOG).collect()}
    assert audit == {
        ("T1", "UPDATE", "LOAD_ORDER: 1>7"),
        ("T3", "DELETE", "NULL,SRC,V1,DW,T3,1,REF,MASTER,Y,NULL,NULL,NULL"),
        ("T4", "INSERT", "NULL,SRC,V1,DW,T4,9,REF,MASTER,Y,NULL,NULL,NULL"),
    }
    rejected = store.read(config_audit.CONFIG_TABLE + "_quarantine").collect()
    assert [(r.target_obj, r.reasons) for r in rejected] == [("T2", "load_method_value")]
    config_audit.merge_config(store, batch, objects, as_of)
    assert store.read(config_audit.CHANGE_LOG).count() == 3
    assert store.read(config_audit.CONFIG_TABLE + "_quarantine").count() == 1


def test_copy_in_parts_gives_the_log_of_the_whole_copy(spark, fresh_work):
    """Config rows below are made up for the test."""
    from loadwarden.plans import config_audit
    from loadwarden.plans.storage import TableStore
    from loadwarden.schemas import CONFIG_COLUMNS, CONFIG_SNAPSHOTS

    def copy(day, *rows):
        conf = spark.createDataFrame(list(rows), LOAD_CONFIG)
        taken = q.F.lit(f"2024-01-{day:02d}").cast("timestamp_ntz").alias("snap_ts")
        return conf.select(taken, *CONFIG_COLUMNS).select(*CONFIG_SNAPSHOTS.fieldNames())

    first = copy(1, _cfg(target_obj="T1"), _cfg(target_obj="T2"), _cfg(target_obj="T3"))
    parts = [copy(2, _cfg(target_obj="T1", load_order=5)), copy(2, _cfg(target_obj="T2"))]
    store = TableStore(spark)
    for rows in (first, *parts, parts[0]):  # the last one is a replay
        config_audit.apply_config_copies(store, rows)
    def logged():
        rows = store.read(config_audit.COPY_LOG).collect()
        return sorted((r.modified_on.day, r.target_obj, r.modification_type) for r in rows)

    assert logged() == []  # a copy that may still grow shows no deletions
    second = [(2, "T1", "UPDATE"), (2, "T3", "DELETE")]
    config_audit.log_complete_copies(store)
    assert logged() == second
    third = [copy(3, _cfg(target_obj="T1", load_order=5)), copy(3, _cfg(target_obj="T2"), _cfg(target_obj="T4"))]
    config_audit.apply_config_copies(store, third[0])
    config_audit.log_complete_copies(store)
    assert logged() == second + [(3, "T2", "DELETE")]
    # The rest of the third copy comes after it was taken as complete.
    config_audit.apply_config_copies(store, third[1])
    assert logged() == second
    for _ in range(2):
        config_audit.log_complete_copies(store)
        assert logged() == second + [(3, "T4", "INSERT")]
    # A late row of the second copy changes what both later copies bring.
    config_audit.apply_config_copies(store, copy(2, _cfg(target_obj="T3")))
    config_audit.log_complete_copies(store)
    assert logged() == [(2, "T1", "UPDATE"), (3, "T3", "DELETE"), (3, "T4", "INSERT")]
