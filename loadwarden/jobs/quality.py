"""Validation and change-audit jobs over the configuration, logs and catalog of a data folder."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from loadwarden.operators import config_history
from loadwarden.operators import quality as q
from loadwarden.plans.storage import job_store
from loadwarden.schemas import CONFIG_CHANGES, CONFIG_COLUMNS
from loadwarden.session import as_of as _as_of
from loadwarden.sources.tables import read_table


def _rules_sql(table: str, rules: list[tuple[str, str]]) -> str:
    parts = [f"SELECT *, '{name}' AS rule FROM {table} WHERE coalesce(NOT ({check}), false)" for name, check in rules]
    return "\nUNION ALL\n".join(parts)


def _over(cols, limit):
    return "NOT (" + " OR ".join(f"coalesce(strlen({c}) > {limit}, false)" for c in cols) + ")"


def _nn(cols):
    return [(f"not_null_{c}", f"{c} IS NOT NULL") for c in cols]


CONFIG_RULE_VIOLATIONS_SQL = _rules_sql("load_config", _nn(
    ["source_own", "source_obj", "target_own", "target_obj", "load_order", "load_method", "load_category", "is_active"]
) + [
    ("is_active_value", "is_active IN ('Y', 'N')"),
    ("load_method_value", "load_method IN ('REF', 'APD')"),
    ("load_category_value", "load_category IN ('MASTER', 'SNAPSHOT', 'TRACE')"),
    ("archive_oper_value", "archive_col_oper IN ('<', '>', '<=', '>=', '<>')"),
    ("archive_fields", "(archive_col_name IS NULL AND archive_col_oper IS NULL AND archive_col_value IS NULL) OR "
                       "(archive_col_name IS NOT NULL AND archive_col_oper IS NOT NULL AND archive_col_value IS NOT NULL "
                       "AND load_method = 'APD')"),
    ("name_length", _over(["source_db", "source_own", "source_obj", "target_own", "target_obj", "archive_col_name"], 30)),
    ("value_length", " AND ".join([_over(["load_category"], 10), _over(["archive_col_value"], 100),
                                   _over(["archive_col_oper"], 2), _over(["is_active"], 1), _over(["load_method"], 3)])),
    ("load_order_digits", "load_order BETWEEN -9999 AND 9999"),
])

RUN_LOG_RULE_VIOLATIONS_SQL = _rules_sql("load_runs", _nn(
    ["load_inst", "load_owner", "load_object", "num_inserted", "num_deleted", "is_success"]
) + [
    ("is_success_value", "is_success IN ('Y', 'N')"),
    ("num_inserted_nonnegative", "num_inserted >= 0"),
    ("num_deleted_nonnegative", "num_deleted >= 0"),
    ("name_length", _over(["load_owner", "load_object"], 30)),
    ("elapsed_format", r"elapsed_time IS NULL OR regexp_full_match(elapsed_time, '[+-]\d{2} \d{2}:\d{2}:\d{2}\.\d{6}')"),
])

CHANGE_LOG_RULE_VIOLATIONS_SQL = _rules_sql("config_changes", _nn(
    ["target_own", "target_obj", "modified_on", "modified_by", "modified_through", "modification_type"]
) + [
    ("modification_type_value", "modification_type IN ('INSERT', 'UPDATE', 'DELETE')"),
    ("name_length", _over(["target_own", "target_obj"], 30)),
    ("value_length", " AND ".join([_over(["modified_by", "modified_through"], 100), _over(["modification_type"], 10),
                                   _over(["modifications"], 4000)])),
])

_ALL_CONFIG = ", ".join(CONFIG_COLUMNS)

DUPLICATE_CONFIG_KEYS_SQL = f"""
SELECT 'target' AS key_name, upper(trim(target_own)) AS key_1, upper(trim(target_obj)) AS key_2,
       count(*) AS rows, count(DISTINCT ({_ALL_CONFIG})) AS distinct_rows
FROM load_config GROUP BY 2, 3 HAVING count(*) > 1 OR key_1 IS NULL OR key_2 IS NULL
UNION ALL
SELECT 'method_order', upper(trim(load_method)), CAST(load_order AS VARCHAR),
       count(*), count(DISTINCT ({_ALL_CONFIG}))
FROM load_config GROUP BY 2, 3
HAVING count(*) > 1 OR upper(trim(load_method)) IS NULL OR CAST(load_order AS VARCHAR) IS NULL
"""

DUPLICATE_RUN_LOG_KEYS_SQL = """
SELECT load_inst, load_owner, load_object, count(*) AS rows,
       count(DISTINCT (load_inst, load_owner, load_object, num_inserted, num_deleted, is_success, elapsed_time)) AS distinct_rows
FROM load_runs GROUP BY ALL HAVING count(*) > 1
"""

DUPLICATE_CHANGE_LOG_KEYS_SQL = """
SELECT target_own, target_obj, modified_on, modified_by, modified_through, modification_type, count(*) AS rows,
       count(DISTINCT (target_own, target_obj, modified_on, modified_by, modified_through, modification_type,
                       modifications)) AS distinct_rows
FROM config_changes GROUP BY ALL HAVING count(*) > 1
"""

_NORM_CFG_SQL = """
SELECT *, upper(trim(source_db)) AS n_db, upper(trim(source_own)) AS n_own, upper(trim(source_obj)) AS n_obj,
       upper(trim(target_own)) AS n_town, upper(trim(target_obj)) AS n_tobj
FROM (SELECT DISTINCT * FROM load_config)
"""

_SOURCE_COND = """o.owner = c.n_own AND o.object_name = c.n_obj
   AND ((c.n_db IS NULL AND o.db_link IS NULL) OR (c.n_db IS NOT NULL AND starts_with(o.db_link, c.n_db)))"""
_SOURCE_MATCH_SQL = f"(SELECT * FROM catalog_objects o WHERE {_SOURCE_COND})"

DANGLING_CONFIG_REFERENCES_SQL = f"""
WITH c AS ({_NORM_CFG_SQL}),
f AS (
  SELECT c.*, CASE
    WHEN c.n_db IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog_objects l
         WHERE l.object_type = 'DATABASE LINK' AND starts_with(l.object_name, c.n_db)) THEN 'link'
    WHEN NOT EXISTS {_SOURCE_MATCH_SQL} THEN 'source'
    WHEN NOT EXISTS (SELECT 1 FROM catalog_objects t WHERE t.db_link IS NULL
         AND t.owner = c.n_town AND t.object_name = c.n_tobj) THEN 'target'
  END AS failure
  FROM c
)
SELECT {_ALL_CONFIG}, failure FROM f WHERE failure IS NOT NULL
"""

INVALID_LOAD_SOURCES_SQL = f"""
WITH c AS (
  SELECT DISTINCT upper(trim(source_db)) AS n_db, upper(trim(source_own)) AS n_own, upper(trim(source_obj)) AS n_obj,
         upper(trim(target_own)) AS n_town, upper(trim(target_obj)) AS n_tobj
  FROM load_config
), s AS (
  SELECT c.*, CASE
    WHEN NOT EXISTS {_SOURCE_MATCH_SQL} THEN 'missing'
    WHEN NOT EXISTS (SELECT 1 FROM catalog_objects o WHERE {_SOURCE_COND} AND o.status = 'VALID') THEN 'invalid'
  END AS status FROM c
)
SELECT n_db AS source_db, n_own AS source_own, n_obj AS source_obj, n_town AS target_own, n_tobj AS target_obj, status
FROM s WHERE status IS NOT NULL
"""

CONFIG_VALIDATION_REPORT_SQL = f"""
WITH rows AS (
  SELECT upper(trim(target_own)) AS target_own, upper(trim(target_obj)) AS target_obj, count(*) AS config_rows
  FROM load_config GROUP BY ALL
), rules AS (
  SELECT upper(trim(target_own)) AS target_own, upper(trim(target_obj)) AS target_obj,
         CAST(count(DISTINCT rule) AS INTEGER) AS broken_rules
  FROM ({CONFIG_RULE_VIOLATIONS_SQL}) GROUP BY ALL
), d AS (
  SELECT upper(trim(target_own)) AS target_own, upper(trim(target_obj)) AS target_obj,
         min(CASE failure WHEN 'link' THEN 1 WHEN 'source' THEN 2 ELSE 3 END) AS dr
  FROM ({DANGLING_CONFIG_REFERENCES_SQL}) GROUP BY ALL
), s AS (
  SELECT target_own, target_obj, min(CASE status WHEN 'missing' THEN 1 ELSE 2 END) AS sr
  FROM ({INVALID_LOAD_SOURCES_SQL}) GROUP BY ALL
)
SELECT rows.target_own, rows.target_obj, rows.config_rows, CAST(coalesce(rules.broken_rules, 0) AS INTEGER) AS broken_rules,
       rows.config_rows > 1 AS duplicate_key,
       CASE d.dr WHEN 1 THEN 'link' WHEN 2 THEN 'source' WHEN 3 THEN 'target' END AS dangling,
       CASE s.sr WHEN 1 THEN 'missing' WHEN 2 THEN 'invalid' END AS source_status,
       coalesce(rules.broken_rules, 0) = 0 AND rows.config_rows <= 1 AND d.dr IS NULL AND s.sr IS NULL AS ok
FROM rows
LEFT JOIN rules ON rules.target_own IS NOT DISTINCT FROM rows.target_own AND rules.target_obj IS NOT DISTINCT FROM rows.target_obj
LEFT JOIN d ON d.target_own IS NOT DISTINCT FROM rows.target_own AND d.target_obj IS NOT DISTINCT FROM rows.target_obj
LEFT JOIN s ON s.target_own IS NOT DISTINCT FROM rows.target_own AND s.target_obj IS NOT DISTINCT FROM rows.target_obj
"""


def _text(c: str) -> str:
    return f"coalesce(CAST({c} AS VARCHAR), 'NULL')"


_PAIRS_SQL = f"""
WITH v AS (
  SELECT snap_ts AS version_ts, {_ALL_CONFIG} FROM config_snapshots
  UNION ALL
  SELECT TIMESTAMP '2026-07-01 00:00:00', {_ALL_CONFIG} FROM load_config
), r AS (SELECT DISTINCT * FROM v),
t AS (SELECT DISTINCT version_ts FROM v),
o AS (SELECT version_ts, lead(version_ts) OVER (ORDER BY version_ts) AS next_ts FROM t),
sides AS (
  SELECT o.next_ts AS pair_ts, {", ".join("r." + c for c in CONFIG_COLUMNS)}, true AS is_old
  FROM r JOIN o USING (version_ts) WHERE o.next_ts IS NOT NULL
  UNION ALL
  SELECT r.version_ts, {", ".join("r." + c for c in CONFIG_COLUMNS)}, false
  FROM r JOIN o ON r.version_ts = o.next_ts
), pr AS (
  SELECT pair_ts, upper(trim(target_own)) AS k_own, upper(trim(target_obj)) AS k_obj, {_ALL_CONFIG},
         bool_or(is_old) AS in_old, bool_or(NOT is_old) AS in_new
  FROM sides GROUP BY ALL
), ks AS (
  SELECT pair_ts, k_own, k_obj, sum(CAST(in_old AS INT)) AS n_old, sum(CAST(in_new AS INT)) AS n_new
  FROM pr GROUP BY ALL
), uo AS (
  SELECT pr.* FROM pr JOIN ks USING (pair_ts, k_own, k_obj) WHERE n_old = 1 AND n_new = 1 AND in_old AND NOT in_new
), un AS (
  SELECT pr.* FROM pr JOIN ks USING (pair_ts, k_own, k_obj) WHERE n_old = 1 AND n_new = 1 AND in_new AND NOT in_old
), u AS (
  SELECT uo.pair_ts, uo.k_own, uo.k_obj,
         {", ".join(f"uo.{c} AS o_{c}, un.{c} AS n_{c}" for c in CONFIG_COLUMNS)}
  FROM uo JOIN un USING (pair_ts, k_own, k_obj)
)
"""

CONFIG_CHANGE_LOG_SQL = _PAIRS_SQL + f"""
SELECT k_own AS target_own, k_obj AS target_obj, pair_ts AS modified_on, 'ETL_AUDIT' AS modified_by,
       'snapshot-diff' AS modified_through, 'UPDATE' AS modification_type,
       concat_ws(',', {", ".join(f"CASE WHEN o_{c} IS DISTINCT FROM n_{c} THEN '{c.upper()}: ' || {_text('o_' + c)} || '>' || {_text('n_' + c)} END" for c in CONFIG_COLUMNS)}) AS modifications
FROM u
UNION ALL
SELECT pr.k_own, pr.k_obj, pr.pair_ts, 'ETL_AUDIT', 'snapshot-diff',
       CASE WHEN in_old THEN 'DELETE' ELSE 'INSERT' END,
       concat_ws(',', {", ".join(_text("pr." + c) for c in CONFIG_COLUMNS)})
FROM pr
WHERE in_old <> in_new
  AND NOT EXISTS (SELECT 1 FROM u WHERE u.pair_ts = pr.pair_ts AND u.k_own IS NOT DISTINCT FROM pr.k_own
                  AND u.k_obj IS NOT DISTINCT FROM pr.k_obj)
"""

CONFIG_COLUMN_CHANGES_SQL = _PAIRS_SQL + "\nUNION ALL\n".join(
    f"SELECT pair_ts AS modified_on, k_own AS target_own, k_obj AS target_obj, '{c.upper()}' AS column_name, "
    f"CAST({i + 1} AS INTEGER) AS column_position, CAST(o_{c} AS VARCHAR) AS old_value, CAST(n_{c} AS VARCHAR) AS new_value "
    f"FROM u WHERE o_{c} IS DISTINCT FROM n_{c}"
    for i, c in enumerate(CONFIG_COLUMNS)
)

CONFIG_DRIFT_SUMMARY_SQL = f"""
WITH c AS ({CONFIG_COLUMN_CHANGES_SQL})
SELECT target_own, target_obj, column_name, count(*) AS changes,
       min(modified_on) AS first_changed, max(modified_on) AS last_changed
FROM c GROUP BY ALL
"""

TARGET_TABLES_EXIST_SQL = """
WITH t AS (SELECT DISTINCT upper(trim(target_own)) AS owner, upper(trim(target_obj)) AS object_name FROM load_config)
SELECT t.owner, t.object_name, coalesce(bool_or(object_type = 'TABLE'), false) AS exists,
       coalesce(list_sort(list(DISTINCT object_type) FILTER (object_type <> 'TABLE')), []) AS other_types
FROM t LEFT JOIN catalog_objects o ON o.owner = t.owner AND o.object_name = t.object_name AND db_link IS NULL
GROUP BY ALL
"""

# How far back from the reporting time the configuration is restored.
RESTORE_AGE = _dt.timedelta(days=30)


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def config_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every configuration row with each table rule it breaks."""
    return q.rule_violations(_t(spark, data_dir, "load_config"), q.config_rules())


def run_log_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run-log row with each table rule it breaks."""
    return q.rule_violations(_t(spark, data_dir, "load_runs"), q.run_log_rules())


def change_log_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change-log row with each table rule it breaks."""
    return q.rule_violations(_t(spark, data_dir, "config_changes"), q.change_log_rules())


def duplicate_config_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configuration key values used more than once or with a NULL part."""
    return q.duplicate_config_keys(_t(spark, data_dir, "load_config"))


def duplicate_run_log_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-log (instant, owner, object) values held by more than one row."""
    return q.duplicate_keys(_t(spark, data_dir, "load_runs"), ["load_inst", "load_owner", "load_object"])


def duplicate_change_log_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-log key values (its first six columns) held by more than one row."""
    return q.duplicate_keys(
        _t(spark, data_dir, "config_changes"),
        ["target_own", "target_obj", "modified_on", "modified_by", "modified_through", "modification_type"],
    )


def dangling_config_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configuration rows whose link, source or target is not in the catalog."""
    return q.dangling_references(_t(spark, data_dir, "load_config"), _t(spark, data_dir, "catalog_objects"))


def invalid_load_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured sources, inactive rows included, that are missing or invalid."""
    return q.invalid_sources(_t(spark, data_dir, "load_config"), _t(spark, data_dir, "catalog_objects"))


def config_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One health line per configured target."""
    return q.validation_report(_t(spark, data_dir, "load_config"), _t(spark, data_dir, "catalog_objects"))


def _versions(spark, data_dir):
    return q.config_versions(_t(spark, data_dir, "config_snapshots"), _t(spark, data_dir, "load_config"), _as_of(spark))


def config_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns that changed per configuration row between consecutive snapshots."""
    return q.column_changes(_versions(spark, data_dir))


def config_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows between consecutive configuration snapshots, appended to the change log.

    Rows already in the log are not appended again, so a rerun adds nothing twice.
    """
    rows = q.change_log(_versions(spark, data_dir))
    store = job_store(spark, "config_change_log", data_dir)
    name = "config_change_log"
    fresh = rows
    if store.exists(name):
        fresh = rows.join(store.read(name, CONFIG_CHANGES), list(rows.columns), "left_anti")
    store.append(name, fresh)
    return rows


def config_drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured target and column: number of changes over the snapshot history."""
    return q.drift_summary(q.column_changes(_versions(spark, data_dir)))


def target_tables_exist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each configured target exists as a table, and what else has its name."""
    return q.target_tables(_t(spark, data_dir, "load_config"), _t(spark, data_dir, "catalog_objects"))


def restore_config_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configuration as it stood a month before the reporting time.

    Logged changes that could not be undone are kept in the job's table ``not_undone``.
    """
    changes, since = _t(spark, data_dir, "config_changes"), _as_of(spark) - RESTORE_AGE
    problems = config_history.undoable_changes(changes, since).where("problem IS NOT NULL")
    job_store(spark, "restore_config_as_of", data_dir).replace("not_undone", problems.select(*changes.columns, "problem"))
    return config_history.restore_config(_t(spark, data_dir, "load_config"), changes, since)
