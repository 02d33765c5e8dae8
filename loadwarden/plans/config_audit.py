"""Configuration changes with an audit trail: a validated merge of a new configuration
batch, and the change log kept as configuration copies arrive.

Repeating a merge or replaying a copy adds nothing twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwarden.operators.loads import normalise_config
from loadwarden.operators.monitoring import ntz
from loadwarden.operators.quality import (
    AUDIT_CLIENT,
    AUDIT_USER,
    change_log,
    config_rules,
    config_versions,
    dangling_references,
    rule_violations,
)
from loadwarden.plans.ingest import not_stored
from loadwarden.plans.storage import TableStore
from loadwarden.schemas import CONFIG_CHANGES, CONFIG_COLUMNS, CONFIG_SNAPSHOTS, LOAD_CONFIG
from loadwarden.session import checkpoint

CONFIG_TABLE = "load_config"
CHANGE_LOG = "config_changes"
KEY = ["target_own", "target_obj"]


def append_new(store: TableStore, table: str, rows: DataFrame) -> None:
    """Append the rows that the table does not hold yet."""
    if store.exists(table):
        rows = not_stored(rows, store.read(table, rows.schema), rows.columns)
    store.append(table, rows)


def merge_plan(before: DataFrame, batch: DataFrame, objects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The merged configuration and the rejected batch rows with their reasons.

    Both sides are normalised (text trimmed and upper-cased, the purge value as given)
    and repeats count once. A batch key is rejected when it has several distinct rows,
    or its row breaks a table rule or names a missing link, source or target. Accepted
    batch rows replace the table's; a rejected key keeps the table's rows; table keys
    missing from the batch are removed.
    """
    keep = ["archive_col_value"]
    b = normalise_config(batch.select(*CONFIG_COLUMNS), keep).distinct()
    t = normalise_config(before.select(*CONFIG_COLUMNS), keep).distinct()
    multi = b.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(
        *KEY, F.lit("duplicate_key").alias("reason")
    )
    rules = rule_violations(b, config_rules()).select(*KEY, F.col("rule").alias("reason"))
    dangling = dangling_references(b, objects).select(*KEY, F.concat(F.lit("dangling_"), F.col("failure")).alias("reason"))
    reasons = multi.unionByName(rules).unionByName(dangling)
    per_key = reasons.groupBy(*KEY).agg(F.array_join(F.array_sort(F.collect_set("reason")), ",").alias("reasons"))
    accepted = b.join(per_key, KEY, "left_anti")
    kept = t.join(per_key, KEY, "left_semi")
    rejected = b.join(per_key, KEY)
    return accepted.unionByName(kept), rejected


def merge_config(
    store: TableStore, batch: DataFrame, objects: DataFrame, as_of: _dt.datetime,
    author: str = AUDIT_USER, client: str = AUDIT_CLIENT,
) -> DataFrame:
    """Apply a configuration batch to the stored configuration as a validated merge.

    Rejected rows are quarantined, the changes against the previous configuration are
    appended to the change log with time ``as_of``, and the merged configuration is
    published last as one new version, so a merge stopped on the way can be repeated.
    Changes are taken between normalised rows: a difference in case or padding is none.
    """
    before = store.read(CONFIG_TABLE, LOAD_CONFIG)
    merged, rejected = merge_plan(before, batch, objects)
    merged = checkpoint(merged)
    append_new(store, f"{CONFIG_TABLE}_quarantine", rejected)
    old = normalise_config(before, ["archive_col_value"]).select(
        ntz(as_of - _dt.timedelta(microseconds=1)).alias("snap_ts"), *CONFIG_COLUMNS
    )
    append_new(store, CHANGE_LOG, change_log(config_versions(old, merged, as_of), author, client))
    store.replace(CONFIG_TABLE, merged)
    return store.read(CONFIG_TABLE, LOAD_CONFIG)


COPY_TABLE = "config_copies"
COPY_LOG = "config_copy_changes"
COPIES_LOGGED = "config_copies_logged"
LOGGED = T.StructType([CONFIG_SNAPSHOTS["snap_ts"]])


def apply_config_copies(store: TableStore, copies: DataFrame) -> None:
    """Take in rows of configuration copies, tagged by ``snap_ts``, and log the changes of complete ones.

    A copy may arrive in several parts and more than once. It counts as complete once a later
    copy has begun; :func:`log_complete_copies` closes the last one.
    """
    rows = copies.select(*CONFIG_SNAPSHOTS.fieldNames()).distinct()
    first = rows.agg(F.min("snap_ts")).first()[0]
    if first is not None:
        append_new(store, COPY_TABLE, rows)
        log_complete_copies(store, first, all_complete=False)


def log_complete_copies(store: TableStore, first: _dt.datetime | None = None, all_complete: bool = True) -> None:
    """Append the changes that complete copies bring and that are not in the log yet.

    If rows have arrived for a copy from ``first`` on that was already logged, the log is written
    anew from there. A repeat after a stop adds nothing twice.
    """
    held = store.read(COPY_TABLE, CONFIG_SNAPSHOTS)
    newest = held.agg(F.max("snap_ts")).first()[0]
    if newest is None:
        return
    complete = held if all_complete else held.where(F.col("snap_ts") < ntz(newest))
    last = complete.agg(F.max("snap_ts")).first()[0]
    logged = store.read(COPIES_LOGGED, LOGGED).agg(F.max("snap_ts")).first()[0]
    late = logged is not None and first is not None and first <= logged
    if last is None or (last == logged and not late):
        return
    if late:
        before = complete.where(F.col("snap_ts") < ntz(first)).agg(F.max("snap_ts")).first()[0]
    else:
        before = logged
    since = complete if before is None else complete.where(F.col("snap_ts") >= ntz(before))
    changes = change_log(since.withColumnRenamed("snap_ts", "version_ts"))
    log = store.read(COPY_LOG, CONFIG_CHANGES)
    if late:
        store.replace(COPY_LOG, log.where(F.col("modified_on") < ntz(first)).unionByName(changes))
    else:
        added = log if before is None else log.where(F.col("modified_on") > ntz(before))
        store.append(COPY_LOG, not_stored(changes, added, changes.columns))
    store.replace(COPIES_LOGGED, complete.sparkSession.createDataFrame([(last,)], LOGGED))
