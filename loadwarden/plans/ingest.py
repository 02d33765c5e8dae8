"""Ingest raw log files into the run-log, error-log and metric tables, each row once.

Every ingest step is a set operation against what the tables already hold, so running
it again on the same files, or replaying a batch after a restart, adds nothing twice:

* the error log and the metric store keep distinct accepted rows; a batch appends only
  rows not yet stored;
* the run log also rejects key conflicts: accepted rows that share
  ``(load_inst, load_owner, load_object)`` but differ elsewhere are all rejected, even
  when the conflicting row arrives later. A landing table of every distinct raw row
  seen so far lets a batch re-decide just the keys it touches.

Rejected rows go to a quarantine table with the reasons.

All tables are partitioned by the day of their rows and keep a fingerprint of each row. A batch is
compared with the fingerprints of its own days only, however long the history is.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwarden.functions.columns import interval_seconds
from loadwarden.operators.quality import _broken, run_log_rules
from loadwarden.plans.storage import TableStore
from loadwarden.session import checkpoint, checkpoint_counting
from loadwarden.schemas import LOAD_RUNS, METRIC_SAMPLES, RUN_ERRORS

RUN_KEY = ("load_inst", "load_owner", "load_object")
RUN_LOG_COLUMNS = ("load_inst", "load_owner", "load_object", "num_inserted", "num_deleted", "is_success")
RUN_LOG_TABLE = T.StructType(
    [f for f in LOAD_RUNS.fields if f.name != "elapsed_time"]
    + [T.StructField("elapsed_sec", T.DecimalType(18, 6), True)]
)


def with_reasons(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("reasons", T.StringType(), True)])


def null_safe_match(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def not_stored(batch: DataFrame, stored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` with no identical row (NULL equal to NULL) in ``stored``."""
    return batch.join(stored, null_safe_match(batch, stored, columns), "left_anti")


DAY, FINGERPRINT = "stored_day", "row_fingerprint"
# Up to this many keys with conflicts are sent to every task.
BROADCAST_KEYS = 500_000
STORED_ROW = T.StructType([T.StructField(FINGERPRINT, T.BinaryType()), T.StructField(DAY, T.DateType())])


def fingerprint(rows: DataFrame) -> Column:
    """SHA-256 of all columns of a row: equal for rows that ``distinct`` takes as equal."""
    parts = []
    for field in rows.schema.fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = value + F.lit(0.0)  # makes -0.0 equal to 0.0
        text = value.cast("string")
        # The length keeps neighbouring columns apart, and NULL apart from any text.
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def as_stored(rows: DataFrame, time: str) -> DataFrame:
    """Rows with their fingerprint and the day of their ``time``, as the tables keep them."""
    return rows.select("*", fingerprint(rows).alias(FINGERPRINT), F.to_date(time).alias(DAY))


def days_of(rows: DataFrame, time: str) -> list[_dt.date | None]:
    """The days that a batch has rows of; one value for each day reaches the driver."""
    return [r[0] for r in rows.select(F.to_date(time)).distinct().collect()]


def on_days(stored: DataFrame, days: Sequence[_dt.date | None]) -> DataFrame:
    """Stored rows of the given days; only the folders of these days are read."""
    found = F.col(DAY).isin([d for d in days if d is not None])
    return stored.where(found | F.col(DAY).isNull() if None in days else found)


def _gathered(rows: DataFrame) -> DataFrame:
    """Rows of a day together, in several tasks if they are many, so that a write makes few files."""
    return rows.hint("rebalance", DAY)


def _append_new(store: TableStore, name: str, rows: DataFrame, time: str, days: Sequence[_dt.date | None]) -> None:
    """Append the rows of a batch of ``days`` that the table does not hold yet."""
    fresh = as_stored(rows, time)
    if store.exists(name):
        fresh = fresh.join(on_days(store.read(name, STORED_ROW), days), FINGERPRINT, "left_anti")
    store.append(name, _gathered(fresh), DAY)


def ingest_distinct(
    store: TableStore, table: str, batch: DataFrame, schema: T.StructType, time: str,
    required: Sequence[str] = (), quarantine: str | None = None,
) -> None:
    """Append the batch's distinct rows that are not stored yet; rows with a NULL in a
    ``required`` column go to ``quarantine`` (once each) instead. ``time`` names the column
    that tells a row's day."""
    rows = batch.select(*schema.fieldNames())
    days = days_of(rows, time)
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    accepted = rows.where(ok).distinct()
    _append_new(store, table, accepted, time, days)
    if quarantine and required:
        missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(f"not_null_{c}")) for c in required])
        rejected = rows.where(~ok).distinct().withColumn("reasons", missing)
        _append_new(store, quarantine, rejected, time, days)


def ingest_error_rows(store: TableStore, batch: DataFrame, table: str = "run_errors") -> None:
    """Error-log rows without time, author or code are quarantined; the rest stored once."""
    ingest_distinct(store, table, batch, RUN_ERRORS, "created_on", ("created_on", "created_by", "code"), f"{table}_quarantine")


def ingest_metric_rows(store: TableStore, batch: DataFrame, table: str = "metric_samples") -> None:
    """Hourly metric summaries stored once each, as they are."""
    ingest_distinct(store, table, batch, METRIC_SAMPLES, "begin_time")


def _rule_tags() -> Column:
    return F.array_compact(F.array(*[F.when(_broken(check), F.lit(name)) for name, check in run_log_rules()]))


def _clashing_keys(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Keys that a ``_new`` row shares with another row, and whether they are many.

    Hashes of the keys are counted first, so only rows with a repeated hash send their whole key.
    """
    clash = (F.count(F.lit(1)) > 1) & F.bool_or("_new")
    keys = rows.select(*RUN_KEY, "_new", F.xxhash64(*RUN_KEY).alias("_hash"))
    repeated = keys.groupBy("_hash").agg(clash.alias("_clash")).where("_clash").select("_hash")
    repeated, n = checkpoint_counting(repeated, F.lit(True))
    many = n > BROADCAST_KEYS
    suspects = keys.join(repeated if many else F.broadcast(repeated), "_hash", "left_semi")
    return checkpoint(suspects.groupBy(*RUN_KEY).agg(clash.alias("_clash")).where("_clash").select(*RUN_KEY)), many


def ingest_run_rows(store: TableStore, batch: DataFrame, table: str = "load_runs") -> None:
    """Add a batch of raw run-log rows to the run-log table.

    A row breaking a table rule is quarantined with its rules. Among rule-abiding rows,
    a key held by more than one distinct row is a conflict: every row of that key is
    quarantined and leaves the table, including rows stored by earlier batches.

    The batch joins the landing table last. After a stop at any step its rows are new again,
    and running it once more leaves what an undisturbed run would have.
    """
    raw_cols, time = LOAD_RUNS.fieldNames(), RUN_KEY[0]
    landing, quarantine = f"{table}_landing", f"{table}_quarantine"
    rows = batch.select(*raw_cols)
    days = days_of(rows, time)
    new = rows.distinct()
    if store.exists(landing):
        new = as_stored(new, time).join(on_days(store.read(landing, STORED_ROW), days), FINGERPRINT, "left_anti")
    # Gathered by day once; the tables below are written from these files without another shuffle.
    new = checkpoint(_gathered(new.select(*raw_cols, F.to_date(time).alias(DAY))))

    tagged = new.withColumn("_rules", _rule_tags())
    broken = tagged.where(F.size("_rules") > 0).select(*raw_cols, F.array_join("_rules", ",").alias("reasons"))
    _append_new(store, quarantine, broken, time, days)

    sound = tagged.where(F.size("_rules") == 0).drop("_rules")
    rivals = sound.select(*raw_cols, F.lit(True).alias("_new"))
    if store.exists(landing):
        # Rows of one key have one time, so those it could conflict with are of the same day.
        landed = on_days(store.read(landing, T.StructType([*LOAD_RUNS.fields, STORED_ROW[DAY]])), days)
        rivals = rivals.unionByName(landed.where(F.size(_rule_tags()) == 0).select(*raw_cols, F.lit(False).alias("_new")))
    clashing, many = _clashing_keys(rivals)
    if not many:
        clashing = F.broadcast(clashing)
    accepted = sound.join(clashing, list(RUN_KEY), "left_anti").select(
        *RUN_LOG_COLUMNS, interval_seconds("elapsed_time").cast("decimal(18,6)").alias("elapsed_sec"), DAY
    )
    if many:
        accepted = _gathered(accepted)
    conflicts = rivals.join(clashing, list(RUN_KEY), "left_semi").select(*raw_cols, F.lit("key_conflict").alias("reasons"))
    _append_new(store, quarantine, conflicts, time, days)

    if not store.exists(table):
        store.replace(table, accepted, DAY)
    else:
        touched = sound.select(*RUN_KEY).distinct()
        current = store.read(table, T.StructType([*RUN_LOG_TABLE.fields, STORED_ROW[DAY]]))
        if on_days(current, days).join(touched, list(RUN_KEY), "left_semi").isEmpty():
            store.append(table, accepted, DAY)
        else:
            store.replace(table, _gathered(current.join(touched, list(RUN_KEY), "left_anti").unionByName(accepted)), DAY)
    store.append(landing, as_stored(new.select(*raw_cols), time), DAY)
