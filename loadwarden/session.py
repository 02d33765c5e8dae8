"""Session-level settings the jobs rely on: reporting time, shared work folder, checkpoints.

Jobs that write tables or cut lineage need a folder every executor can reach. On a
cluster that is the folder named by ``spark.checkpoint.dir``; the jobs read it from the
session. Only local runs may leave it unset; they use a folder under
``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

# Close of the reporting period of the shipped warehouse extract: every log row lies
# before it. Jobs take ``as_of`` as a parameter; this is only its default, and the
# session setting ``loadwarden.as_of`` overrides it.
DEFAULT_AS_OF = "2026-07-01 00:00:00"

# Rows of a log that one task sorts or groups at a time, on average.
ROWS_EACH_TASK = 500_000

AS_OF_CONF = "loadwarden.as_of"
WORK_DIR_CONF = "loadwarden.work.dir"


def as_of(spark: SparkSession, value: str | _dt.datetime | None = None) -> _dt.datetime:
    """Reporting instant: the explicit value, else the session setting, else the default."""
    if value is None:
        value = spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(str(value))


def _strip_scheme_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write and for checkpoints."""
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return _strip_scheme_slash(explicit)
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return _strip_scheme_slash(ckpt) + "/loadwarden"
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors can reach")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return _strip_scheme_slash(warehouse) + "/loadwarden"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: keep the cluster's folder, else set one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    target = ckpt if ckpt else work_dir(spark) + "/checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run's private output, never shared with another run."""
    return f"{work_dir(spark)}/runs/{kind}/{uuid.uuid4().hex}"


def checkpoint(df):
    """Materialise ``df`` as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage like ``DataFrame.checkpoint`` but computes the plan once (an
    eager checkpoint computes it for the count and again for the files) and stores it
    columnar and compressed. Each call writes a folder of its own.
    """
    spark = df.sparkSession
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/frames/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def checkpoint_counting(df, condition):
    """:func:`checkpoint`, also returning how many rows meet ``condition``, counted while
    the rows are written rather than by another pass."""
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    obs = Observation()
    out = checkpoint(df.observe(obs, F.sum(F.when(condition, 1).otherwise(0)).alias("n")))
    return out, int(obs.get.get("n") or 0)


def dealt(df, size, *by):
    """Rows with equal ``by`` columns in one partition, before they are grouped or sorted by these.

    There are as many partitions as the session sets, or more if ``size``, about the number of
    rows, would give a task over ``ROWS_EACH_TASK``. So a task's memory does not grow with a log.
    """
    n = -(-size // ROWS_EACH_TASK)
    more = n > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *by) if more else df.repartition(*by)
