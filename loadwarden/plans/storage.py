"""Tables the jobs write: versioned Parquet folders with atomic publication.

A table is a folder of committed versions named ``table_version=<sequence>-<kind>-<id>``. A ``base``
version holds the whole table; a ``delta`` version holds rows appended after the base
before it. Spark writes ``_SUCCESS`` into a version folder only when the write job
commits, and readers use committed versions only, so they see either the old or the
new contents, never a mix; a failed write leaves the table as it was. One writer per
table is assumed. Nothing here deletes files. Versions can be partitioned by a column,
all of a table's by the same one; filters on it then choose the folders that are read.
Each task writes a file for each value it has rows of, so gather rows by that column first.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loadwarden.session import work_dir

_LAST_SEQ = 0
# Versions are partitions to Spark, so that any number of partitioned ones reads as one table.
_VERSION = "table_version"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


class TableStore:
    """Versioned tables under one root folder (by default the session's work folder)."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or work_dir(spark) + "/tables").rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _committed(self, name: str) -> list[str]:
        base = self.path(name)
        return [v for v in list_children(self.spark, base) if exists(self.spark, f"{base}/{v}/_SUCCESS")]

    def _live(self, name: str) -> list[str]:
        versions = self._committed(name)
        bases = [i for i, v in enumerate(versions) if v.split("-")[1] == "base"]
        start = bases[-1] if bases else 0
        return versions[start:]

    def exists(self, name: str) -> bool:
        return bool(self._committed(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The table's rows, with the columns of ``schema`` if one is given. A partitioned table may
        have versions without rows or files, so it needs one."""
        live = [f"{self.path(name)}/{v}" for v in self._live(name)]
        reader = self.spark.read.option("basePath", self.path(name))
        if schema is not None:
            reader = reader.schema(schema)
        if not live:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no committed version")
            return self.spark.createDataFrame([], schema)
        rows = reader.parquet(*live)
        return rows.drop(_VERSION) if schema is None else rows.select(*[f"`{c}`" for c in schema.fieldNames()])

    def _new_version(self, name: str, kind: str) -> str:
        global _LAST_SEQ
        # Versions sort by this sequence: wall-clock microseconds, kept strictly increasing.
        _LAST_SEQ = max(time.time_ns() // 1000, _LAST_SEQ + 1)
        return f"{self.path(name)}/{_VERSION}={_LAST_SEQ:020d}-{kind}-{uuid.uuid4().hex[:12]}"

    def _write(self, name: str, kind: str, df: DataFrame, by: str | None) -> str:
        target = self._new_version(name, kind)
        if by is None:
            df.write.mode("errorifexists").parquet(target)
        else:
            df.write.mode("errorifexists").partitionBy(by).parquet(target)
        return target

    def replace(self, name: str, df: DataFrame, by: str | None = None) -> str:
        """Publish ``df`` as the table's whole new contents; returns the version folder."""
        return self._write(name, "base", df, by)

    def append(self, name: str, df: DataFrame, by: str | None = None) -> str:
        """Add ``df``'s rows to the table without rewriting what is there."""
        return self._write(name, "delta", df, by)


def job_store(spark: SparkSession, job: str, data_dir: str) -> TableStore:
    """The store a job keeps for one input folder."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{work_dir(spark)}/jobs/{job}/{digest}")
