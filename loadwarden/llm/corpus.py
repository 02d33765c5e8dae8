"""Readers of the corpus tables and helpers for adding columns to a caller's rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    table = spark.read.parquet(table_path(data_dir, name))
    return table.select(*columns) if columns else table


def column(name: str) -> Column:
    """A column by its exact name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_key(df: DataFrame) -> Column:
    """A 64-bit key of a row's content. Equal rows share it."""
    kinds = ("string", "bigint", "int", "smallint", "tinyint", "boolean", "date", "binary")
    return F.xxhash64(*[column(c) for c, kind in df.dtypes if kind in kinds])
