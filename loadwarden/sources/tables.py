"""Readers for the warehouse operations tables (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwarden.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a table with its declared schema so filters and projections reach the scan."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
