"""Parquet tables stored in one data directory, each a file or a directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, so that a missing column is not silently read as null."""
    return spark.read.parquet(table_path(data_dir, name))
