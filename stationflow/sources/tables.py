"""Recorded tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A recorded table by name; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_records(spark: SparkSession, data_dir: str, topics: list[str] | None = None,
                 table: str = "weather_messages") -> DataFrame:
    """Recorded broker records, optionally only those of some topics.

    The topic filter is pushed into the Parquet scan.
    """
    df = read_table(spark, data_dir, table)
    if topics:
        df = df.where(F.col("topic").isin(*topics))
    return df
