"""Reading corpus tables, cutting lineage with tables in the shared folder, and free column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.sources.snapshots import materialised as stored

__all__ = ["read_table", "stored", "unused"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def unused(df: DataFrame, name: str) -> str:
    """The name, or one like it that no column of the table has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
