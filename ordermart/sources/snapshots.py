"""Dated snapshots: each table is stored as Parquet partitioned by the batch date `dt`.

Every write goes to a new version folder and is then entered in the table's list of
versions, so a rerun with the same dt never doubles rows, results read earlier stay
readable, and an interrupted write leaves the last whole snapshot in force. Versions that
no reader needs any more can be deleted by whoever runs the warehouse.

Tables that belong together are stored in a folder of their own run, and readers get them
through a release, which puts all of them in force at once.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.session import ensure_checkpoint_dir

DT = "dt"


def dt_string(dt) -> str:
    if isinstance(dt, (_dt.date, _dt.datetime)):
        return dt.strftime("%Y-%m-%d")
    return str(dt)


def table_location(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def write_snapshot(df: DataFrame, root: str, table: str, dt, keep_other_dates: bool = False) -> str:
    """Store `df` stamped with `dt` under root/table, partitioned by dt.

    By default every earlier snapshot is replaced; with `keep_other_dates` only that of
    this dt. Returns the folder of the new version."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{table_location(root, table)}/{version}"
    df.withColumn(DT, F.lit(dt_string(dt))).write.option("compression", "zstd").partitionBy(DT).parquet(path)
    entry = df.sparkSession.range(1).select(
        F.lit(version).alias("version"), F.lit(dt_string(dt)).alias("for_date"), F.lit(not keep_other_dates).alias("replaces_all"),
        F.lit(df.schema.json()).alias("columns"))
    entry.write.mode("append").parquet(_versions(root, table))
    return path


@dataclass(frozen=True)
class Release:
    """The tables of one run, put in force together: a batch date and the folder that holds them."""

    dt: str
    folder: str

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """A table of the release, named with its layer's folder: `raw/customers`."""
        layer, name = table.rsplit("/", 1)
        return read_snapshot(spark, f"{self.folder}/{layer}", name, self.dt)


def new_run(root: str) -> str:
    """A new folder beneath root for the tables of one run, which no reader looks into before its release."""
    return f"{root.rstrip('/')}/runs/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, root: str, run: str, dt) -> Release:
    """Put all tables of a run in force at once: the list of releases gets one row, in one file."""
    release = Release(dt_string(dt), run)
    row = spark.range(1).select(F.lit(time.time_ns()).alias("at"), F.lit(release.dt).alias("dt"), F.lit(run).alias("folder"))
    row.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/releases")
    return release


def in_force(spark: SparkSession, root: str) -> Release | None:
    """The latest release, or None before the first. A reader that keeps it reads one run's
    tables to the end, whatever is released meanwhile."""
    try:
        releases = spark.read.schema("at long, dt string, folder string").parquet(f"{root.rstrip('/')}/releases")
    except AnalysisException:
        return None
    last = releases.agg(F.max(F.struct("at", "dt", "folder"))).first()[0]
    return last and Release(last.dt, last.folder)


def _versions(root: str, table: str) -> str:
    return f"{table_location(root, table)}-versions"


def _in_force(spark: SparkSession, root: str, table: str, dt) -> tuple[str, StructType | None] | None:
    """Folder and columns of the snapshot in force for a dt."""
    entries = spark.read.schema("version string, for_date string, replaces_all boolean, columns string").parquet(_versions(root, table))
    last = entries.agg(
        F.max(F.when(F.col("for_date") == dt_string(dt), F.struct("version", "columns"))).alias("own"),
        F.max(F.when(F.col("replaces_all"), F.col("version"))).alias("whole")).first()
    if not last.own or last.own.version < (last.whole or ""):
        return None
    columns = last.own.columns and StructType.fromJson(json.loads(last.own.columns))
    return f"{table_location(root, table)}/{last.own.version}", columns


def read_snapshot(spark: SparkSession, root: str, table: str, dt, keep_dt: bool = False,
                  schema: StructType | None = None) -> DataFrame:
    """The rows of one dt snapshot; only that partition is scanned.

    An empty table stores no partition folder; it reads back as zero rows of the
    columns that it was stored with, or of `schema`."""
    found = _in_force(spark, root, table, dt)
    if found is None:
        raise FileNotFoundError(f"no snapshot of {table} for {dt_string(dt)} under {root}")
    path, columns = found
    return _rows_of(spark, path, dt, keep_dt, schema or columns)


def _rows_of(spark: SparkSession, path: str, dt, keep_dt: bool, schema: StructType | None) -> DataFrame:
    try:
        df = spark.read.option("basePath", path).parquet(f"{path}/{DT}={dt_string(dt)}")
    except AnalysisException:
        if schema is None:
            raise
        df = spark.createDataFrame([], schema).withColumn(DT, F.lit(dt_string(dt)).cast("date"))
    return df if keep_dt else df.drop(DT)


def read_layer(spark: SparkSession, root: str, tables, dt, views: bool = False) -> dict[str, DataFrame]:
    """Read several snapshot tables of one dt, optionally registering temp views."""
    out = {}
    for t in tables:
        out[t] = read_snapshot(spark, root, t, dt)
        if views:
            out[t].createOrReplaceTempView(t)
    return out


def store(df: DataFrame, root: str, table: str, dt, keep_other_dates: bool = False) -> DataFrame:
    """Write a snapshot and return it read back, so later steps start from the
    stored rows instead of recomputing the lineage."""
    return _rows_of(df.sparkSession, write_snapshot(df, root, table, dt, keep_other_dates), dt, False, df.schema)


def materialised(df: DataFrame, what: str) -> DataFrame:
    """Write the rows once to a new folder beneath `spark.checkpoint.dir` and read them back.

    Every executor can read the files, so losing one costs no recomputation."""
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/{what}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
