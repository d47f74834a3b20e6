"""Incremental raw landing: CSV files arriving in a folder per table are appended,
each exactly once, to that table's raw store stamped with the batch date.

The file source records which files it has read and the Parquet file sink commits
each micro-batch atomically in its metadata log, so a stopped run resumes from its
checkpoint without losing or repeating a file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.sources.snapshots import DT, dt_string
from ordermart.sources.tables import RAW_TYPES

_NULL_MARK = "\u0000"


def string_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def raw_csv_stream(spark: SparkSession, folder: str, columns: Sequence[str], files_per_batch: int | None = None) -> DataFrame:
    """Stream of the header CSV files in `folder`, every column a string, read with the
    same quoting rules as the batch reader."""
    reader = (spark.readStream.schema(string_schema(columns)).option("header", True)
              .option("multiLine", True).option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("nullValue", _NULL_MARK).option("emptyValue", "").option("mode", "FAILFAST"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(folder)


def start_landing(spark: SparkSession, table: str, folder: str, raw_root: str, checkpoint_root: str, dt,
                  columns: Sequence[str] | None = None, files_per_batch: int | None = None):
    """Start (or resume) the landing stream of one table; processes what has arrived."""
    cols = list(columns or RAW_TYPES[table].keys())
    stream = raw_csv_stream(spark, folder, cols, files_per_batch).withColumn(DT, F.lit(dt_string(dt)))
    return (stream.writeStream.format("parquet")
            .option("path", f"{raw_root.rstrip('/')}/{table}")
            .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{table}")
            .partitionBy(DT)
            .trigger(availableNow=True)
            .queryName(f"land_{table}")
            .start())


def land_arrived_files(spark: SparkSession, folders: Mapping[str, str], raw_root: str, checkpoint_root: str, dt,
                       files_per_batch: int | None = None) -> DataFrame:
    """Run each table's landing stream over the files that have arrived, wait for
    it, and report the stored rows of each table for dt."""
    queries = [start_landing(spark, t, f, raw_root, checkpoint_root, dt, files_per_batch=files_per_batch)
               for t, f in folders.items()]
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise RuntimeError(f"landing stream {q.name} failed: {q.exception()}")
    return stored_counts(spark, list(folders), raw_root, dt)


def stored_counts(spark: SparkSession, tables: Sequence[str], raw_root: str, dt) -> DataFrame:
    frames = []
    for t in tables:
        df = spark.read.parquet(f"{raw_root.rstrip('/')}/{t}").filter(F.col(DT).cast("string") == dt_string(dt))
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
