"""A lasting registry of seller version keys.

Keys of a rebuilt seller dimension shift when a seller is added. The registry gives every
version a key once and never changes it, so facts stored on different batch dates join on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.ranking import dense_index
from ordermart.sources.snapshots import in_force, new_run, publish, read_snapshot, write_snapshot

TABLE = "seller_keys"
COLUMNS = "seller_key int, seller_id string, effective_start_date date, registered_dt date"


def registered(spark: SparkSession, root: str) -> DataFrame:
    """All versions registered so far: seller_key, seller_id, effective_start_date, registered_dt."""
    release = in_force(spark, root)
    return spark.createDataFrame([], COLUMNS) if release is None else read_snapshot(spark, release.folder, TABLE, release.dt)


def known_from(versions: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """(seller_id, effective_start_date, known_from): the day on which each version became known.

    A seller is known from its first order, its later versions from their start; known_from of a
    seller without orders is NULL."""
    first = items.select("order_id", "seller_id").join(orders.select("order_id", "order_purchase_timestamp"), "order_id").groupBy(
        "seller_id").agg(F.to_date(F.min("order_purchase_timestamp")).alias("arrived"))
    later = F.when(F.col("arrived").isNotNull(), F.greatest("arrived", "effective_start_date"))
    return versions.join(first, "seller_id", "left").select("seller_id", "effective_start_date", later.alias("known_from"))


def register(root: str, versions: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Register on each of the batch dates (ascending) the versions that became known before it;
    the last date takes also those whose known_from is NULL. Returns the whole registry.

    Versions that are registered already keep their key. New ones get the next free integers, date
    by date, in order of start and seller. Several dates at once give the same keys as one by one,
    and a repeated date changes none."""
    spark = versions.sparkSession
    so_far = registered(spark, root)
    if not dates:
        return so_far
    days = F.array(*[F.lit(d) for d in dates])
    seen = F.coalesce("known_from", F.date_sub(F.lit(dates[-1]), 1))
    new = versions.withColumn("registered_dt", F.array_min(F.filter(days, lambda d: d > seen))).filter("registered_dt is not null").join(
        so_far, ["seller_id", "effective_start_date"], "left_anti")
    numbered, added = dense_index(new, [F.col(c).asc() for c in ("registered_dt", "effective_start_date", "seller_id")], "place")
    if added:
        last = so_far.agg(F.coalesce(F.max("seller_key"), F.lit(0))).first()[0]
        fresh = numbered.select((F.col("place") + last).cast("int").alias("seller_key"), "seller_id", "effective_start_date", "registered_dt")
        run = new_run(root)
        write_snapshot(so_far.unionByName(fresh), run, TABLE, dates[-1])
        publish(spark, root, run, dates[-1])
    return registered(spark, root)
