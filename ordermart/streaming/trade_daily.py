"""Daily trade totals kept current while orders and order items arrive as streams.

Both streams are read as one query (a tagged union), so one checkpoint orders all
progress. Each micro-batch
  1. appends its rows to bronze tables, replacing the partition of its own batch id
     (a replayed batch rewrites the same rows instead of adding them again);
  2. finds the purchase days it touches: days of its new orders and of the orders
     its new items belong to, whenever those orders arrived (looked up in an order
     index partitioned by hash bucket of order_id);
  3. recomputes exactly those days from the bronze tables, reading only the orders of
     those days and the item buckets of those orders, and overwrites only their
     partitions of the daily table.
No row is dropped for arriving late: a day is recomputed whenever any of its rows
arrives, and the recomputation only depends on what is stored, so a restart after a
stop converges to the same table as one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ordermart.functions.columns import MONEY, date_key

ORDER_COLUMNS = ("order_id", "order_status", "order_purchase_timestamp")
ITEM_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value")


# Hash buckets of order_id for the order index and the stored items.
BUCKETS = 64


def _paths(root: str) -> dict[str, str]:
    r = root.rstrip("/")
    return {"orders": f"{r}/bronze_orders", "index": f"{r}/bronze_order_index", "items": f"{r}/bronze_items",
            "daily": f"{r}/trade_daily", "checkpoint": f"{r}/_checkpoint"}


def _bucket(col: str = "order_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


def daily_from(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Daily totals of the given orders and their items: exact repeated item rows
    once, inner joined on order_id; reduced to order grain before the day roll-up."""
    joined = items.dropDuplicates().join(orders, "order_id")
    delivered = F.col("order_status") == "delivered"
    per_order = joined.groupBy("date_key", "order_id").agg(
        F.count(F.lit(1)).alias("_items"),
        F.max(F.when(delivered, 1).otherwise(0)).alias("_delivered"),
        F.sum(F.when(delivered, F.col("price"))).alias("_amt"),
        F.sum(F.when(delivered, F.col("freight_value"))).alias("_freight"))
    per_day = per_order.groupBy("date_key").agg(
        F.count(F.lit(1)).cast("long").alias("order_cnt"),
        F.sum("_delivered").cast("long").alias("delivered_order_cnt"),
        F.sum("_items").cast("long").alias("item_cnt"),
        F.coalesce(F.sum("_amt"), F.lit(0)).alias("_amt"),
        F.coalesce(F.sum("_freight"), F.lit(0)).alias("_freight"))
    return per_day.select(
        F.col("date_key").cast("int").alias("date_key"), "order_cnt", "delivered_order_cnt", "item_cnt",
        (F.col("_amt") + F.col("_freight")).cast(MONEY).alias("gmv"),
        F.col("_amt").cast(MONEY).alias("item_amt"), F.col("_freight").cast(MONEY).alias("freight_amt"))


def _append_batch(df: DataFrame, path: str, batch_id: int, by: str) -> None:
    """Store a batch under (by, batch_id) partitions; a replayed batch replaces exactly
    the partitions it wrote before, so rows are never stored twice."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(by, "batch_id").parquet(path))


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored rows, or None while nothing of that kind has arrived."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def process_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """The foreachBatch body: read the batch once for all its writes, then let it go."""
    batch.persist()
    try:
        _update(batch, batch_id, root)
    finally:
        batch.unpersist()


def _update(batch: DataFrame, batch_id: int, root: str) -> None:
    """Store the batch, then recompute the days it touches.

    Only pruned partitions are read: the order index and the items by the hash
    buckets of the touched orders, the orders by the touched days. Both lists are
    bounded (at most BUCKETS buckets, and calendar days)."""
    spark = batch.sparkSession
    p = _paths(root)
    new_orders = batch.filter(F.col("_kind") == "order").select(
        "order_id", "order_status", date_key("order_purchase_timestamp").alias("date_key"))
    new_items = batch.filter(F.col("_kind") == "item").select(*ITEM_COLUMNS).withColumn("bucket", _bucket())
    _append_batch(new_orders, p["orders"], batch_id, "date_key")
    _append_batch(new_orders.select("order_id", "date_key").withColumn("bucket", _bucket()), p["index"], batch_id, "bucket")
    _append_batch(new_items, p["items"], batch_id, "bucket")
    index, orders, items = _stored(spark, p["index"]), _stored(spark, p["orders"]), _stored(spark, p["items"])
    if index is None or orders is None or items is None:
        return
    touched = new_orders.select("order_id").unionByName(new_items.select("order_id")).distinct().withColumn(
        "bucket", _bucket())
    touched_buckets = [r[0] for r in touched.select("bucket").distinct().collect()]
    days = [r[0] for r in (index.filter(F.col("bucket").isin(touched_buckets))
                           .join(touched.select("order_id"), "order_id", "left_semi")
                           .select("date_key").distinct().collect())]
    if not days:
        return
    day_orders = orders.filter(F.col("date_key").isin(days)).select("order_id", "order_status", "date_key")
    order_buckets = [r[0] for r in day_orders.select(_bucket().alias("b")).distinct().collect()]
    day_items = (items.filter(F.col("bucket").isin(order_buckets)).select(*ITEM_COLUMNS)
                 .join(day_orders.select("order_id"), "order_id", "left_semi"))
    daily = daily_from(day_orders, day_items)
    (daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date_key").parquet(p["daily"]))


def start_trade_daily(spark: SparkSession, orders_folder: str, items_folder: str, root: str,
                      orders_schema, items_schema, files_per_batch: int | None = None):
    """Start (or resume) the maintenance stream over parquet files arriving in the two
    folders; processes what has arrived, then stops."""
    def read(folder, schema):
        r = spark.readStream.schema(schema)
        if files_per_batch:
            r = r.option("maxFilesPerTrigger", files_per_batch)
        return r.parquet(folder)

    orders = read(orders_folder, orders_schema).select(*ORDER_COLUMNS).withColumn("_kind", F.lit("order"))
    items = read(items_folder, items_schema).select(*ITEM_COLUMNS).withColumn("_kind", F.lit("item"))
    both = orders.unionByName(items, allowMissingColumns=True)
    return (both.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, root))
            .option("checkpointLocation", _paths(root)["checkpoint"])
            .trigger(availableNow=True).queryName("trade_daily_maintenance").start())


def run_until_caught_up(spark: SparkSession, orders_folder: str, items_folder: str, root: str,
                        orders_schema, items_schema, files_per_batch: int | None = None) -> None:
    q = start_trade_daily(spark, orders_folder, items_folder, root, orders_schema, items_schema, files_per_batch)
    q.awaitTermination()
    if q.exception():
        raise RuntimeError(f"trade daily stream failed: {q.exception()}")


def read_trade_daily(spark: SparkSession, root: str) -> DataFrame:
    df = spark.read.parquet(_paths(root)["daily"])
    return df.select(F.col("date_key").cast("int"), "order_cnt", "delivered_order_cnt", "item_cnt",
                     "gmv", "item_amt", "freight_amt")
