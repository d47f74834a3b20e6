"""The streaming daily table equals a batch computation after late, out-of-order
arrivals and restarts."""

import datetime as dt
import tempfile
from decimal import Decimal

from ordermart.functions.columns import date_key
from ordermart.streaming.trade_daily import daily_from, read_trade_daily, run_until_caught_up

ORDERS = "order_id string, order_status string, order_purchase_timestamp timestamp_ntz"
ITEMS = ("order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date timestamp_ntz, "
         "price decimal(12,2), freight_value decimal(12,2)")


def _item(oid, n, price):
    return (oid, n, "p", "s", dt.datetime(2030, 1, 1), Decimal(price), Decimal("1.00"))


def test_late_items_and_restarts_converge(spark):
    root = tempfile.mkdtemp(prefix="ordermart-stream-")
    o_dir, i_dir = f"{root}/in/orders", f"{root}/in/items"
    items_schema = ITEMS
    arrivals = [
        ("items", [_item("o1", 1, "10.00"), _item("o1", 1, "10.00")]),   # before its order; a repeated row
        ("orders", [("o1", "delivered", dt.datetime(2022, 1, 1, 8)), ("o2", "canceled", dt.datetime(2022, 1, 1, 9))]),
        ("items", [_item("o2", 1, "3.00"), _item("o3", 1, "4.00")]),
        ("orders", [("o3", "delivered", dt.datetime(2022, 1, 5, 8))]),
        ("items", [_item("o1", 2, "6.00")]),                              # months late
    ]
    for i, (kind, rows) in enumerate(arrivals):
        schema = ORDERS if kind == "orders" else items_schema
        folder = o_dir if kind == "orders" else i_dir
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/piece={i:03d}")
        run_until_caught_up(spark, o_dir + "/*", i_dir + "/*", f"{root}/state",
                            spark.createDataFrame([], ORDERS).schema, spark.createDataFrame([], items_schema).schema)
    got = sorted(tuple(r) for r in read_trade_daily(spark, f"{root}/state").collect())
    all_orders = spark.read.parquet(o_dir + "/*").drop("piece")
    orders = all_orders.withColumn("date_key", date_key("order_purchase_timestamp")).drop("order_purchase_timestamp")
    want = sorted(tuple(r) for r in daily_from(orders, spark.read.parquet(i_dir + "/*").drop("piece")).collect())
    assert got == want
    assert [(r[0], r[1], r[3]) for r in got] == [(20220101, 2, 3), (20220105, 1, 1)]
