"""Exact numbers of buyers in any period.

Daily counts of distinct persons can't be added up, but sets of persons can be united. Each
person gets a number, and each day keeps its buyers as bitmaps over these numbers. A period
unites the bitmaps of its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.ranking import dense_index
from ordermart.plans.metrics import person_orders
from ordermart.sources.snapshots import store

#: Length of the trailing periods.
TRAILING_DAYS = 30


def daily_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(d, block, buyers, order_cnt, new_buyer_cnt): for every day with orders the bitmap of its buyers
    in each block of person numbers, their orders, and the persons whose first order was that day."""
    per_day = person_orders(orders, customers).groupBy("person", "d").agg(F.count("*").alias("n"))
    persons, _ = dense_index(per_day.groupBy("person").agg(F.min("d").alias("first_day")), [F.col("person").asc()], "number")
    numbered = per_day.join(persons, "person")
    return numbered.groupBy("d", F.bitmap_bucket_number("number").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("buyers"), F.sum("n").alias("order_cnt"),
        F.count_if(F.col("d") == F.col("first_day")).alias("new_buyer_cnt"))


def standard_periods(daily: DataFrame) -> DataFrame:
    """(period_type, first_day, last_day): the calendar weeks, months and quarters that hold a day from the
    first to the last of `daily`, whole ones, and the 30 days that end on each such day."""
    days = daily.agg(F.min("d").alias("a"), F.max("d").alias("b")).filter("a is not null").select(F.explode(F.sequence("a", "b")).alias("d"))
    d = F.col("d")
    begins = {"week": F.trunc(d, "week"), "month": F.trunc(d, "month"), "quarter": F.trunc(d, "quarter"), f"last_{TRAILING_DAYS}_days": F.date_sub(d, TRAILING_DAYS - 1)}
    ends = {"week": F.date_add(F.trunc(d, "week"), 6), "month": F.last_day(d), "quarter": F.last_day(F.add_months(F.trunc(d, "quarter"), 2)),
            f"last_{TRAILING_DAYS}_days": d}
    each = F.array(*[F.struct(F.lit(name).alias("period_type"), begins[name].alias("first_day"), ends[name].alias("last_day")) for name in begins])
    return days.select(F.inline(each)).distinct()


def buyers_in(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """order_cnt, buyer_cnt and new_buyer_cnt of each period, from the stored daily bitmaps alone.

    Periods may overlap and may have no orders; both of their days count."""
    key = ["period_type", "first_day", "last_day"]
    days = periods.distinct().select(*key, F.explode(F.sequence("first_day", "last_day")).alias("d"))
    blocks = days.join(daily, "d", "left").groupBy(*key, "block").agg(
        F.bitmap_count(F.bitmap_or_agg("buyers")).alias("buyer_cnt"), F.sum("order_cnt").alias("order_cnt"), F.sum("new_buyer_cnt").alias("new_buyer_cnt"))
    total = lambda c: F.coalesce(F.sum(F.when(F.col("block").isNotNull(), F.col(c))), F.lit(0)).cast("long").alias(c)
    return blocks.groupBy(*key).agg(total("order_cnt"), total("buyer_cnt"), total("new_buyer_cnt"))


def buyers_by_period(orders: DataFrame, customers: DataFrame, root: str, dt, periods: DataFrame | None = None) -> DataFrame:
    """Store the daily bitmaps as buyers_daily of batch date `dt` and answer the periods from them."""
    daily = store(daily_buyers(orders, customers), root, "buyers_daily", dt)
    if periods is None:
        bought = orders.select(F.to_date("order_purchase_timestamp").alias("d"))
        periods = standard_periods(bought)
    return buyers_in(daily, periods)
