"""Summaries: additive roll-ups by purchase day, approval day, person and product.

Distinct counts are taken at the grain that makes them plain counts: rows are first
reduced to one per (group, order) and then counted, which avoids the expand of
several distinct aggregates and shrinks the data before the second shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.columns import MONEY, key_to_date, money_sum0
from ordermart.functions.rules import DELIVERED, INVALID_STATUSES, is_income


def _delivered(status: Column) -> Column:
    return status == F.lit(DELIVERED)


def trade_daily(item_fact: DataFrame) -> DataFrame:
    """One row per purchase day with items: orders and item rows of any status,
    delivered orders, and delivered GMV with its item and freight parts (0 if none)."""
    delivered = _delivered(F.col("order_status"))
    per_order = item_fact.groupBy("date_key", "order_id").agg(
        F.count(F.lit(1)).alias("_items"),
        F.max(F.when(delivered, 1).otherwise(0)).alias("_delivered"),
        F.sum(F.when(delivered, F.col("item_price"))).alias("_amt"),
        F.sum(F.when(delivered, F.col("freight_value"))).alias("_freight"),
    )
    per_day = per_order.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("order_cnt"),
        F.sum("_delivered").cast("long").alias("delivered_order_cnt"),
        F.sum("_items").cast("long").alias("item_cnt"),
        F.coalesce(F.sum("_amt"), F.lit(0)).alias("_amt"),
        F.coalesce(F.sum("_freight"), F.lit(0)).alias("_freight"),
    )
    return per_day.select(
        F.col("date_key").cast("int").alias("date_key"),
        key_to_date("date_key").alias("full_date"),
        "order_cnt", "delivered_order_cnt", "item_cnt",
        (F.col("_amt") + F.col("_freight")).cast(MONEY).alias("gmv"),
        F.col("_amt").cast(MONEY).alias("item_amt"),
        F.col("_freight").cast(MONEY).alias("freight_amt"),
    )


def payment_daily(payment_fact: DataFrame) -> DataFrame:
    """One row per approval day; unapproved payments form one NULL-day row so that
    totals reconcile. NULL-status payments count in the flow only."""
    status = F.col("order_status")
    per_order = payment_fact.groupBy("date_key", "order_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("payment_value").alias("_flow"),
        F.sum(F.when(is_income(status), F.col("payment_value"))).alias("_income"),
        F.sum(F.when(status.isin(*INVALID_STATUSES), F.col("payment_value"))).alias("_invalid"),
    )
    per_day = per_order.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("paid_order_cnt"),
        F.sum("_n").cast("long").alias("payment_cnt"),
        money_sum0("_flow").alias("payment_flow"),
        money_sum0("_income").alias("platform_income"),
        money_sum0("_invalid").alias("invalid_payment"),
    )
    return per_day.select(
        F.col("date_key").cast("int").alias("date_key"),
        key_to_date("date_key").alias("full_date"),
        "paid_order_cnt", "payment_cnt", "payment_flow", "platform_income", "invalid_payment",
    )


def user_summary(delivery_fact: DataFrame, item_fact: DataFrame, anchor) -> DataFrame:
    """One row per person of the delivery fact: orders of any status, first and last
    order day, recency against `anchor`, delivered spend (0 if none), repeat flag."""
    orders = delivery_fact.groupBy(F.col("customer_key").alias("customer_unique_id")).agg(
        F.count(F.lit(1)).alias("order_cnt"),
        F.min(F.to_date("order_purchase_timestamp")).alias("first_order_date"),
        F.max(F.to_date("order_purchase_timestamp")).alias("last_order_date"),
    )
    spend = (item_fact.filter(_delivered(F.col("order_status")))
             .groupBy(F.col("customer_key").alias("customer_unique_id"))
             .agg(F.sum(F.col("item_price") + F.col("freight_value")).alias("_spend")))
    joined = orders.join(spend, "customer_unique_id", "left")
    return joined.select(
        "customer_unique_id",
        F.col("order_cnt").cast("long").alias("order_cnt"),
        "first_order_date",
        "last_order_date",
        F.datediff(F.lit(anchor), F.col("last_order_date")).cast("long").alias("recency_days"),
        F.coalesce(F.col("_spend"), F.lit(0)).cast(MONEY).alias("monetary"),
        F.when(F.col("order_cnt") >= 2, 1).otherwise(0).alias("is_repurchase"),
    )


def product_summary(product_dim: DataFrame, item_fact: DataFrame, review_fact: DataFrame) -> DataFrame:
    """One row per product, unsold ones included: delivered sales, and review count
    and mean score over (item row of any status, review of the same order) pairs.

    Reviews are first reduced to one row per order (count, score sum), so the pairs
    are counted without materialising them."""
    delivered = _delivered(F.col("order_status"))
    per_order_product = item_fact.groupBy("product_key", "order_id").agg(
        F.sum(F.when(delivered, 1).otherwise(0)).alias("_items"),
        F.sum(F.when(delivered, F.col("item_price"))).alias("_amt"),
        F.sum(F.when(delivered, F.col("freight_value"))).alias("_freight"),
        F.count(F.lit(1)).alias("_all_items"),
    )
    reviews = review_fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_rv"), F.sum("review_score").alias("_rs"))
    with_reviews = per_order_product.join(reviews, "order_id", "left")
    per_product = with_reviews.groupBy("product_key").agg(
        F.sum("_items").cast("long").alias("sold_item_cnt"),
        F.count_if(F.col("_items") > 0).cast("long").alias("sold_order_cnt"),
        F.sum("_amt").alias("_amt"),
        F.sum("_freight").alias("_freight"),
        F.sum(F.col("_all_items") * F.col("_rv")).alias("_pairs"),
        F.sum(F.col("_all_items") * F.col("_rs")).alias("_score_sum"),
    ).withColumnRenamed("product_key", "product_id")
    joined = product_dim.select("product_id", "product_category_name_english", "product_category_name").join(
        per_product, "product_id", "left")
    pairs = F.coalesce(F.col("_pairs"), F.lit(0)).cast("long")
    avg = F.when(pairs > 0, F.round(F.col("_score_sum").cast("decimal(20,0)") / pairs.cast("decimal(20,0)"), 4))
    return joined.select(
        "product_id",
        F.col("product_category_name_english").alias("category_en"),
        F.col("product_category_name").alias("category_pt"),
        F.coalesce("sold_item_cnt", F.lit(0)).cast("long").alias("sold_item_cnt"),
        F.coalesce("sold_order_cnt", F.lit(0)).cast("long").alias("sold_order_cnt"),
        F.coalesce(F.col("_amt") + F.col("_freight"), F.lit(0)).cast(MONEY).alias("product_gmv"),
        F.coalesce(F.col("_amt"), F.lit(0)).cast(MONEY).alias("product_amt"),
        F.coalesce(F.col("_freight"), F.lit(0)).cast(MONEY).alias("product_freight"),
        pairs.alias("review_cnt"),
        avg.cast("double").alias("avg_score"),
    )


def monthly_trade_summary(trade_daily_df: DataFrame) -> DataFrame:
    """Monthly sums of the daily table; order value recomputed from monthly sums."""
    monthly = trade_daily_df.groupBy(F.date_format("full_date", "yyyy-MM").alias("year_month")).agg(
        F.sum("order_cnt").cast("long").alias("order_cnt"),
        F.sum("delivered_order_cnt").cast("long").alias("delivered_order_cnt"),
        F.sum("item_cnt").cast("long").alias("item_cnt"),
        F.sum("gmv").cast(MONEY).alias("gmv"),
    )
    return monthly.withColumn("aov", F.when(
        F.col("delivered_order_cnt") > 0,
        F.round(F.col("gmv") / F.col("delivered_order_cnt").cast("decimal(20,0)"), 2)).cast("double"))
