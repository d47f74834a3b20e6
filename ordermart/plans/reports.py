"""Delivery, sales and quality reports on the facts.

Items are reduced to one row per order before they meet order-grain data, so that an
order counts once however many items it has; shares come from summed numerators and
denominators.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.columns import MONEY, key_to_date, ratio, year_month
from ordermart.functions.rules import DELIVERED, UNKNOWN_PLACE
from ordermart.sources.snapshots import materialised


def _delivered(item_fact: DataFrame) -> DataFrame:
    return item_fact.filter(F.col("order_status") == DELIVERED)


def delivery_lanes(item_fact: DataFrame, seller_versions: DataFrame, delivery_with_state: DataFrame) -> DataFrame:
    """Per seller state at purchase and customer state: delivered items and orders, freight
    per item, mean days from carrier to customer and share of orders on time. An order with
    sellers in several states counts in each of their lanes."""
    states = seller_versions.select("seller_key", "seller_state")
    per_order = _delivered(item_fact).join(states, "seller_key").groupBy("seller_state", "order_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum("freight_value").alias("_freight"))
    orders = delivery_with_state.select("order_id", "customer_state", "days_carrier_to_delivered", "is_on_time")
    return per_order.join(orders, "order_id").groupBy("seller_state", "customer_state").agg(
        F.sum("_items").alias("item_cnt"), F.count(F.lit(1)).alias("order_cnt"),
        ratio(F.sum("_freight"), F.sum("_items")).alias("freight_per_item"),
        F.avg("days_carrier_to_delivered").alias("avg_transit_days"),
        ratio(F.count_if(F.col("is_on_time") == 1), F.count("is_on_time"), 100).alias("on_time_pct"))


def sales_by_zip(item_fact: DataFrame, places: DataFrame) -> DataFrame:
    """Orders, buyers and GMV of delivered items per customer zip prefix, with the zip's
    coordinates and place; a zip without a known place has NULLs and 'unknown'."""
    per_order = _delivered(item_fact).groupBy("geo_key", "customer_key", "order_id").agg(
        F.sum(F.col("item_price") + F.col("freight_value")).alias("_gmv"))
    per_zip = per_order.groupBy(F.col("geo_key").alias("zip_code_prefix")).agg(
        F.count_distinct("order_id").alias("order_cnt"), F.count_distinct("customer_key").alias("buyer_cnt"),
        F.sum("_gmv").cast(MONEY).alias("gmv"))
    return per_zip.join(places, "zip_code_prefix", "left").select(
        "zip_code_prefix", "lat", "lng", F.coalesce("city", F.lit(UNKNOWN_PLACE)).alias("city"),
        F.coalesce("state", F.lit(UNKNOWN_PLACE)).alias("state"), "order_cnt", "buyer_cnt", "gmv")


def review_score_by_delay(review_fact: DataFrame, delivery_fact: DataFrame) -> DataFrame:
    """Reviews, mean score and share of scores 1 and 2 per bucket of delivery delay against
    the promise, in days begun; orders without a delivery time are left out."""
    delays = delivery_fact.filter(F.col("days_actual_vs_estimated").isNotNull()).select(
        "order_id", F.ceil("days_actual_vs_estimated").alias("_days"))
    days = F.col("_days")
    bucket = (F.when(days < 0, "early").when(days == 0, "on_time").when(days <= 3, "late_1_3")
              .when(days <= 7, "late_4_7").otherwise("late_over_7"))
    return review_fact.join(delays, "order_id").groupBy(bucket.alias("delay_bucket")).agg(
        F.count(F.lit(1)).alias("review_cnt"), F.avg("review_score").alias("avg_score"),
        ratio(F.count_if(F.col("review_score").isin(1, 2)), F.count(F.lit(1)), 100).alias("low_score_pct"))


def freight_share(item_fact: DataFrame, orders_with_state: DataFrame) -> DataFrame:
    """Freight, GMV and freight's share of it per customer state and purchase month of
    delivered items."""
    per_order = _delivered(item_fact).groupBy("order_id", "date_key").agg(
        F.sum("freight_value").alias("_freight"), F.sum("item_price").alias("_price"))
    joined = per_order.join(orders_with_state.select("order_id", "customer_state"), "order_id")
    sums = joined.groupBy("customer_state", year_month(key_to_date("date_key")).alias("year_month")).agg(
        F.sum("_freight").cast(MONEY).alias("freight_amt"), F.sum(F.col("_freight") + F.col("_price")).cast(MONEY).alias("gmv"))
    return sums.withColumn("freight_pct", ratio("freight_amt", "gmv", 100))


def daily_quality_monitor(delivery_fact: DataFrame, items: DataFrame, orders: DataFrame, days: int = 28,
                          factor: float = 3) -> DataFrame:
    """Per data-quality flag and calendar day of the order span: orders, flagged orders, the
    mean flagged orders of the `days` days before (NULL until there are so many), and an
    alert when the day has over `factor` times that mean, taken as 1 at least."""
    with_items = items.select("order_id").distinct().withColumn("_has_items", F.lit(True))
    delivered = F.col("order_status") == DELIVERED
    flags = {
        "payment_missing": F.col("is_payment_missing") == 1,
        "delivered_without_items": delivered & F.col("_has_items").isNull(),
        "delivered_without_timestamp": delivered & F.col("order_delivered_customer_date").isNull(),
        "late": F.col("is_on_time") == 0,
        "invalid_order": F.col("is_valid_order") == 0,
    }
    per_day = delivery_fact.join(with_items, "order_id", "left").groupBy(
        F.to_date("order_purchase_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("order_cnt"), *(F.count_if(marked).alias(name) for name, marked in flags.items()))
    bought = F.to_date("order_purchase_timestamp")
    calendar = orders.agg(F.min(bought).alias("first"), F.max(bought).alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day"))
    counts = calendar.join(per_day, "day", "left").fillna(0).unpivot(["day", "order_cnt"], list(flags), "flag", "flagged_cnt")
    before = Window.partitionBy("flag").orderBy("day").rowsBetween(-days, -1)  # one row per day
    watched = counts.withColumn("baseline", F.when(
        F.count("flagged_cnt").over(before) == days, F.avg("flagged_cnt").over(before)))
    alert = F.col("baseline").isNotNull() & (F.col("flagged_cnt") > factor * F.greatest("baseline", F.lit(1.0)))
    return watched.select("day", "flag", "order_cnt", "flagged_cnt", "baseline", alert.alias("alert"))


#: What may lower a review score: late delivery, days until delivery, items, their freight and photos.
SCORE_FACTORS = ("late", "delivery_days", "item_cnt", "freight", "photos")
LOW_SCORE = 2


def low_score_factors(review_fact: DataFrame, delivery: DataFrame, item_fact: DataFrame, products: DataFrame,
                      penalty: float = 0.001) -> DataFrame:
    """Per factor its mean for low and for other scores, and how a rise by one standard
    deviation multiplies the odds of a low score while the other factors stay equal.

    The odds come from a logistic regression of low scores on the standardised factors,
    with half of `penalty` times the squared coefficients added to the mean log loss. The
    reviews are those of delivered orders with items whose punctuality is known. Without
    low or without other scores there are no odds; a constant factor has odds of 1."""
    spark = review_fact.sparkSession
    photos = products.groupBy(F.col("product_id").alias("product_key")).agg(F.max("product_photos_qty").alias("photos"))
    baskets = item_fact.join(photos, "product_key", "left").groupBy("order_id").agg(
        F.count("*").cast("double").alias("item_cnt"), F.sum("freight_value").cast("double").alias("freight"),
        F.coalesce(F.avg("photos"), F.lit(0.0)).alias("photos"))
    orders = delivery.filter((F.col("order_status") == DELIVERED) & F.col("is_on_time").isNotNull()).select(
        "order_id", (1.0 - F.col("is_on_time")).cast("double").alias("late"),
        F.col("days_purchase_to_delivered").cast("double").alias("delivery_days")).distinct()
    # Stored once, as the fit reads it many times.
    seen = materialised(review_fact.select("order_id", (F.col("review_score") <= LOW_SCORE).cast("double").alias("low"))
                        .join(orders, "order_id").join(baskets, "order_id").select("low", *SCORE_FACTORS), "scored-orders")
    low = F.col("low") == 1
    stats = seen.agg(F.count_if(low).alias("n_low"), F.count_if(~low).alias("n_other"), *[
        f(c).alias(f"{name}_{c}") for c in SCORE_FACTORS for name, f in {
            "mean": F.avg, "spread": F.stddev_pop, "least": F.min, "most": F.max,
            "low": lambda c: F.avg(F.when(low, F.col(c))), "other": lambda c: F.avg(F.when(~low, F.col(c)))}.items()]).first()
    odds = [None] * len(SCORE_FACTORS)
    if stats.n_low and stats.n_other:
        z = [F.lit(0.0).alias(c) if stats[f"least_{c}"] == stats[f"most_{c}"]
             else ((F.col(c) - stats[f"mean_{c}"]) / stats[f"spread_{c}"]).alias(c) for c in SCORE_FACTORS]
        points = VectorAssembler(inputCols=list(SCORE_FACTORS), outputCol="z").transform(seen.select("low", *z))
        fit = LogisticRegression(featuresCol="z", labelCol="low", regParam=penalty, standardization=False, tol=1e-12, maxIter=500).fit(points)
        odds = [math.exp(b) for b in fit.coefficients]
    return spark.createDataFrame([(c, stats[f"low_{c}"], stats[f"other_{c}"], o) for c, o in zip(SCORE_FACTORS, odds)],
                                 "factor string, low_mean double, other_mean double, odds_ratio double")
