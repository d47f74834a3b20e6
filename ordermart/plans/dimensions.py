"""Dimensions: calendar, sellers (surrogate keys and type-2 history), persons,
products and zip-prefix places."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.columns import date_key, has_text, zip_int
from ordermart.functions.rules import FALLBACK_CATEGORIES, UNCATEGORIZED, UNKNOWN_CATEGORY, UNKNOWN_PLACE
from ordermart.operators.ranking import dense_index, top_k
from ordermart.operators.scd2 import apply_changes
from ordermart.plans.facts import orders_with_persons

SELLER_ATTRS = ("seller_city", "seller_state")


def date_dimension(bounds: DataFrame) -> DataFrame:
    """Inclusive calendar between the start_date and end_date of the one-row `bounds`:
    yyyymmdd key, ISO week and weekday (Monday = 1), English day name, weekend flag.
    The day count is bounded by the span, so one generator row is enough."""
    days = bounds.select(F.explode(F.sequence("start_date", "end_date")).alias("full_date"))
    d = F.col("full_date")
    dow = (F.weekday(d) + 1).cast("int")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.dayofmonth(d).alias("day"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (dow >= 6).alias("is_weekend"),
    )


def date_dimension_between(spark, start, end) -> DataFrame:
    """The calendar from `start` to `end` (dates or yyyy-MM-dd); None gives no day."""
    bounds = spark.range(1).select(F.lit(start).cast("date").alias("start_date"), F.lit(end).cast("date").alias("end_date"))
    return date_dimension(bounds)


def surrogate_keys(df: DataFrame, order_by: Sequence[str], name: str = "surrogate_key") -> DataFrame:
    """Dense integer keys 1..N in the order of the natural-key columns `order_by`
    (ascending, binary string order), without a single-partition window on large
    inputs."""
    numbered, _ = dense_index(df, [F.col(c).asc() for c in order_by], "_sk")
    return numbered.select(F.col("_sk").cast("int").alias(name), *df.columns)


def top_entities(df: DataFrame, key: str, k: int = 1, exclude: Sequence = (), count: str = "row_cnt") -> DataFrame:
    """The k values of `key` with the most rows, ties by key ascending, leaving out the
    values in `exclude` (for example fallback labels): (rank, key, count)."""
    kept = df.filter(~F.col(key).isin(*exclude)) if exclude else df
    counts = kept.groupBy(key).agg(F.count(F.lit(1)).alias(count))
    return top_k(counts, [F.col(count).desc(), F.col(key).asc()], k).select("rank", key, count)


def seller_surrogate_keys(sellers: DataFrame) -> DataFrame:
    """seller_key 1..N without gaps in ascending seller_id (binary order)."""
    return surrogate_keys(sellers.select("seller_id", *SELLER_ATTRS), ["seller_id"], "seller_key")


def seller_history(sellers: DataFrame, changes: DataFrame, first_start: Column) -> tuple[DataFrame, int]:
    """Type-2 seller dimension and its number of versions: the sellers, keyed 1..N by
    seller_id, as first versions from `first_start`, merged with their address changes."""
    return apply_changes(sellers.select("seller_id", *SELLER_ATTRS), changes, "seller_id", "seller_key", SELLER_ATTRS, first_start)


def customer_dimension(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Type-1 person dimension of the persons with orders."""
    return latest_addresses(orders_with_persons(orders, customers))


def latest_addresses(placed: DataFrame) -> DataFrame:
    """Type-1 person dimension: each person's zip, city and state from their latest
    order (purchase time, then greater customer_id). An aggregate, not a window, so
    a person with very many orders is combined map-side instead of in one task.
    `placed` are the orders with their persons."""
    latest = placed.groupBy("customer_unique_id").agg(
        F.max(F.struct("order_purchase_timestamp", "customer_id", "customer_zip_code_prefix",
                       "customer_city", "customer_state")).alias("_l")
    )
    return latest.select(
        "customer_unique_id",
        zip_int("_l.customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        F.col("_l.customer_city").alias("customer_city"),
        F.col("_l.customer_state").alias("customer_state"),
    )


def product_dimension(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with an English category: blank or NULL -> 'uncategorized'; a name with
    no exact (untrimmed, case-sensitive) translation -> 'unknown'."""
    # A lookup: left to adaptive execution, which broadcasts it once its measured
    # size is below the broadcast threshold.
    lookup = translation.select("product_category_name", F.col("product_category_name_english").alias("_english"))
    joined = products.join(lookup, "product_category_name", "left")
    english = (F.when(~has_text("product_category_name"), F.lit(UNCATEGORIZED))
               .otherwise(F.coalesce(F.col("_english"), F.lit(UNKNOWN_CATEGORY))))
    return joined.select(
        "product_id",
        "product_category_name",
        english.alias("product_category_name_english"),
        F.col("product_weight_g").cast("double"),
        F.col("product_length_cm").cast("double"),
        F.col("product_height_cm").cast("double"),
        F.col("product_width_cm").cast("double"),
        F.col("product_photos_qty").cast("int"),
    )


def geo_dimension(points: DataFrame) -> DataFrame:
    """One row per integer zip prefix: mean coordinates over every point, repeats and
    outliers included, and the minimum city and state, each taken on its own."""
    return points.groupBy(zip_int("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.avg("geolocation_lat").alias("lat"),
        F.avg("geolocation_lng").alias("lng"),
        F.min("geolocation_city").alias("city"),
        F.min("geolocation_state").alias("state"),
    )


def geo_enrich(fact: DataFrame, geo: DataFrame, zip_col: str) -> DataFrame:
    """Attach lat, lng, city and state of the fact's zip; never drops or multiplies
    rows (one geo row per zip); an unmatched zip gets 'unknown' places.

    The zip dimension has one row per zip prefix; adaptive execution broadcasts it
    when its measured size allows, else the join is shuffled on the zip."""
    joined = fact.withColumn("zip_code_prefix", zip_int(zip_col)).join(geo, "zip_code_prefix", "left")
    return (joined.withColumn("city", F.coalesce("city", F.lit(UNKNOWN_PLACE)))
            .withColumn("state", F.coalesce("state", F.lit(UNKNOWN_PLACE))))


def geo_enrich_customers(customers: DataFrame, points: DataFrame) -> DataFrame:
    enriched = geo_enrich(customers.select("customer_id", "customer_zip_code_prefix"),
                          geo_dimension(points), "customer_zip_code_prefix")
    return enriched.select("customer_id", "zip_code_prefix", "lat", "lng", "city", "state")


def top_sellers_by_items(items: DataFrame, k: int = 10) -> DataFrame:
    """Top k sellers by stored item rows (repeats included), ties by seller_id."""
    return top_entities(items, "seller_id", k, count="item_rows")


def top_categories_by_gmv(item_fact: DataFrame, product_dim: DataFrame, k: int = 10) -> DataFrame:
    """Top k English categories by delivered GMV, fallback labels excluded."""
    delivered = item_fact.filter(F.col("order_status") == "delivered")
    cats = product_dim.select(F.col("product_id").alias("product_key"),
                              F.col("product_category_name_english").alias("category_en"))
    joined = delivered.join(cats, "product_key")
    per_cat = (joined.filter(~F.col("category_en").isin(*FALLBACK_CATEGORIES))
               .groupBy("category_en").agg(
                   F.sum(F.col("item_price") + F.col("freight_value")).cast("decimal(18,2)").alias("gmv"),
                   F.count(F.lit(1)).alias("item_cnt"),
                   F.count_distinct("order_id").alias("order_cnt")))
    ranked = top_k(per_cat, [F.col("gmv").desc(), F.col("category_en").asc()], k)
    return ranked.select("rank", "category_en", "gmv", "item_cnt", "order_cnt")
