"""Facts: item sales, payments, reviews and the order-grain delivery snapshot.

Items, payments and reviews are all many-per-order, so each fact joins its source
to order-grain data only (orders with their person), never to another many-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.columns import date_key, days_between, flag, has_text, money, zip_int
from ordermart.functions.rules import NOT_DEFINED_PAYMENT, is_valid_order
from ordermart.operators.joins import point_in_time_join


def orders_with_persons(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders inner-joined to their customer row: one row per order with the person
    (customer_unique_id) and the customer's zip, city and state."""
    return orders.join(
        customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
        "customer_id",
    )


def order_item_fact(items: DataFrame, placed: DataFrame, seller_versions: DataFrame) -> DataFrame:
    """One row per (order, item): exact repeated item rows once, with purchase day,
    person, product, the seller version in force on the purchase day, the customer's
    zip, money, status and validity. Items with no order, customer or seller
    version drop out. `placed` are the orders with their persons, as for every fact."""
    op = placed.select(
        "order_id", "order_status", "customer_unique_id", "customer_zip_code_prefix",
        F.to_date("order_purchase_timestamp").alias("_purchase_date"),
    )
    # Exact repeats are removed after the join: the join already clusters rows by
    # order_id, which the de-duplication reuses instead of shuffling on every column.
    # The order-side columns depend on order_id, so whole joined rows repeat exactly
    # when item rows do. Columns that the fact lacks are not read.
    sold = items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    joined = sold.join(op, "order_id").dropDuplicates()
    versions = seller_versions.select("seller_id", "seller_key", "effective_start_date", "effective_end_date")
    dated = point_in_time_join(joined, versions, ["seller_id"], "_purchase_date")
    return dated.select(
        "order_id",
        F.col("order_item_id").cast("int").alias("order_item_id"),
        date_key("_purchase_date").alias("date_key"),
        F.col("customer_unique_id").alias("customer_key"),
        F.col("product_id").alias("product_key"),
        F.col("seller_key").cast("int").alias("seller_key"),
        zip_int("customer_zip_code_prefix").alias("geo_key"),
        money("price").alias("item_price"),
        money("freight_value").alias("freight_value"),
        F.lit(1).alias("quantity"),
        "order_status",
        is_valid_order(F.col("order_status")).alias("is_valid_order"),
    )


def payment_fact(payments: DataFrame, placed: DataFrame) -> DataFrame:
    """One row per payment row, dated by order approval (NULL when unapproved); the
    type is kept as stored and 'not_defined' is flagged."""
    op = placed.select("order_id", "order_status", "customer_unique_id", "order_approved_at")
    joined = payments.join(op, "order_id")
    return joined.select(
        "order_id",
        F.col("payment_sequential").cast("int").alias("payment_sequential"),
        date_key("order_approved_at").alias("date_key"),
        F.col("customer_unique_id").alias("customer_key"),
        "payment_type",
        F.col("payment_installments").cast("int").alias("payment_installments"),
        money("payment_value").alias("payment_value"),
        "order_status",
        flag(F.col("payment_type") == NOT_DEFINED_PAYMENT).alias("is_not_defined_payment"),
    )


def review_fact(reviews: DataFrame, placed: DataFrame) -> DataFrame:
    """One row per (review, order), not deduplicated beyond exact repeats, with a
    comment flag (any non-white-space character) and a reused-id flag."""
    op = placed.select("order_id", "customer_unique_id")
    # The comment is reduced to its flag first, so that its text is neither shuffled nor compared.
    flagged = reviews.select("review_id", "order_id", "review_creation_date", "review_score",
                             flag(has_text("review_comment_message")).alias("has_comment"))
    # A review_id is reused when it has more than one order, be it a known one or not. Told before
    # the join, so that the joined rows need not be shuffled by review_id.
    same_id = Window.partitionBy("review_id")
    reused = F.col("review_id").isNotNull() & (F.min("order_id").over(same_id) != F.max("order_id").over(same_id))
    joined = flagged.withColumn("_reused", flag(reused)).join(op, "order_id").dropDuplicates()
    return joined.select(
        "review_id",
        "order_id",
        date_key("review_creation_date").alias("date_key"),
        F.col("customer_unique_id").alias("customer_key"),
        F.col("review_score").cast("int").alias("review_score"),
        "has_comment",
        F.col("_reused").alias("is_review_id_reused"),
    )


DELIVERY_COLUMNS = (
    "order_id", "customer_key", "order_status", "purchase_date_key", "carrier_date_key", "delivered_date_key",
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_ts", "order_estimated_delivery_date",
    "days_purchase_to_approve", "days_approve_to_carrier", "days_carrier_to_delivered",
    "days_purchase_to_delivered", "days_actual_vs_estimated", "is_on_time", "is_payment_missing", "is_valid_order",
)


def delivery_fact(placed: DataFrame, payments: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Order-grain accumulating snapshot: milestone timestamps and date keys, five
    signed stage durations in days, on-time (timestamps compared, NULL when either is
    missing), missing-payment and validity flags. `keep` carries extra columns of the
    order's customer row (for example customer_state)."""
    paid = payments.select("order_id").distinct().withColumn("_paid", F.lit(1))
    op = placed.join(paid, "order_id", "left")
    purchase, approved = F.col("order_purchase_timestamp"), F.col("order_approved_at")
    carrier, delivered = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    return op.select(
        "order_id",
        F.col("customer_unique_id").alias("customer_key"),
        "order_status",
        date_key(purchase).alias("purchase_date_key"),
        date_key(carrier).alias("carrier_date_key"),
        date_key(delivered).alias("delivered_date_key"),
        purchase.alias("order_purchase_timestamp"),
        approved.alias("order_approved_at"),
        carrier.alias("order_delivered_carrier_date"),
        delivered.alias("order_delivered_customer_date"),
        estimate.alias("order_estimated_delivery_ts"),
        F.to_date(estimate).alias("order_estimated_delivery_date"),
        days_between(approved, purchase).alias("days_purchase_to_approve"),
        days_between(carrier, approved).alias("days_approve_to_carrier"),
        days_between(delivered, carrier).alias("days_carrier_to_delivered"),
        days_between(delivered, purchase).alias("days_purchase_to_delivered"),
        days_between(delivered, estimate).alias("days_actual_vs_estimated"),
        F.when(delivered.isNull() | estimate.isNull(), F.lit(None).cast("int"))
        .when(delivered <= estimate, F.lit(1)).otherwise(F.lit(0)).alias("is_on_time"),
        F.when(F.col("_paid").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("is_payment_missing"),
        is_valid_order(F.col("order_status")).alias("is_valid_order"),
        *keep,
    )
