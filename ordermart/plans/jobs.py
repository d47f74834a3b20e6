"""Runnable jobs: each takes a session and the folder holding the raw Parquet tables
and returns its result as a DataFrame.

Jobs that produce a warehouse table also store it as a snapshot dated with the batch
date (the day after the last purchase day) under the warehouse root of the session
(see `ordermart.session.warehouse_root`), and return the stored rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.plans import dimensions as dims
from ordermart.operators.checks import Expectation, expect_metrics, union_reports
from ordermart.plans import buyers, column_profiles, facts, gates, history, keys, layers, metrics, profiling, registry, relations, reports, summaries, upkeep
from ordermart.plans.model import OrderModel
from ordermart.session import warehouse_root
from ordermart.sources.snapshots import materialised, new_run, store
from ordermart.sources.tables import RawTables


def model_of(spark: SparkSession, source_dir: str) -> OrderModel:
    """The lazily built order model over the raw tables in `source_dir`."""
    return OrderModel(RawTables(spark, source_dir))


def _stored(spark: SparkSession, source_dir: str, m: OrderModel, table: str, df: DataFrame) -> DataFrame:
    """Store a result as a dt snapshot in the source's warehouse namespace and return the stored rows."""
    return store(df, warehouse_root(spark, source_dir), table, m.anchor)


def _delivery_orders(m: OrderModel) -> DataFrame:
    """(order_id, customer_key) of the delivery fact. Its rows are exactly the orders
    with a customer, so reports that need only these two columns read this projection
    and skip the payment-flag join, whose shuffle of all payments they never use."""
    return facts.orders_with_persons(m.raw("shop_orders"), m.raw("customers")).select(
        "order_id", F.col("customer_unique_id").alias("customer_key"))


# ---------------------------------------------------------------- dimensions

def date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar over the order span, stored as dim_date."""
    m = model_of(spark, source_dir)
    return _stored(spark, source_dir, m, "dim_date", m.dim_date)


def seller_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense seller keys 1..N in seller_id order."""
    return dims.seller_surrogate_keys(RawTables(spark, source_dir).sellers)


def seller_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 seller history, stored as dim_seller."""
    m = model_of(spark, source_dir)
    return _stored(spark, source_dir, m, "dim_seller", m.dim_seller)


def customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-1 person dimension (address of each person's latest order), stored as dim_customer."""
    m = model_of(spark, source_dir)
    return _stored(spark, source_dir, m, "dim_customer", m.dim_customer)


def product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with English category and fallback labels, stored as dim_product."""
    m = model_of(spark, source_dir)
    return _stored(spark, source_dir, m, "dim_product", m.dim_product)


def geo_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per integer zip prefix with mean coordinates and minimum place names, stored as dim_geolocation."""
    m = model_of(spark, source_dir)
    return _stored(spark, source_dir, m, "dim_geolocation", m.dim_geolocation)


def geo_enrich_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer row with the place of its zip prefix ('unknown' when the zip has no point)."""
    raw = RawTables(spark, source_dir)
    return dims.geo_enrich_customers(raw.customers, raw.geolocation)


def top_sellers_by_items(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k sellers with the most stored item rows."""
    return dims.top_sellers_by_items(RawTables(spark, source_dir).order_items, k)


def top_categories_by_gmv(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k English categories with the largest delivered GMV, fallback labels excluded."""
    m = model_of(spark, source_dir)
    return dims.top_categories_by_gmv(m.fact_order_item, m.dim_product, k)


# ---------------------------------------------------------------- facts

def order_item_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item-grain sales fact with the seller version in force at purchase, stored as fact_order_item."""
    m = model_of(spark, source_dir)
    return _stored(spark, source_dir, m, "fact_order_item", m.fact_order_item)


def payment_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment-grain fact dated by order approval, stored as fact_payment."""
    m = model_of(spark, source_dir)
    return _stored(spark, source_dir, m, "fact_payment", m.fact_payment)


def review_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review fact per (review, order) with comment and reused-id flags, stored as fact_review."""
    m = model_of(spark, source_dir)
    return _stored(spark, source_dir, m, "fact_review", m.fact_review)


def delivery_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-grain delivery snapshot with durations and flags, stored as fact_delivery."""
    m = model_of(spark, source_dir)
    return _stored(spark, source_dir, m, "fact_delivery", m.fact_delivery)


# ---------------------------------------------------------------- summaries

def trade_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily trade roll-up by purchase day, stored as summary_trade_daily."""
    m = model_of(spark, source_dir)
    return _stored(spark, source_dir, m, "summary_trade_daily", m.trade_daily)


def payment_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily payment roll-up by approval day (unapproved as a NULL day), stored as summary_payment_daily."""
    m = model_of(spark, source_dir)
    return _stored(spark, source_dir, m, "summary_payment_daily", m.payment_daily)


def user_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-person orders, first and last order day, recency and delivered spend, stored as summary_user."""
    m = model_of(spark, source_dir)
    return _stored(spark, source_dir, m, "summary_user", m.user_summary)


def product_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-product delivered sales and review score through orders, stored as summary_product."""
    m = model_of(spark, source_dir)
    return _stored(spark, source_dir, m, "summary_product", m.product_summary)


def monthly_trade_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sums of the daily trade table with order value recomputed from the sums."""
    return summaries.monthly_trade_summary(model_of(spark, source_dir).trade_daily)


# ---------------------------------------------------------------- metrics

def trade_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily order value and 7-row moving averages of GMV and orders, stored as metric_trade_trend."""
    m = model_of(spark, source_dir)
    return _stored(spark, source_dir, m, "metric_trade_trend", metrics.trade_trend(m.trade_daily))


def calendar_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean daily GMV over the last seven calendar days, absent days skipped."""
    return metrics.calendar_moving_average(model_of(spark, source_dir).trade_daily)


def repurchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of ordering persons with two or more orders over the whole period, stored with
    the rolling rates as metric_repurchase."""
    return repurchase_report(spark, source_dir).filter("window_type = 'all_period'")


def rolling_repurchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repurchase rate over a rolling 90-day window at each month end with orders, stored
    with the whole-period rate as metric_repurchase."""
    return repurchase_report(spark, source_dir).filter("window_type <> 'all_period'")


def repurchase_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-period and rolling repurchase together, stored as metric_repurchase."""
    m = model_of(spark, source_dir)
    df = metrics.repurchase_report(m.raw("shop_orders"), m.raw("customers"))
    return _stored(spark, source_dir, m, "metric_repurchase", df)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-7/30/90 retention of first-purchase cohorts, stored as metric_retention."""
    m = model_of(spark, source_dir)
    df = metrics.cohort_retention(m.raw("shop_orders"), m.raw("customers"))
    return _stored(spark, source_dir, m, "metric_retention", df)


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores and one of eight segments per person, stored as metric_rfm."""
    m = model_of(spark, source_dir)
    return _stored(spark, source_dir, m, "metric_rfm", metrics.rfm_segments(m.user_summary))


def rfm_segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons, share of persons and GMV per RFM segment."""
    m = model_of(spark, source_dir)
    return metrics.rfm_segment_summary(metrics.rfm_segments(m.user_summary))


def trade_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline GMV, delivered orders, ordering persons and order value."""
    m = model_of(spark, source_dir)
    return metrics.trade_kpis(m.fact_order_item, _delivery_orders(m))


def payment_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline payment flow, platform income and invalid payments."""
    return metrics.payment_kpis(model_of(spark, source_dir).fact_payment)


def on_time_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time, late and unknown deliveries with the on-time share among known ones."""
    return metrics.on_time_rate(model_of(spark, source_dir).fact_delivery)


def delivery_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean and exact median of purchase-to-delivery days of delivered orders."""
    return metrics.delivery_time(model_of(spark, source_dir).fact_delivery)


def review_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review rows and share per score, and the share with a comment."""
    return metrics.review_metrics(model_of(spark, source_dir).fact_review)


def fulfilment_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders reaching each fulfilment stage as a share of all orders."""
    return metrics.fulfilment_funnel(model_of(spark, source_dir).fact_delivery)


def amount_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item value of delivered, canceled and in-progress orders."""
    return metrics.amount_by_status(model_of(spark, source_dir).fact_order_item)


def customer_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person: orders with payments and the total paid."""
    m = model_of(spark, source_dir)
    return metrics.customer_payments(_delivery_orders(m), m.fact_payment)


def paid_order_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of orders with at least one payment."""
    m = model_of(spark, source_dir)
    return metrics.paid_order_count(_delivery_orders(m), m.fact_payment)


def gmv_of_filtered_orders(spark: SparkSession, source_dir: str,
                           condition: str = "order_status = 'delivered'") -> DataFrame:
    """Item value and order count of the orders passing an order-level condition."""
    m = model_of(spark, source_dir)
    return metrics.gmv_of_orders(m.fact_order_item, m.fact_delivery, condition)


def daily_delivery_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per purchase day: orders, on-time share and mean delivery days."""
    return metrics.daily_delivery_kpis(model_of(spark, source_dir).fact_delivery)


def delivery_by_customer_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer state: orders, on-time share and mean delivery days."""
    return metrics.delivery_by_customer_state(model_of(spark, source_dir).delivery_with_state)


def sales_by_seller_state_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly delivered GMV by the seller state in force at purchase."""
    m = model_of(spark, source_dir)
    return metrics.sales_by_seller_state_asof(m.fact_order_item, m.dim_seller)


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: delivered sales, on-time share of its orders and mean review score."""
    m = model_of(spark, source_dir)
    return metrics.seller_scorecard(m.fact_order_item, m.dim_seller, m.fact_delivery, m.fact_review)


def daily_payment_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily payment flow by approval day and payment type."""
    return metrics.daily_payment_by_type(model_of(spark, source_dir).fact_payment)


def approx_daily_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact orders and an estimate of distinct ordering persons per purchase day."""
    raw = RawTables(spark, source_dir)
    return metrics.approx_daily_buyers(raw.shop_orders, raw.customers)


def approx_delivery_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile delivery days per customer state."""
    return metrics.approx_delivery_quantiles(model_of(spark, source_dir).delivery_with_state)




# ---------------------------------------------------------------- profiling

def _raw_dict(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All raw tables of a source folder by name."""
    return RawTables(spark, source_dir).as_dict()


def table_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of every raw table."""
    return profiling.table_sizes(_raw_dict(spark, source_dir))


def key_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows against distinct key tuples for each candidate key of the raw tables."""
    return profiling.key_uniqueness(_raw_dict(spark, source_dir))


def identity_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many per-order customer ids map to one person."""
    return profiling.identity_ratio(RawTables(spark, source_dir).customers)


def items_per_order_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many orders have each number of item rows."""
    return profiling.group_size_histogram(RawTables(spark, source_dir).order_items, "order_id")


def orphan_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows whose reference finds no parent, per raw relation."""
    return profiling.orphan_counts(_raw_dict(spark, source_dir))


def join_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per zip prefix that a geolocation join would bring."""
    return profiling.join_fanout(RawTables(spark, source_dir).geolocation, "geolocation_zip_code_prefix")


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count of every column of every raw table."""
    return profiling.null_profile(_raw_dict(spark, source_dir))


def date_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last purchase day and the number of days with orders."""
    return profiling.date_coverage(RawTables(spark, source_dir).shop_orders)


def rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking price and delivery-time rules."""
    raw = RawTables(spark, source_dir)
    return profiling.rule_violations(raw.order_items, raw.shop_orders)


def payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean instalments and total value per payment type."""
    return profiling.payment_mix(RawTables(spark, source_dir).order_payments)


def review_score_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each review score among raw review rows."""
    return profiling.value_distribution(RawTables(spark, source_dir).order_reviews, "review_score")


def amount_match_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often ordered and paid amounts agree per order."""
    raw = RawTables(spark, source_dir)
    return profiling.amount_match_summary(raw.order_items, raw.order_payments)


def top_amount_mismatches(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    """The k orders with the largest gap between paid and ordered amounts."""
    raw = RawTables(spark, source_dir)
    return profiling.top_amount_mismatches(raw.order_items, raw.order_payments, k)


def amount_gap_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched orders bucketed by the size of their payment gap."""
    raw = RawTables(spark, source_dir)
    return profiling.amount_gap_buckets(raw.order_items, raw.order_payments)


def key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlap of orders with items and orders with payments."""
    raw = RawTables(spark, source_dir)
    return profiling.key_coverage(raw.order_items, raw.order_payments, "order_id")


def duplicate_keys(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The most repeated review ids."""
    return profiling.duplicate_keys(RawTables(spark, source_dir).order_reviews, "review_id", k)


def duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw row of the most repeated review id."""
    return profiling.duplicate_rows(RawTables(spark, source_dir).order_reviews, "review_id")


def lookup_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many product categories the translation lookup reaches."""
    raw = RawTables(spark, source_dir)
    return profiling.lookup_coverage(raw.products, raw.category_translation)


def orders_without_items_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with no item rows, by status."""
    raw = RawTables(spark, source_dir)
    return profiling.childless_breakdown(raw.shop_orders, raw.order_items, "order_id", "order_status")


def orders_without_payment_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with no payment rows, by status."""
    raw = RawTables(spark, source_dir)
    return profiling.childless_breakdown(raw.shop_orders, raw.order_payments, "order_id", "order_status")


def payments_without_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money collected on orders that have no item rows."""
    raw = RawTables(spark, source_dir)
    return profiling.payments_without_items(raw.shop_orders, raw.order_items, raw.order_payments)


def unpaid_orders_with_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that have item rows but no payment."""
    raw = RawTables(spark, source_dir)
    return profiling.unpaid_orders_with_items(raw.order_items, raw.order_payments)


def join_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows lost and rows multiplied by joining items to reviews on order."""
    raw = RawTables(spark, source_dir)
    return profiling.join_audit(raw.order_items, raw.order_reviews, "order_id")


# ---------------------------------------------------------------- gates and audits

def key_uniqueness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate: each detail table's key identifies one row."""
    return gates.key_uniqueness_check(model_of(spark, source_dir).detail_tables())


def foreign_key_null_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate: required fact foreign keys are never NULL."""
    return gates.foreign_key_null_check(model_of(spark, source_dir).detail_tables())


def scd2_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate: one current version per seller, no overlaps and no gaps."""
    return gates.scd2_integrity_check(model_of(spark, source_dir).dim_seller)


def calendar_bounds_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate: the calendar covers exactly its declared days."""
    m = model_of(spark, source_dir)
    return gates.calendar_bounds_check(m.dim_date, m.calendar_start, m.calendar_end)


def status_distribution_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per status in the raw orders against the delivery fact."""
    m = model_of(spark, source_dir)
    return gates.status_distribution_check(m.raw("shop_orders"), m.fact_delivery)


def flag_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows marked by each data-quality flag of the facts."""
    m = model_of(spark, source_dir)
    return gates.flag_audit(m.fact_delivery, m.fact_payment, m.fact_review)


def upper_tables(m: OrderModel) -> dict[str, DataFrame]:
    """The tables the cross-layer checks compare, as their builders define them."""
    return {
        "fact_order_item": m.fact_order_item,
        "fact_payment": m.fact_payment,
        "fact_delivery": m.fact_delivery,
        "summary_trade_daily": m.trade_daily,
        "summary_payment_daily": m.payment_daily,
        "summary_user": m.user_summary,
        "summary_product": m.product_summary,
        "metric_repurchase": metrics.repurchase_report(m.raw("shop_orders"), bought=metrics.persons_bought(m.placed, "customer_unique_id")),
        "products": m.raw("products"),
    }


def layer_conservation_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate: measures total the same in every layer."""
    return gates.layer_conservation_check(upper_tables(model_of(spark, source_dir).with_stored_facts()))


def amount_identity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items plus freight equal GMV; income plus invalid payments equal the flow."""
    m = model_of(spark, source_dir)
    return gates.amount_identity_check(m.trade_daily, m.payment_daily)


def metric_completeness_check(spark: SparkSession, source_dir: str, segments: int = 8) -> DataFrame:
    """Gate: every expected snapshot, segment and offset is present."""
    return _metric_completeness(model_of(spark, source_dir), segments)


def _metric_completeness(m: OrderModel, segments: int) -> DataFrame:
    orders, bought = m.raw("shop_orders"), metrics.persons_bought(m.placed, "customer_unique_id")
    return gates.metric_completeness_check(
        orders, m.raw("customers"), metrics.rolling_repurchase(orders, bought=bought),
        metrics.rfm_segments(m.user_summary),
        metrics.cohort_retention(orders, bought=bought), segments)


def order_count_grain_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase days where delivered orders counted at item and order grain disagree."""
    m = model_of(spark, source_dir)
    return gates.order_count_grain_diff(m.fact_order_item, m.fact_delivery)


# ---------------------------------------------------------------- layer builds

def build_detail_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the nine detail tables for the batch date; report stored row counts."""
    m = model_of(spark, source_dir)
    _, counts = layers.build_detail_layer(m, warehouse_root(spark, source_dir), m.anchor)
    return counts


def _stored_detail(spark: SparkSession, source_dir: str, m: OrderModel) -> dict[str, DataFrame]:
    """Write the detail layer of the batch date and return the stored tables."""
    root = warehouse_root(spark, source_dir)
    detail, _ = layers.build_detail_layer(m, root, m.anchor)
    return detail


def build_summary_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the detail layer, then the four summaries computed from it."""
    m = model_of(spark, source_dir)
    detail = _stored_detail(spark, source_dir, m)
    _, counts = layers.build_summary_layer(detail, m.anchor, warehouse_root(spark, source_dir), m.anchor)
    return counts


def build_metric_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write detail and summary layers, then the four metric reports."""
    m = model_of(spark, source_dir)
    root = warehouse_root(spark, source_dir)
    detail = _stored_detail(spark, source_dir, m)
    summary, _ = layers.build_summary_layer(detail, m.anchor, root, m.anchor)
    _, counts = layers.build_metric_layer(summary, m.raw("shop_orders"), detail["fact_delivery"], root, m.anchor)
    return counts


def all_layers(m: OrderModel) -> dict[str, DataFrame]:
    """Every detail, summary and metric table, computed from facts that are stored once."""
    m = m.with_stored_facts()
    upper = upper_tables(m)
    return {**m.detail_tables(), **upper, "metric_rfm": metrics.rfm_segments(upper["summary_user"]),
            "metric_retention": metrics.cohort_retention(m.raw("shop_orders"), bought=metrics.persons_bought(m.placed, "customer_unique_id"))}


def freeze_golden_values(spark: SparkSession, source_dir: str, path: str) -> DataFrame:
    """Compute named aggregates of all layers of a verified run and freeze them as JSON
    rows in the new folder `path` for later golden value checks."""
    values = gates.golden_values(all_layers(model_of(spark, source_dir)))
    frozen = spark.createDataFrame(sorted(values.items()), "check string, value double")
    frozen.coalesce(1).write.json(path)
    return frozen


def golden_value_checks(spark: SparkSession, source_dir: str, frozen_path: str | None = None) -> DataFrame:
    """Named aggregates of all layers against the values frozen in `frozen_path` (see
    freeze_golden_values), or, without it, aggregates of the facts against values computed
    from the raw tables by a separate plain route. Exact or within a tolerance; NULL fails."""
    m = model_of(spark, source_dir)
    if frozen_path is not None:
        frozen = spark.read.schema("check string, value double").json(frozen_path).collect()
        return gates.golden_value_checks(all_layers(m), {r.check: r.value for r in frozen})
    return _facts_against_raw(m.with_stored_orders())


def _facts_against_raw(m: OrderModel) -> DataFrame:
    """Aggregates of the facts against values computed from the raw tables by a separate plain route."""
    raw_orders = materialised(m.raw("shop_orders").join(m.raw("customers").select("customer_id"), "customer_id")
                              .select("order_id", "order_status"), "known-orders")
    raw_pay = m.raw("order_payments").join(raw_orders.select("order_id"), "order_id")
    # Equal rows share their order, so dealt by order they meet, and meet their order too.
    raw_items = m.raw("order_items").repartition("order_id").dropDuplicates().join(raw_orders, "order_id")
    frozen = {
        "delivery_rows": raw_orders.count(),
        "payment_rows": raw_pay.count(),
        "payment_flow": float(raw_pay.agg(F.coalesce(F.sum("payment_value"), F.lit(0))).first()[0]),
        "delivered_item_value": float(raw_items.filter(F.col("order_status") == "delivered").agg(
            F.coalesce(F.sum(F.col("price") + F.col("freight_value")), F.lit(0))).first()[0]),
    }
    return union_reports([
        expect_metrics(m.fact_delivery, [Expectation("fact_delivery_rows", F.count(F.lit(1)), frozen["delivery_rows"])]),
        expect_metrics(m.fact_payment, [
            Expectation("fact_payment_rows", F.count(F.lit(1)), frozen["payment_rows"]),
            Expectation("payment_flow", F.sum("payment_value"), frozen["payment_flow"], 0.01)]),
        expect_metrics(m.fact_order_item, [
            Expectation("delivered_item_value", F.sum(F.when(F.col("order_status") == "delivered",
                                                            F.col("item_price") + F.col("freight_value"))),
                        frozen["delivered_item_value"], 0.01)]),
    ])


def detail_layer_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every detail-layer gate in one report: keys, foreign keys, seller history,
    calendar bounds, per-status order counts, and values against the raw tables."""
    m = model_of(spark, source_dir).with_stored_facts()
    detail = m.detail_tables()
    status = gates.status_distribution_check(m.raw("shop_orders"), m.fact_delivery).select(
        F.concat(F.lit("status_count_"), F.coalesce("order_status", F.lit("NULL"))).alias("check"),
        F.col("fact_cnt").cast("double").alias("actual"), F.col("raw_cnt").cast("double").alias("expected"), "passed")
    return union_reports([
        gates.key_uniqueness_check(detail),
        gates.foreign_key_null_check(detail),
        gates.scd2_integrity_check(m.dim_seller),
        gates.calendar_bounds_check(m.dim_date, m.calendar_start, m.calendar_end),
        status,
        _facts_against_raw(m),
    ])


def upper_layer_checks(spark: SparkSession, source_dir: str, segments: int = 8) -> DataFrame:
    """Summary and metric gates in one report: conservation across layers, the two
    money identities and metric completeness."""
    m = model_of(spark, source_dir).with_stored_facts()
    cons = gates.layer_conservation_check(upper_tables(m))
    cons_rows = cons.select(F.concat_ws(":", "measure", "table_name").alias("check"), F.col("value").alias("actual"),
                            F.max(F.when(F.col("passed"), F.col("value"))).over(
                                Window.partitionBy("measure")).alias("expected"), "passed")
    return union_reports([
        cons_rows,
        gates.amount_identity_check(m.trade_daily, m.payment_daily),
        _metric_completeness(m, segments),
    ])


def category_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly delivered GMV, items and orders per English category with the change
    against the category's previous month with sales."""
    m = model_of(spark, source_dir)
    return metrics.category_monthly_trend(m.fact_order_item, m.dim_product)


def seller_delivery_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller and purchase month: delivered orders, late orders, late share and
    mean delay of the late ones."""
    m = model_of(spark, source_dir)
    return metrics.seller_delivery_delay(m.fact_order_item, m.dim_seller, m.fact_delivery)


def payment_installment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Instalment-count distribution per payment type and approval month."""
    return metrics.payment_installment_mix(model_of(spark, source_dir).fact_payment)


def delivery_lane_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume, freight, transit time and punctuality per lane from seller state to customer state."""
    m = model_of(spark, source_dir)
    return reports.delivery_lanes(m.fact_order_item, m.dim_seller, m.delivery_with_state)


def sales_map_by_zip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered sales per customer zip prefix with its place on the map."""
    m = model_of(spark, source_dir)
    return reports.sales_by_zip(m.fact_order_item, m.dim_geolocation)


def review_score_by_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean review score and share of low scores per bucket of delivery delay."""
    m = model_of(spark, source_dir)
    return reports.review_score_by_delay(m.fact_review, m.fact_delivery)


def freight_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight as a share of delivered item value per customer state and month."""
    m = model_of(spark, source_dir)
    return reports.freight_share(m.fact_order_item, facts.orders_with_persons(m.raw("shop_orders"), m.raw("customers")))


def daily_quality_monitor(spark: SparkSession, source_dir: str, days: int = 28, factor: float = 3) -> DataFrame:
    """Rows that each data-quality flag marks per day, with an alert when they jump."""
    m = model_of(spark, source_dir)
    return reports.daily_quality_monitor(m.fact_delivery, m.raw("order_items"), m.raw("shop_orders"), days, factor)


def low_score_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much delivery, basket and listing factors each raise the odds of a low review score."""
    m = model_of(spark, source_dir)
    return reports.low_score_factors(m.fact_review, m.fact_delivery, m.fact_order_item, m.raw("products"))


def backfill_warehouse(spark: SparkSession, source_dir: str, days_back: Sequence[int] = (0, 30, 60)) -> DataFrame:
    """Rebuild and store all layers for past batch dates, each from what was known then, and
    report headline figures per date. Dates count back from the day after the last purchase."""
    m = model_of(spark, source_dir)
    dates = [m.anchor - timedelta(days=n) for n in days_back] if m.max_date else []
    return history.backfill(m, f"{warehouse_root(spark, source_dir)}/by-date", [d for d in dates if d > m.first_date])


def trade_restatement_report(spark: SparkSession, source_dir: str, old: int = 30, new: int = 0) -> DataFrame:
    """Days and measures of the daily trade table that differ between two batch dates, given
    as days before the day after the last purchase."""
    m = model_of(spark, source_dir)
    if not m.max_date:  # no orders, so no days
        return history.restated(m.trade_daily, m.trade_daily)
    before, after = (OrderModel(history.known_on(m, m.anchor - timedelta(days=n))).trade_daily for n in (old, new))
    return history.restated(before, after)


def _two_dates(m: OrderModel, old: int, new: int) -> list:
    """Batch dates so many days before the day after the last purchase."""
    return [m.anchor - timedelta(days=n) for n in (old, new)]


def update_summaries(spark: SparkSession, source_dir: str, old: int = 30, new: int = 0) -> DataFrame:
    """Bring the four stored summaries from one batch date to the next from what changed, and
    count the rows added, removed, changed and unchanged."""
    m, root = model_of(spark, source_dir), f"{warehouse_root(spark, source_dir)}/updated"
    before, after = _two_dates(m, old, new)
    then, now = (history.model_as_of(m, dt) for dt in (before, after))
    detail, _ = layers.build_detail_layer(then, root, before, keep_other_dates=True)
    layers.build_summary_layer(detail, before, root, before, keep_other_dates=True)
    layers.build_detail_layer(now, root, after, keep_other_dates=True)
    return upkeep.update_stored_summaries(spark, root, before, after)


def warehouse_diff(spark: SparkSession, source_dir: str, old: int = 30, new: int = 0) -> DataFrame:
    """Rows of all stored tables that were added, removed or changed between two batch dates, with
    the columns that differ."""
    m, root = model_of(spark, source_dir), f"{warehouse_root(spark, source_dir)}/compared"
    dates = _two_dates(m, old, new)
    for dt in dates:
        history.build_as_of(m, root, dt)
    return upkeep.stored_differences(spark, root, *dates)


def seller_key_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register every seller version on the first batch date that knew it, monthly dates up to the day
    after the last purchase, under a key that never changes."""
    m = model_of(spark, source_dir)
    root = new_run(f"{warehouse_root(spark, source_dir)}/registry")
    if not m.max_date:
        return registry.registered(spark, root)
    months = [date(y, n, 1) for y in range(m.first_date.year, m.anchor.year + 1) for n in range(1, 13)]
    dates = [d for d in months if m.first_date < d < m.anchor] + [m.anchor]
    return registry.register(root, registry.known_from(m.dim_seller, m.raw("order_items"), m.raw("shop_orders")), dates)


def buyers_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, distinct buyers and new buyers per week, month, quarter and trailing 30 days, from daily
    bitmaps of persons stored as buyers_daily."""
    m = model_of(spark, source_dir)
    return buyers.buyers_by_period(m.raw("shop_orders"), m.raw("customers"), warehouse_root(spark, source_dir), m.anchor)


def discover_relations(spark: SparkSession, source_dir: str, max_orphan_pct: float = 10.0) -> DataFrame:
    """Columns of the raw tables that refer to keys of other tables, with their share of orphans."""
    return relations.discover_relations(_raw_dict(spark, source_dir), max_orphan_pct)


def discover_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every minimal key of every raw table, with the rows that lack a part of it."""
    return keys.discover_keys(_raw_dict(spark, source_dir))


def merged_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, quantiles and frequent values of every raw column, merged from stored profiles of monthly batches."""
    return column_profiles.merged_column_profile(_raw_dict(spark, source_dir), new_run(f"{warehouse_root(spark, source_dir)}/profiles"))
