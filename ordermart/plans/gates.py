"""Quality gates between layers. Each returns a report DataFrame; `assert_passed`
turns a report with a failed row into an error so that later layers are not built."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.columns import date_key
from ordermart.functions.rules import DELIVERED, ORDER_STATUSES, RETENTION_OFFSETS
from ordermart.operators.checks import (
    Expectation, duplicate_key_groups, expect_metrics, expect_not_null, report, union_reports,
)
from ordermart.operators.joins import combine_one_row
from ordermart.plans.metrics import purchase_days, rolling_snapshots

DETAIL_KEYS = {
    "dim_date": ("date_key",),
    "dim_seller": ("seller_key",),
    "dim_customer": ("customer_unique_id",),
    "dim_product": ("product_id",),
    "dim_geolocation": ("zip_code_prefix",),
    "fact_order_item": ("order_id", "order_item_id"),
    "fact_payment": ("order_id", "payment_sequential"),
    "fact_review": ("review_id", "order_id"),
    "fact_delivery": ("order_id",),
}

REQUIRED_FOREIGN_KEYS = {
    "fact_order_item": ("date_key", "customer_key", "product_key", "seller_key", "geo_key"),
    "fact_payment": ("customer_key",),
    "fact_review": ("date_key", "customer_key"),
    "fact_delivery": ("customer_key", "purchase_date_key"),
}


def key_uniqueness_check(detail: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = DETAIL_KEYS) -> DataFrame:
    """Per table: key values held by more than one row, expected 0."""
    return union_reports([report(f"unique_{t}", duplicate_key_groups(detail[t], k), 0) for t, k in keys.items()])


def foreign_key_null_check(detail: Mapping[str, DataFrame], columns=REQUIRED_FOREIGN_KEYS) -> DataFrame:
    """Per required fact foreign key: NULL count, expected 0 (one scan per fact)."""
    return union_reports([expect_not_null(detail[t], cols, prefix=f"not_null_{t}_") for t, cols in columns.items()])


def scd2_integrity_check(versions: DataFrame, key: str = "seller_id", start: str = "effective_start_date",
                         end: str = "effective_end_date", current: str = "is_current") -> DataFrame:
    """One current version per entity, no overlapping versions and no gaps.

    Overlapping pairs are counted with a sweep over start and end events per entity
    (active versions when each version starts), never by pairing versions."""
    per_key = versions.groupBy(key).agg(F.count_if(F.col(current)).alias("_cur"))
    basics = versions.agg(F.count_if(F.col(current)).alias("current_rows"),
                          F.count_distinct(key).alias("distinct_keys"))
    without_one = per_key.agg(F.count_if(F.col("_cur") != 1).alias("sellers_without_one_current"))
    nonempty = versions.filter(F.col(end).isNull() | (F.col(end) > F.col(start)))
    events = (nonempty.select(key, F.col(start).alias("_t"), F.lit(1).alias("_kind"))
              .unionByName(nonempty.filter(F.col(end).isNotNull()).select(key, F.col(end).alias("_t"), F.lit(0).alias("_kind"))))
    sweep = Window.partitionBy(key).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    active = events.withColumn("_active", F.sum(F.when(F.col("_kind") == 1, 1).otherwise(-1)).over(sweep))
    overlaps = active.filter(F.col("_kind") == 1).agg(
        F.coalesce(F.sum(F.col("_active") - 1), F.lit(0)).alias("overlapping_versions"))
    by_start = Window.partitionBy(key).orderBy(start, F.col(end).asc_nulls_last())
    gaps = (versions.withColumn("_prev_end", F.lag(end).over(by_start))
            .withColumn("_rn", F.row_number().over(by_start))
            .agg(F.count_if((F.col("_rn") > 1) & ~F.col("_prev_end").eqNullSafe(F.col(start))).alias("gaps")))
    one = combine_one_row(basics, without_one, overlaps, gaps)
    rows = F.array(
        F.struct(F.lit("current_rows").alias("check"), F.col("current_rows").alias("actual"), F.col("distinct_keys").alias("expected")),
        F.struct(F.lit("sellers_without_one_current").alias("check"), F.col("sellers_without_one_current").alias("actual"), F.lit(0).cast("long").alias("expected")),
        F.struct(F.lit("overlapping_versions").alias("check"), F.col("overlapping_versions").cast("long").alias("actual"), F.lit(0).cast("long").alias("expected")),
        F.struct(F.lit("gaps").alias("check"), F.col("gaps").alias("actual"), F.lit(0).cast("long").alias("expected")),
    )
    out = one.select(F.inline(rows))
    return out.select("check", F.col("actual").cast("double"), F.col("expected").cast("double"),
                      F.coalesce(F.col("actual") == F.col("expected"), F.lit(False)).alias("passed"))


def calendar_bounds_check(calendar: DataFrame, start, end) -> DataFrame:
    """The calendar starts and ends on the declared days and has one row per day."""
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    return expect_metrics(calendar, [
        Expectation("min_date", F.min("date_key"), date_key(s)),
        Expectation("max_date", F.max("date_key"), date_key(e)),
        Expectation("day_count", F.count(F.lit(1)), F.datediff(e, s) + 1),
    ])


def status_distribution_check(orders: DataFrame, delivery: DataFrame, statuses: Sequence[str] = ORDER_STATUSES) -> DataFrame:
    """Orders per status in the raw orders and the delivery fact; the known statuses
    are listed even when absent, other stored values (NULL included) as found."""
    spark = orders.sparkSession
    known = spark.createDataFrame([(s,) for s in statuses], "order_status string")
    raw = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("raw_cnt"))
    fact = delivery.groupBy("order_status").agg(F.count(F.lit(1)).alias("fact_cnt"))
    values = known.unionByName(raw.select("order_status")).unionByName(fact.select("order_status")).distinct()
    raw = raw.withColumnRenamed("order_status", "_rs")
    fact = fact.withColumnRenamed("order_status", "_fs")
    j = values.join(raw, values["order_status"].eqNullSafe(raw["_rs"]), "left")
    j = j.join(fact, j["order_status"].eqNullSafe(fact["_fs"]), "left")
    return j.select("order_status",
                    F.coalesce("raw_cnt", F.lit(0)).cast("long").alias("raw_cnt"),
                    F.coalesce("fact_cnt", F.lit(0)).cast("long").alias("fact_cnt")
                    ).withColumn("passed", F.col("raw_cnt") == F.col("fact_cnt"))


def flag_audit(delivery: DataFrame, payment: DataFrame, review: DataFrame) -> DataFrame:
    """Rows marked by each data-quality flag of the delivery, payment and review facts."""
    d = delivery.agg(
        F.count_if(F.col("is_on_time") == 0).alias("late"),
        F.count_if(F.col("is_on_time") == 1).alias("on_time"),
        F.count_if(F.col("is_on_time").isNull()).alias("unknown_on_time"),
        F.count_if((F.col("order_status") == DELIVERED) & F.col("order_delivered_customer_date").isNull()).alias("delivered_without_timestamp"),
        F.count_if((F.col("order_status") == "canceled") & F.col("order_delivered_customer_date").isNotNull()).alias("canceled_with_delivery"),
        F.count_if(F.col("is_payment_missing") == 1).alias("payment_missing"))
    p = payment.agg(F.count_if(F.col("is_not_defined_payment") == 1).alias("undefined_payment"))
    r = review.agg(F.count_if(F.col("is_review_id_reused") == 1).alias("reused_review_rows"),
                   (F.count(F.lit(1)) - F.count_distinct("review_id")).alias("surplus_review_rows"))
    one = combine_one_row(d, p, r)
    names = ("late", "on_time", "unknown_on_time", "delivered_without_timestamp", "canceled_with_delivery",
             "payment_missing", "undefined_payment", "reused_review_rows", "surplus_review_rows")
    return one.select(F.inline(F.array(*[F.struct(F.lit(n).alias("flag"), F.col(n).cast("long").alias("row_cnt"))
                                         for n in names])))


def layer_conservation_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each measure totals the same in every layer as in its source table. Expects
    fact_order_item, fact_payment, fact_delivery, summary_trade_daily,
    summary_payment_daily, summary_user, summary_product, metric_repurchase, products."""
    delivered = F.col("order_status") == DELIVERED
    per_table = {
        "fact_order_item": tables["fact_order_item"].agg(
            F.sum(F.when(delivered, F.col("item_price") + F.col("freight_value"))).alias("gmv"),
            F.count_distinct(F.when(delivered, F.col("order_id"))).alias("delivered_orders")),
        "summary_trade_daily": tables["summary_trade_daily"].agg(
            F.sum("gmv").alias("gmv"), F.sum("delivered_order_cnt").alias("delivered_orders")),
        "summary_user": tables["summary_user"].agg(
            F.sum("monetary").alias("gmv"), F.count(F.lit(1)).alias("buyers"),
            F.sum("is_repurchase").alias("repeat_buyers")),
        "summary_product": tables["summary_product"].agg(
            F.sum("product_gmv").alias("gmv"), F.count(F.lit(1)).alias("products")),
        "fact_payment": tables["fact_payment"].agg(F.sum("payment_value").alias("payment_flow")),
        "summary_payment_daily": tables["summary_payment_daily"].agg(F.sum("payment_flow").alias("payment_flow")),
        "fact_delivery": tables["fact_delivery"].agg(F.count_distinct("customer_key").alias("buyers")),
        "metric_repurchase": tables["metric_repurchase"].agg(
            F.sum(F.when(F.col("window_type") == "all_period", F.col("repurchase_user_cnt"))).alias("repeat_buyers")),
        "products": tables["products"].agg(F.count(F.lit(1)).alias("products")),
    }
    # (measure, source table, other tables)
    measures = (
        ("gmv", "fact_order_item", ("summary_trade_daily", "summary_user", "summary_product")),
        ("delivered_orders", "fact_order_item", ("summary_trade_daily",)),
        ("payment_flow", "fact_payment", ("summary_payment_daily",)),
        ("buyers", "fact_delivery", ("summary_user",)),
        ("repeat_buyers", "summary_user", ("metric_repurchase",)),
        ("products", "products", ("summary_product",)),
    )
    rows = union_reports([
        totals.select(F.inline(F.array(*[
            F.struct(F.lit(measure).alias("measure"), F.lit(t).alias("table_name"),
                     F.col(measure).cast("double").alias("value"), F.lit(t == source).alias("_is_source"))
            for measure, source, others in measures if t in (source, *others)])))
        for t, totals in per_table.items()])
    src = Window.partitionBy("measure")  # a handful of rows per measure
    source_value = F.max(F.when(F.col("_is_source"), F.col("value"))).over(src)
    return rows.select("measure", "table_name", "value",
                       F.coalesce(F.col("value") == source_value, F.lit(False)).alias("passed"))


def amount_identity_check(trade_daily: DataFrame, payment_daily: DataFrame) -> DataFrame:
    """Item amount + freight = GMV; platform income + invalid payments = payment flow."""
    t = expect_metrics(trade_daily, [Expectation("trade_identity", F.sum("item_amt") + F.sum("freight_amt"),
                                                 F.sum("gmv"), 0.01)])
    p = expect_metrics(payment_daily, [Expectation("payment_identity", F.sum("platform_income") + F.sum("invalid_payment"),
                                                   F.sum("payment_flow"), 0.01)])
    return t.unionByName(p)


def metric_completeness_check(orders: DataFrame, customers: DataFrame, rolling: DataFrame, rfm: DataFrame,
                              retention: DataFrame, segments: int = 8,
                              offsets: Sequence[int] = RETENTION_OFFSETS) -> DataFrame:
    """Every expected snapshot, segment and offset is present; no cohort past the end."""
    days = purchase_days(orders)
    expected_snaps = rolling_snapshots(days).agg(F.count(F.lit(1)).alias("v"))
    max_date = days.agg(F.max("d").alias("max_date"))
    # One-row bound: broadcast for the range condition.
    past_end = retention.join(F.broadcast(max_date), F.date_add("cohort_date", F.col("n")) > F.col("max_date"), "left_semi")
    return union_reports([
        report("rolling_snapshots", rolling.agg(F.count_distinct("snapshot_date")), expected_snaps.first()["v"]),
        report("rfm_segments", rfm.agg(F.count_distinct("rfm_segment")), segments),
        report("retention_offsets", retention.agg(F.count_distinct("n")), len(offsets)),
        report("cohort_past_end", past_end.agg(F.count(F.lit(1))), 0),
    ])


def order_count_grain_diff(item_fact: DataFrame, delivery: DataFrame) -> DataFrame:
    """Purchase days where delivered orders counted at item grain and at order grain
    disagree (a missing side counts 0)."""
    delivered = F.col("order_status") == DELIVERED
    items = item_fact.filter(delivered).groupBy("date_key").agg(F.count_distinct("order_id").alias("item_grain_cnt"))
    orders = delivery.filter(delivered).groupBy(F.col("purchase_date_key").alias("date_key")).agg(
        F.count(F.lit(1)).alias("order_grain_cnt"))
    both = items.join(orders, "date_key", "full")
    out = both.select(F.col("date_key").cast("int"),
                      F.coalesce("item_grain_cnt", F.lit(0)).cast("long").alias("item_grain_cnt"),
                      F.coalesce("order_grain_cnt", F.lit(0)).cast("long").alias("order_grain_cnt"))
    return out.filter(F.col("item_grain_cnt") != F.col("order_grain_cnt"))


# Named aggregates of all layers that a verified run can freeze: (table, SQL aggregate,
# tolerance; None means exact).
GOLDEN_METRICS = {
    "fact_order_item_rows": ("fact_order_item", "count(1)", None),
    "fact_payment_rows": ("fact_payment", "count(1)", None),
    "fact_review_rows": ("fact_review", "count(1)", None),
    "fact_delivery_rows": ("fact_delivery", "count(1)", None),
    "gmv": ("fact_order_item", "sum(CASE WHEN order_status = 'delivered' THEN item_price + freight_value END)", 0.01),
    "delivered_orders": ("fact_order_item", "count(DISTINCT CASE WHEN order_status = 'delivered' THEN order_id END)", None),
    "payment_flow": ("fact_payment", "sum(payment_value)", 0.01),
    "platform_income": ("fact_payment", "sum(CASE WHEN order_status IS NOT NULL AND order_status NOT IN "
                                        "('canceled', 'unavailable') THEN payment_value END)", 0.01),
    "late_orders": ("fact_delivery", "count_if(is_on_time = 0)", None),
    "on_time_orders": ("fact_delivery", "count_if(is_on_time = 1)", None),
    "reviews_with_comment": ("fact_review", "sum(has_comment)", None),
    "buyers": ("fact_delivery", "count(DISTINCT customer_key)", None),
    "orders_of_unknown_punctuality": ("fact_delivery", "count_if(is_on_time IS NULL)", None),
    "orders_without_payment": ("fact_delivery", "sum(is_payment_missing)", None),
    "mean_delivery_days": ("fact_delivery", "avg(CASE WHEN order_status = 'delivered' THEN days_purchase_to_delivered END)", 0.01),
    "undefined_payments": ("fact_payment", "sum(is_not_defined_payment)", None),
    "reviews_with_reused_id": ("fact_review", "sum(is_review_id_reused)", None),
    "comment_share": ("fact_review", "avg(has_comment)", 0.0001),
    **{f"reviews_of_score_{n}": ("fact_review", f"count_if(review_score = {n})", None) for n in range(1, 6)},
    **{f"{t}_rows": (t, "count(1)", None) for t in (
        "dim_date", "dim_seller", "dim_customer", "dim_product", "dim_geolocation", "summary_trade_daily", "summary_payment_daily",
        "summary_user", "summary_product", "metric_repurchase", "metric_retention", "metric_rfm")},
    "summary_gmv": ("summary_trade_daily", "sum(gmv)", 0.01),
    "summary_payment_flow": ("summary_payment_daily", "sum(payment_flow)", 0.01),
    "repurchase_pct": ("metric_repurchase", "max(CASE WHEN window_type = 'all_period' THEN repurchase_pct END)", 0.0001),
    "retained_persons": ("metric_retention", "sum(retained_cnt)", None),
    "rfm_segments": ("metric_rfm", "count(DISTINCT rfm_segment)", None),
}


def golden_values(tables: Mapping[str, DataFrame], metrics=GOLDEN_METRICS) -> dict[str, float | None]:
    """Current value of each named aggregate: one aggregate per table."""
    out: dict[str, float | None] = {}
    by_table: dict[str, list[str]] = {}
    for name, (table, _, _) in metrics.items():
        by_table.setdefault(table, []).append(name)
    for table, names in by_table.items():
        row = tables[table].agg(*[F.expr(metrics[n][1]).cast("double").alias(n) for n in names]).first()
        out.update({n: row[n] for n in names})
    return out


def golden_value_checks(tables: Mapping[str, DataFrame], frozen: Mapping[str, float], metrics=GOLDEN_METRICS) -> DataFrame:
    """Each named aggregate against its frozen value, exactly or within its tolerance;
    a NULL actual or a missing frozen value fails."""
    reports = []
    by_table: dict[str, list[str]] = {}
    for name, (table, _, _) in metrics.items():
        by_table.setdefault(table, []).append(name)
    for table, names in by_table.items():
        reports.append(expect_metrics(tables[table], [
            Expectation(n, F.expr(metrics[n][1]), F.lit(frozen.get(n)).cast("double"), metrics[n][2]) for n in names]))
    return union_reports(reports)
