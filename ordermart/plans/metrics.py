"""Metric reports: trend, moving averages, repurchase, retention, RFM and headline KPIs.

Ratios are never averaged: numerators and denominators are summed per group and
divided once. Windows without a partition run only over day-grain tables, whose
size is bounded by the calendar; person-grain rankings use the distributed ranking.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.columns import MONEY, money_ratio, ratio, round_half_up
from ordermart.functions.rules import (
    DELIVERED, F_SCORE_MANY, F_SCORE_ONE, F_SCORE_TWO, HIGH_SCORE, IN_PROGRESS_STATUSES, INVALID_STATUSES,
    RETENTION_OFFSETS, RFM_SEGMENTS, ROLLING_WINDOW_DAYS, is_income,
)
from ordermart.operators.joins import combine_one_row
from ordermart.operators.ranking import exact_ntiles, value_statistics
from ordermart.plans.facts import orders_with_persons


# ---------------------------------------------------------------- trends

def trade_trend(trade_daily_df: DataFrame, rows: int = 7) -> DataFrame:
    """Order value and means of GMV and order count over this row and the `rows - 1`
    preceding rows (fewer at the start), each rounded half up to 2 places."""
    w = Window.orderBy("full_date").rowsBetween(-(rows - 1), 0)
    return trade_daily_df.select(
        "date_key", "full_date", "order_cnt", "delivered_order_cnt", "gmv",
        money_ratio("gmv", "delivered_order_cnt", 2).alias("aov"),
        round_half_up(F.avg("gmv").over(w), 2).alias("gmv_ma7"),
        round_half_up(F.avg(F.col("order_cnt").cast("decimal(20,0)")).over(w), 2).alias("order_cnt_ma7"),
    )


def calendar_moving_average(daily: DataFrame, value: str = "gmv", days: int = 7,
                            name: str = "gmv_ma7d") -> DataFrame:
    """Mean of `value` over the rows dated in the last `days` calendar days; absent
    days are skipped, not zero. A range frame, not a self-join."""
    w = Window.orderBy(F.unix_date("full_date")).rangeBetween(-(days - 1), 0)
    return daily.select("date_key", "full_date", value, F.avg(F.col(value).cast("double")).over(w).alias(name))


# ---------------------------------------------------------------- repurchase and retention

def person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(person, purchase date) of every order, any status."""
    return persons_bought(orders_with_persons(orders, customers), "customer_unique_id")


def persons_bought(placed: DataFrame, person: str = "customer_key") -> DataFrame:
    """The same from orders that have their person already, as in the delivery fact."""
    return placed.select(F.col(person).alias("person"), F.to_date("order_purchase_timestamp").alias("d"))


def purchase_days(orders: DataFrame) -> DataFrame:
    """Purchase date of every order, also of those whose customer is unknown."""
    return orders.select(F.to_date("order_purchase_timestamp").alias("d"))


def repurchase_rate(orders: DataFrame, customers: DataFrame | None = None, bought: DataFrame | None = None) -> DataFrame:
    """Whole-period repurchase: persons with 2+ orders (same-day orders count) among
    persons with an order on or before the latest purchase date."""
    po = person_orders(orders, customers) if bought is None else bought
    max_date = purchase_days(orders).agg(F.max("d").alias("max_date"))
    per_person = po.groupBy("person").agg(F.count(F.lit(1)).alias("n"), F.max("d").alias("_last"))
    totals = per_person.agg(
        F.count(F.lit(1)).alias("user_cnt"),
        F.count_if(F.col("n") >= 2).alias("repurchase_user_cnt"),
    )
    row = combine_one_row(totals, max_date)
    return row.select(
        F.lit("all_period").alias("window_type"),
        F.col("max_date").alias("snapshot_date"),
        F.col("user_cnt").cast("long").alias("user_cnt"),
        F.col("repurchase_user_cnt").cast("long").alias("repurchase_user_cnt"),
        ratio("repurchase_user_cnt", "user_cnt", 100, 4).alias("repurchase_pct"),
    )


def rolling_snapshots(days: DataFrame, window_days: int = ROLLING_WINDOW_DAYS) -> DataFrame:
    """Month ends that have a purchase among `days`, within [the month end on or after the first
    purchase date + window_days, latest purchase date]: the first snapshot is the
    first month end whose window can be full. Bounded by the number of months."""
    bounds = days.agg(
        F.last_day(F.date_add(F.min("d"), window_days)).alias("first_snapshot"),
        F.max("d").alias("max_date"),
    )
    ends = days.select(F.last_day("d").alias("snapshot_date")).distinct()
    return ends.join(F.broadcast(bounds), (F.col("snapshot_date") >= F.col("first_snapshot"))
                     & (F.col("snapshot_date") <= F.col("max_date"))).select("snapshot_date")


def rolling_repurchase(orders: DataFrame, customers: DataFrame | None = None, window_days: int = ROLLING_WINDOW_DAYS,
                       bought: DataFrame | None = None) -> DataFrame:
    """Repurchase rate over (s - window_days, s] at each snapshot month end s.

    Instead of a range join, each (person, day) is sent to the month ends s with
    d <= s < d + window_days (at most four), then kept when s is a snapshot."""
    po = person_orders(orders, customers) if bought is None else bought
    # Dealt by person after the days are counted, so that a person's rows meet again without another shuffle.
    per_day = po.groupBy("person", "d").agg(F.count(F.lit(1)).alias("n")).repartition("person")
    candidates = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(window_days // 28 + 1)),
                    lambda i: F.last_day(F.add_months(F.col("d"), i))),
        lambda s: s < F.date_add(F.col("d"), window_days),
    )
    exploded = per_day.select("person", "n", F.explode(candidates).alias("snapshot_date"))
    snaps = rolling_snapshots(purchase_days(orders), window_days)
    # One row per month.
    kept = exploded.join(F.broadcast(snaps), "snapshot_date", "left_semi")
    per_person = kept.groupBy("snapshot_date", "person").agg(F.sum("n").alias("n"))
    per_snap = per_person.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).cast("long").alias("user_cnt"),
        F.count_if(F.col("n") >= 2).cast("long").alias("repurchase_user_cnt"),
    )
    # A month end stays when only persons without a customer row bought in its window.
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return snaps.join(per_snap, "snapshot_date", "left").select(
        "snapshot_date", count("user_cnt"), count("repurchase_user_cnt")).select(
        F.lit("rolling_90d" if window_days == 90 else f"rolling_{window_days}d").alias("window_type"),
        "snapshot_date", "user_cnt", "repurchase_user_cnt",
        ratio("repurchase_user_cnt", "user_cnt", 100, 4).alias("repurchase_pct"),
    )


def repurchase_report(orders: DataFrame, customers: DataFrame | None = None, bought: DataFrame | None = None) -> DataFrame:
    """Both rates. `bought`, here as in each of them, is `person_orders` where it is stored already;
    then no customers are needed."""
    bought = person_orders(orders, customers) if bought is None else bought
    return repurchase_rate(orders, customers, bought).unionByName(rolling_repurchase(orders, customers, bought=bought))


def cohort_retention(orders: DataFrame, customers: DataFrame | None = None, offsets: Sequence[int] = RETENTION_OFFSETS,
                     bought: DataFrame | None = None) -> DataFrame:
    """Day-n retention of first-purchase cohorts: retained = ordered exactly on cohort
    day + n. Pairs past the latest purchase date are omitted; zero pairs are kept.

    Orders are first reduced to distinct (person, day), so even a person with a
    huge number of orders has at most one row per calendar day."""
    po = (person_orders(orders, customers) if bought is None else bought).distinct()
    max_date = purchase_days(orders).agg(F.max("d").alias("max_date"))
    after = F.datediff("d", "cohort_date")
    cohorts = po.withColumn("cohort_date", F.min("d").over(Window.partitionBy("person"))).groupBy("cohort_date").agg(
        F.count_if(after == 0).alias("cohort_size"),
        F.array(*[F.struct(F.lit(n).alias("n"), F.count_if((after == n) & F.col("person").isNotNull()).alias("retained_cnt"))
                  for n in offsets]).alias("returns"))
    pairs = cohorts.select("cohort_date", "cohort_size", F.inline("returns")).join(
        F.broadcast(max_date), F.date_add("cohort_date", F.col("n")) <= F.col("max_date"))
    return pairs.select(
        "cohort_date",
        F.col("n").cast("int").alias("n"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        F.col("retained_cnt").cast("long").alias("retained_cnt"),
        ratio("retained_cnt", "cohort_size", 100, 4).alias("retention_pct"),
    )


# ---------------------------------------------------------------- RFM

def f_score(order_cnt: Column) -> Column:
    return (F.when(order_cnt >= 3, F_SCORE_MANY).when(order_cnt == 2, F_SCORE_TWO)
            .otherwise(F_SCORE_ONE).cast("int"))


def segment_of(r: Column, f: Column, m: Column) -> Column:
    expr = None
    for (rh, fh, mh), label in RFM_SEGMENTS.items():
        cond = ((r >= HIGH_SCORE) == F.lit(rh)) & ((f >= HIGH_SCORE) == F.lit(fh)) & ((m >= HIGH_SCORE) == F.lit(mh))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def rfm_segments(user_summary_df: DataFrame) -> DataFrame:
    """R = quintile by recency descending, M = quintile by spend ascending (ties by
    person), F from the order count; eight segments by high (>= 4) or low scores.
    Quintiles are exact NTILE(5) computed with distributed ranking."""
    base = user_summary_df.select("customer_unique_id", "recency_days", "order_cnt", "monetary")
    scored = exact_ntiles(base, [
        ([F.col("recency_days").desc(), F.col("customer_unique_id").asc()], 5, "r_score"),
        ([F.col("monetary").asc(), F.col("customer_unique_id").asc()], 5, "m_score"),
    ]).withColumn("f_score", f_score(F.col("order_cnt")))
    return scored.select(
        "customer_unique_id", "recency_days", "order_cnt", "monetary", "r_score", "f_score", "m_score",
        segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("rfm_segment"),
    )


def rfm_segment_summary(rfm: DataFrame) -> DataFrame:
    """Persons, share of persons (2 places) and GMV per segment present."""
    per = rfm.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).cast("long").alias("user_cnt"), F.sum("monetary").cast(MONEY).alias("gmv"))
    total = F.sum("user_cnt").over(Window.partitionBy())  # at most eight rows
    return per.select("rfm_segment", "user_cnt", ratio(F.col("user_cnt"), total, 100, 2).alias("user_pct"), "gmv")


# ---------------------------------------------------------------- headline KPIs

def _by(df: DataFrame, by: Sequence[str]):
    return df.groupBy(*by) if by else df


def _joined_groups(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left join on the group columns, where NULL is a group like any other."""
    right = right.withColumnsRenamed({c: f"_right_{c}" for c in by})
    same = reduce(and_, (left[c].eqNullSafe(right[f"_right_{c}"]) for c in by))
    return left.join(right, same, "left").drop(*(f"_right_{c}" for c in by))


def trade_kpis(item_fact: DataFrame, delivery_fact_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """GMV and delivered orders from delivered item rows, buyers from the delivery
    fact, and order value = GMV / delivered orders (2 places); overall, or per `by`
    (columns both facts carry, such as a date key), each group's ratio from its sums."""
    delivered = item_fact.filter(F.col("order_status") == DELIVERED)
    trade = _by(delivered, by).agg(
        F.coalesce(F.sum(F.col("item_price") + F.col("freight_value")), F.lit(0)).cast(MONEY).alias("gmv"),
        F.count_distinct("order_id").alias("delivered_order_cnt"),
    )
    buyers = _by(delivery_fact_df, by).agg(F.count_distinct("customer_key").alias("buyer_cnt"))
    row = combine_one_row(trade, buyers) if not by else _joined_groups(buyers, trade, by)
    return row.select(*by, F.coalesce("gmv", F.lit(0)).cast(MONEY).alias("gmv"),
                      F.coalesce("delivered_order_cnt", F.lit(0)).cast("long").alias("delivered_order_cnt"),
                      F.col("buyer_cnt").cast("long"),
                      money_ratio(F.coalesce("gmv", F.lit(0)), F.coalesce("delivered_order_cnt", F.lit(0)), 2).alias("aov"))


def payment_kpis(payment_fact_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    status = F.col("order_status")
    return _by(payment_fact_df, by).agg(
        F.coalesce(F.sum("payment_value"), F.lit(0)).cast(MONEY).alias("payment_flow"),
        F.coalesce(F.sum(F.when(is_income(status), F.col("payment_value"))), F.lit(0)).cast(MONEY).alias("platform_income"),
        F.coalesce(F.sum(F.when(status.isin(*INVALID_STATUSES), F.col("payment_value"))), F.lit(0)).cast(MONEY).alias("invalid_payment"),
    )


def on_time_rate(delivery_fact_df: DataFrame, by: Sequence[str] = (), delivered_only: bool = False) -> DataFrame:
    """On-time, late and unknown counts; share on time among known rows (2 places)."""
    df = delivery_fact_df.filter(F.col("order_status") == DELIVERED) if delivered_only else delivery_fact_df
    out = _by(df, by).agg(
        F.count_if(F.col("is_on_time") == 1).alias("on_time_cnt"),
        F.count_if(F.col("is_on_time") == 0).alias("late_cnt"),
        F.count_if(F.col("is_on_time").isNull()).alias("unknown_cnt"),
    )
    return out.withColumn("on_time_pct", ratio("on_time_cnt", F.col("on_time_cnt") + F.col("late_cnt"), 100, 2))


def delivery_time(delivery_fact_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count, mean and exact median of purchase-to-delivery days of delivered orders,
    overall or per `by` group."""
    rows = delivery_fact_df.filter((F.col("order_status") == DELIVERED) & F.col("days_purchase_to_delivered").isNotNull())
    return value_statistics(rows, "days_purchase_to_delivered", by).withColumnsRenamed(
        {"value_cnt": "order_cnt", "mean": "avg_days", "median": "median_days"})


def review_metrics(review_fact_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows and share per score, and the share of rows with a comment; the
    denominator is review rows, not distinct review ids (per `by` group if given)."""
    per = review_fact_df.groupBy(*by, "review_score").agg(
        F.count(F.lit(1)).alias("review_cnt"), F.sum("has_comment").alias("_comments"))
    all_w = Window.partitionBy(*by)  # one row per score within a group
    total = F.sum("review_cnt").over(all_w)
    return per.select(
        *by, F.col("review_score").cast("int"), F.col("review_cnt").cast("long"),
        ratio("review_cnt", total, 100).alias("review_pct"),
        ratio(F.sum("_comments").over(all_w), total, 100).alias("comment_pct"),
    )


FUNNEL_STAGES = (
    ("placed", 1, "order_purchase_timestamp"),
    ("approved", 2, "order_approved_at"),
    ("shipped", 3, "order_delivered_carrier_date"),
    ("delivered", 4, "order_delivered_customer_date"),
)


def fulfilment_funnel(delivery_fact_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Orders reaching each stage (its timestamp is set), each as a share of all
    orders, never of the previous stage; overall or per `by` group."""
    counts = _by(delivery_fact_df, by).agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count(F.col(c)).alias(f"_s{no}") for _, no, c in FUNNEL_STAGES])
    stages = F.array(*[F.struct(F.lit(name).alias("stage"), F.lit(no).alias("stage_no"),
                                F.col(f"_s{no}").alias("order_cnt")) for name, no, _ in FUNNEL_STAGES])
    rows = counts.select(*by, "_all", F.inline(stages))
    return rows.select(*by, "stage", F.col("stage_no").cast("int"), F.col("order_cnt").cast("long"),
                       ratio("order_cnt", "_all", 100).alias("pct_of_placed"))


def amount_by_status(item_fact: DataFrame, long: bool = False) -> DataFrame:
    """Price + freight of delivered, canceled and in-progress rows in one conditional
    scan; an empty bucket is NULL; unavailable and NULL statuses are in no bucket.
    `long=True` gives one (bucket, amount) row per bucket instead of one wide row."""
    amt = F.col("item_price") + F.col("freight_value")
    s = F.col("order_status")
    wide = item_fact.agg(
        F.sum(F.when(s == DELIVERED, amt)).cast(MONEY).alias("delivered_amt"),
        F.sum(F.when(s == "canceled", amt)).cast(MONEY).alias("canceled_amt"),
        F.sum(F.when(s.isin(*IN_PROGRESS_STATUSES), amt)).cast(MONEY).alias("in_progress_amt"),
    )
    if not long:
        return wide
    return wide.unpivot([], ["delivered_amt", "canceled_amt", "in_progress_amt"], "bucket", "amount")


def customer_payments(delivery_fact_df: DataFrame, payment_fact_df: DataFrame) -> DataFrame:
    """Per person: orders with payments and total paid. Payments are reduced to
    order grain before the join."""
    per_order = payment_fact_df.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    orders = delivery_fact_df.select("order_id", "customer_key").join(per_order, "order_id")
    return orders.groupBy(F.col("customer_key").alias("customer_unique_id")).agg(
        F.count(F.lit(1)).cast("long").alias("paid_order_cnt"),
        F.sum("_paid").cast(MONEY).alias("total_paid"))


def paid_order_count(delivery_fact_df: DataFrame, payment_fact_df: DataFrame) -> DataFrame:
    """Orders with at least one payment: a semi join, each order once."""
    paid = delivery_fact_df.select("order_id").join(payment_fact_df.select("order_id"), "order_id", "left_semi")
    return paid.agg(F.count(F.lit(1)).cast("long").alias("paid_order_cnt"))


def gmv_of_orders(item_fact: DataFrame, delivery_fact_df: DataFrame,
                  condition: Column | str = "order_status = 'delivered'") -> DataFrame:
    """Item value of orders passing an order-level condition on the delivery fact;
    the filter runs before the join."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    chosen = delivery_fact_df.filter(cond).select("order_id")
    items = item_fact.join(chosen, "order_id", "left_semi")
    return items.agg(
        F.coalesce(F.sum(F.col("item_price") + F.col("freight_value")), F.lit(0)).cast(MONEY).alias("gmv"),
        F.count_distinct("order_id").cast("long").alias("order_cnt"))


def delivery_kpis_by(delivery_fact_df: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Orders, on-time and late counts, on-time share (2 places) and mean delivery
    days of delivered orders, per group; ratios from group sums."""
    delivered_days = F.when((F.col("order_status") == DELIVERED), F.col("days_purchase_to_delivered"))
    out = delivery_fact_df.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("order_cnt"),
        F.count_if(F.col("is_on_time") == 1).cast("long").alias("on_time_cnt"),
        F.count_if(F.col("is_on_time") == 0).cast("long").alias("late_cnt"),
        F.avg(delivered_days).alias("avg_delivery_days"),
    )
    return out.withColumn("on_time_pct", ratio("on_time_cnt", F.col("on_time_cnt") + F.col("late_cnt"), 100, 2))


def daily_delivery_kpis(delivery_fact_df: DataFrame) -> DataFrame:
    out = delivery_kpis_by(delivery_fact_df, ["purchase_date_key"])
    return out.select("purchase_date_key", "order_cnt", "on_time_cnt", "late_cnt", "on_time_pct", "avg_delivery_days")


def delivery_by_customer_state(delivery_with_state: DataFrame) -> DataFrame:
    out = delivery_kpis_by(delivery_with_state, ["customer_state"])
    return out.select("customer_state", "order_cnt", "on_time_cnt", "late_cnt", "on_time_pct", "avg_delivery_days")


def daily_payment_by_type(payment_fact_df: DataFrame) -> DataFrame:
    """Per (approval day, payment type), NULL day kept as its own group."""
    per_order = payment_fact_df.groupBy("date_key", "payment_type", "order_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("payment_value").alias("_v"),
        F.sum("payment_installments").alias("_inst"))
    return per_order.groupBy("date_key", "payment_type").agg(
        F.sum("_n").cast("long").alias("payment_cnt"),
        F.count(F.lit(1)).cast("long").alias("paid_order_cnt"),
        F.sum("_v").cast(MONEY).alias("payment_value"),
        (F.sum("_inst").cast("double") / F.sum("_n").cast("double")).alias("avg_installments"),
    )


def sales_by_seller_state_asof(item_fact: DataFrame, seller_versions: DataFrame) -> DataFrame:
    """Monthly delivered GMV by the seller state of the version in force at purchase.

    Item rows are first reduced to (seller version, month, order), then joined to
    the versions (broadcast when proven small) and rolled up."""
    delivered = item_fact.filter(F.col("order_status") == DELIVERED)
    ym = F.concat_ws("-", (F.col("date_key") / 10000).cast("int").cast("string"),
                     F.lpad(((F.col("date_key") / 100).cast("int") % 100).cast("string"), 2, "0"))
    per_order = delivered.groupBy("seller_key", ym.alias("year_month"), "order_id").agg(
        F.sum(F.col("item_price") + F.col("freight_value")).alias("_gmv"), F.count(F.lit(1)).alias("_items"))
    versions = seller_versions.select("seller_key", "seller_state")
    joined = per_order.join(versions, "seller_key")
    per_state_order = joined.groupBy("year_month", "seller_state", "order_id").agg(
        F.sum("_gmv").alias("_gmv"), F.sum("_items").alias("_items"))
    return per_state_order.groupBy("year_month", "seller_state").agg(
        F.sum("_gmv").cast(MONEY).alias("gmv"),
        F.sum("_items").cast("long").alias("item_cnt"),
        F.count(F.lit(1)).cast("long").alias("order_cnt"))


def seller_scorecard(item_fact: DataFrame, seller_versions: DataFrame, delivery_fact_df: DataFrame,
                     review_fact_df: DataFrame) -> DataFrame:
    """Per seller (of the item's version): delivered items, orders and GMV; on-time
    share of its distinct orders; mean score over distinct (order, review) pairs.
    All joins are on order or version keys after reducing to (seller, order)."""
    versions = seller_versions.select("seller_key", "seller_id")
    delivered = F.col("order_status") == DELIVERED
    per_order = item_fact.join(versions, "seller_key").groupBy("seller_id", "order_id").agg(
        F.sum(F.when(delivered, 1).otherwise(0)).alias("_items"),
        F.sum(F.when(delivered, F.col("item_price") + F.col("freight_value"))).alias("_gmv"))
    on_time = delivery_fact_df.select("order_id", "is_on_time")
    reviews = (review_fact_df.select("order_id", "review_id", "review_score").dropDuplicates(["order_id", "review_id"])
               .groupBy("order_id").agg(F.count(F.lit(1)).alias("_rv"), F.sum("review_score").alias("_rs")))
    joined = per_order.join(on_time, "order_id", "left").join(reviews, "order_id", "left")
    out = joined.groupBy("seller_id").agg(
        F.sum("_items").cast("long").alias("delivered_item_cnt"),
        F.count_if(F.col("_items") > 0).cast("long").alias("delivered_order_cnt"),
        F.coalesce(F.sum("_gmv"), F.lit(0)).cast(MONEY).alias("gmv"),
        F.count_if(F.col("is_on_time") == 1).alias("_on"),
        F.count_if(F.col("is_on_time").isNotNull()).alias("_known"),
        F.sum("_rv").alias("_rv"), F.sum("_rs").alias("_rs"))
    return out.select(
        "seller_id", "delivered_item_cnt", "delivered_order_cnt", "gmv",
        ratio("_on", "_known", 100, 2).alias("on_time_pct"),
        F.when(F.col("_rv") > 0, F.col("_rs").cast("double") / F.col("_rv").cast("double")).alias("avg_score"))


def approx_daily_buyers(orders: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact orders and a HyperLogLog++ estimate of distinct persons per purchase day
    (relative standard deviation `rsd`), mergeable map-side like any aggregate."""
    po = orders_with_persons(orders, customers)
    return po.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date")).agg(
        F.count(F.lit(1)).cast("long").alias("order_cnt"),
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("buyers_estimate"))


def approx_delivery_quantiles(delivery_with_state: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of delivery days per customer state from a
    mergeable quantile sketch with rank error about 1 / accuracy."""
    rows = delivery_with_state.filter((F.col("order_status") == DELIVERED) & F.col("days_purchase_to_delivered").isNotNull())
    out = rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("long").alias("order_cnt"),
        F.percentile_approx("days_purchase_to_delivered", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return out.select("customer_state", "order_cnt", F.col("_q")[0].alias("p50_days"),
                      F.col("_q")[1].alias("p90_days"), F.col("_q")[2].alias("p99_days"))




def category_monthly_trend(item_fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Per English category and purchase month: delivered GMV, items and distinct
    orders, and the change of GMV against the category's previous month with sales
    (NULL for its first month). Rows are reduced to (product, month, order) before
    the product join, and the lag runs per category over at most one row per month."""
    delivered = item_fact.filter(F.col("order_status") == DELIVERED)
    ym = F.concat_ws("-", (F.col("date_key") / 10000).cast("int").cast("string"),
                     F.lpad(((F.col("date_key") / 100).cast("int") % 100).cast("string"), 2, "0"))
    per_order = delivered.groupBy("product_key", ym.alias("year_month"), "order_id").agg(
        F.sum(F.col("item_price") + F.col("freight_value")).alias("_gmv"), F.count(F.lit(1)).alias("_items"))
    cats = product_dim.select(F.col("product_id").alias("product_key"),
                              F.col("product_category_name_english").alias("category_en"))
    joined = per_order.join(cats, "product_key")
    per_cat_order = joined.groupBy("category_en", "year_month", "order_id").agg(
        F.sum("_gmv").alias("_gmv"), F.sum("_items").alias("_items"))
    monthly = per_cat_order.groupBy("category_en", "year_month").agg(
        F.sum("_gmv").cast(MONEY).alias("gmv"), F.sum("_items").cast("long").alias("item_cnt"),
        F.count(F.lit(1)).cast("long").alias("order_cnt"))
    prev = F.lag("gmv").over(Window.partitionBy("category_en").orderBy("year_month"))
    return monthly.withColumn("gmv_change", (F.col("gmv") - prev).cast(MONEY))


def seller_delivery_delay(item_fact: DataFrame, seller_versions: DataFrame, delivery_fact_df: DataFrame) -> DataFrame:
    """Per seller (of the item's version) and purchase month, over its distinct
    delivered orders: orders, late orders, the late share among orders with a known
    on-time flag (2 places) and the mean days past the promise of the late ones.
    Items are reduced to (seller version, order) before any join."""
    per_order = (item_fact.filter(F.col("order_status") == DELIVERED)
                 .select("seller_key", "order_id").distinct())
    versions = seller_versions.select("seller_key", "seller_id")
    orders = delivery_fact_df.select(
        "order_id", "is_on_time", "days_actual_vs_estimated",
        F.date_format(F.to_date("order_purchase_timestamp"), "yyyy-MM").alias("year_month"))
    joined = per_order.join(versions, "seller_key").select("seller_id", "order_id").distinct().join(orders, "order_id")
    out = joined.groupBy("seller_id", "year_month").agg(
        F.count(F.lit(1)).cast("long").alias("order_cnt"),
        F.count_if(F.col("is_on_time") == 0).cast("long").alias("late_cnt"),
        F.count_if(F.col("is_on_time").isNotNull()).alias("_known"),
        F.avg(F.when(F.col("is_on_time") == 0, F.col("days_actual_vs_estimated"))).alias("avg_delay_days"))
    return out.select("seller_id", "year_month", "order_cnt", "late_cnt",
                      ratio("late_cnt", "_known", 100, 2).alias("late_pct"), "avg_delay_days")


def payment_installment_mix(payment_fact_df: DataFrame) -> DataFrame:
    """Per payment type, approval month ('yyyy-MM', NULL for unapproved payments) and
    instalment count: payment rows, their value, and their share of the rows of that
    type and month (unrounded). The share's denominator is a window over one type and
    month, which holds one row per distinct instalment count."""
    month = F.when(F.col("date_key").isNotNull(), F.concat_ws(
        "-", (F.col("date_key") / 10000).cast("int").cast("string"),
        F.lpad(((F.col("date_key") / 100).cast("int") % 100).cast("string"), 2, "0")))
    per = payment_fact_df.groupBy("payment_type", month.alias("year_month"), "payment_installments").agg(
        F.count(F.lit(1)).cast("long").alias("payment_cnt"), F.sum("payment_value").cast(MONEY).alias("payment_value"))
    total = F.sum("payment_cnt").over(Window.partitionBy("payment_type", "year_month"))
    return per.select("payment_type", "year_month", F.col("payment_installments").cast("int"), "payment_cnt",
                      "payment_value", ratio(F.col("payment_cnt"), total, 100).alias("share_pct"))
