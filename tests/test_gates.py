"""Every gate passes on clean tables and names exactly what is broken in others."""

import datetime as dt

from pyspark.sql import functions as F

from ordermart.plans import dimensions, gates, jobs, metrics
from tests.small_tables import tables

D = dt.date


def failed(report, *names):
    return {tuple(r[n] for n in names) if len(names) > 1 else r[names[0]] for r in report.collect() if not r.passed}


def test_foreign_keys(spark):
    clean = spark.createDataFrame([(1, "a"), (2, "b")], "k int, ref string")
    broken = spark.createDataFrame([(1, "a"), (2, None)], "k int, ref string")
    columns = {"fact": ("k", "ref")}
    assert failed(gates.foreign_key_null_check({"fact": clean}, columns), "check") == set()
    assert failed(gates.foreign_key_null_check({"fact": broken}, columns), "check") == {"not_null_fact_ref"}


def test_seller_history(spark):
    schema = "seller_id string, effective_start_date date, effective_end_date date, is_current boolean"
    first = ("s", D(2020, 1, 1), D(2020, 3, 1), False)
    check = lambda *rows: failed(gates.scd2_integrity_check(spark.createDataFrame(list(rows), schema)), "check")
    assert check(first, ("s", D(2020, 3, 1), None, True)) == set()
    assert check(first, ("s", D(2020, 4, 1), None, True)) == {"gaps"}
    assert check(first, ("s", D(2020, 2, 1), None, True)) == {"overlapping_versions", "gaps"}
    assert check(first, ("s", D(2020, 3, 1), None, False)) == {"current_rows", "sellers_without_one_current"}


def test_calendar(spark):
    calendar = dimensions.date_dimension_between(spark, "2022-12-30", "2023-01-02")
    check = lambda days: failed(gates.calendar_bounds_check(days, D(2022, 12, 30), D(2023, 1, 2)), "check")
    assert check(calendar) == set()
    assert check(calendar.filter("date_key <> 20230101")) == {"day_count"}
    assert check(calendar.filter("date_key < 20230102")) == {"max_date", "day_count"}


def test_orders_per_status(spark):
    orders = spark.createDataFrame([("1", "delivered"), ("2", "shipped"), ("3", None)], "order_id string, order_status string")
    assert failed(gates.status_distribution_check(orders, orders), "order_status") == set()
    assert failed(gates.status_distribution_check(orders, orders.filter("order_id <> '3'")), "order_status") == {None}


def test_totals_of_all_layers(spark, data_dir):
    stored = jobs.upper_tables(jobs.model_of(spark, f"{data_dir}/sf0.001").with_stored_facts())
    assert failed(gates.layer_conservation_check(stored), "measure", "table_name") == set()
    broken = {**stored, "summary_trade_daily": stored["summary_trade_daily"].withColumn("gmv", F.col("gmv") + 1)}
    assert failed(gates.layer_conservation_check(broken), "measure", "table_name") == {("gmv", "summary_trade_daily")}


def test_money_identities(spark):
    trade = spark.sql("SELECT 10.00BD AS item_amt, 2.00BD AS freight_amt, 12.00BD AS gmv")
    payments = spark.sql("SELECT 5.00BD AS platform_income, 1.00BD AS invalid_payment, 6.00BD AS payment_flow")
    assert failed(gates.amount_identity_check(trade, payments), "check") == set()
    assert failed(gates.amount_identity_check(trade, payments.withColumn("payment_flow", F.lit(7))), "check") == {"payment_identity"}


def test_completeness_of_metrics(spark):
    days = [dt.datetime(2022, 1, 1), dt.datetime(2022, 4, 30), dt.datetime(2022, 5, 31)]
    t = tables(spark, customers=[{"customer_id": str(i), "customer_unique_id": "p"} for i in range(3)],
               shop_orders=[{"order_id": str(i), "customer_id": str(i), "order_purchase_timestamp": d} for i, d in enumerate(days)])
    orders, customers = t["shop_orders"], t["customers"]
    rolling, retention = metrics.rolling_repurchase(orders, customers), metrics.cohort_retention(orders, customers)
    segments = spark.createDataFrame([("a",), ("b",)], "rfm_segment string")
    check = lambda roll, rfm, kept: failed(gates.metric_completeness_check(orders, customers, roll, rfm, kept, segments=2), "check")
    assert check(rolling, segments, retention) == set()
    assert check(rolling.limit(1), segments, retention) == {"rolling_snapshots"}
    assert check(rolling, segments.limit(1), retention) == {"rfm_segments"}
    assert check(rolling, segments, retention.filter("n <> 30")) == {"retention_offsets"}
    assert check(rolling, segments, retention.withColumn("cohort_date", F.lit(D(2022, 5, 30)))) == {"cohort_past_end"}
