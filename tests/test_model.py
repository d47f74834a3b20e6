"""Edge cases of the dimensions, facts, summaries and metrics on hand-built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ordermart.plans import dimensions as dims
from ordermart.plans import facts, jobs, metrics, profiling, summaries
from ordermart.plans.model import OrderModel
from tests.small_tables import tables

T = dt.datetime
D = dt.date


def order(oid, cid, status, ts, **kw):
    return {"order_id": oid, "customer_id": cid, "order_status": status, "order_purchase_timestamp": ts,
            "order_estimated_delivery_date": kw.pop("est", T(2030, 1, 1)), **kw}


def customer(cid, person, zip_="01001", state="AA"):
    return {"customer_id": cid, "customer_unique_id": person, "customer_zip_code_prefix": zip_,
            "customer_city": "c", "customer_state": state}


def item(oid, n, price, freight="1.00", seller="s1", product="p1"):
    return {"order_id": oid, "order_item_id": n, "product_id": product, "seller_id": seller,
            "shipping_limit_date": T(2030, 1, 1), "price": Decimal(price), "freight_value": Decimal(freight)}


SELLER = {"seller_id": "s1", "seller_zip_code_prefix": "01001", "seller_city": "c", "seller_state": "AA"}


def test_calendar_example(spark):
    cal = dims.date_dimension_between(spark, "2022-12-30", "2023-01-02")
    row = cal.filter(F.col("date_key") == 20230101).first()
    assert (row.year, row.week_of_year, row.day_of_week, row.day_name, row.is_weekend) == (2023, 52, 7, "Sunday", True)
    assert cal.count() == 4


def test_customer_dimension_ties_take_greater_customer_id(spark):
    t = tables(spark, shop_orders=[order("o1", "c1", "delivered", T(2022, 1, 1, 10)),
                                   order("o2", "c2", "delivered", T(2022, 1, 1, 10))],
               customers=[customer("c1", "u", "01001"), customer("c2", "u", "02002")])
    row = dims.customer_dimension(t["customers"], t["shop_orders"]).first()
    assert row.customer_zip_code_prefix == 2002


def test_product_dimension_fallbacks(spark):
    t = tables(spark, products=[{"product_id": "a", "product_category_name": None},
                                {"product_id": "b", "product_category_name": " 　"},
                                {"product_id": "c", "product_category_name": "nope"},
                                {"product_id": "d", "product_category_name": "cat "}],
               category_translation=[{"product_category_name": "cat ", "product_category_name_english": "cat_en"}])
    got = {r.product_id: r.product_category_name_english
           for r in dims.product_dimension(t["products"], t["category_translation"]).collect()}
    assert got == {"a": "uncategorized", "b": "uncategorized", "c": "unknown", "d": "cat_en"}


def test_geo_dimension_merges_zero_padded_zips(spark):
    pts = spark.createDataFrame([("01001", 1.0, 0.0, "b", "X"), ("1001", 3.0, 0.0, "a", "Y")],
                                "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
                                "geolocation_city string, geolocation_state string")
    row = dims.geo_dimension(pts).first()
    assert (row.zip_code_prefix, row.lat, row.city, row.state) == (1001, 2.0, "a", "X")


def test_review_flags_and_on_time_boundary(spark):
    t = tables(spark,
               shop_orders=[order("o1", "c1", "delivered", T(2022, 1, 1), est=T(2022, 1, 10),
                                  order_delivered_customer_date=T(2022, 1, 10, 0, 0, 0)),
                            order("o2", "c2", "delivered", T(2022, 1, 1), est=T(2022, 1, 10),
                                  order_delivered_customer_date=T(2022, 1, 10, 0, 0, 1)),
                            order("o3", "c3", "shipped", T(2022, 1, 1), est=T(2022, 1, 10))],
               customers=[customer("c1", "u1"), customer("c2", "u2"), customer("c3", "u3")],
               order_reviews=[{"review_id": "r1", "order_id": "o1", "review_score": 5, "review_comment_message": "ok"},
                              {"review_id": "r1", "order_id": "o2", "review_score": 4, "review_comment_message": "   "},
                              {"review_id": "r2", "order_id": "o3", "review_score": 3},
                              {"review_id": "r2", "order_id": "o3", "review_score": 3}])
    m = OrderModel(t)
    on_time = {r.order_id: r.is_on_time for r in m.fact_delivery.collect()}
    assert on_time == {"o1": 1, "o2": 0, "o3": None}
    rev = {(r.review_id, r.order_id): (r.has_comment, r.is_review_id_reused) for r in m.fact_review.collect()}
    assert rev == {("r1", "o1"): (1, 1), ("r1", "o2"): (0, 1), ("r2", "o3"): (0, 0)}


def _trade_tables(spark):
    return tables(
        spark,
        shop_orders=[order("o1", "c1", "canceled", T(2022, 1, 1, 9)),
                     order("o2", "c2", "canceled", T(2022, 1, 2, 9)),
                     order("o3", "c3", "delivered", T(2022, 1, 9, 9)),
                     order("o4", "c4", "unavailable", T(2022, 1, 9, 10))],
        customers=[customer("c1", "u1"), customer("c2", "u1"), customer("c3", "u3"), customer("c4", "u4")],
        order_items=[item("o1", 1, "10.00"), item("o2", 1, "5.00"), item("o3", 1, "29.00"), item("o3", 1, "29.00"),
                     item("o4", 1, "7.00")],
        sellers=[SELLER])


def test_trade_daily_user_summary_and_trend(spark):
    m = OrderModel(_trade_tables(spark))
    daily = {r.date_key: r for r in m.trade_daily.collect()}
    assert (daily[20220101].order_cnt, daily[20220101].gmv) == (1, Decimal("0.00"))
    assert (daily[20220109].item_cnt, daily[20220109].gmv) == (2, Decimal("30.00"))
    users = {r.customer_unique_id: r for r in m.user_summary.collect()}
    assert (users["u1"].order_cnt, users["u1"].monetary, users["u1"].is_repurchase) == (2, Decimal("0.00"), 1)
    trend = {r.date_key: r for r in metrics.trade_trend(m.trade_daily).collect()}
    assert trend[20220101].aov is None
    cal = {r.date_key: r.gmv_ma7d for r in metrics.calendar_moving_average(m.trade_daily).collect()}
    assert cal[20220109] == 30.0  # the 1 and 2 January rows are outside the 7 days
    assert trend[20220109].gmv_ma7 == 10.0  # three rows: 0, 0 and 30
    amounts = metrics.amount_by_status(m.fact_order_item).first()
    assert (amounts.delivered_amt, amounts.canceled_amt, amounts.in_progress_amt) == (Decimal("30.00"), Decimal("17.00"), None)


def test_product_summary_counts_review_pairs(spark):
    t = tables(spark,
               shop_orders=[order("o1", "c1", "delivered", T(2022, 1, 1)), order("o2", "c1", "canceled", T(2022, 1, 2))],
               customers=[customer("c1", "u1")],
               order_items=[item("o1", 1, "1.00"), item("o1", 2, "1.00"), item("o2", 1, "1.00")],
               order_reviews=[{"review_id": "r1", "order_id": "o1", "review_score": 5},
                              {"review_id": "r2", "order_id": "o2", "review_score": 2}],
               products=[{"product_id": "p1"}, {"product_id": "p2"}], sellers=[SELLER])
    m = OrderModel(t)
    rows = {r.product_id: r for r in m.product_summary.collect()}
    assert (rows["p1"].review_cnt, rows["p1"].avg_score, rows["p1"].sold_item_cnt) == (3, 4.0, 2)
    assert (rows["p2"].review_cnt, rows["p2"].avg_score, rows["p2"].product_gmv) == (0, None, Decimal("0.00"))


def test_rolling_repurchase_windows(spark):
    t = tables(spark,
               shop_orders=[order("o1", "c1", "delivered", T(2021, 12, 31)), order("o2", "c2", "delivered", T(2022, 1, 1)),
                            order("o3", "c3", "delivered", T(2022, 3, 15)), order("o4", "c4", "delivered", T(2022, 9, 30)),
                            order("o5", "c5", "delivered", T(2021, 6, 1))],
               customers=[customer("c1", "u1"), customer("c2", "u2"), customer("c3", "u2"), customer("c4", "u4"),
                          customer("c5", "u5")])
    got = {r.snapshot_date: (r.user_cnt, r.repurchase_user_cnt)
           for r in metrics.rolling_repurchase(t["shop_orders"], t["customers"]).collect()}
    # first snapshot: the month end of 1 June 2021 + 90 days; months with orders only
    assert got == {D(2021, 12, 31): (1, 0), D(2022, 1, 31): (2, 0), D(2022, 3, 31): (1, 1), D(2022, 9, 30): (1, 0)}
    late_start = tables(spark, shop_orders=[order("a", "ca", "delivered", T(2021, 9, 1)),
                                            order("b", "cb", "delivered", T(2021, 11, 15)),
                                            order("c", "cc", "delivered", T(2021, 12, 31))],
                        customers=[customer("ca", "ua"), customer("cb", "ub"), customer("cc", "uc")])
    snaps = [r.snapshot_date for r in metrics.rolling_repurchase(late_start["shop_orders"], late_start["customers"]).collect()]
    assert sorted(snaps) == [D(2021, 11, 30), D(2021, 12, 31)]


def test_cohort_retention_exact_day(spark):
    orders, custs = [], []
    for i, back in enumerate((7, 8, 9)):
        custs += [customer(f"a{i}", f"u{i}"), customer(f"b{i}", f"u{i}")]
        orders += [order(f"a{i}", f"a{i}", "delivered", T(2022, 1, 1)),
                   order(f"b{i}", f"b{i}", "delivered", T(2022, 1, 1) + dt.timedelta(days=back))]
    custs.append(customer("z", "z"))
    orders.append(order("z", "z", "delivered", T(2022, 1, 31)))
    t = tables(spark, shop_orders=orders, customers=custs)
    got = {(r.cohort_date, r.n): (r.cohort_size, r.retained_cnt, r.retention_pct)
           for r in metrics.cohort_retention(t["shop_orders"], t["customers"]).collect()}
    assert got[(D(2022, 1, 1), 7)] == (3, 1, 33.3333)
    assert got[(D(2022, 1, 1), 30)] == (3, 0, 0.0)
    assert (D(2022, 1, 1), 90) not in got


def test_amount_profiles_sum_each_side_first(spark):
    t = tables(spark,
               order_items=[item("o1", 1, "10.00", "0.00"), item("o1", 2, "10.00", "0.00"),
                            item("o2", 1, "100.00", "0.00"), item("o3", 1, "100.00", "0.00"),
                            item("o4", 1, "100.00", "0.00"), item("o5", 1, "0.00", "0.00")],
               order_payments=[{"order_id": "o1", "payment_sequential": 1, "payment_type": "boleto", "payment_installments": 1, "payment_value": Decimal("20.00")},
                               {"order_id": "o2", "payment_sequential": 1, "payment_type": "boleto", "payment_installments": 1, "payment_value": Decimal("100.01")},
                               {"order_id": "o3", "payment_sequential": 1, "payment_type": "boleto", "payment_installments": 1, "payment_value": Decimal("105.00")},
                               {"order_id": "o4", "payment_sequential": 1, "payment_type": "boleto", "payment_installments": 1, "payment_value": Decimal("120.00")},
                               {"order_id": "o5", "payment_sequential": 1, "payment_type": "boleto", "payment_installments": 1, "payment_value": Decimal("5.00")}])
    summary = profiling.amount_match_summary(t["order_items"], t["order_payments"]).first()
    assert (summary.matched_orders, summary.mismatched_orders) == (5, 3)
    buckets = {r.bucket: r.order_cnt for r in profiling.amount_gap_buckets(t["order_items"], t["order_payments"]).collect()}
    assert buckets == {0: 2, 2: 1, 3: 2}


def test_rfm_segments_on_summary(spark):
    users = spark.createDataFrame(
        [(f"u{i}", i, 1 + i % 3, Decimal(10 * i)) for i in range(10)],
        "customer_unique_id string, recency_days bigint, order_cnt bigint, monetary decimal(18,2)")
    out = {r.customer_unique_id: r for r in metrics.rfm_segments(users).collect()}
    assert (out["u0"].r_score, out["u0"].m_score, out["u0"].f_score) == (5, 1, 2)
    assert (out["u9"].r_score, out["u9"].m_score, out["u9"].rfm_segment) == (1, 5, "key_win_back")
    summary = {r.rfm_segment: r.user_cnt for r in metrics.rfm_segment_summary(metrics.rfm_segments(users)).collect()}
    assert sum(summary.values()) == 10


def test_payment_daily_keeps_unapproved_group(spark):
    fact = spark.createDataFrame(
        [("o1", 1, None, "created", Decimal("5.00")), ("o2", 1, 20220101, None, Decimal("3.00")),
         ("o3", 1, 20220101, "canceled", Decimal("2.00"))],
        "order_id string, payment_sequential int, date_key int, order_status string, payment_value decimal(18,2)")
    rows = {r.date_key: r for r in summaries.payment_daily(fact).collect()}
    assert rows[None].payment_flow == Decimal("5.00")
    assert (rows[20220101].payment_flow, rows[20220101].platform_income, rows[20220101].invalid_payment) == (
        Decimal("5.00"), Decimal("0.00"), Decimal("2.00"))


def test_grouped_kpis_recompute_ratios_per_group(spark):
    m = OrderModel(_trade_tables(spark))
    per_day = {r.date_key: r for r in metrics.trade_kpis(
        m.fact_order_item, m.fact_delivery.withColumnRenamed("purchase_date_key", "date_key"), ["date_key"]).collect()}
    assert (per_day[20220109].gmv, per_day[20220109].delivered_order_cnt, per_day[20220109].aov) == (Decimal("30.00"), 1, 30.0)
    assert per_day[20220101].aov is None
    long = {r.bucket: r.amount for r in metrics.amount_by_status(m.fact_order_item, long=True).collect()}
    assert long == {"delivered_amt": Decimal("30.00"), "canceled_amt": Decimal("17.00"), "in_progress_amt": None}
    funnel = metrics.fulfilment_funnel(m.fact_delivery, ["order_status"]).collect()
    assert {(r.order_status, r.stage, r.order_cnt) for r in funnel if r.stage == "placed"} == {
        ("canceled", "placed", 2), ("delivered", "placed", 1), ("unavailable", "placed", 1)}


def test_delivery_time_by_group_matches_overall(spark, data_dir):
    from ordermart.plans import jobs
    m = jobs.model_of(spark, f"{data_dir}/sf0.001")
    overall = metrics.delivery_time(m.fact_delivery).first()
    grouped = metrics.delivery_time(m.fact_delivery.withColumn("all", F.lit("x")), ["all"]).first()
    assert (grouped.order_cnt, round(grouped.avg_days, 9), grouped.median_days) == (
        overall.order_cnt, round(overall.avg_days, 9), overall.median_days)


def test_frozen_golden_values_pass_then_catch_a_change(spark, data_dir, tmp_path):
    from ordermart.plans import gates, jobs
    frozen_file = str(tmp_path / "golden.json")
    jobs.freeze_golden_values(spark, f"{data_dir}/sf0.001", frozen_file)
    assert all(r.passed for r in jobs.golden_value_checks(spark, f"{data_dir}/sf0.001", frozen_file).collect())
    other = {r.check: r.passed for r in jobs.golden_value_checks(spark, f"{data_dir}/odd", frozen_file).collect()}
    assert not other["fact_order_item_rows"]
    assert set(other) == set(gates.GOLDEN_METRICS)


def test_latest_order_without_customer_still_sets_the_period(spark):
    import datetime as dt

    from ordermart.plans import metrics
    from tests.small_tables import tables
    at = lambda day: dt.datetime.fromisoformat(day)
    t = tables(spark, customers=[{"customer_id": "a", "customer_unique_id": "p"}, {"customer_id": "b", "customer_unique_id": "p"}],
               shop_orders=[{"order_id": "1", "customer_id": "a", "order_purchase_timestamp": at("2022-01-01")},
                            {"order_id": "2", "customer_id": "b", "order_purchase_timestamp": at("2022-01-08")},
                            {"order_id": "3", "customer_id": "missing", "order_purchase_timestamp": at("2022-02-15")}])
    assert metrics.repurchase_rate(t["shop_orders"], t["customers"]).first().snapshot_date == dt.date(2022, 2, 15)
    kept = {(r.n, r.retained_cnt) for r in metrics.cohort_retention(t["shop_orders"], t["customers"]).collect()}
    assert kept == {(7, 1), (30, 0)}


def test_gap_of_exactly_five_percent_is_in_the_next_bucket(spark):
    from decimal import Decimal

    from ordermart.plans import profiling
    from tests.small_tables import tables
    t = tables(spark, order_items=[{"order_id": "1", "order_item_id": 1, "price": Decimal("0.80"), "freight_value": Decimal("0.00")}],
               order_payments=[{"order_id": "1", "payment_sequential": 1, "payment_installments": 1, "payment_value": Decimal("0.84")}])
    assert profiling.amount_gap_buckets(t["order_items"], t["order_payments"]).first().bucket == 2


def test_kpis_of_a_null_group_keep_their_sales(spark):
    from ordermart.plans import metrics
    items = spark.sql("SELECT CAST(NULL AS string) AS state, 'delivered' AS order_status, '1' AS order_id, 10.00BD AS item_price, 1.00BD AS freight_value")
    delivery = spark.sql("SELECT CAST(NULL AS string) AS state, 'p' AS customer_key")
    assert str(metrics.trade_kpis(items, delivery, ["state"]).first().gmv) == "11.00"


def test_seller_history_follows_changed_input(spark, data_dir, tmp_path):
    import os
    import shutil

    import pyarrow.parquet as pq

    from ordermart.plans import jobs
    for name in os.listdir(f"{data_dir}/sf0.001"):
        shutil.copy(f"{data_dir}/sf0.001/{name}", tmp_path / name)
    before = jobs.seller_scd2(spark, str(tmp_path)).count()
    changes = tmp_path / "seller_changes.parquet"
    empty = pq.read_table(changes).slice(0, 0)
    os.chmod(changes, 0o644)
    pq.write_table(empty, changes)
    sellers = spark.read.parquet(str(tmp_path / "sellers.parquet")).count()
    assert jobs.seller_scd2(spark, str(tmp_path)).count() == sellers < before


def test_month_end_without_known_buyers_has_zeros(spark):
    at = lambda month, day: dt.datetime(2022, month, day)
    orders = [("a", "known", at(1, 1)), ("b", "unknown", at(4, 20)), ("c", "unknown", at(7, 31))]
    t = tables(spark, customers=[{"customer_id": "known", "customer_unique_id": "p"}],
               shop_orders=[{"order_id": o, "customer_id": c, "order_purchase_timestamp": d} for o, c, d in orders])
    got = [tuple(r)[1:] for r in metrics.rolling_repurchase(t["shop_orders"], t["customers"]).orderBy("snapshot_date").collect()]
    assert got == [(dt.date(2022, 4, 30), 0, 0, None), (dt.date(2022, 7, 31), 0, 0, None)]


def test_tables_without_orders_can_be_stored(spark, tmp_path):
    for name, table in tables(spark, sellers=[{"seller_id": "s"}]).items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.date_dimension(spark, str(tmp_path)).count() == 0
    assert jobs.trade_trend(spark, str(tmp_path)).count() == 0
    assert jobs.buyers_by_period(spark, str(tmp_path)).count() == 0
    assert jobs.seller_scd2(spark, str(tmp_path)).count() == 1


def test_facts_of_a_build_read_the_joined_orders_from_storage(spark):
    plain, stored = OrderModel(_trade_tables(spark)), OrderModel(_trade_tables(spark)).with_stored_orders()
    for name in ("dim_customer", "fact_payment", "fact_review", "fact_delivery"):
        table = getattr(stored, name)
        assert any("orders-with-persons" in f for f in table.inputFiles())
        assert sorted(map(str, table.collect())) == sorted(map(str, getattr(plain, name).collect()))


def test_reused_review_ids_are_told_before_the_only_join(spark):
    # "twice" has a second order that isn't known; a missing id is never a reused one.
    reviews = [("twice", "a", 1), ("twice", "gone", 1), ("once", "a", 0), ("once", "a", 0), (None, "a", 0), (None, "b", 0)]
    t = tables(spark, customers=[{"customer_id": "c", "customer_unique_id": "p"}],
               shop_orders=[order(o, "c", "delivered", T(2022, 1, 1)) for o in "ab"],
               order_reviews=[{"review_id": r, "order_id": o, "review_score": 5} for r, o, _ in reviews])
    model = OrderModel(t).with_stored_orders()
    found = model.fact_review
    assert {(r.review_id, r.order_id, r.is_review_id_reused) for r in found.filter("review_id is not null").collect()} == {("twice", "a", 1), ("once", "a", 0)}
    assert [r.is_review_id_reused for r in found.filter("review_id is null").collect()] == [0, 0]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_detail_checks_compute_each_fact_once(spark, tmp_path, monkeypatch):
    for name, table in _trade_tables(spark).items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    built = []
    fact = facts.delivery_fact
    monkeypatch.setattr(facts, "delivery_fact", lambda *a, **b: built.append(1) or fact(*a, **b))
    assert jobs.detail_layer_checks(spark, str(tmp_path)).count() > 20
    assert len(built) == 1
