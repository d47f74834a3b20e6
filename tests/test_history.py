"""Batch dates built from what was known then, restated days, and causes of low scores."""

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pytest

from ordermart.plans import jobs, metrics, reports
from ordermart.plans.model import OrderModel
from tests.small_tables import tables

DAY = lambda month, day: dt.datetime(2022, month, day, 12)


@pytest.fixture(scope="module")
def model(spark):
    """Made-up orders: 0 arrives on 20 January, 1 only on 10 February, 2 is placed in March."""
    bought, arrived = [DAY(1, 10), DAY(1, 20), DAY(3, 1)], [DAY(1, 20), DAY(2, 10), DAY(3, 4)]
    return OrderModel(tables(
        spark, customers=[{"customer_id": f"c{i}", "customer_unique_id": "p", "customer_zip_code_prefix": "01001", "customer_state": "AA"} for i in range(3)],
        shop_orders=[{"order_id": str(i), "customer_id": f"c{i}", "order_status": "delivered", "order_purchase_timestamp": bought[i],
                      "order_approved_at": bought[i], "order_delivered_customer_date": arrived[i], "order_estimated_delivery_date": DAY(4, 1)} for i in range(3)],
        order_items=[{"order_id": str(i), "order_item_id": 1, "product_id": "x", "seller_id": "s", "price": Decimal(10), "freight_value": Decimal(1)} for i in range(3)],
        order_payments=[{"order_id": str(i), "payment_sequential": 1, "payment_type": "boleto", "payment_installments": 1, "payment_value": Decimal(11)} for i in range(3)],
        products=[{"product_id": "x"}], sellers=[{"seller_id": "s", "seller_city": "c", "seller_state": "AA"}]))


def test_odds_of_low_scores(spark):
    pick = random.Random(1)  # made-up orders, late ones with more low scores
    rows = [(str(i), int(pick.random() < 0.3), pick.uniform(1, 30), pick.randint(1, 3), pick.randint(1, 5)) for i in range(300)]
    scores = [(o, 1 if pick.random() < 0.2 + 0.5 * late else 5) for o, late, *_ in rows]
    delivery = spark.createDataFrame([(o, "delivered", 1 - late, days) for o, late, days, *_ in rows],
                                     "order_id string, order_status string, is_on_time int, days_purchase_to_delivered double")
    items = spark.createDataFrame([(o, f"p{p}", 2.0) for o, _, _, n, p in rows for _ in range(n)], "order_id string, product_key string, freight_value double")
    products = spark.createDataFrame([(f"p{p}", p if p > 1 else None) for p in range(1, 6)], "product_id string, product_photos_qty int")
    reviews = spark.createDataFrame(scores, "order_id string, review_score int")
    got = {r.factor: r for r in reports.low_score_factors(reviews, delivery, items, products).collect()}
    x = np.array([[late, days, n, 2.0 * n, p if p > 1 else 0] for _, late, days, n, p in rows], dtype=float)
    low = np.array([s <= 2 for _, s in scores], dtype=float)
    z = np.column_stack([np.ones(len(x)), (x - x.mean(0)) / x.std(0)])
    b = np.zeros(6)
    ridge = np.diag([0, *[0.001] * 5])
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-z @ b))
        b -= np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) / len(x) + ridge, z.T @ (p - low) / len(x) + ridge @ b)
    for i, name in enumerate(reports.SCORE_FACTORS):
        assert math.isclose(got[name].odds_ratio, math.exp(b[i + 1]), rel_tol=1e-5)
        assert math.isclose(got[name].low_mean, x[low == 1, i].mean()) and math.isclose(got[name].other_mean, x[low == 0, i].mean())
    only_high = reports.low_score_factors(reviews.filter("review_score = 5"), delivery, items, products).collect()
    assert all(r.odds_ratio is None and r.low_mean is None and r.other_mean is not None for r in only_high)


def test_no_orders_give_no_restatement(spark, tmp_path):
    for name, table in tables(spark).items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.trade_restatement_report(spark, str(tmp_path)).count() == 0
    assert jobs.backfill_warehouse(spark, str(tmp_path)).count() == 0


def test_metrics_of_a_build_need_no_join_to_customers(spark, model):
    orders, bought = model.raw("shop_orders"), metrics.persons_bought(model.fact_delivery)
    for report in (metrics.repurchase_report, metrics.cohort_retention):
        assert sorted(map(str, report(orders, bought=bought).collect())) == sorted(map(str, report(orders, model.raw("customers")).collect()))
