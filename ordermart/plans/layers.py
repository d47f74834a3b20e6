"""Layer builds and the gated daily refresh.

Each layer is written as dt snapshots and read back, so the next layer starts from
stored rows (cutting lineage) and a rerun with the same dt replaces, never doubles,
what an earlier or interrupted run stored. Snapshots of other dates go too, unless
`keep_other_dates` is set.

The refresh works in a folder of its own. Gates run between layers; a failed gate raises
before any later layer is written, and readers keep the tables of the last run that passed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.checks import GateFailed, assert_passed
from ordermart.plans import gates, metrics, summaries
from ordermart.plans.model import OrderModel
from ordermart.session import at_once
from ordermart.sources.landing import conform_all, land_sources, reconcile_tables
from ordermart.sources.snapshots import Release, dt_string, in_force, new_run, publish, read_layer, read_snapshot, store
from ordermart.sources.tables import RAW_TABLES, SOURCE_TABLES

DETAIL_ORDER = ("dim_date", "dim_seller", "dim_customer", "dim_product", "dim_geolocation",
                "fact_order_item", "fact_payment", "fact_review", "fact_delivery")
SUMMARY_TABLES = ("summary_trade_daily", "summary_payment_daily", "summary_user", "summary_product")
METRIC_TABLES = ("metric_trade_trend", "metric_repurchase", "metric_retention", "metric_rfm")
#: What the order model calls the summaries.
_ATTRIBUTES = {"summary_trade_daily": "trade_daily", "summary_payment_daily": "payment_daily",
               "summary_user": "user_summary", "summary_product": "product_summary"}
#: Tables of a refresh by layer.
LAYERS = {"raw": SOURCE_TABLES, "detail": DETAIL_ORDER, "summary": SUMMARY_TABLES, "metric": METRIC_TABLES}


def _counts(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def _put(root: str, tables: Mapping[str, DataFrame], dt, keep_other_dates: bool) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Store tables that don't need each other. Returns them read back, and their rows."""
    def put(name: str, df: DataFrame) -> tuple[DataFrame, int]:
        stored = store(df, root, name, dt, keep_other_dates)
        return stored, stored.count()

    found = dict(zip(tables, at_once([partial(put, *table) for table in tables.items()])))
    return {name: df for name, (df, _) in found.items()}, {name: n for name, (_, n) in found.items()}


def build_detail_layer(model: OrderModel, root: str, dt, keep_other_dates: bool = False) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write the five dimensions and four facts for dt. The item fact is built on the
    seller history stored in the same run. Returns the stored tables and a report of
    (table_name, row_count) read back after writing."""
    spark = model.raw("shop_orders").sparkSession
    model = model.with_stored_orders()
    sellers, seller_count = _put(root, {"dim_seller": model.dim_seller}, dt, keep_other_dates)
    model.__dict__.update(sellers)
    others, counts = _put(root, {name: getattr(model, name) for name in DETAIL_ORDER if name not in sellers}, dt, keep_other_dates)
    stored, counts = sellers | others, seller_count | counts
    return {name: stored[name] for name in DETAIL_ORDER}, _counts(spark, [(name, counts[name]) for name in DETAIL_ORDER])


def build_summary_layer(detail: Mapping[str, DataFrame], anchor, root: str, dt,
                        keep_other_dates: bool = False) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write the four summaries computed from the stored detail tables of dt."""
    spark = detail["fact_order_item"].sparkSession
    built = {
        "summary_trade_daily": summaries.trade_daily(detail["fact_order_item"]),
        "summary_payment_daily": summaries.payment_daily(detail["fact_payment"]),
        "summary_user": summaries.user_summary(detail["fact_delivery"], detail["fact_order_item"], anchor),
        "summary_product": summaries.product_summary(detail["dim_product"], detail["fact_order_item"],
                                                     detail["fact_review"]),
    }
    stored, counts = _put(root, built, dt, keep_other_dates)
    return stored, _counts(spark, list(counts.items()))


def build_metric_layer(summary: Mapping[str, DataFrame], orders: DataFrame, delivery: DataFrame,
                       root: str, dt, keep_other_dates: bool = False) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write trend, repurchase (whole period and rolling), retention and RFM. `delivery` is the
    stored delivery fact, whose rows are the orders with a person."""
    spark = orders.sparkSession
    bought = metrics.persons_bought(delivery)
    built = {
        "metric_trade_trend": metrics.trade_trend(summary["summary_trade_daily"]),
        "metric_repurchase": metrics.repurchase_report(orders, bought=bought),
        "metric_retention": metrics.cohort_retention(orders, bought=bought),
        "metric_rfm": metrics.rfm_segments(summary["summary_user"]),
    }
    stored, counts = _put(root, built, dt, keep_other_dates)
    return stored, _counts(spark, list(counts.items()))


def refresh_warehouse(spark: SparkSession, sources: Mapping[str, str], seller_changes: DataFrame,
                      root: str, dt, segments: int | None = 8) -> DataFrame:
    """Daily full refresh: land and reconcile the raw CSV sources, type them, build
    the detail layer, gate it (keys, foreign keys, seller history), build summaries
    and metrics, and gate those (conservation, completeness). Then all tables are
    released to readers of `root` at once (see `read_released`).

    A failed gate raises GateFailed, no later layer is written for this run, and readers
    keep what they had.
    `segments` is the number of RFM segments the data must fill; None skips that one
    check (small inputs cannot fill all eight). Returns (layer, table_name,
    row_count) for every stored table."""
    run = new_run(root)
    report = _run_layers(spark, sources, seller_changes, run, dt, segments)
    publish(spark, root, run, dt)
    return report


def _run_layers(spark: SparkSession, sources: Mapping[str, str], seller_changes: DataFrame,
                run: str, dt, segments: int | None) -> DataFrame:
    """Store and check all layers in the folder `run`."""
    raw_root, wh = f"{run}/raw", f"{run}/warehouse"
    landed = land_sources(spark, {n: sources[n] for n in SOURCE_TABLES}, raw_root, dt)
    landed_rows = [(r["table_name"], r["row_count"]) for r in landed.collect()]
    assert_passed(reconcile_tables(spark, {n: sources[n] for n in SOURCE_TABLES}, raw_root, dt), "raw_reconciliation")
    raw = {n: read_snapshot(spark, raw_root, n, dt) for n in SOURCE_TABLES}
    # Typed once: every later build reads these instead of parsing the raw strings again.
    typed, _ = _put(f"{run}/typed", conform_all(raw), dt, keep_other_dates=False)
    typed["seller_changes"] = seller_changes
    model = OrderModel({n: typed[n] for n in RAW_TABLES})
    detail, detail_counts = build_detail_layer(model, wh, dt)
    assert_passed(gates.key_uniqueness_check(detail), "key_uniqueness")
    assert_passed(gates.foreign_key_null_check(detail), "foreign_key_null")
    assert_passed(gates.scd2_integrity_check(detail["dim_seller"]), "scd2_integrity")
    summary, summary_counts = build_summary_layer(detail, model.anchor, wh, dt)
    metric, metric_counts = build_metric_layer(summary, typed["shop_orders"], detail["fact_delivery"], wh, dt)
    tables = {**detail, **summary, "metric_repurchase": metric["metric_repurchase"], "products": typed["products"]}
    assert_passed(gates.layer_conservation_check(tables), "layer_conservation")
    rolling = metric["metric_repurchase"].filter("window_type <> 'all_period'")
    completeness = gates.metric_completeness_check(typed["shop_orders"], typed["customers"], rolling,
                                                   metric["metric_rfm"], metric["metric_retention"], segments or 0)
    if segments is None:
        completeness = completeness.filter(F.col("check") != "rfm_segments")
    assert_passed(completeness, "metric_completeness")
    rows = [("raw", t, n) for t, n in landed_rows]
    for layer, rep in (("detail", detail_counts), ("summary", summary_counts), ("metric", metric_counts)):
        rows += [(layer, r["table_name"], r["row_count"]) for r in rep.collect()]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def stored_model(spark: SparkSession, root: str, dt) -> OrderModel:
    """The order model of a stored batch date: its dimensions, facts and summaries are read from
    the warehouse `root` instead of being built from raw tables, for reports on them."""
    model = OrderModel({})
    for name, table in read_layer(spark, root, (*DETAIL_ORDER, *SUMMARY_TABLES), dt).items():
        model.__dict__[_ATTRIBUTES.get(name, name)] = table
    return model


def read_released(spark: SparkSession, release: Release, layer: str, table: str) -> DataFrame:
    """A table of the refresh that `release` (see `snapshots.in_force`) stands for."""
    return release.read(spark, f"{'raw' if layer == 'raw' else 'warehouse'}/{table}")


def refresh_dates(spark: SparkSession, runs: Iterable[tuple], root: str, segments: int | None = 8) -> DataFrame:
    """Refresh batch dates in turn, each given as (dt, sources, seller_changes), and report after
    each run what readers get.

    A run with a failed gate leaves readers with the last one that passed, and the next date
    still runs. One row per run and table: run_dt, layer, table_name, passed, served_dt (of the
    release that readers get, NULL before the first) and row_count of its table."""
    rows = []
    for dt, sources, changes in runs:
        try:
            refresh_warehouse(spark, sources, changes, root, dt, segments)
            passed = True
        except GateFailed:
            passed = False
        release = in_force(spark, root)
        tables = [(layer, table) for layer, names in LAYERS.items() for table in names]
        counts = {} if release is None else {(r.layer, r.table): r.n for r in reduce(DataFrame.unionByName, [
            read_released(spark, release, layer, table).agg(F.count("*").alias("n")).select(F.lit(layer).alias("layer"), F.lit(table).alias("table"), "n")
            for layer, table in tables]).collect()}
        rows += [(dt_string(dt), *key, passed, release and release.dt, counts.get(key)) for key in tables]
    found = spark.createDataFrame(rows, "run_dt string, layer string, table_name string, passed boolean, served_dt string, row_count long")
    return found.withColumns({c: F.col(c).cast("date") for c in ("run_dt", "served_dt")})
