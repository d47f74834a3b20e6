"""Keeping stored summaries up to date from what changed, and comparing stored batch dates."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.changes import changed_groups, changed_rows, only_keys
from ordermart.plans import summaries
from ordermart.plans.history import SAME_WITHIN
from ordermart.plans.layers import DETAIL_ORDER, METRIC_TABLES, SUMMARY_TABLES
from ordermart.sources.snapshots import materialised, read_layer, store

#: What identifies a row of each stored table.
TABLE_KEYS = {
    "dim_date": ("date_key",),
    "dim_seller": ("seller_key",),
    "dim_customer": ("customer_unique_id",),
    "dim_product": ("product_id",),
    "dim_geolocation": ("zip_code_prefix",),
    "fact_order_item": ("order_id", "order_item_id"),
    "fact_payment": ("order_id", "payment_sequential"),
    "fact_review": ("review_id", "order_id"),
    "fact_delivery": ("order_id",),
    "summary_trade_daily": ("date_key",),
    "summary_payment_daily": ("date_key",),
    "summary_user": ("customer_unique_id",),
    "summary_product": ("product_id",),
    "metric_trade_trend": ("date_key",),
    "metric_repurchase": ("window_type", "snapshot_date"),
    "metric_retention": ("cohort_date", "n"),
    "metric_rfm": ("customer_unique_id",),
}
_SALES = ("order_id", "order_status", "item_price", "freight_value")


def _renewed(old: DataFrame, key: str, touched: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """The old summary with the rows of touched keys replaced by rebuilt ones."""
    return only_keys(old, key, touched, kept=False).unionByName(rebuilt)


def _touched(*groups: DataFrame) -> DataFrame:
    """The keys of several lists, each once, stored as both halves of a summary read them."""
    return materialised(reduce(DataFrame.union, groups).distinct(), "touched-keys")


def updated_summaries(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], old: Mapping[str, DataFrame],
                      anchor: date) -> dict[str, DataFrame]:
    """The four summaries of the detail tables `after`, made from the summaries `old` of the detail
    tables `before`: equal to a full rebuild.

    Days, persons and products whose source rows are the same keep their row; the others are
    summed again from their own rows. Recency follows `anchor` for every person."""
    items, item_columns = after["fact_order_item"], list(_SALES)
    days = _touched(changed_groups(before["fact_order_item"], items, "date_key", item_columns))
    paid = _touched(changed_groups(before["fact_payment"], after["fact_payment"], "date_key", ["order_id", "order_status", "payment_value"]))
    persons = _touched(
        changed_groups(before["fact_delivery"], after["fact_delivery"], "customer_key", ["order_id", "order_purchase_timestamp"]),
        changed_groups(before["fact_order_item"], items, "customer_key", item_columns))
    reviewed = changed_groups(before["fact_review"], after["fact_review"], "order_id", ["review_id", "review_score"])
    products = _touched(
        changed_groups(before["dim_product"], after["dim_product"], "product_id", ["product_category_name_english", "product_category_name"]),
        changed_groups(before["fact_order_item"], items, "product_key", item_columns),
        only_keys(items, "order_id", reviewed).select("product_key"))
    users = old["summary_user"].withColumn("recency_days", F.datediff(F.lit(anchor), "last_order_date").cast("long"))
    return {
        "summary_trade_daily": _renewed(old["summary_trade_daily"], "date_key", days, summaries.trade_daily(only_keys(items, "date_key", days))),
        "summary_payment_daily": _renewed(old["summary_payment_daily"], "date_key", paid,
                                          summaries.payment_daily(only_keys(after["fact_payment"], "date_key", paid))),
        "summary_user": _renewed(users, "customer_unique_id", persons, summaries.user_summary(
            only_keys(after["fact_delivery"], "customer_key", persons), only_keys(items, "customer_key", persons), anchor)),
        "summary_product": _renewed(old["summary_product"], "product_id", products, summaries.product_summary(
            only_keys(after["dim_product"], "product_id", products), only_keys(items, "product_key", products), after["fact_review"])),
    }


def update_stored_summaries(spark: SparkSession, root: str, old: date, new: date) -> DataFrame:
    """Write the summaries of batch date `new`, whose detail tables are stored, from those of `old`.

    One row per table: rows now, and keys added, removed, changed and unchanged since `old`,
    whose tables stay as they are."""
    before, after = (read_layer(spark, root, DETAIL_ORDER, dt) for dt in (old, new))
    was = read_layer(spark, root, SUMMARY_TABLES, old)
    reports = []
    for name, table in updated_summaries(before, after, was, new).items():
        now = store(table, root, name, new, keep_other_dates=True)
        changes = changed_rows(was[name], now, TABLE_KEYS[name]).agg(
            *[F.count_if(F.col("change") == c).alias(f"{c}_cnt") for c in ("added", "removed", "changed")])
        reports.append(now.agg(F.count("*").alias("row_count")).join(F.broadcast(changes)).select(
            F.lit(name).alias("table_name"), "row_count", "added_cnt", "removed_cnt", "changed_cnt",
            (F.col("row_count") - F.col("added_cnt") - F.col("changed_cnt")).alias("unchanged_cnt")))
    return reduce(DataFrame.unionByName, reports)


def stored_differences(spark: SparkSession, root: str, old: date, new: date) -> DataFrame:
    """Every row of the detail, summary and metric tables that differs between two stored batch dates:
    table_name, row_key (the key's values joined by `|`), change and changed_columns."""
    found = []
    for name in (*DETAIL_ORDER, *SUMMARY_TABLES, *METRIC_TABLES):
        a, b = (read_layer(spark, root, [name], dt)[name] for dt in (old, new))
        key = TABLE_KEYS[name]
        row_key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key])
        found.append(changed_rows(a, b, key, SAME_WITHIN).select(F.lit(name).alias("table_name"), row_key.alias("row_key"), "change", "changed_columns"))
    return reduce(DataFrame.unionByName, found)
