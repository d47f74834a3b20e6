"""Profiling audits of the raw tables: sizes, keys, orphans, NULLs, fan-out, rule
breaks and the agreement between ordered and paid amounts.

Every stored row counts, repeats included. Each audit is a handful of aggregates;
amounts are summed per order on each side before any join, so one-to-many rows
cannot inflate them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.columns import MONEY, ratio
from ordermart.operators.joins import broadcast_if_small, combine_one_row
from ordermart.operators.ranking import top_k


def _stack(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of every table, largest first."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_cnt")).select(F.lit(name).alias("table_name"), "row_cnt")
              for name, df in tables.items()]
    return _stack(counts).orderBy(F.desc("row_cnt"), "table_name")


# Candidate keys of the raw tables: (table, key columns).
CANDIDATE_KEYS = (
    ("shop_orders", ("order_id",)),
    ("order_items", ("order_id", "order_item_id")),
    ("order_payments", ("order_id", "payment_sequential")),
    ("order_reviews", ("review_id",)),
    ("order_reviews", ("review_id", "order_id")),
    ("customers", ("customer_id",)),
    ("customers", ("customer_unique_id",)),
    ("products", ("product_id",)),
    ("sellers", ("seller_id",)),
    ("geolocation", ("geolocation_zip_code_prefix",)),
    ("category_translation", ("product_category_name",)),
)


def key_uniqueness(tables: Mapping[str, DataFrame], candidates=CANDIDATE_KEYS) -> DataFrame:
    """Total rows against distinct key tuples (a NULL part counts as a value);
    all candidates of one table in one aggregate."""
    by_table: dict[str, list] = {}
    for t, key in candidates:
        by_table.setdefault(t, []).append(key)
    frames = []
    for t, keys in by_table.items():
        aggs = [F.count(F.lit(1)).alias("total_rows")] + [
            F.count_distinct(F.struct(*k)).alias(f"_k{i}") for i, k in enumerate(keys)]
        one = tables[t].agg(*aggs)
        rows = F.array(*[F.struct(F.lit(",".join(k)).alias("key_columns"), F.col(f"_k{i}").alias("distinct_keys"))
                         for i, k in enumerate(keys)])
        frames.append(one.select(F.lit(t).alias("table_name"), "total_rows", F.inline(rows)))
    return _stack(frames).select("table_name", "key_columns", F.col("total_rows").cast("long"),
                                 F.col("distinct_keys").cast("long"))


def identity_ratio(customers: DataFrame, alias_id: str = "customer_id", entity_id: str = "customer_unique_id") -> DataFrame:
    """Rows, distinct per-order ids, distinct persons and rows per person (4 places)."""
    one = customers.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(alias_id).alias("customer_ids"),
                        F.count_distinct(entity_id).alias("persons"))
    return one.select(F.col("rows").cast("long"), F.col("customer_ids").cast("long"), F.col("persons").cast("long"),
                      ratio("rows", "persons", 1, 4).alias("rows_per_person"))


def group_size_histogram(df: DataFrame, key: str, size: str = "items", count: str = "order_cnt") -> DataFrame:
    """How many groups have each size (rows per key)."""
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias(size))
    return sizes.groupBy(size).agg(F.count(F.lit(1)).cast("long").alias(count)).select(F.col(size).cast("long"), count)


def orphan_count(child: DataFrame, column: str, parent: DataFrame, parent_column: str, null_is_orphan: bool = True) -> DataFrame:
    """Child rows whose reference finds no parent (exact match), as one count."""
    keys = parent.select(F.col(parent_column).alias(column)).distinct()
    missing = child.select(column).join(keys, column, "left_anti")
    if not null_is_orphan:
        missing = missing.filter(F.col(column).isNotNull())
    return missing.agg(F.count(F.lit(1)).cast("long").alias("orphan_rows"))


# Relations checked for orphans: (child table, column, parent table, parent column, NULL is orphan).
RELATIONS = (
    ("order_items", "order_id", "shop_orders", "order_id", True),
    ("order_items", "product_id", "products", "product_id", True),
    ("order_items", "seller_id", "sellers", "seller_id", True),
    ("order_payments", "order_id", "shop_orders", "order_id", True),
    ("order_reviews", "order_id", "shop_orders", "order_id", True),
    ("shop_orders", "customer_id", "customers", "customer_id", True),
    ("products", "product_category_name", "category_translation", "product_category_name", False),
)


def orphan_counts(tables: Mapping[str, DataFrame], relations=RELATIONS) -> DataFrame:
    frames = []
    for child, col, parent, pcol, null_orphan in relations:
        cnt = orphan_count(tables[child], col, tables[parent], pcol, null_orphan)
        frames.append(cnt.select(F.lit(f"{child}.{col}->{parent}").alias("relation"), "orphan_rows"))
    return _stack(frames)


def join_fanout(df: DataFrame, key: str) -> DataFrame:
    """Rows, distinct keys, mean and maximum rows per key, from per-key counts."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    one = per_key.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"), F.max("_n").alias("max_rows_per_key"))
    return one.select(F.col("rows").cast("long"), F.col("distinct_keys").cast("long"),
                      ratio("rows", "distinct_keys").alias("avg_rows_per_key"),
                      F.col("max_rows_per_key").cast("long"))


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count of every column of every table; one aggregate per table."""
    frames = []
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("_total"),
                     *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
        cols = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_cnt"))
                         for i, c in enumerate(df.columns)])
        frames.append(one.select(F.lit(name).alias("table_name"), "_total", F.inline(cols)))
    return _stack(frames).select("table_name", "column_name", F.col("null_cnt").cast("long"),
                                 F.col("_total").cast("long").alias("total_cnt"))


def date_coverage(df: DataFrame, ts: str = "order_purchase_timestamp") -> DataFrame:
    d = F.to_date(ts)
    return df.agg(F.min(d).alias("first_date"), F.max(d).alias("last_date"),
                  F.count_distinct(d).cast("long").alias("active_days"))


def rule_violations(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows breaking price and delivery-time rules; a NULL compared value does not count."""
    item_rules = items.agg(
        F.count_if(F.col("price") < 0).alias("negative_price"),
        F.count_if(F.col("price") == 0).alias("zero_price"),
        F.count_if(F.col("freight_value") < 0).alias("negative_freight"))
    order_rules = orders.agg(
        F.count_if(F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp")).alias("delivered_before_purchase"),
        F.count_if(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("delivered_after_estimate"))
    names_i = ("negative_price", "zero_price", "negative_freight")
    names_o = ("delivered_before_purchase", "delivered_after_estimate")
    a = item_rules.select(F.inline(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("row_cnt")) for n in names_i])))
    b = order_rules.select(F.inline(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("row_cnt")) for n in names_o])))
    return a.unionByName(b).select("rule", F.col("row_cnt").cast("long"))


def payment_mix(payments: DataFrame) -> DataFrame:
    return payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).cast("long").alias("payment_cnt"),
        F.avg(F.col("payment_installments").cast("double")).alias("avg_installments"),
        F.sum("payment_value").cast(MONEY).alias("total_value"))


def value_distribution(df: DataFrame, column: str, count: str = "review_cnt", pct: str = "pct") -> DataFrame:
    """Rows per value and their share of all rows (unrounded)."""
    per = df.groupBy(column).agg(F.count(F.lit(1)).alias(count))
    total = F.sum(count).over(Window.partitionBy())  # one row per distinct value
    return per.select(column, F.col(count).cast("long"), ratio(F.col(count), total, 100).alias(pct))


# ---------------------------------------------------------------- ordered against paid

def order_amounts(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Matched orders with item_total and paid_total, each summed on its own side
    first, plus payment rows, distinct payment types and largest instalments."""
    item_side = items.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).cast(MONEY).alias("item_total"))
    pay_side = payments.groupBy("order_id").agg(
        F.sum("payment_value").cast(MONEY).alias("paid_total"),
        F.count(F.lit(1)).cast("long").alias("payment_cnt"),
        F.array_join(F.array_sort(F.collect_set("payment_type")), "+").alias("payment_types"),
        F.max("payment_installments").alias("max_installments"))
    joined = item_side.join(pay_side, "order_id")
    return joined.withColumn("gap", (F.col("paid_total") - F.col("item_total")).cast(MONEY))


def amount_match_summary(items: DataFrame, payments: DataFrame) -> DataFrame:
    m = order_amounts(items, payments)
    one = m.agg(F.count(F.lit(1)).alias("matched_orders"),
                F.count_if(F.abs("gap") > F.lit(0.01).cast(MONEY)).alias("mismatched_orders"),
                F.sum(F.abs("gap")).alias("_gap_sum"))
    return one.select(F.col("matched_orders").cast("long"), F.col("mismatched_orders").cast("long"),
                      ratio("mismatched_orders", "matched_orders", 100, 4).alias("mismatch_pct"),
                      (F.col("_gap_sum").cast("double") / F.col("matched_orders").cast("double")).alias("mean_abs_gap"))


def top_amount_mismatches(items: DataFrame, payments: DataFrame, k: int = 15) -> DataFrame:
    m = order_amounts(items, payments).withColumn("_abs", F.abs("gap"))
    top = top_k(m, [F.col("_abs").desc(), F.col("order_id").asc()], k)
    return top.select("order_id", "item_total", "paid_total", "gap", "payment_cnt", "payment_types")


def amount_gap_buckets(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Bucket 0: |gap| <= 0.01; else 1 when |gap| is under 5% of the item total, 2 under
    20%, 3 otherwise (a zero or negative item total gives 3)."""
    m = order_amounts(items, payments)
    gap, total = F.abs("gap"), F.col("item_total")
    bucket = (F.when(gap <= F.lit(0.01).cast(MONEY), 0)
              .when(gap * 20 < total, 1)
              .when(gap * 5 < total, 2)
              .otherwise(3))
    return m.groupBy(bucket.cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).cast("long").alias("order_cnt"),
        F.avg(F.col("max_installments").cast("double")).alias("avg_max_installments"))


def key_coverage(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Distinct keys on each side, shared keys and the share of the left covered."""
    lk = left.select(key).distinct().withColumn("_l", F.lit(1))
    rk = right.select(key).distinct().withColumn("_r", F.lit(1))
    both = lk.join(rk, key, "full")
    one = both.agg(F.count(F.col("_l")).alias("left_keys"), F.count(F.col("_r")).alias("right_keys"),
                   F.count_if(F.col("_l").isNotNull() & F.col("_r").isNotNull()).alias("shared_keys"))
    return one.select(F.col("left_keys").cast("long"), F.col("right_keys").cast("long"), F.col("shared_keys").cast("long"),
                      ratio("shared_keys", "left_keys", 100, 4).alias("left_covered_pct"))


def duplicate_keys(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The k most repeated key values (more than one row), ties by key."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_cnt")).filter(F.col("row_cnt") > 1)
    return top_k(counts, [F.col("row_cnt").desc(), F.col(key).asc()], k).select(key, F.col("row_cnt").cast("long"))


def duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Every stored row of the most repeated key value; empty when none repeats."""
    first = duplicate_keys(df, key, 1).select(key)
    return df.join(F.broadcast(first), key, "left_semi")


def lookup_coverage(products: DataFrame, lookup: DataFrame, key: str = "product_category_name") -> DataFrame:
    cats = products.select(key).filter(F.col(key).isNotNull()).distinct()
    found = cats.join(broadcast_if_small(lookup.select(key).distinct().withColumn("_hit", F.lit(1))), key, "left")
    one = found.agg(F.count(F.lit(1)).alias("distinct_categories"), F.count("_hit").alias("translated_categories"))
    nulls = products.agg(F.count_if(F.col(key).isNull()).alias("rows_without_category"))
    return combine_one_row(one, nulls).select(F.col("distinct_categories").cast("long"),
                                              F.col("translated_categories").cast("long"),
                                              F.col("rows_without_category").cast("long"))


def childless_breakdown(parent: DataFrame, child: DataFrame, key: str, by: str) -> DataFrame:
    """Parents with no child row, per value of `by` (NULL as its own value), with the
    share of all such parents."""
    lonely = parent.join(child.select(key), key, "left_anti")
    per = lonely.groupBy(by).agg(F.count(F.lit(1)).alias("order_cnt"))
    total = F.sum("order_cnt").over(Window.partitionBy())  # one row per status
    return per.select(by, F.col("order_cnt").cast("long"), ratio(F.col("order_cnt"), total, 100).alias("pct"))


def payments_without_items(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    lonely = orders.select("order_id").join(items.select("order_id"), "order_id", "left_anti")
    paid = payments.join(lonely, "order_id", "left_semi")
    return paid.agg(F.count_distinct("order_id").cast("long").alias("order_cnt"),
                    F.count(F.lit(1)).cast("long").alias("payment_cnt"),
                    F.coalesce(F.sum("payment_value"), F.lit(0)).cast(MONEY).alias("amount"))


def unpaid_orders_with_items(items: DataFrame, payments: DataFrame) -> DataFrame:
    unpaid = items.select("order_id").distinct().join(payments.select("order_id"), "order_id", "left_anti")
    return unpaid.agg(F.count(F.lit(1)).cast("long").alias("order_cnt"))


def join_audit(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows before and after an inner join of left to right on key, with lost rows and
    multiplied rows counted apart. Built from per-key counts of both sides, never
    from the joined rows themselves."""
    lk = left.groupBy(key).agg(F.count(F.lit(1)).alias("_l"))
    rk = right.groupBy(key).agg(F.count(F.lit(1)).alias("_r"))
    both = lk.join(rk, key, "left")
    one = both.agg(F.sum("_l").alias("rows_before"),
                   F.coalesce(F.sum(F.col("_l") * F.col("_r")), F.lit(0)).alias("rows_after"),
                   F.coalesce(F.sum(F.when(F.col("_r").isNull(), F.col("_l"))), F.lit(0)).alias("lost_rows"))
    return one.select(
        F.coalesce("rows_before", F.lit(0)).cast("long").alias("rows_before"),
        F.col("rows_after").cast("long"), F.col("lost_rows").cast("long"),
        (F.col("rows_after") - (F.coalesce("rows_before", F.lit(0)) - F.col("lost_rows"))).cast("long").alias("multiplied_rows"))
