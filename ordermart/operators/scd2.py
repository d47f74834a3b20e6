"""Type-2 history: merge attribute changes into versions valid on [start, end)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.ranking import dense_index


def apply_changes(base: DataFrame, changes: DataFrame, natural_key: str, surrogate_key: str,
                  attrs: Sequence[str], first_start: Column, change_date: str = "effective_date",
                  start: str = "effective_start_date", end: str = "effective_end_date",
                  current: str = "is_current") -> tuple[DataFrame, int]:
    """One row per version of each entity.

    `base` holds one row per entity with its current attributes and its surrogate key, or
    gets keys 1..N by natural key when it has no such column; its version starts on
    `first_start`. `changes` rows of unknown entities are ignored,
    repeated rows count once, and of several rows of one entity and day the greatest
    attribute tuple applies. Taken by date, a change equal to the version in force is
    ignored; any other closes that version on its date and opens a new one. New
    versions get keys after the largest count of `base`, in (start, natural key) order,
    so a rerun on the same input gives the same versions and keys.

    Returns the versions and their number.
    """
    attrs = list(attrs)
    known = changes.select(natural_key, *attrs, change_date).join(
        base.select(natural_key), natural_key, "left_semi"
    ).dropDuplicates()
    per_day = known.groupBy(natural_key, change_date).agg(F.max(F.struct(*attrs)).alias("_v"))
    change_rows = per_day.select(
        F.lit(None).cast("int").alias(surrogate_key),
        natural_key,
        *[F.col(f"_v.{a}").alias(a) for a in attrs],
        F.col(change_date).alias(start),
        F.lit(1).alias("_is_change"),
    )
    first_rows = base.select(
        (F.col(surrogate_key) if surrogate_key in base.columns else F.lit(None)).cast("int").alias(surrogate_key),
        natural_key,
        *attrs,
        first_start.cast("date").alias(start),
        F.lit(0).alias("_is_change"),
    )
    seq = first_rows.unionByName(change_rows)
    by_entity = Window.partitionBy(natural_key).orderBy("_is_change", start)
    # The version in force before a change always carries the previous row's values:
    # a kept change became the version, an ignored one equalled it.
    prev = F.lag(F.struct(*attrs)).over(by_entity)
    kept = seq.withColumn("_prev", prev).filter(
        (F.col("_is_change") == 0) | F.col("_prev").isNull() | ~F.struct(*attrs).eqNullSafe(F.col("_prev"))
    ).drop("_prev")
    versions = kept.withColumn(end, F.lead(start).over(by_entity)).withColumn(current, F.col(end).isNull())
    order = [F.col("_is_change").asc(), F.col(start).asc(), F.col(natural_key).asc()]
    numbered, total = dense_index(versions, order, "_index")
    key = F.coalesce(F.col(surrogate_key), F.col("_index").cast("int")).alias(surrogate_key)
    return numbered.select(key, natural_key, *attrs, start, end, current), total
