"""Joins that stay fast when one side is small or one key is hot.

A side is broadcast only after a bounded count proves it small. Otherwise keys that
hold more than their share of the big side are found first; their rows are spread
over several salt buckets and the matching rows of the other side are copied to
each bucket, so no task receives a whole hot key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.sources.snapshots import materialised

# Byte budget for a broadcast side; rows are estimated from the schema's default sizes.
BROADCAST_BYTES = 64 * 1024 * 1024
#: Up to so many versions of a key, a fact row may meet them all.
FEW_VERSIONS = 64
_SALT = "_join_salt"


def _type_bytes(t: T.DataType) -> int:
    """Rough in-memory width of a value, used only to size broadcast candidates."""
    if isinstance(t, T.StructType):
        return sum(_type_bytes(f.dataType) for f in t.fields)
    if isinstance(t, (T.StringType, T.BinaryType)):
        return 48
    if isinstance(t, (T.ArrayType, T.MapType)):
        return 128
    if isinstance(t, T.DecimalType):
        return 16
    return 8


def _row_bytes(schema: T.StructType) -> int:
    return max(8, sum(_type_bytes(f.dataType) for f in schema.fields))


def row_limit(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> int:
    return max(1, max_bytes // _row_bytes(df.schema))


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """True when the DataFrame has at most `max_bytes` worth of rows.

    Counts at most limit + 1 rows, so the check stops early on a big input."""
    limit = row_limit(df, max_bytes)
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """The DataFrame with a broadcast hint when it is proven small, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def hot_keys(df: DataFrame, on: Sequence[str], share: float | None = None) -> list[tuple]:
    """Keys holding more than `share` of the rows (default: one shuffle partition's
    share). At most 1 / share keys can qualify, so the list is bounded."""
    spark = df.sparkSession
    if share is None:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        share = 1.0 / max(parts, 1)
    total = df.count()
    threshold = max(1000, int(total * share))
    counts = df.groupBy(*on).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > threshold)
    return [tuple(r[c] for c in on) for r in counts.collect()]


def skew_join(big: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner",
              buckets: int | None = None, max_bytes: int = BROADCAST_BYTES,
              hot: list[tuple] | None = None, other_rows: int | None = None,
              keys_from: DataFrame | None = None) -> DataFrame:
    """Equi-join `big` to `other` on `on` ('inner' or 'left', `big` on the left).

    Broadcasts `other` when it is proven small (by `other_rows` when the caller
    already knows the count, else by a bounded count). Otherwise salts the hot keys
    of `big` over `buckets` buckets and copies their `other` rows to every bucket.
    Hot keys are counted in `keys_from`, for example the source table that the keys of
    a costly `big` come from, or else in `big` itself."""
    if how not in ("inner", "left"):
        raise ValueError("skew_join supports inner and left joins")
    on = list(on)
    small = (other_rows <= row_limit(other, max_bytes)) if other_rows is not None else fits_broadcast(other, max_bytes)
    if small:
        return big.join(F.broadcast(other), on, how)
    spark = big.sparkSession
    hot = hot_keys(big if keys_from is None else keys_from, on) if hot is None else hot
    if not hot:
        return big.join(other, on, how)
    buckets = buckets or max(2, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    key_schema = T.StructType([big.schema[c] for c in on])
    hot_df = spark.createDataFrame(hot, key_schema).withColumn("_hot", F.lit(True))
    # The hot-key list is bounded by hot_keys, so it is safe to broadcast.
    big_tagged = big.join(F.broadcast(hot_df), on, "left")
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    big_salted = big_tagged.withColumn(
        _SALT, F.when(F.col("_hot"), F.pmod(row_hash, F.lit(buckets))).otherwise(F.lit(0)).cast("int")
    ).drop("_hot")
    other_tagged = other.join(F.broadcast(hot_df), on, "left")
    other_salted = other_tagged.withColumn(
        _SALT,
        F.explode(
            F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
        ),
    ).drop("_hot")
    return big_salted.join(other_salted, on + [_SALT], how).drop(_SALT)


def point_in_time_join(fact: DataFrame, versions: DataFrame, on: Sequence[str], at: str | Column,
                       start: str = "effective_start_date", end: str = "effective_end_date",
                       max_bytes: int = BROADCAST_BYTES, few: int = FEW_VERSIONS) -> DataFrame:
    """Match each fact row to the version of its key in force on day `at`:
    start <= at and (end is NULL or at < end). Rows with no version drop out.

    Versions of a key don't overlap. While they fit a broadcast and no key has more than
    `few`, each fact row meets all versions of its key in memory; else facts and versions
    are merged in order of time."""
    sizes = versions.groupBy(*on).agg(F.count(F.lit(1)).alias("_n")).agg(F.sum("_n"), F.max("_n")).first()
    if (sizes[0] or 0) > row_limit(versions, max_bytes) or (sizes[1] or 0) > few:
        return as_of_merge(fact, versions, on, at, start, end)
    at_col = F.col(at) if isinstance(at, str) else at
    joined = fact.withColumn("_pit_at", at_col).join(F.broadcast(versions), list(on))
    cond = (F.col(start) <= F.col("_pit_at")) & (F.col(end).isNull() | (F.col("_pit_at") < F.col(end)))
    return joined.filter(cond).drop("_pit_at")


def as_of_merge(fact: DataFrame, versions: DataFrame, on: Sequence[str], at: str | Column,
                start: str = "effective_start_date", end: str = "effective_end_date") -> DataFrame:
    """The same result as `point_in_time_join`, by one pass over facts and versions sorted by key and time.

    Both are laid in one order and cut into ranges, within a key too, so a hot key is spread
    over tasks. Each fact takes the last version before it in its range; where there is none,
    the last one of its key in the ranges before, of which each range hands on at most one."""
    on = list(on)
    whole = lambda df: df.filter(reduce(and_, [F.col(c).isNotNull() for c in on]))
    at_col = F.col(at) if isinstance(at, str) else at
    rest = [c for c in versions.columns if c not in on]
    key = F.struct(*on).alias("key")
    version = F.struct(*rest)
    facts = whole(fact).select(key, at_col.alias("at"), F.lit(1).alias("kind"), F.struct(*fact.columns).alias("fact"))
    marks = whole(versions).select(key, F.col(start).alias("at"), F.lit(0).alias("kind"), version.alias("version"))
    rows = facts.unionByName(marks, allowMissingColumns=True).withColumn("spread", F.xxhash64("fact"))
    order = ["key", "at", "kind", "spread"]
    # Stored, as the borders of ranges are sampled anew by every run of the plan.
    placed = materialised(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "as-of-rows")
    before = Window.partitionBy("range", "key").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = placed.withColumn("version", F.last("version", ignorenulls=True).over(before)).filter("kind = 1")
    # The greatest key of each range and its last version there: one row a range.
    lasts = placed.groupBy("range").agg(F.max(F.struct("key", F.when(F.col("kind") == 0, F.col("at")).alias("since"), "version")).alias("last"))
    handed, carry = [], None
    for r in lasts.orderBy("range").collect():
        if carry:
            handed.append((r.range, *carry))
        if r.last.version is not None:
            carry = r.last.key, r.last.version
        elif carry and carry[0] != r.last.key:
            carry = None
    types = T.StructType([placed.schema[c] for c in ("range", "key", "version")])
    earlier = fact.sparkSession.createDataFrame(handed, types).withColumnRenamed("version", "earlier")
    merged = found.join(F.broadcast(earlier), ["range", "key"], "left").withColumn("version", F.coalesce("version", "earlier"))
    in_force = F.col("version").isNotNull() & (F.col(f"version.{end}").isNull() | (F.col("at") < F.col(f"version.{end}")))
    return merged.filter(in_force).select(*_joined_columns(fact, on), "version.*")


def _joined_columns(fact: DataFrame, on: Sequence[str]) -> list[Column]:
    """The fact's columns in the order that a join on `on` gives."""
    return [F.col(f"fact.{c}").alias(c) for c in [*on, *(c for c in fact.columns if c not in on)]]


def combine_one_row(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row DataFrames side by side in one row,
    without a cartesian product: stack them, then take each column's only value."""
    cols: list[str] = []
    for f in frames:
        cols.extend(c for c in f.columns if c not in cols)
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])
