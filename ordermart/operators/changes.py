"""What differs between two states of a table.

Rows are compared by checksums that don't depend on their order, one per group or per
bucket of keys. Where both states agree, no row is shuffled, and elsewhere two numbers a row
tell which rows are worth it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.operators.joins import fits_broadcast
from ordermart.sources.snapshots import materialised

#: Groups of keys whose checksums are compared before any row.
BUCKETS = 4096


def _checksums(columns: Sequence[str]) -> list[Column]:
    """Aggregates that tell apart two sets of rows: their number and two sums of row hashes.
    A hash passes over nulls, so it also covers which values are null."""
    parts = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    whole = lambda *more: F.sum(F.xxhash64(*parts, *more).cast("decimal(20,0)"))
    return [F.count(F.lit(1)).alias("rows"), whole().alias("sum"), whole(F.lit(1)).alias("other_sum")]


def same_key(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """All parts of two keys are equal; null equals null."""
    return reduce(and_, [a.eqNullSafe(b) for a, b in zip(left, right)])


def changed_groups(old: DataFrame, new: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """The values of `by` (null is one) whose rows differ between two tables in any of `columns`,
    among them those that only one table has."""
    a, b = (df.groupBy(F.col(by).alias(side)).agg(*_checksums(columns)) for df, side in ((old, "old_key"), (new, "new_key")))
    both = a.alias("a").join(b.alias("b"), F.col("old_key").eqNullSafe(F.col("new_key")), "full")
    same = reduce(and_, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("rows", "sum", "other_sum")])
    return both.filter(~same).select(F.when(F.col("a.rows").isNull(), F.col("new_key")).otherwise(F.col("old_key")).alias(by))


def only_keys(df: DataFrame, column: str, keys: DataFrame, kept: bool = True) -> DataFrame:
    """The rows whose `column` is in the one column of `keys` (null counts as a value), or with
    `kept` False those whose isn't."""
    listed = keys.select(F.col(keys.columns[0]).alias("_listed"))
    return df.join(listed, F.col(column).eqNullSafe(F.col("_listed")), "left_semi" if kept else "left_anti")


def _only_differing(old: DataFrame, new: DataFrame, key: Sequence[str], columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Both tables without the rows that are equal in the other one, as long as the keys that are left fit a broadcast.

    Rows meet as a hash of their key and one of all their columns, which takes a fraction of the
    shuffle that whole rows take."""
    parts = [F.col(c) for c in (*key, *columns)]
    # Shortened, so that even many rows of one key don't pass 64 bits when summed.
    whole = F.shiftright(F.xxhash64(*parts, *[c.isNull() for c in parts]), 16)
    old, new = (df.withColumn("_key_hash", F.xxhash64(*key)) for df in (old, new))
    sides = old.select("_key_hash", whole.alias("_row")).unionAll(new.select("_key_hash", (-whole).alias("_row")))
    differing = materialised(sides.groupBy("_key_hash").agg(F.try_sum("_row").alias("_left")).filter("_left is null or _left <> 0").select("_key_hash"), "differing-keys")
    if fits_broadcast(differing):
        old, new = (df.join(F.broadcast(differing), "_key_hash", "left_semi") for df in (old, new))
    return old.drop("_key_hash"), new.drop("_key_hash")


def changed_rows(old: DataFrame, new: DataFrame, key: Sequence[str], tolerance: float = 0.0, buckets: int = BUCKETS) -> DataFrame:
    """One row per key that differs: the key's columns, change ('added', 'removed' or 'changed') and
    changed_columns, the names of the columns that differ (ascending, empty unless changed).

    A key identifies one row of a table; null in it equals null. Numbers differ when more than
    `tolerance` apart, other values when not exactly equal; null equals only null. Only rows that
    differ are shuffled whole and compared column by column."""
    columns = sorted(c for c in new.columns if c not in key)
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
    old, new = (df.select(*key, *columns).withColumn("_bucket", bucket) for df in (old, new))
    # One row a bucket at most, so the list may be broadcast.
    open_ = F.broadcast(changed_groups(old, new, "_bucket", [*key, *columns]))
    old, new = _only_differing(*(df.join(open_, "_bucket", "left_semi") for df in (old, new)), key, columns)
    left, right = (df.select(F.struct(*key).alias(f"{side}_key"), F.struct(*columns).alias(side))
                   for df, side in ((old, "old"), (new, "new")))
    both = left.join(right, same_key([F.col(f"old_key.{k}") for k in key], [F.col(f"new_key.{k}") for k in key]), "full")

    def differs(c: str) -> Column:
        a, b = F.col(f"old.{c}"), F.col(f"new.{c}")
        if isinstance(new.schema[c].dataType, T.NumericType) and tolerance:
            return F.coalesce(F.abs(a - b) > F.lit(tolerance), a.isNull() != b.isNull())
        return ~a.eqNullSafe(b)

    names = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in columns])) if columns else F.array().cast("array<string>")
    change = F.when(F.col("old_key").isNull(), "added").when(F.col("new_key").isNull(), "removed").when(F.size(names) > 0, "changed")
    found = both.select(F.coalesce("new_key", "old_key").alias("key"), change.alias("change"), names.alias("names")).filter("change is not null")
    return found.select("key.*", "change", F.when(F.col("change") == "changed", F.col("names")).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
