"""Finding which columns refer to which keys, from the values alone."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.sources.snapshots import materialised


def _values(name: str, table: DataFrame) -> DataFrame:
    """(kind, value, table_name, column_name, rows, unique) for every different value of every column.

    `unique` says that all rows with the value are copies of one. Rows are told apart by two hashes."""
    parts = [F.col(c) for c in table.columns] + [F.col(c).isNull() for c in table.columns]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("kind"), F.col(c).cast("string").alias("value")) for c, kind in table.dtypes])
    row = F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(*parts, F.lit(1)).alias("b"))
    long = table.select(row.alias("row"), F.inline(cells))
    return long.groupBy("kind", "value", "column_name").agg(
        F.count("*").alias("rows"), (F.min("row.a").eqNullSafe(F.max("row.a")) & F.min("row.b").eqNullSafe(F.max("row.b"))).alias("unique")).select(
        "kind", "value", F.lit(name).alias("table_name"), "column_name", "rows", "unique")


def discover_relations(tables: Mapping[str, DataFrame], max_orphan_pct: float = 10.0) -> DataFrame:
    """Pairs of a child column and a parent column of another table with the same type, where at most
    `max_orphan_pct` percent of the child's rows hold a value that the parent lacks.

    A parent has no NULL and no value twice, copies of whole rows apart. NULL children don't count.
    All columns of all tables meet in one grouping by value, in which each column holds a row."""
    values = materialised(reduce(DataFrame.unionByName, [_values(n, t) for n, t in tables.items()]), "column-values")
    column = ["kind", "table_name", "column_name"]
    totals = values.groupBy(*column).agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))).alias("child_rows"),
        F.every(F.col("value").isNotNull() & F.col("unique")).alias("is_parent"))
    # One row a column of the tables.
    parents = totals.filter("is_parent").select(*column)
    held = values.filter("value is not null").join(F.broadcast(parents.withColumn("is_parent", F.lit(True))), column, "left")
    holders = held.groupBy("kind", "value").agg(
        F.collect_list(F.struct("table_name", "column_name", "rows")).alias("children"),
        F.collect_list(F.when(F.col("is_parent"), F.struct(F.col("table_name").alias("parent_table"), F.col("column_name").alias("parent_column")))).alias("parents"))
    met = holders.filter(F.size("parents") > 0).select("kind", "parents", F.inline("children")).select(
        "kind", "table_name", "column_name", "rows", F.inline("parents")).groupBy(*column, "parent_table", "parent_column").agg(F.sum("rows").alias("found"))
    pairs = totals.filter("child_rows > 0").join(F.broadcast(parents.select(
        F.col("kind").alias("parent_kind"), F.col("table_name").alias("parent_table"), F.col("column_name").alias("parent_column"))),
        (F.col("kind") == F.col("parent_kind")) & (F.col("table_name") != F.col("parent_table")))
    orphans = F.col("child_rows") - F.coalesce("found", F.lit(0))
    share = 100.0 * orphans / F.col("child_rows")
    return pairs.join(met, [*column, "parent_table", "parent_column"], "left").select(
        F.col("table_name").alias("child_table"), F.col("column_name").alias("child_column"), "parent_table", "parent_column",
        "child_rows", orphans.alias("orphan_rows"), share.alias("orphan_pct")).filter(F.col("orphan_pct") <= max_orphan_pct)
