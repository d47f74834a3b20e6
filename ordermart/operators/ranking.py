"""Global ranking without a single-partition window.

`Window.orderBy(...)` with no partition moves every row into one task. Here rows are
range-partitioned on the full sort key, numbered inside each partition, and shifted
by the row counts of the partitions before them. Only one count per partition
reaches the driver, so the work and memory per task stay bounded at any size.

The input is stored before it is ranked, so it is evaluated once, however many passes
the ranking makes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.sources.snapshots import materialised

_PID, _MID, _OFFSET = "_rank_pid", "_rank_mid", "_rank_offset"


def dense_index(df: DataFrame, order_by: Sequence[Column], name: str = "row_index") -> tuple[DataFrame, int]:
    """Number rows 1..N in the total order `order_by` (which must break all ties).

    Returns the numbered DataFrame (a long column `name`) and N."""
    return _numbered(materialised(df, "ranking-input"), order_by, name)


def _numbered(rows: DataFrame, order_by: Sequence[Column], name: str) -> tuple[DataFrame, int]:
    """Number stored rows. The partition and place of each row are stored with it, as range
    boundaries are sampled anew by every run of the plan."""
    placed = materialised(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id()), "ranked-rows")
    counts = sorted(tuple(r) for r in placed.groupBy(_PID).agg(F.count(F.lit(1))).collect())
    offsets, total = [], 0
    for pid, count in counts:
        offsets.append((pid, total))
        total += count
    # One row per partition: a size bounded by the partition count.
    shifts = rows.sparkSession.createDataFrame(offsets, f"{_PID} int, {_OFFSET} long")
    within = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    numbered = placed.join(F.broadcast(shifts), _PID).withColumn(name, F.col(_OFFSET) + within + 1)
    return numbered.drop(_PID, _MID, _OFFSET), total


def tile_of(rank: Column, total: int, tiles: int) -> Column:
    """NTILE bucket of a 1-based rank among `total` rows: the first N mod k tiles hold
    one row more than the rest."""
    q, r = divmod(total, tiles)
    big = r * (q + 1)
    small_tile = F.lit(r) + F.floor((rank - F.lit(1 + big)) / F.lit(max(q, 1))) + F.lit(1)
    big_tile = F.floor((rank - F.lit(1)) / F.lit(q + 1)) + F.lit(1)
    return F.when(rank <= F.lit(big), big_tile).otherwise(small_tile).cast("int")


def exact_ntiles(df: DataFrame, specs: Sequence[tuple[Sequence[Column], int, str]]) -> DataFrame:
    """The table with several exact NTILE columns, computed without a global window.

    `specs` holds (total order, tiles, column name). Each ranking starts from the rows
    that the one before it stored."""
    rows = materialised(df, "ranking-input")
    for order_by, tiles, name in specs:
        numbered, total = _numbered(rows, order_by, "_tile_rank")
        rows = numbered.withColumn(name, tile_of(F.col("_tile_rank"), total, tiles)).drop("_tile_rank")
    return rows


def exact_ntile(df: DataFrame, order_by: Sequence[Column], tiles: int, name: str) -> DataFrame:
    """Exact NTILE(tiles) over a total order."""
    return exact_ntiles(df, [(order_by, tiles, name)])


def value_statistics(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Count, mean and exact median (mean of the two middle values for an even count) of
    the non-NULL values, per group or overall: (by..., value_cnt, mean, median).

    Overall, no values give one row with count 0 and NULLs. Rows are ranked once over
    (group, value), so a group holding a third of all rows is spread over many tasks;
    each group's first rank and size then name the ranks of its middle values."""
    rows = df.select(*by, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    numbered, _ = dense_index(rows, [*[F.col(c).asc_nulls_first() for c in by], F.col("_v").asc()], "_r")
    groups = numbered.groupBy(*by).agg(F.count("_v").alias("_n"), F.avg("_v").alias("_mean"), F.min("_r").alias("_first"))
    middle = F.array(F.col("_first") + F.floor((F.col("_n") - 1) / 2), F.col("_first") + F.floor(F.col("_n") / 2))
    found = groups.select(*by, "_n", "_mean", F.explode(middle).alias("_at")).join(
        numbered.select("_r", F.col("_v").alias("_middle")), F.col("_at") == F.col("_r"), "left")
    return found.groupBy(*by).agg(
        F.max("_n").alias("value_cnt"), F.max("_mean").alias("mean"), F.avg("_middle").alias("median"))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows of a total order with a 1-based rank column.

    The limit runs as a distributed top-k; only k rows are numbered."""
    top = df.orderBy(*order_by).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
