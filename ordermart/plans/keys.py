"""Finding the column sets that identify a row, from the rows alone.

Two rows that agree in some columns show that neither these columns nor any part of them
are a key. The smallest sets that no such pair rules out are tried on the whole table;
each that fails brings new pairs, until all that are left have been confirmed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.sources.snapshots import materialised

#: Rows of a table that are compared with each other before any pass over the whole.
SAMPLE_ROWS = 1000
#: Repeated hashes of a column set that are looked up in the rows.
LOOKED_UP = 1024


def smallest_open_sets(columns: int, agreeing: Iterable[int]) -> set[int]:
    """Smallest sets of columns, not empty, that lie in no agreeing set. Sets are bits of a number.

    Each agreeing set asks for a column outside it; the sets grow by these one at a time."""
    largest: list[int] = []
    for mask in sorted({0, *agreeing}, key=lambda m: -m.bit_count()):
        if not any(mask & ~known == 0 for known in largest):
            largest.append(mask)
    found = {0}
    for mask in largest:
        kept = {s for s in found if s & ~mask}
        for s in found - kept:
            grown = (s | 1 << i for i in range(columns) if not mask >> i & 1)
            kept.update([g for g in grown if not any(k & ~g == 0 for k in kept)])
        found = kept
    return found


def _agreeing(a, b, names: list[str]):
    """Bits of the columns in which two rows are equal; null equals null."""
    return reduce(lambda x, y: x.bitwiseOR(y), [F.when(a[c].eqNullSafe(b[c]), 1 << i).otherwise(0).cast("long") for i, c in enumerate(names)])


def _sampled(rows: DataFrame) -> set[int]:
    """Sets of columns in which rows of a bounded sample agree."""
    places = [f"c{i}" for i in range(len(rows.columns))]
    sample = rows.toDF(*places).orderBy(F.xxhash64(*places)).limit(SAMPLE_ROWS).collect()
    codes = [pd.factorize(pd.Series([r[i] for r in sample], dtype=object), use_na_sentinel=False)[0] for i in range(len(places))]
    found: set[int] = set()
    for first in range(len(sample) - 1):
        found.update(pd.unique(sum((code[first + 1:] == code[first]).astype("int64") << i for i, code in enumerate(codes))).tolist())
    return found


def _broken(rows: DataFrame, sets: Iterable[int]) -> list[tuple[int, int]]:
    """(tried, agreeing) for every set that two rows agree in, with all that such rows agree in.

    Rows with equal values have equal hashes, so only hashes are shuffled for all rows. Of the hashes
    that come twice, a bounded number is looked up; a set whose looked-up rows all differ is
    broken only by others, if any, and then all of them are."""
    names = [f"c{i}" for i in range(len(rows.columns))]
    values = lambda s: [f(c) for f in (F.col, F.isnull) for i, c in enumerate(names) if s >> i & 1]
    tries = F.array(*[F.struct(F.lit(s).cast("long").alias("tried"), F.xxhash64(*values(s)).alias("hash")) for s in sorted(sets)])
    repeated = rows.toDF(*names).select(F.inline(tries)).groupBy("tried", "hash").agg(F.count("*").alias("rows")).filter("rows > 1")
    share = F.pmod("hash", F.lit(LOOKED_UP))
    some = repeated.groupBy("tried", share.alias("share")).agg(F.min("hash").alias("hash"), F.count("*").alias("hashes")).collect()
    if not some:
        return []
    spark = rows.sparkSession
    found = _compared(rows, names, tries, F.broadcast(spark.createDataFrame([(r.tried, r.hash) for r in some], "tried long, hash long")))
    unsettled = {r.tried for r in some if r.hashes > 1} - {tried for tried, _ in found}
    return found + (_compared(rows, names, tries, repeated.filter(F.col("tried").isin(*unsettled)).select("tried", "hash")) if unsettled else [])


def _compared(rows: DataFrame, names: list[str], tries, hashes: DataFrame) -> list[tuple[int, int]]:
    """What `_broken` gives, from the rows with the given hashes. The least and the greatest row of a
    group stand for the others, so a group of any size takes one row of memory."""
    chosen = rows.toDF(*names).select("*", F.inline(tries)).join(hashes, ["tried", "hash"], "left_semi")
    key = [F.when(F.getbit("tried", F.lit(i)) == 1, F.col(c)).alias(f"k{i}") for i, c in enumerate(names)]
    pairs = chosen.groupBy("tried", *key).agg(F.min(F.struct(*names)).alias("a"), F.max(F.struct(*names)).alias("b"))
    agreeing = _agreeing(F.col("a"), F.col("b"), names)
    return [tuple(r) for r in pairs.select("tried", agreeing.alias("agreeing")).filter(F.col("agreeing") != (1 << len(names)) - 1).distinct().collect()]


def discover_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every minimal key of every table: table_name, key_columns (in the table's order, joined by ','),
    column_cnt and null_rows, the different rows with NULL in a key column.

    Copies of a row count once, and NULL equals NULL. No smaller part of a key is a key.
    An empty table has none. All keys are confirmed on all rows; the sample only saves passes."""
    rows = {n: materialised(t.distinct(), "distinct-rows") for n, t in tables.items()}
    rows = {n: t for n, t in rows.items() if not t.isEmpty()}
    agreeing = {n: _sampled(t) for n, t in rows.items()}
    keys: dict[str, set[int]] = {n: set() for n in rows}
    while True:
        open_ = {n: smallest_open_sets(len(t.columns), agreeing[n]) - keys[n] for n, t in rows.items()}
        if not any(open_.values()):
            break
        for n, sets in open_.items():
            broken = _broken(rows[n], sets) if sets else []
            keys[n] |= sets - {tried for tried, _ in broken}
            agreeing[n].update(both for _, both in broken)
    found = []
    for n, t in rows.items():
        sets = [[c for i, c in enumerate(t.columns) if s >> i & 1] for s in sorted(keys[n])]
        counted = [F.struct(F.lit(",".join(s)).alias("key_columns"), F.lit(len(s)).alias("column_cnt"),
                            F.count_if(reduce(lambda x, y: x | y, [F.col(c).isNull() for c in s])).alias("null_rows")) for s in sets]
        found.append(t.agg(F.array(*counted).alias("keys")).select(F.lit(n).alias("table_name"), F.inline("keys")))
    if not found:
        return next(iter(tables.values())).sparkSession.createDataFrame([], "table_name string, key_columns string, column_cnt int, null_rows long")
    return reduce(DataFrame.unionByName, found)
