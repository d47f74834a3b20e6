"""Keys found from the rows and merged column profiles, against plain versions."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermart.plans import jobs, keys
from ordermart.sources.tables import RawTables


def minimal_keys(frame):
    names, rows, found = frame.columns, list({tuple(r) for r in frame.collect()}), {}
    for size in range(1, len(names) + 1 if rows else 0):
        for s in itertools.combinations(range(len(names)), size):
            if not any(set(f) <= set(s) for f in found) and len({tuple(r[i] for i in s) for r in rows}) == len(rows):
                found[s] = sum(any(r[i] is None for i in s) for r in rows)
    return {(",".join(names[i] for i in s), len(s), n) for s, n in found.items()}


@pytest.mark.parametrize("sample", [2, 1000])
def test_minimal_keys_of_odd_tables(spark, monkeypatch, sample):
    monkeypatch.setattr(keys, "SAMPLE_ROWS", sample)  # the sample saves passes, but changes no result
    pick = random.Random(sample)
    cell = lambda n: None if pick.random() < 0.1 else str(pick.randrange(n))
    tables = {
        "mixed": spark.createDataFrame([(cell(3), cell(4), cell(30), cell(9), cell(60)) for _ in range(80)] * 2, "a string, b string, tried string, absent string, e string"),
        "one_row": spark.createDataFrame([(None, 1.0)] * 3, "x string, y double"),
        "case": spark.createDataFrame([("a", ""), ("A", None), ("a ", "")], "x string, y string"),
        "nothing": spark.createDataFrame([], "x string")}
    got = {(r.table_name, *r[1:]) for r in keys.discover_keys(tables).collect()}
    assert got == {(n, *k) for n, t in tables.items() for k in minimal_keys(t)}
    assert {r[1] for r in got if r[0] == "one_row"} == {"x", "y"} and not any(r[0] == "nothing" for r in got)
    assert keys.discover_keys({"nothing": tables["nothing"]}).count() == 0


def test_minimal_keys_of_raw_tables(spark, data_dir):
    tables = RawTables(spark, f"{data_dir}/odd").as_dict()
    got = {tuple(r) for r in jobs.discover_keys(spark, f"{data_dir}/odd").collect()}
    assert got == {(n, *k) for n, t in tables.items() for k in minimal_keys(t)}


def test_merged_profiles_lie_within_their_errors(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = {(r.table_name, r.column_name): r for r in jobs.merged_column_profile(spark, folder).collect()}
    tables = RawTables(spark, folder).as_dict()
    assert len(got) == sum(len(t.columns) for t in tables.values())
    for name, table in tables.items():
        rows = table.collect()
        for column, kind in table.dtypes:
            r, values = got[name, column], [x[column] for x in rows if x[column] is not None]
            assert (r.row_cnt, r.null_cnt) == (len(rows), len(rows) - len(values))
            assert abs(r.distinct_estimate - len(set(values))) <= 0.05 * len(set(values))
            if kind == "string":
                counts = Counter(values)
                assert r.frequent_values == sorted(r.frequent_values)
                assert {v for v, n in counts.items() if n > 0.02 * len(values)} <= set(r.frequent_values) <= {v for v, n in counts.items() if n >= 0.01 * len(values)}
            else:
                assert r.frequent_values is None
            if kind in ("int", "double") or kind.startswith("decimal"):
                for q, v in ((0.5, r.p50), (0.95, r.p95)):
                    assert sum(float(x) < v for x in values) <= (q + 0.01) * len(values) and sum(float(x) <= v for x in values) >= (q - 0.01) * len(values)
            else:
                assert r.p50 is None and r.p95 is None


def test_keys_stay_exact_when_hashes_of_different_values_meet(spark, monkeypatch):
    monkeypatch.setattr(keys, "SAMPLE_ROWS", 2)
    monkeypatch.setattr(keys, "LOOKED_UP", 1)
    monkeypatch.setattr(keys.F, "xxhash64", lambda *columns: F.length(F.concat_ws("", *columns)).cast("long") % 2)
    table = spark.createDataFrame([(str(i), str(i % 7), str(i // 7), "x") for i in range(40)], "a string, b string, c string, d string")
    assert {r.key_columns for r in keys.discover_keys({"t": table}).collect()} == {"a", "b,c"}
