"""As-of merging, table differences, upkeep of summaries, lasting keys and relations, each
against a plain version over made-up rows."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ordermart.operators import changes
from ordermart.operators.changes import changed_rows
from ordermart.operators.joins import as_of_merge, point_in_time_join
from ordermart.plans import registry, relations, summaries, upkeep
from tests.small_tables import tables

DAY = lambda n: dt.date(2022, 1, 1) + dt.timedelta(days=n)
key = lambda row: tuple((x is not None, x) for x in row)


def test_as_of_merge_across_ranges(spark, monkeypatch):
    pick = random.Random(1)
    versions = []
    for k in ["hot", "b", "c"]:
        starts = sorted(pick.sample(range(300), 80 if k == "hot" else 3))
        versions += [(k, i, DAY(a), DAY(b) if b else None) for i, (a, b) in enumerate(zip(starts, [*starts[1:], None]))]
    versions[81] = (*versions[81][:3], versions[81][2] + dt.timedelta(days=1))  # a gap behind this one
    facts = [(i, pick.choice(["hot"] * 8 + ["b", "c", "none", None]), DAY(pick.randint(0, 320))) for i in range(600)]
    facts += [facts[0], (999, "hot", None)]
    v = spark.createDataFrame(versions, "k string, version int, effective_start_date date, effective_end_date date")
    f = spark.createDataFrame(facts, "id int, k string, day date")
    want = sorted((k, i, d, n, a, b) for i, k, d in facts for vk, n, a, b in versions if k == vk and d and a <= d and (b is None or d < b))
    got = as_of_merge(f, v, ["k"], "day")
    assert got.columns == ["k", "id", "day", "version", "effective_start_date", "effective_end_date"]
    assert sorted(map(tuple, got.collect()), key=key) == sorted(want, key=key)
    # Many versions of one key choose the merge; few are met in memory.
    for few in (64, 1000):
        joined = point_in_time_join(f, v, ["k"], "day", few=few)
        assert sorted(map(tuple, joined.select(got.columns).collect()), key=key) == sorted(want, key=key)
    assert as_of_merge(f, v.filter("false"), ["k"], "day").count() == 0


def test_changed_rows(spark):
    schema = "a string, b int, x double, y string"
    old = [("p", 1, 1.0, "u"), ("p", 2, 1.0, None), (None, 1, None, "v"), ("q", 1, 5.0, "w"), ("gone", None, 1.0, "z")]
    new = [("p", 1, 1.005, "u"), ("p", 2, 1.5, ""), (None, 1, 2.0, "v"), ("q", 1, 5.0, "w"), (None, None, 1.0, "z")]
    a, b = (spark.createDataFrame(rows, schema) for rows in (old, new))
    want = [("p", 2, "changed", ["x", "y"]), (None, 1, "changed", ["x"]), ("gone", None, "removed", []), (None, None, "added", [])]
    order = lambda rows: sorted(map(tuple, rows), key=key)
    assert order(changed_rows(a, b, ["a", "b"], 0.011).collect()) == order(want)
    assert order(changed_rows(a, b, ["a", "b"], 0.011, buckets=1).collect()) == order(want)
    assert changed_rows(a, b, ["a", "b"]).count() == 5  # without a tolerance
    back = {"added": "removed", "removed": "added", "changed": "changed"}
    assert order(changed_rows(b, a, ["a", "b"], 0.011).collect()) == order((*k, back[c], n) for *k, c, n in want)
    assert changed_rows(a, a, ["a", "b"]).count() == 0


def test_only_differing_rows_are_compared(spark):
    old = spark.range(20_000).select("id", F.md5(F.col("id").cast("string")).alias("text"))
    new = old.withColumn("text", F.when(F.col("id") % 5_000 == 7, "other").otherwise(F.col("text"))).filter("id > 0")
    left, right = changes._only_differing(old, new, ["id"], ["text"])
    assert sorted(r.id for r in left.collect()) == [0, 7, 5_007, 10_007, 15_007]
    assert sorted(r.id for r in right.collect()) == [7, 5_007, 10_007, 15_007]
    # One bucket holds every key, so its checksum alone would let all rows through.
    found = changed_rows(old, new, ["id"], buckets=1)
    assert sorted((r.id, r.change) for r in found.collect()) == [(0, "removed"), *((n, "changed") for n in (7, 5_007, 10_007, 15_007))]
    # Repeated rows count: two against one is a difference.
    assert changes._only_differing(old.union(old.limit(1)), old, ["id"], ["text"])[0].count() == 2


def test_registered_keys_stay(spark, tmp_path):
    versions = spark.createDataFrame(
        [("b", DAY(0), DAY(3)), ("b", DAY(20), DAY(20)), ("c", DAY(0), DAY(3)), ("a", DAY(0), DAY(12)), ("z", DAY(0), None)],
        "seller_id string, effective_start_date date, known_from date")
    rows = lambda df: sorted(map(tuple, df.collect()))
    dates = [DAY(10), DAY(20), DAY(30)]
    want = [(1, "b", DAY(0), DAY(10)), (2, "c", DAY(0), DAY(10)), (3, "a", DAY(0), DAY(20)), (4, "z", DAY(0), DAY(30)), (5, "b", DAY(20), DAY(30))]
    assert rows(registry.register(f"{tmp_path}/at-once", versions, dates)) == want
    one_by_one = f"{tmp_path}/one-by-one"
    for day in dates[:2]:
        registry.register(one_by_one, versions.filter("known_from is not null"), [day])
    assert rows(registry.registered(spark, one_by_one)) == want[:3]
    registry.register(one_by_one, versions, dates[2:])
    assert rows(registry.register(one_by_one, versions, dates[:1])) == want  # a repeated date


def test_relations_between_columns(spark):
    parent = [("a", 1), ("b", 2), ("c", 3), ("c", 3)]  # a copied row
    child = [("a", 1, 9), ("a", 2, 9), ("x", 3, None), (None, 1, 9)] * 2 + [("b", 1, 8)] * 12
    frames = {"parent": spark.createDataFrame(parent, "id string, n int"), "child": spark.createDataFrame(child, "ref string, n int, other int"),
              "nothing": spark.createDataFrame([], "id string")}
    got = sorted(map(tuple, relations.discover_relations(frames).select(F.concat_ws(".", "child_table", "child_column"), F.concat_ws(
        ".", "parent_table", "parent_column"), "child_rows", "orphan_rows").collect()))
    assert got == [("child.n", "parent.n", 20, 0)]
    got = relations.discover_relations(frames, 12).collect()
    assert ("child", "ref", "parent", "id", 18, 2, 100 * 2 / 18) in map(tuple, got)
