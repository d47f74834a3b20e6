"""Generic operators on small hand-built rows, including the paths that only large
inputs take (distributed ranking, salted joins), forced by lowering their limits."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermart.operators import joins, ranking, scd2


def test_dense_index_matches_window(spark):
    rows = [(i % 7, f"id{i:03d}") for i in range(60)] + [(None, "idnull")]
    df = spark.createDataFrame(rows, "v int, id string")
    order = [F.col("v").desc(), F.col("id").asc()]
    got, n = ranking.dense_index(df, order, "r")
    want = df.withColumn("r", F.row_number().over(Window.orderBy(*order)).cast("long"))
    assert n == 61
    assert {r.id: r.r for r in got.collect()} == {r.id: r.r for r in want.collect()}


def test_exact_ntile_matches_sql_ntile(spark):
    for size in (3, 7, 23):
        df = spark.createDataFrame([(f"p{i:02d}", 10) for i in range(size)], "id string, m int")
        got = ranking.exact_ntile(df, [F.col("m").asc(), F.col("id").asc()], 5, "t")
        want = df.withColumn("t", F.ntile(5).over(Window.orderBy("m", "id")))
        assert sorted((r.id, r.t) for r in got.collect()) == sorted((r.id, r.t) for r in want.collect())
    seven = ranking.exact_ntile(spark.createDataFrame([(f"p{i}", 1) for i in range(7)], "id string, m int"),
                                [F.col("m"), F.col("id")], 5, "t")
    assert [r.t for r in seven.orderBy("id").collect()] == [1, 1, 2, 2, 3, 4, 5]


def test_exact_median_odd_even_and_empty(spark):
    assert ranking.value_statistics(spark.createDataFrame([(3.0,), (1.0,), (2.0,)], "v double"), "v").first().median == 2.0
    assert ranking.value_statistics(spark.createDataFrame([(4.0,), (1.0,), (2.0,), (10.0,)], "v double"), "v").first().median == 3.0
    assert ranking.value_statistics(spark.createDataFrame([(None,)], "v double"), "v").first().median is None


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, how):
    big = spark.createDataFrame([("hot", i) for i in range(50)] + [("a", 1), ("b", 2), ("zzz", 3)], "k string, x int")
    other = spark.createDataFrame([("hot", "H1"), ("hot", "H2"), ("a", "A"), ("c", "C")], "k string, y string")
    salted = joins.skew_join(big, other, ["k"], how, buckets=4, max_bytes=1, hot=[("hot",)])
    plain = big.join(other, "k", how)
    key = lambda r: (r.k, r.x, r.y or "")
    assert sorted(salted.collect(), key=key) == sorted(plain.collect(), key=key)


def test_point_in_time_join_boundaries(spark):
    versions = spark.createDataFrame(
        [("s", 1, dt.date(2017, 6, 1), dt.date(2018, 1, 1)), ("s", 2, dt.date(2018, 1, 1), None)],
        "seller_id string, seller_key int, effective_start_date date, effective_end_date date")
    fact = spark.createDataFrame(
        [("o1", "s", dt.datetime(2017, 12, 31, 23, 59, 59)), ("o2", "s", dt.datetime(2018, 1, 1, 0, 0, 0)),
         ("o3", "s", dt.datetime(2017, 1, 1))], "order_id string, seller_id string, ts timestamp_ntz")
    got = joins.point_in_time_join(fact, versions, ["seller_id"], F.to_date("ts"))
    assert sorted((r.order_id, r.seller_key) for r in got.collect()) == [("o1", 1), ("o2", 2)]


def test_scd2_merge_rules_and_rerun(spark):
    base = spark.createDataFrame([(1, "s1", "x", "A"), (2, "s2", "y", "B"), (3, "s3", "z", "C")],
                                 "seller_key int, seller_id string, seller_city string, seller_state string")
    changes = spark.createDataFrame([
        ("s1", "x", "A", dt.date(2020, 3, 1)),      # equals the version in force: ignored
        ("s1", "q", "Q", dt.date(2020, 5, 1)),
        ("s1", "q", "Q", dt.date(2020, 5, 1)),      # repeated row counts once
        ("s1", "x", "A", dt.date(2020, 7, 1)),      # moves back: a real change
        ("s2", "a", "A", dt.date(2020, 4, 1)),
        ("s2", "b", "B", dt.date(2020, 4, 1)),      # same day: the greatest (city, state) applies
        ("nobody", "n", "N", dt.date(2020, 4, 1)),  # unknown seller: ignored
    ], "seller_id string, seller_city string, seller_state string, effective_date date")
    start = F.lit(dt.date(2020, 1, 1))
    out, n = scd2.apply_changes(base, changes, "seller_id", "seller_key", ["seller_city", "seller_state"], start)
    rows = sorted(tuple(r) for r in out.collect())
    assert n == 6
    assert rows == [
        (1, "s1", "x", "A", dt.date(2020, 1, 1), dt.date(2020, 5, 1), False),
        (2, "s2", "y", "B", dt.date(2020, 1, 1), dt.date(2020, 4, 1), False),
        (3, "s3", "z", "C", dt.date(2020, 1, 1), None, True),
        (4, "s2", "b", "B", dt.date(2020, 4, 1), None, True),
        (5, "s1", "q", "Q", dt.date(2020, 5, 1), dt.date(2020, 7, 1), False),
        (6, "s1", "x", "A", dt.date(2020, 7, 1), None, True),
    ]
    again, _ = scd2.apply_changes(base, changes, "seller_id", "seller_key", ["seller_city", "seller_state"], start)
    assert sorted(tuple(r) for r in again.collect()) == rows


def test_combine_one_row_keeps_nulls(spark):
    a = spark.createDataFrame([(1, None)], "x int, y int")
    b = spark.createDataFrame([(5,)], "z int")
    assert tuple(joins.combine_one_row(a, b).first()) == (1, None, 5)


def test_several_exact_ntiles_match_sql(spark):
    df = spark.createDataFrame([(f"p{i:02d}", i % 4, (i * 7) % 5) for i in range(23)], "id string, r int, m int")
    specs = [([F.col("r").desc(), F.col("id").asc()], 5, "rt"), ([F.col("m").asc(), F.col("id").asc()], 5, "mt")]
    got = {r.id: (r.rt, r.mt) for r in ranking.exact_ntiles(df, specs).collect()}
    want = df.withColumn("rt", F.ntile(5).over(Window.orderBy(F.col("r").desc(), "id"))).withColumn(
        "mt", F.ntile(5).over(Window.orderBy("m", "id")))
    assert got == {r.id: (r.rt, r.mt) for r in want.collect()}


def test_exact_median_by_group_matches_sql(spark):
    rows = [("hot", float(i)) for i in range(11)] + [("b", 4.0), ("b", 1.0)] + [(None, 7.0), (None, 9.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in ranking.value_statistics(df, "v", ["g"]).collect()}
    assert got == {"hot": 5.0, "b": 2.5, None: 8.0}


def test_skew_join_finds_hot_keys_itself(spark):
    big = spark.range(3000).select(F.when(F.col("id") < 2500, F.lit("hot")).otherwise(
        F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("k"), F.col("id").alias("x"))
    other = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"V{i}") for i in range(0, 50, 2)], "k string, y string")
    assert joins.hot_keys(big, ["k"]) == [("hot",)]
    salted = joins.skew_join(big, other, ["k"], "left", max_bytes=1)
    plain = big.join(other, "k", "left")
    key = lambda r: (r.k, r.x)
    assert sorted(salted.collect(), key=key) == sorted(plain.collect(), key=key)


def test_exact_median_of_unsorted_values(spark):
    odd = spark.createDataFrame([(float(v),) for v in (9, 1, 5, 7, 3, 11, 2)], "v double")
    even = spark.createDataFrame([(float(v),) for v in (9, 1, 5, 7, 3, 11)], "v double")
    assert ranking.value_statistics(odd, "v").first().median == 5.0
    assert ranking.value_statistics(even, "v").first().median == 6.0


def test_ranking_evaluates_its_input_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    counted = spark.range(500).mapInArrow(count, "id long")
    assert ranking.value_statistics(counted, "id").first().median == 249.5
    assert seen.value == 500
    ranking.exact_ntiles(counted, [([F.col("id").asc()], 5, "up"), ([F.col("id").desc()], 5, "down")]).collect()
    assert seen.value == 1000
