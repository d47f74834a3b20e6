"""Plan properties of the jobs: no Python UDF and no cartesian product anywhere, and the
same results whatever the shuffle partition count."""

import inspect

import pytest

from ordermart.plans import jobs



def runnable(fn) -> bool:
    """A job callable as fn(spark, source_dir): any further parameter has a default."""
    params = list(inspect.signature(fn).parameters.values())
    return [p.name for p in params[:2]] == ["spark", "source_dir"] and all(
        p.default is not inspect.Parameter.empty for p in params[2:])


JOBS = [name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "model_of" and runnable(fn)]


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="extended")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_and_no_cartesian_product(spark, data_dir, capsys, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"), capsys)
    assert "CartesianProduct" not in text
    assert "EvalPython" not in text
    assert "PythonUDF" not in text


@pytest.mark.parametrize("name", ["rfm_segments", "trade_daily", "seller_scd2", "cohort_retention", "delivery_time"])
def test_results_do_not_depend_on_partition_count(spark, data_dir, name):
    source = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(map(tuple, getattr(jobs, name)(spark, source).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


@pytest.mark.parametrize("name, unread", [
    ("review_metrics", ("review_comment_title", "review_answer_timestamp")),
    ("amount_by_status", ("shipping_limit_date",)),
])
def test_columns_that_a_report_lacks_are_not_read(spark, data_dir, capsys, name, unread):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"), capsys).split("== Physical Plan ==")[1]
    assert not [c for c in unread if c in plan]


def test_cross_layer_check_reads_stored_facts(spark, data_dir, capsys):
    assert "order_items.parquet" not in plan_text(jobs.layer_conservation_check(spark, f"{data_dir}/sf0.001"), capsys)
