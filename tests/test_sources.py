"""CSV landing, reconciliation and strict typing on files the tests write themselves."""

import datetime as dt
import os
import tempfile
import threading
import uuid

import pytest
from pyspark.sql import functions as F
from ordermart.sources.snapshots import read_snapshot, write_snapshot


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="ordermart-test-")


# Made-up review texts exercising quoting: commas, doubled quotes, line breaks, blanks.
TRICKY = [
    ("r1", "o1", 'ok, "fine"\nthanks', "01001"),
    ("r2", "o2", "   ", "02002"),
    ("r3", "o3", "", "00003"),
    ("r4", "o4", None, " 4 "),
    ("r5", "o5", "line1\r\nline2 ", "05005"),
]


def test_empty_snapshot_reads_back_as_no_rows(spark, workdir):
    from ordermart.sources.snapshots import store
    empty = spark.createDataFrame([], "k int, v string")
    back = store(empty, f"{workdir}/wh", "nothing", "2024-01-02")
    assert back.count() == 0 and back.columns == ["k", "v"]


def test_results_of_two_writes_stay_readable(spark, tmp_path):
    from ordermart.sources.snapshots import read_snapshot, store, write_snapshot
    root = str(tmp_path)
    first = store(spark.range(3), root, "t", "2022-01-01")
    second = store(spark.range(5), root, "t", "2022-01-01")
    assert (first.count(), second.count(), read_snapshot(spark, root, "t", "2022-01-01").count()) == (3, 5, 5)
    broken = spark.range(2).selectExpr("raise_error('stop') AS id")
    try:
        write_snapshot(broken, root, "t", "2022-01-01")
    except Exception as error:
        assert "stop" in str(error)
    assert read_snapshot(spark, root, "t", "2022-01-01").count() == 5
