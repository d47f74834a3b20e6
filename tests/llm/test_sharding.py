"""Shards against a heap that takes every group in turn."""

import heapq
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ordermart.llm import sharding


@pytest.mark.parametrize("sizes", [[(9, 1), (5, 1000), (4, 3), (1, 77)], [(7, 5), (3, 10), (2, 1)], [(1000, 1), (10, 90), (9, 400)]])
def test_sizes_dealt_at_once_give_the_same_loads(sizes):
    heap = [(0, i) for i in range(5)]
    want = []
    for size, groups in sizes:
        got = Counter()
        for _ in range(groups):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            got[shard] += 1
        want.append((size, dict(got)))
    assert [(size, dict(zip(shards, counts))) for size, shards, counts in sharding.schedule(sizes, 5)] == want


def test_equal_texts_stay_together_in_even_shards(spark, documents, rows):
    copies = spark.createDataFrame([(1000 + i, "a text with many copies", "x", 0) for i in range(50)], documents.schema)
    documents = documents.unionByName(copies).withColumn("SHARD", F.lit("taken"))
    got = sharding.sharded(documents, 4)
    assert got.columns == [*documents.columns[:-1], "size", "shard"]
    size = lambda text: len((text or "").encode()) + 8
    found, shards, loads = got.collect(), defaultdict(set), Counter()
    for r in found:
        assert r.size == size(r.text)
        shards[r.text or ""].add(r.shard)
        loads[r.shard] += r.size
    want = sorted((r[0] is not None, r[0], r[1] is not None, r[1]) for r in [*rows, *copies.select("doc_id", "text").collect()])
    assert sorted((r.doc_id is not None, r.doc_id, r.text is not None, r.text) for r in found) == want
    assert all(len(s) == 1 for s in shards.values())
    groups = Counter()
    for r in found:
        groups[r.text or ""] += r.size
    heap = [0] * 4
    for n in sorted(groups.values(), reverse=True):
        heapq.heapreplace(heap, heap[0] + n)
    assert sorted(loads.values()) == sorted(heap)
    slots = defaultdict(list)
    for r in sharding.with_slots(got.drop("text")).collect():
        slots[r.shard].append(r.slot)
    assert {k: sorted(v) for k, v in slots.items()} == {k: list(range(sum(r.shard == k for r in found))) for k in shards_of(found)}


def shards_of(found):
    return {r.shard for r in found}


def test_no_documents(nothing):
    assert sharding.with_slots(sharding.sharded(nothing).drop("text")).collect() == []
