"""Shards of nearly equal size, with equal texts in the same one.

Groups of equal texts are scheduled by longest processing time: the largest group first,
each to the shard with the least load, which a heap keeps at hand. Groups of one size are
scheduled together, so the plan grows with the number of different sizes and not with
that of the groups. The documents are then numbered within their shards.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.storage import read_table, stored, unused
from ordermart.operators.joins import skew_join
from ordermart.operators.ranking import dense_index

SHARDS = 24
#: Bytes that a document takes besides its text.
OVERHEAD = 8


def schedule(sizes: Iterable[tuple[int, int]], shards: int) -> Iterator[tuple[int, list[int], list[int]]]:
    """(size, shards, groups for each of them) for groups given as (size, number of groups) in descending size.

    The same loads as if each group in turn went to the least loaded shard, the smallest of
    equal ones. Of many groups of one size, all but the last few are dealt at once."""
    heap = [(0, shard) for shard in range(shards)]
    for size, groups in sizes:
        got = dict.fromkeys(range(shards), 0)
        if groups > 2 * shards:
            level = _sure_level([load for load, _ in heap], size, groups)
            for i, (load, shard) in enumerate(heap):
                got[shard] = max(0, -(-(level - load) // size))
                heap[i] = load + got[shard] * size, shard
            heapq.heapify(heap)
        for _ in range(groups - sum(got.values())):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            got[shard] += 1
        dealt = {shard: n for shard, n in got.items() if n}
        yield size, list(dealt), list(dealt.values())


def _sure_level(loads: list[int], size: int, groups: int) -> int:
    """The highest load below which every shard is filled before any gets a group beyond it."""
    low, high = min(loads), min(loads) + size * groups
    while low < high:
        middle = (low + high + 1) // 2
        if sum(max(0, -(-(middle - load) // size)) for load in loads) <= groups:
            low = middle
        else:
            high = middle - 1
    return low


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def _digest() -> Column:
    return F.unhex(F.sha2(_text(), 256))


def text_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(digest, copies, shard) for every different text; the digest is its SHA-256."""
    groups = documents.select(_digest().alias("digest"), (F.octet_length(_text()) + OVERHEAD).cast("long").alias("bytes")).groupBy(
        "digest").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("copies"))
    ranked, _ = dense_index(groups, [F.col("bytes").desc(), F.col("digest").asc()], "place")
    ranked = stored(ranked, "text-groups")
    # Different sizes are few: n of them stand for n * n / 2 bytes of text at least.
    sizes = [(r.bytes, r.groups) for r in ranked.groupBy("bytes").agg(F.count("*").alias("groups")).orderBy(F.desc("bytes")).toLocalIterator()]
    if not sizes:
        return ranked.select("digest", "copies", F.lit(0).alias("shard"))
    firsts = accumulate((groups for _, groups in sizes[:-1]), initial=0)
    rows = [(size, [first + n for n in accumulate(counts)], chosen) for first, (size, chosen, counts) in zip(firsts, schedule(sizes, shards))]
    plan = documents.sparkSession.createDataFrame(pa.table(
        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32())))], ["bytes", "lasts", "shards"]))
    chosen = F.get("shards", F.size(F.filter("lasts", lambda last: last < F.col("place"))))
    return skew_join(ranked, plan, ["bytes"], other_rows=len(rows)).select("digest", "copies", chosen.alias("shard"))


def sharded(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents with the size (bytes of the text and OVERHEAD) and shard of each.

    Rows of equal text come into one shard. A text whose copies exceed a shard's share
    leaves that shard larger than the others. A null text counts as an empty one and stays
    null; an empty table stays empty. Input columns size and shard are replaced."""
    documents = documents.drop("size", "shard")
    digest = unused(documents, "_digest")
    placed = stored(text_shards(documents, shards), "text-shards")
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    total = placed.agg(F.sum("copies")).first()[0] or 0
    # Fewer than `parts` texts can have more than their share of the rows.
    hot = [(r.digest,) for r in placed.filter(F.col("copies") > max(1000, total // parts)).select("digest").collect()]
    sized = documents.withColumns({digest: _digest(), "size": (F.octet_length(_text()) + OVERHEAD).cast("long")})
    return skew_join(sized, placed.select(F.col("digest").alias(digest), "shard"), [digest], hot=hot).select(*documents.columns, "size", "shard")


def with_slots(rows: DataFrame) -> DataFrame:
    """The rows of `sharded` numbered from 0 without gaps within each shard, in order of doc_id
    (null first); a column slot is replaced. All columns are written twice, so leave out texts."""
    rows = rows.drop("slot")
    place, first = unused(rows, "_place"), unused(rows, "_first")
    order = [F.col("shard").asc(), F.col("doc_id").asc_nulls_first(), F.xxhash64(*[c for c in rows.columns]).asc()]
    numbered, _ = dense_index(rows, order, place)
    firsts = numbered.groupBy("shard").agg(F.min(place).alias(first))  # one row a shard
    return numbered.join(F.broadcast(firsts), "shard").select(*rows.columns, (F.col(place) - F.col(first)).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place in it of every document, with shards of nearly equal bytes."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    rows = sharded(documents).select("doc_id", "size", F.crc32(_text()).alias("text_crc32"), "shard")
    return with_slots(rows).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                   F.lit(None).cast("int").alias("grown_shard"))
