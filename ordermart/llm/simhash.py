"""Near-duplicate documents by SimHash fingerprints, searched through vantage-point trees.

A fingerprint has a bit set where most shingle hashes have it. Two that are 3 bits apart or
closer agree in at least one of their four 16-bit blocks. So each fingerprint is dealt to
four shards, one for each block, by the distance of the block to vantage points; one near a
boundary is also compared in the shards beyond it, so every pair in reach meets. Inside a
shard a tree of the same kind rules out most comparisons by the triangle inequality. The
search is exact, and the number of copies doesn't grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ordermart.llm.components import components, merge
from ordermart.llm.storage import read_table, stored, unused
from ordermart.llm.textarrays import slices

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints of a shard, about; they take 8 bytes each in a task.
SHARD_ROWS = 40_000
#: Fingerprints from which boundaries are taken where very many agree in a block.
SAMPLE_ROWS = 16_384
#: Blocks of a fingerprint, and the bits of each.
BLOCKS, BLOCK_BITS = 4, 16
_LEAF = 256


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """Majority of the bits of all shingle hashes; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < size:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    n = max(1, len(words) - size + 1)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), dtype=np.uint64, count=n)
    # Eight one-bit counters lie side by side in each number; 255 hashes fill them at most.
    starts = np.arange(0, n, 255)
    low = np.uint64(0x0101010101010101)
    counts = np.stack([np.add.reduceat((hashes >> np.uint64(k)) & low, starts).view(np.uint8)
                       .reshape(-1, 8).sum(0, dtype=np.int64) for k in range(8)], axis=1).reshape(64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) for every row; `bits` is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(part.text(i), size) for part in slices(batch.column(1)) for i in range(len(part))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(bits, dtype=np.uint64).view(np.int64))], ["doc_id", "bits"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, bits long")


class Shards:
    """A tree of vantage points whose leaves are shards. Distances below a node's `radius` go left.

    Each of the points stands for `weights` fingerprints; a leaf has about `shard_rows` of them,
    or more if its points can't be parted."""

    def __init__(self, points: np.ndarray, weights: np.ndarray, shard_rows: int):
        self.nodes: list[tuple[int, int, int, int]] = []  # vantage point, radius, left, right; a leaf is ~number
        self.sizes: list[float] = []
        self.root = self._grow(points, weights, shard_rows)

    def _grow(self, points: np.ndarray, weights: np.ndarray, rows: int) -> int:
        total = float(weights.sum())
        if len(points) > 1 and total > rows:
            centre = points[np.argmax(weights)]
            far = np.bitwise_count(points ^ centre).astype(np.int64)
            below = np.cumsum(np.bincount(far, weights))  # fingerprints up to each distance
            radius = 1 + int(np.argmin(np.abs(below[:-1] - total / 2))) if len(below) > 1 else 0
            left = far < radius
            if left.any() and not left.all():
                at = len(self.nodes)
                self.nodes.append((0, 0, 0, 0))
                self.nodes[at] = (int(centre), radius, self._grow(points[left], weights[left], rows), self._grow(points[~left], weights[~left], rows))
                return at
        self.sizes.append(total)
        return ~(len(self.sizes) - 1)

    def deal(self, bits: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(shard, rows, is the row at home there) for all shards within reach of each row."""
        todo = [(self.root, np.arange(len(bits)), np.ones(len(bits), dtype=bool))]
        while todo:
            node, rows, home = todo.pop()
            if not len(rows):
                continue
            if node < 0:
                yield ~node, rows, home
                continue
            point, radius, left, right = self.nodes[node]
            far = np.bitwise_count(bits[rows] ^ np.uint64(point)).astype(np.int64)
            go = far - reach < radius
            todo.append((left, rows[go], home[go] & (far[go] < radius)))
            go = far + reach >= radius
            todo.append((right, rows[go], home[go] & (far[go] >= radius)))


def block_of(bits: np.ndarray, block: int) -> np.ndarray:
    return (bits >> np.uint64(block * BLOCK_BITS)) & np.uint64((1 << BLOCK_BITS) - 1)


class BlockShards:
    """The shards of all blocks, from how many fingerprints have each value of each block.

    Where one value alone has too many, these are parted by their whole fingerprints."""

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]], sample: np.ndarray, reach: int, shard_rows: int):
        self.reach = reach
        self.tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # by value: first place, then shards and whether at home
        self.large: dict[int, Shards] = {}
        self.inner_base: dict[int, int] = {}
        self.shards = 0
        for block, (values, numbers) in enumerate(counts):
            tree = Shards(values, numbers, shard_rows)
            every = np.arange(1 << BLOCK_BITS, dtype=np.uint64)
            dealt = [(rows, np.full(len(rows), self.shards + leaf), home) for leaf, rows, home in tree.deal(every, reach // BLOCKS)]
            value, shard, home = map(np.concatenate, zip(*dealt))
            order = np.argsort(value, kind="stable")
            self.tables.append((np.searchsorted(value[order], np.arange(len(every) + 1)), shard[order].astype(np.int32), home[order]))
            for leaf in np.flatnonzero(np.array(tree.sizes) > 2 * shard_rows).tolist():
                within = np.zeros(len(every), dtype=bool)
                within[value[(shard == self.shards + leaf) & home]] = True
                points = sample[within[block_of(sample, block).astype(np.int64)]]
                if len(points):
                    self.large[self.shards + leaf] = Shards(points, np.full(len(points), tree.sizes[leaf] / len(points)), shard_rows)
            self.shards += len(tree.sizes)
        for shard, inner in self.large.items():
            self.inner_base[shard], self.shards = self.shards, self.shards + len(inner.sizes)

    def deal(self, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(shards, rows, is the row at home there) so that all rows within reach of each other meet."""
        for block, (first, shards, at_home) in enumerate(self.tables):
            value = block_of(bits, block).astype(np.int64)
            number = first[value + 1] - first[value]
            rows = np.repeat(np.arange(len(bits)), number)
            places = np.arange(len(rows)) - np.repeat(np.cumsum(number) - number, number) + np.repeat(first[value], number)
            shard, home = shards[places], at_home[places]
            whole = np.ones(len(rows), dtype=bool)
            for large, inner in self.large.items():
                if len(among := np.flatnonzero(shard == large)):
                    whole[among] = False
                    for leaf, some, inner_home in inner.deal(bits[rows[among]], self.reach):
                        yield np.full(len(some), self.inner_base[large] + leaf, np.int32), rows[among[some]], home[among[some]] & inner_home
            yield shard[whole], rows[whole], home[whole]


def close_pairs(points: np.ndarray, queries: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All (point index, query index) at most `reach` bits apart, in pieces."""
    todo = [(np.arange(len(points)), np.arange(len(queries)))]
    while todo:
        p, q = todo.pop()
        if not len(p) or not len(q):
            continue
        if len(p) > _LEAF:
            centre = points[p[len(p) // 2]]
            far = np.bitwise_count(points[p] ^ centre).astype(np.int64)
            radius = max(1, int(np.median(far)))
            inside = far < radius
            if inside.any() and not inside.all():
                to = np.bitwise_count(queries[q] ^ centre).astype(np.int64)
                todo.append((p[inside], q[to - reach < radius]))
                todo.append((p[~inside], q[to + reach >= radius]))
                continue
        for i in range(0, len(p), _LEAF):
            for j in range(0, len(q), 2048):
                a, b = p[i:i + _LEAF], q[j:j + 2048]
                x, y = np.nonzero(np.bitwise_count(points[a][:, None] ^ queries[b][None, :]) <= reach)
                yield a[x], b[y]


def linked_fingerprints(prints: DataFrame, reach: int = MAX_BITS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links (a, b) that join all fingerprints of the distinct `bits` within reach, directly or by others."""
    prints = prints.select("bits")
    value = lambda block: F.shiftrightunsigned("bits", block * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
    cells = F.inline(F.array(*[F.struct(F.lit(b).alias("block"), value(b).cast("int").alias("value")) for b in range(BLOCKS)]))
    # A row for each value of a block at most, however many fingerprints there are.
    counts = prints.select(cells).groupBy("block", "value").count().toPandas()
    sample = [r.bits for r in prints.orderBy(F.xxhash64("bits"), "bits").limit(SAMPLE_ROWS).collect()]
    by_block = [counts[counts["block"] == b].sort_values("value") for b in range(BLOCKS)]
    shards = BlockShards([(c["value"].to_numpy().astype(np.uint64), c["count"].to_numpy()) for c in by_block],
                         np.array(sample, dtype=np.int64).view(np.uint64), reach, shard_rows)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy()
            for shard, rows, home in shards.deal(bits.view(np.uint64)):
                yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(bits[rows]), pa.array(home)], ["shard", "bits", "home"])

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("home", ascending=False)
        bits = group["bits"].to_numpy()
        own = int(group["home"].sum())
        labels = np.arange(len(bits))
        for a, b in close_pairs(bits[:own].view(np.uint64), bits.view(np.uint64), reach):
            merge(labels, a, b)
        moved = np.flatnonzero(labels != np.arange(len(bits)))
        return pd.DataFrame({"a": bits[moved], "b": bits[labels[moved]]})

    dealt = prints.mapInArrow(deal, "shard int, bits long, home boolean")
    return dealt.groupBy("shard").applyInPandas(search, "a long, b long")


def near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, reach: int = MAX_BITS,
                    shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Documents are linked when their fingerprints differ in at most `reach` bits;
    component_id is the smallest doc_id that can be reached over links. Null texts count
    as empty, and all texts without words share fingerprint zero. Rows that repeat a
    doc_id are rows of their own; a null doc_id never names a component unless it has no
    other. Columns besides doc_id and text are ignored; no rows give no rows."""
    prints = stored(fingerprints(documents, size), "fingerprints")
    groups = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    found = components(linked_fingerprints(groups, reach, shard_rows))
    named = groups.join(found, groups["bits"] == found["node"], "left").select(
        "bits", "least", F.coalesce("component", "bits").alias("component"))
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = named.join(names, "component").select("bits", "component_id")
    return prints.join(ids, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(documents: DataFrame, **options) -> DataFrame:
    """The documents, but only one row of each group of near duplicates: that with the smallest doc_id.

    Rows that repeat a doc_id, and rows without one, are documents of their own; of those that could
    stay alike, any one does. A row without a doc_id stays only if its group has no other."""
    row = unused(documents, "_row")
    # Stored with their numbers, so that a task that runs again finds the same ones.
    rows = stored(documents.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), **options).select(F.col("doc_id").alias("at"), "component_id")
    placed = stored(groups.join(rows.select(F.col(row).alias("at"), F.col("doc_id").cast("long").alias("id")), "at"), "grouped-documents")
    first = placed.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "at"))["at"].alias("kept"))
    spare = placed.join(first, "component_id").filter("at <> kept").select(F.col("at").alias(row))
    return rows.join(spare, row, "left_anti").select(documents.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    return near_duplicates(read_table(spark, folder, "documents"))
