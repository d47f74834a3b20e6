"""Near-duplicate vectors by sorted passes over random projections.

Each pass turns a vector into a string of bits, one for the side of each random plane on
which it lies, and orders the vectors by it; close ones come to lie near each other, and
every vector is compared with a bounded number of followers. The planes go through the mean
of the label, as real vectors often lie in a narrow cone that few planes through the origin
would cut. Equal vectors take part as one, and larger and narrower labels get more passes.
Links of all passes are united to groups. Inside each group the links of every vector are
then counted exactly, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.components import components, merge
from ordermart.llm.storage import read_table, stored

MIN_COSINE = 0.93
#: Passes at least. More passes find more; each costs one copy of the distinct vectors in the shuffle.
PASSES = 12
#: Expected share of found links among pairs that are just close enough and have no other close vectors.
RECALL = 0.95
#: Passes at most. They keep the expected share up to a mean cosine of about 0.7 in a label of 100,000
#: different vectors; in narrower ones most close pairs have other close vectors that join them.
MOST_PASSES = 96
PLANES = 62
NEIGHBOURS = 16
#: Vectors of a group that meet in one task: two blocks.
BLOCK_ROWS = 1000


def unit_rows(column: pa.Array) -> np.ndarray:
    """Lists of equal length as rows of length one, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares stay in range
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def passes_for(vectors: int, least: float, neighbours: int, mean_cosine: float = 0.0) -> int:
    """Passes that find a pair at a cosine of `least` among so many distinct vectors with a chance of RECALL.

    A pass finds it if both lie on the same side of so many first planes that no more than
    `neighbours` vectors share these sides. Seen from the mean of vectors with a `mean_cosine`
    among them, a close pair is further apart."""
    shared = max(0, math.ceil(math.log2(max(vectors, 1) / neighbours)))
    seen = (least - mean_cosine) / (1 - mean_cosine) if mean_cosine < least else 0.0
    found = (1 - math.acos(min(seen, 1.0)) / math.pi) ** shared
    return 1 if found >= RECALL else min(MOST_PASSES, math.ceil(math.log(1 - RECALL) / math.log(1 - found)))


def label_means(vectors: DataFrame, least: float, passes: int, neighbours: int) -> DataFrame:
    """(label, size, mean, passes) for the vectors of each label and length."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _same_size(whole, 1):
                labels, which = np.unique(batch.column(0).to_numpy(), return_inverse=True)
                order = np.argsort(which, kind="stable")
                starts = np.searchsorted(which[order], np.arange(len(labels)))
                sums = np.add.reduceat(unit_rows(batch.column(1))[order], starts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(labels), pa.array(np.full(len(labels), sums.shape[1], np.int32)), pa.array(np.bincount(which)), pa.array(list(sums))],
                    ["label", "size", "n", "total"])

    def finish(parts: pa.Table) -> pa.Table:
        n, mean = sum(parts["n"].to_pylist()), np.sum(parts["total"].to_pylist(), axis=0)
        # The mean over all pairs of different vectors.
        cosine = (mean @ mean - n) / (n * (n - 1)) if n > 1 else 0.0
        turns = max(passes, passes_for(n, least, neighbours, max(cosine, 0.0)))
        return pa.table({"label": parts["label"][:1], "size": parts["size"][:1], "mean": [list(mean / n)], "passes": pa.array([turns], pa.int32())})

    parts = vectors.select("label", "vector").mapInArrow(add, "label long, size int, n long, total array<double>")
    return parts.groupBy("label", "size").applyInArrow(finish, "label long, size int, mean array<double>, passes int")


def _planes(turn: int, size: int) -> np.ndarray:
    return np.random.default_rng([turn, size]).standard_normal((size, PLANES))


def _same_size(batch: pa.RecordBatch, at: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose vectors have one length."""
    sizes = np.diff(batch.column(at).offsets.to_numpy())
    cuts = [0, *(np.flatnonzero(sizes[1:] != sizes[:-1]) + 1).tolist(), len(sizes)]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def close_vectors(vectors: DataFrame, least: float, neighbours: int) -> DataFrame:
    """Links (a, b) between `row`s of (row, label, vector, mean, passes), as few as hold each group together."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worth = 1 << np.arange(PLANES - 1, -1, -1, dtype=np.int64)
        for whole in batches:
            for batch in _same_size(whole, 2):
                unit = unit_rows(batch.column(2))
                unit -= batch.column(3).flatten().to_numpy().reshape(unit.shape)
                passes = batch.column(4).to_numpy()
                for turn in range(passes.max()):
                    on = np.flatnonzero(passes > turn)
                    key = (unit[on] @ _planes(turn, unit.shape[1]) > 0) @ worth
                    own = batch if len(on) == len(batch) else batch.take(pa.array(on))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(key), turn, np.int32)), pa.array(np.full(len(key), unit.shape[1], np.int32)),
                         own.column(1), pa.array(key), own.column(0), own.column(2)],
                        ["turn", "size", "label", "key", "row", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for whole in batches:
            for batch in _same_size(whole, 5):
                group = np.stack([batch.column(i).to_numpy() for i in (0, 1, 2)], axis=1).astype(np.int64)
                row, unit = batch.column(4).to_numpy(), unit_rows(batch.column(5))
                if last is not None and last[2].shape[1] == unit.shape[1]:
                    group, row, unit = (np.concatenate(x) for x in zip(last, (group, row, unit)))
                labels = np.arange(len(row))
                for step in range(1, min(neighbours, len(row) - 1) + 1):
                    near = (group[step:] == group[:-step]).all(1) & (np.einsum("ij,ij->i", unit[step:], unit[:-step]) >= least)
                    at = np.flatnonzero(near)
                    merge(labels, at, at + step)
                moved = np.flatnonzero(labels != np.arange(len(row)))
                last = group[-neighbours:], row[-neighbours:], unit[-neighbours:]
                yield pa.RecordBatch.from_arrays([pa.array(row[moved]), pa.array(row[labels[moved]])], ["a", "b"])

    order = ["turn", "size", "label", "key", "row"]
    projected = vectors.mapInArrow(project, "turn int, size int, label long, key long, row long, vector array<float>".replace(
        "array<float>", vectors.schema["vector"].dataType.simpleString()))
    return projected.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, "a long, b long")


def _link_counts(members: DataFrame, least: float) -> DataFrame:
    """(row, n_links) over all pairs of each component, two blocks of it at a time; a row stands for `copies` vectors."""
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("row"), "blocks").cast("int"))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "row", "copies", "vector")

    def count(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        unit = unit_rows(table.column("vector").chunk(0))
        i, j, block, copies = (table.column(c).to_numpy() for c in ("i", "j", "block", "copies"))
        first, second = np.flatnonzero(block == i), np.flatnonzero(block == j)
        linked, n = unit[first] @ unit[second].T >= least, np.zeros(len(unit), np.int64)
        n[first] += linked @ copies[second]
        if i[0] != j[0]:
            n[second] += copies[first] @ linked
        else:
            n[first] -= np.diagonal(linked)
        return pa.table({"row": table.column("row"), "n": n})

    # Dealt by pairs of blocks; else all pairs of a large group would stay in the task that holds it.
    return met.repartition("component", "i", "j").groupBy("component", "i", "j").applyInArrow(count, "row long, n long").groupBy("row").agg(F.sum("n").alias("n_links"))


def near_vectors(embeddings: DataFrame, least: float = MIN_COSINE, passes: int = PASSES, neighbours: int = NEIGHBOURS) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors with the same label are linked from a cosine of `least` on. n_links counts the
    other vectors of the group that are linked directly, component_id is the smallest
    vec_id of the group, and kept tells whether it is the vector's own. Vectors that are
    null, zero or hold null or non-finite numbers, and those without a label, stand alone.
    Rows that repeat a vec_id are vectors of their own. Other columns are ignored."""
    kind = embeddings.schema["embedding"].dataType.elementType.simpleString()
    rows = stored(embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"),
        F.monotonically_increasing_id().alias("row")), "vectors")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")).cast(kind)))
    fit = F.coalesce(F.col("label").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    usable = rows.filter(fit)
    distinct = stored(usable.groupBy("label", "vector").agg(
        F.min("row").alias("row"), F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")
    means = stored(label_means(distinct, least, passes, neighbours), "label-means")
    placed = distinct.withColumn("size", F.size("vector")).join(means, ["label", "size"]).select("row", "label", "vector", "mean", "passes")
    found = stored(components(close_vectors(placed, least, neighbours)), "vector-groups")
    members = distinct.join(found, distinct["row"] == found["node"]).select("row", "vec_id", "copies", "component", "vector")
    names = members.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    groups = members.select("row", "component").join(names, "component").join(_link_counts(members, least), "row").select(
        "row", "n_links", "component_id")
    # Two hashes stand for a vector, so that it needn't be sent again.
    same = ["label", F.xxhash64("vector").alias("hash"), F.xxhash64(F.lit(1), "vector").alias("hash2")]
    counted = distinct.join(groups, "row", "left").select(
        *same, F.coalesce("n_links", F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    alone = rows.filter(~fit).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return usable.select("vec_id", *same).join(counted, ["label", "hash", "hash2"]).select("vec_id", "n_links", "component_id").unionByName(
        alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Number of close vectors and group of every embedding."""
    return near_vectors(read_table(spark, folder, "embeddings"))
