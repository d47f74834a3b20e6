"""Removal of lines that another document of the corpus already has.

A first scan notes line hashes in two Bloom filters: one for hashes seen once, one for
those seen again. The second filter has a fixed size and goes to all tasks. A second scan
sends only lines that hit it to an exact count, which also finds the first document
holding each line. A fuller filter only means more suspects: results stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.storage import read_table, stored, unused
from ordermart.llm.textarrays import Lines, Texts, lines, slices

MIN_CHARACTERS = 10
#: Bits of a filter; the one that is broadcast takes an eighth of this in bytes.
FILTER_BITS = 1 << 26
_PART_BITS = 1 << 18
_NO_ID = 2**63 - 1


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two bits of the filter for every hash."""
    return np.concatenate([hashes >> np.uint64(8), hashes >> np.uint64(36)]) & np.uint64(bits - 1)


def _held(texts: Texts, least: int) -> tuple[Lines, np.ndarray]:
    """Lines of the texts, and the positions of the first of each long enough line of a text."""
    found = lines(texts)
    long = np.flatnonzero(found.length >= least)
    order = long[np.lexsort((found.hash[long], found.text[long]))]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (found.hash[order][1:] != found.hash[order][:-1]) | (found.text[order][1:] != found.text[order][:-1])
    return found, order[new]


def seen_again(documents: DataFrame, least: int = MIN_CHARACTERS, bits: int = FILTER_BITS) -> np.ndarray:
    """The filter of line hashes that more than one document may have, as packed bits."""

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            for texts in slices(batch.column(0)):
                found, own = _held(texts, least)
                at, times = np.unique(_places(found.hash[own], bits), return_counts=True)
                for places, to in ((at[times > 1], again), (at, None)):
                    byte, mask = (places >> np.uint64(3)).astype(np.int64), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8)
                    if to is None:
                        known = (once[byte] & mask) > 0
                        np.bitwise_or.at(again, byte[known], mask[known])
                        to = once
                    np.bitwise_or.at(to, byte, mask)
        size = _PART_BITS // 8
        used = [i for i in range(0, bits // 8, size) if once[i:i + size].any()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([i // size for i in used], pa.int32()), pa.array([once[i:i + size].tobytes() for i in used], pa.binary()),
             pa.array([again[i:i + size].tobytes() for i in used], pa.binary())], ["part", "once", "again"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again, part = np.zeros(_PART_BITS // 8, np.uint8), np.zeros(_PART_BITS // 8, np.uint8), None
        for batch in batches:
            for part, a, b in zip(*(c.to_pylist() for c in batch.columns)):
                a = np.frombuffer(a, np.uint8)
                again |= np.frombuffer(b, np.uint8) | (once & a)
                once |= a
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([again.tobytes()])], ["part", "again"])

    parts = documents.select(F.col("text").cast("string")).mapInArrow(note, "part int, once binary, again binary")
    merged = parts.groupBy("part").applyInArrow(merge, "part int, again binary")
    whole = np.zeros(bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        whole[row.part * (_PART_BITS // 8):(row.part + 1) * (_PART_BITS // 8)] = np.frombuffer(row.again, np.uint8)
    return whole


def repeated_lines(documents: DataFrame, least: int = MIN_CHARACTERS, bits: int = FILTER_BITS) -> DataFrame:
    """(doc_id, hashes): for each document the lines that a document with a smaller id holds."""
    again = documents.sparkSession.sparkContext.broadcast(seen_again(documents, least, bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = again.value
        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            for texts in slices(batch.column(1)):
                found, own = _held(texts, least)
                places = _places(found.hash[own], bits)
                hit = (full[(places >> np.uint64(3)).astype(np.int64)] >> (places & np.uint64(7)).astype(np.uint8) & 1 > 0)
                own = own[hit.reshape(2, -1).all(0)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[texts.first + found.text[own]]), pa.array(found.hash[own].view(np.int64)),
                     pa.array(found.check[own].view(np.int64))], ["id", "hash", "other"])

    held = stored(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                  .mapInArrow(suspects, "id long, hash long, other long"), "repeated-lines")
    # A table of its own, so that the join can split the rows of a very common line over tasks.
    first = stored(held.groupBy("hash", "other").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                   .filter("first < last"), "first-holders")
    return held.join(first, ["hash", "other"]).filter("id > first").groupBy("id").agg(
        F.collect_set("hash").alias("hashes"))


def without_repeated_lines(documents: DataFrame, least: int = MIN_CHARACTERS, bits: int = FILTER_BITS) -> DataFrame:
    """The documents with changed texts, and n_lines (before) and n_dropped (longs).

    Lines are equal when they are so without white space at both ends and with A-Z in
    lower case. One of at least `least` characters that several doc_ids hold stays only
    in the smallest of them, there with all its copies; shorter lines always stay. A null
    or empty text is one empty line and comes back as it was. Rows that repeat a doc_id
    count as one document; rows without doc_id count together as one behind all others.
    An input column n_lines or n_dropped is replaced; all other columns stay."""
    documents = documents.drop("n_lines", "n_dropped")
    names = documents.columns
    at = names.index("text")
    owner, hashes = unused(documents, "_owner"), unused(documents, "_hashes")
    spare = repeated_lines(documents, least, bits).withColumnsRenamed({"id": owner, "hashes": hashes})
    joined = documents.join(spare, F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)) == F.col(owner), "left")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(at)):
                part = batch.slice(texts.first, len(texts))
                late, columns = part.column(len(names)), part.columns[:len(names)]
                found = lines(texts)
                total, gone = np.bincount(found.text, minlength=len(texts)), np.zeros(len(texts), np.int64)
                ends, changed = np.cumsum(total), {}
                for i in np.flatnonzero(late.is_valid().to_numpy(zero_copy_only=False)):
                    own = slice(ends[i] - total[i], ends[i])
                    listed = np.array(late[i].as_py(), np.int64).view(np.uint64)
                    out = np.isin(found.hash[own], listed) & (found.length[own] >= least)
                    gone[i] = out.sum()
                    if gone[i]:
                        changed[i] = b"\n".join(texts.data[a:b].tobytes() for a, b in zip(found.start[own][~out], found.end[own][~out])).decode()
                if changed:
                    columns[at] = pa.array([changed.get(i, text) for i, text in enumerate(columns[at].to_pylist())], pa.string())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(total, pa.int64()), pa.array(gone)], [*names, "n_lines", "n_dropped"])

    schema = T.StructType([*documents.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    return joined.select(*(documents[c] for c in names), hashes).mapInArrow(drop, schema)


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many went, and the SHA-256 of what is left."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
