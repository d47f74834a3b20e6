"""Packing of tokenised documents into sequences of equal length with little padding.

Documents longer than a sequence are cut into full pieces and a rest. The rests are
packed by minimum bin slack: for each sequence a subset-sum search over the lengths still
to place, held as the bits of one number, picks the set that fills it best. As only the
number of rests of each length matters, the search works on a table of at most one row a
length, and one choice serves as many sequences as the counts allow.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.storage import read_table, stored
from ordermart.llm.tokens import encoder

SEQUENCE_TOKENS = 2048
END_TOKEN = 1


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Lengths and how many of each, with the largest sum up to `capacity` among those
    that hold the longest length there is."""
    lengths = sorted((n for n, k in counts.items() if k), reverse=True)
    room = capacity - lengths[0]
    mask, reached, steps = (1 << room + 1) - 1, 1, []
    for length in lengths:
        left, times = min(counts[length] - (length == lengths[0]), room // length), 1
        while left > 0 and not reached >> room & 1:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= reached << length * times & mask
            left -= times
            times *= 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, {lengths[0]: 1}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            chosen[length] = chosen.get(length, 0) + times
    return chosen


def plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Rows (length, rank, copies, sequence, offset): the pieces of a length from this rank
    on fill the sequences from this one on, so many in each, from this offset."""
    counts, rows, sequence = dict(counts), [], 0
    while any(counts.values()):
        chosen = fullest(counts, capacity)
        times, offset = min(counts[n] // k for n, k in chosen.items()), 0
        for length, copies in chosen.items():
            rows.append((length, counts[length], copies, sequence, offset))
            counts[length] -= copies * times
            offset += copies * length
        sequence += times
    table = np.array(rows, dtype=np.int64).reshape(-1, 5)
    # Ranks count from the first piece, while `counts` had what was still to place.
    for length in np.unique(table[:, 0]):
        own = table[:, 0] == length
        table[own, 1] = table[own, 1].max() - table[own, 1]
    return table[np.lexsort((table[:, 1], table[:, 0]))]


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Documents as token ids with an end token, cut at multiples of `capacity`.

    `task` and `place` number the pieces of each length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen, encode = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64), encoder(vocabulary).encode
        end = np.array([END_TOKEN], "<u4").tobytes()
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first in range(0, len(ids), 256):
                rows = []
                for doc, raw in zip(ids[first:first + 256], encode(batch.column(1)[first:first + 256].to_pylist())):
                    raw += end
                    total = len(raw) // 4
                    for start in range(0, total, capacity):
                        piece = raw[4 * start:4 * (start + capacity)]
                        length = len(piece) // 4
                        rows.append((doc, start, length, zlib.crc32(piece), total, task, int(seen[length]), piece if with_ids else None))
                        seen[length] += 1
                *columns, pieces = zip(*rows)
                arrays = [pa.array(c, pa.int64()) for c in columns]
                if with_ids:
                    arrays.append(pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(columns[2])]).astype(np.int32),
                                                           pa.array(np.frombuffer(b"".join(pieces), "<i4"))))
                yield pa.RecordBatch.from_arrays(arrays, names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "place", *["ids"] * with_ids]
    schema = ", ".join(f"{n} {'array<int>' if n == 'ids' else 'long'}" for n in names)
    return documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit(""))).mapInArrow(run, schema)


def packed(documents: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Pieces of all documents with their place in sequences of at most `capacity` tokens.

    Returns doc_id, start (tokens of the document before the piece), length, ids_crc32
    (of the ids as little-endian unsigned 32-bit numbers), doc_tokens (with the end
    token), sequence_id, offset, and with `with_ids` the ids. The vocabulary is a file of
    the tokenizers library, by default byte_bpe_50k.json in the folder that TOKENIZER_DIR
    names. A null or empty text is the end token alone. Repeated rows and rows without a
    doc_id are packed like any others; no rows give no rows; other columns are ignored."""
    spark = documents.sparkSession
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = stored(token_pieces(documents, vocabulary, capacity, with_ids), "token-pieces")
    tasks = stored(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-counts")
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    counts = {r.length: r.n for r in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.sparkContext.broadcast(plan(counts, capacity))
    names = [c for c in pieces.columns if c not in ("task", "place")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = slots.value
        starts = table[:, 0] << 44 | table[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            own = table[np.searchsorted(starts, length << 44 | rank, side="right") - 1]
            turn = rank - own[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(own[:, 3] + turn // own[:, 2]), pa.array(own[:, 4] + turn % own[:, 2] * length)],
                [*names, "sequence_id", "offset"])

    ranked = pieces.join(tasks.select("task", "length", before.alias("before")), ["task", "length"]).select(
        *names, (F.col("before") + F.col("place")).alias("rank"))
    schema = ", ".join(f"{n} {'array<int>' if n == 'ids' else 'long'}" for n in [*names, "sequence_id", "offset"])
    return ranked.mapInArrow(place, schema)


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packed(read_table(spark, folder, "documents"))
