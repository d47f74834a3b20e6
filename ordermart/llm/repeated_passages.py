"""Removal of passages that appear word for word anywhere else in the corpus.

Every text is cut into reference blocks of words that don't overlap, short enough that
any passage of the wanted length holds one whole. Rolling windows of all texts probe the
blocks; only hashes travel for that, sorted and without repeats. A block that occurs a
second time is an anchor, and the windows around it are compared by their own hashes,
which extends each hit to the longest exact repeat.

Texts are dealt to small groups once. What is found about a group comes back in the order
in which the group itself lists its windows, so that one bit a window is enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.storage import read_table, stored
from ordermart.llm.textarrays import SpanHashes, Texts, Words, slices, words

PASSAGE_WORDS = 35
#: Bytes of text in a group, and behind the hashes that meet in one task.
GROUP_BYTES = 2 << 20
BUCKET_BYTES = 8 << 20
_SHORT = (1 << 40) - 1
_HELD = 1 << 21


def _planes(values: np.ndarray) -> bytes:
    """Numbers below 2**40 as five rows of bytes; rows that are mostly zero compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    out = np.zeros((len(planes) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(planes, np.uint8).reshape(5, -1).T
    return out.view("<u8").ravel()


def _repeated(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.unique(values[1:][values[1:] == values[:-1]])


def _in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, place of that in its text, and hash of every window of `size` words."""
    first = np.arange(max(0, len(found.text) - size + 1))
    first = first[found.text[first] == found.text[first + size - 1]]
    begin = np.searchsorted(found.text, found.text[first])
    return first, first - begin, SpanHashes(found.hash, 0xA0761D6478BD642F).of(first, first + size)


def _anchors(texts: DataFrame, block: int, buckets: int) -> DataFrame:
    """(part, owner, block): reference blocks of (part, owner, text) whose words occur a second time."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            own = [np.concatenate(x) for x in zip(*references)]
            own = [x[np.argsort(own[0], kind="stable")] for x in own]
            rolling = np.sort(np.concatenate(hashes))
            new = np.append(True, rolling[1:] != rolling[:-1])[:len(rolling)]
            rows = []
            for values, listed in ((rolling[new], own), (_repeated(rolling), [x[:0] for x in own])):
                cuts, at = (np.searchsorted(v >> np.uint64(40), np.arange(buckets + 1)) for v in (values, listed[0]))
                for i in np.flatnonzero((np.diff(cuts) > 0) | (np.diff(at) > 0)):
                    mine = slice(at[i], at[i + 1])
                    rows.append((i, _planes(np.diff(values[cuts[i]:cuts[i + 1]] & _SHORT, prepend=np.uint64(0))), _planes(listed[0][mine] & _SHORT),
                                 *(x[mine].tobytes() for x in listed[1:])))
            references.clear()
            hashes.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 5])] if rows else
                                              [pa.array([], t) for t in [pa.int32(), *[pa.binary()] * 5]], names)

        hashes, references, held = [], [], 0
        for batch in batches:
            part, owner = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for some in slices(batch.column(2)):
                found = words(some, lower=False)
                first, place, h = _windows(found, block)
                h = (h >> np.uint64(40)) % np.uint64(buckets) << np.uint64(40) | h & np.uint64(_SHORT)
                aligned = place % block == 0
                of = some.first + found.text[first[aligned]]
                hashes.append(h)
                references.append((h[aligned], part[of], owner[of], (place[aligned] // block).astype(np.int32)))
                held += len(h)
                if held > _HELD:
                    yield flush()
                    held = 0
        if hashes:
            yield flush()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling, references = [], []
        for batch in batches:
            for _, probes, values, *own in zip(*(c.to_pylist() for c in batch.columns)):
                rolling.append(np.cumsum(_numbers(probes)))
                references.append((_numbers(values), *(np.frombuffer(x, t) for x, t in zip(own, (np.int32, np.int64, np.int32)))))
        values, *own = (np.concatenate(x) for x in zip(*references))
        hit = _in(values, _repeated(np.concatenate(rolling)))
        yield pa.RecordBatch.from_arrays([pa.array(x[hit]) for x in own], ["part", "owner", "block"])

    names = ["bucket", "probes", "values", "parts", "owners", "blocks"]
    return texts.mapInArrow(probe, "bucket int, probes binary, values binary, parts binary, owners binary, blocks binary").groupBy(
        "bucket").applyInArrow(meet, "part int, owner long, block int")


class _Group:
    """The texts of a group in a fixed order, and their windows around anchors."""

    def __init__(self, texts: pa.Table, anchors: pa.Table, size: int, block: int, buckets: int):
        self.table = texts.sort_by([("owner", "ascending"), ("doc_id", "ascending")]).combine_chunks()
        self.texts: Texts = next(slices(self.table.column("text").chunk(0), 1 << 62))
        self.words = words(self.texts, lower=False)
        owner = self.table.column("owner").to_numpy()[self.words.text]
        place = np.arange(len(owner)) - np.searchsorted(self.words.text, self.words.text)
        name = lambda owner, block: owner.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + block.astype(np.uint64)
        anchor = (place % block == 0) & _in(name(owner, place // block), np.sort(name(
            anchors.column("owner").to_numpy(), anchors.column("block").to_numpy())))
        first, at, hashes = _windows(self.words, size)
        near = anchor[first + -at % block]
        bucket = (hashes[near] >> np.uint64(40)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        self.first, self.hashes = first[near][order], hashes[near][order]
        self.cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))


def without_repeated_passages(documents: DataFrame, size: int = PASSAGE_WORDS) -> DataFrame:
    """doc_id, text, n_words and n_removed of every document.

    Each word inside a window of `size` words that also starts anywhere else, in the same
    document or another, is removed; all windows are judged on the texts as given. Words
    are parted by white space and compared as they are; `text` holds those kept, with one
    space between. A null text has no words. Repeated rows are elsewhere to each other,
    so their long passages all go. Other columns are ignored."""
    block = (size + 1) // 2
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, buckets = total // GROUP_BYTES + 1, total // BUCKET_BYTES + 1
    keyed = texts.withColumn("owner", F.xxhash64("doc_id", "text")).select(
        F.pmod("owner", F.lit(groups)).cast("int").alias("part"), "owner", "doc_id", "text")
    anchors = stored(_anchors(keyed.select("part", "owner", "text"), block, buckets), "anchors")

    def around(own: pa.Table, found: pa.Table) -> pa.Table:
        rows = []
        if len(own):
            group = _Group(own, found, size, block, buckets)
            part = own.column("part")[0].as_py()
            rows = [{"bucket": int(i), "part": part, "hashes": group.hashes[group.cuts[i]:group.cuts[i + 1]].tobytes()}
                    for i in np.flatnonzero(np.diff(group.cuts))]
        return pa.Table.from_pylist(rows, schema=pa.schema([("bucket", pa.int32()), ("part", pa.int32()), ("hashes", pa.binary())]))

    def compare(table: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(h, np.uint64) for h in table.column("hashes").to_pylist()]
        twice = _repeated(np.concatenate(hashes))
        return pa.table({"part": table.column("part"), "bucket": table.column("bucket"),
                         "hits": pa.array([np.packbits(_in(h, twice)).tobytes() for h in hashes], pa.binary())})

    def remove(own: pa.Table, found: pa.Table) -> pa.Table:
        schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])
        if not len(own):
            return schema.empty_table()
        hit = pc.is_valid(found.column("hits"))
        group = _Group(own, found.filter(pc.invert(hit)), size, block, buckets)
        change = np.zeros(len(group.words.text) + 1, np.int64)
        answers = found.filter(hit)
        for i, bits in zip(answers.column("bucket").to_pylist(), answers.column("hits").to_pylist()):
            first = group.first[group.cuts[i]:group.cuts[i + 1]]
            first = first[np.unpackbits(np.frombuffer(bits, np.uint8), count=len(first)) > 0]
            change[first] += 1
            np.subtract.at(change, first + size, 1)
        gone = np.cumsum(change)[:-1] > 0
        n = len(group.texts)
        total, removed = np.bincount(group.words.text, minlength=n), np.bincount(group.words.text[gone], minlength=n)
        ends, kept = np.cumsum(total), []
        for i in range(n):
            listed = group.texts.text(i).split()
            if removed[i]:
                listed = [w for w, g in zip(listed, gone[ends[i] - total[i]:ends[i]].tolist()) if not g]
            kept.append(b" ".join(listed).decode())
        return pa.table([group.table.column("doc_id"), pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())], schema=schema)

    # Both steps group the texts in the same way, so Spark moves them only once.
    dealt = keyed.groupBy("part")
    candidates = dealt.cogroup(anchors.groupBy("part")).applyInArrow(around, "bucket int, part int, hashes binary")
    hits = candidates.groupBy("bucket").applyInArrow(compare, "part int, bucket int, hits binary")
    known = anchors.select("part", "owner", "block", F.lit(None).cast("int").alias("bucket"), F.lit(None).cast("binary").alias("hits")).unionByName(
        hits, allowMissingColumns=True)
    return dealt.cogroup(known.groupBy("part")).applyInArrow(remove, "doc_id long, text string, n_words long, n_removed long")


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many lie in repeated passages, and the SHA-256 of the others."""
    return without_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
