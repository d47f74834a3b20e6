"""Finding passages of a benchmark in documents.

All windows of the benchmark's words, in normal form, make one Aho-Corasick automaton, in
which every different word is a pair of characters. Each text is brought to the same form and read
once; hits are mapped back to places in the original text. A benchmark too large for one
automaton is taken in blocks.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.storage import read_table
from ordermart.llm.textarrays import slices

WINDOW_WORDS = 10
#: Windows in one automaton, at most. They take about 300 MB in every Python worker.
BLOCK_WINDOWS = 250_000
#: Digits, lower-case letters and all bytes of other characters stand for themselves; the rest parts words.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL).split()


class Windows:
    """The windows of some benchmark items, given by their words, and the automaton that finds them."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], size: int):
        # First and second characters come from ranges of their own, so a match never starts within a word. With one
        # character a word, the automaton would look through all words at its root.
        known = dict.fromkeys(word for _, words in items for word in words)
        base = math.isqrt(len(known)) + 1
        self.codes = {word: chr(1 + n // base) + chr(1 + base + n % base) for n, word in enumerate(known)}
        owners: dict[str, set[str]] = {}
        for item, words in items:
            coded = "".join(map(self.codes.get, words))
            for i in range(max(1, len(words) - size + 1) if words else 0):
                owners.setdefault(coded[2 * i:2 * (i + size)], set()).update([item] if item is not None else [])
        self.entries = [(key, sorted(own)) for key, own in owners.items()]
        self._automaton = None

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}

    def hits(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """(last character, entry) of each window among the words; each task builds the automaton once."""
        if not self.entries:
            return iter(())
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for i, (key, _) in enumerate(self.entries):
                self._automaton.add_word(key, i)
            self._automaton.make_automaton()
        return self._automaton.iter("".join(map(self.codes.get, words, repeat("\0\0"))))


def _runs(hit: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def search(text: bytes, windows: Windows) -> tuple[int, list[tuple[int, int]], list[str]]:
    """Number of words, runs of hit words, and ids of the items found."""
    words = normal_words(text)
    change = np.zeros(len(words) + 1, np.int64)
    items: set[str] = set()
    for last, entry in windows.hits(words):
        key, own = windows.entries[entry]
        end = (last + 1) // 2
        change[end - len(key) // 2] += 1
        change[end] -= 1
        items.update(own)
    return len(words), _runs(np.cumsum(change)[:-1] > 0), sorted(items)


def _places(text: bytes, runs: list[tuple[int, int]]) -> list[dict]:
    """Runs of words as ranges of characters of the original text."""
    if not runs:
        return []
    at = [m.span() for m in _WORD.finditer(text)]
    count = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return [{"start": int(count[at[a][0]]), "end": int(count[at[b - 1][1]]), "words": b - a, "first_word": a} for a, b in runs]


_RESULT = pa.schema([
    ("n_words", pa.int64()), ("n_hit", pa.int64()),
    ("passages", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("words", pa.int64()), ("first_word", pa.int64())]))),
    ("item_ids", pa.list_(pa.string()))])


def _blocks(benchmark: DataFrame, size: int) -> Iterator[Windows]:
    """Automata of at most BLOCK_WINDOWS windows each; a long item can take several."""
    block, room = [], BLOCK_WINDOWS
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).filter(
            "text is not null").toLocalIterator():
        words, first = normal_words(row.text.encode()), 0
        while first < max(1, len(words) - size + 1):
            if not room:
                yield Windows(block, size)
                block, room = [], BLOCK_WINDOWS
            part = words[first:first + room + size - 1]
            block.append((row.item_id, part))
            first, room = first + room, room - max(1, len(part) - size + 1)
    yield Windows(block, size)


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """All columns of the documents, and n_words, n_hit, passages and item_ids.

    A passage is a run of words inside windows of `size` words that an item also has;
    items with fewer words are one window. `passages` gives their range in characters
    of the text, end exclusive. Words are runs of digits, letters and characters beyond
    ASCII, A-Z in lower case. Null texts have no words; an item without words is never
    found; an item without item_id marks words but isn't listed. Every row stands for
    itself, repeated or not. Input columns with these names are replaced."""
    documents = documents.drop(*_RESULT.names)
    names = documents.columns
    at = names.index("text")
    context = documents.sparkSession.sparkContext
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema),
                        "n_words long, n_hit long, item_ids array<string>",
                        "passages array<struct<start: long, end: long, words: long, first_word: long>>"])

    def scan(found: DataFrame, windows: Windows, merge: bool) -> DataFrame:
        shared = context.broadcast(windows)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for part in slices(batch.column(at)):
                    for i in range(len(part)):
                        text = part.text(i)
                        n, runs, items = search(text, shared.value)
                        if merge:
                            before = {c: batch.column(len(names) + k)[part.first + i].as_py() for k, c in enumerate(("n_words", "n_hit", "item_ids", "passages"))}
                            hit = np.zeros(n, dtype=bool)
                            for a, b in [*runs, *((p["first_word"], p["first_word"] + p["words"]) for p in before["passages"])]:
                                hit[a:b] = True
                            runs, items = _runs(hit), sorted({*items, *before["item_ids"]})
                        rows.append({"n_words": n, "n_hit": sum(b - a for a, b in runs), "passages": _places(text, runs), "item_ids": items})
                new = pa.RecordBatch.from_pylist(rows, schema=_RESULT)
                order = ("n_words", "n_hit", "item_ids", "passages")
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], *(new.column(c) for c in order)], [*names, *order])

        return found.mapInArrow(run, schema)

    blocks = enumerate(_blocks(benchmark, size))
    return reduce(lambda found, block: scan(found, block[1], block[0] > 0), blocks, documents)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and of which items."""
    found = benchmark_passages(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
