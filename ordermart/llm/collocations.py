"""Phrases whose words stand together far more often than chance would have it.

A phrase is judged by its weakest cut: how often it occurs against what the counts of the
two parts would give. Phrases grow word by word from their first one. No phrase scores
more than its first word allows (1000 * words of the language / count of that word), so
first words are opened in the order of this bound, rare ones first, and growth ends once
no closed word can still reach the last place of its language. Every pass over the texts
grows one set of phrases and takes down what is needed to judge those found before; both
sets have a fixed most size, as a phrase with f occurrences has at most f / `least`
frequent continuations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.storage import read_table, stored
from ordermart.llm.textarrays import SpanHashes, Texts, lowered, mixed, slices

TOP = 2000
LEAST = 100
LONGEST = 5
#: Frequent continuations that a pass can find at most among those of newly opened words.
ROOM = 1 << 22
#: First words of up to so many times the count are opened together.
STEP = 16
#: Bytes of words that are counted together in a task.
_TOGETHER = 1 << 23

_INSIDE, _WHITE, _BREAK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _WHITE
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK
_ENDS = np.iinfo(np.int64)

_COUNTED = ("size int, phrase long, detail boolean, times long, lang_key long, before_least long, before_most long, "
            "after_least long, after_most long, firsts array<long>, rests array<long>")


def _coded(texts: Texts, lang_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts as numbers: a hash for every word, different in every language, and 0 at the end of
    every piece and text. Also the text of each number and the bytes where words start and end."""
    kind = _KIND[texts.data]
    inside = np.concatenate([[False], kind == _INSIDE, [False]])
    edge = np.zeros(len(kind) + 1, bool)
    edge[texts.offsets] = True  # a word ends where its text does
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    owner = np.searchsorted(texts.offsets, start, side="right") - 1
    words = np.maximum(mixed(SpanHashes(lowered(texts.data)).of(start, end) + lang_keys[owner].view(np.uint64)), np.uint64(1))
    breaks = np.searchsorted(np.flatnonzero(kind == _BREAK), start)
    last = np.flatnonzero(np.append((np.diff(owner) != 0) | (np.diff(breaks) != 0), len(start) > 0)) + 1
    put = lambda into, what: np.insert(into, last, what)
    return put(words, 0), put(owner, owner[last - 1]), put(start, 0), put(end, 0)


def coded_texts(documents: DataFrame) -> DataFrame:
    """(lang_key, words): the words of every text as 64-bit hashes, in bytes."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for texts in slices(batch.column(1), _TOGETHER // 4):
                own = keys[texts.first:texts.first + len(texts)]
                codes, owner, *_ = _coded(texts, own)
                ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int64) * 8
                words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(codes)])
                yield pa.RecordBatch.from_arrays([pa.array(own), words.cast(pa.binary())], ["lang_key", "words"])

    return documents.mapInArrow(code, "lang_key long, words binary")


class Phrases:
    """The coded words of some texts, and the hash of any run of them."""

    def __init__(self, texts: Texts, lang_keys: np.ndarray):
        self.words = texts.data.view(np.uint64)
        self.ends, self.lang_keys = texts.offsets // 8, lang_keys
        self.runs = SpanHashes(self.words)
        self.breaks = np.zeros(len(self.words) + 1, np.int32)
        np.cumsum(self.words == 0, out=self.breaks[1:])

    def __len__(self) -> int:
        return len(self.words)

    def languages(self, at: np.ndarray) -> np.ndarray:
        return self.lang_keys[np.searchsorted(self.ends, at, side="right") - 1]

    def hashes(self, at: np.ndarray, size: int) -> np.ndarray:
        """Hash of the `size` words from each place on."""
        return self.words[at] if size == 1 else self.runs.of(at, at + size)

    def all_hashes(self, size: int) -> np.ndarray:
        """Hash of the `size` words from every place on, whole or not."""
        return self.words if size == 1 else self.runs.of_all(size)

    def whole(self, at: np.ndarray, size: int) -> np.ndarray:
        """The places from which `size` words stand in one piece."""
        at = at[at + size <= len(self)]
        return at[self.breaks[at] == self.breaks[at + size]]


class Among:
    """Quick test of many hashes against a sorted list; most others fail by a table of their first bits."""

    def __init__(self, listed: np.ndarray):
        self.listed = listed
        bits = max(8, int(len(listed)).bit_length() + 3)
        self.shift = np.uint64(64 - bits)
        self.table = np.zeros(1 << bits, bool)
        self.table[(listed >> self.shift).astype(np.int64)] = True

    def held(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of the hashes that are in the list."""
        near = np.flatnonzero(self.table[(hashes >> self.shift).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.listed, hashes[near]), len(self.listed) - 1)
        return near[self.listed[at] == hashes[near]]


def _neighbours(found: Phrases, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and most hash of the word at each place; no word there (0) differs from all words."""
    words = found.words[at].view(np.int64)
    return np.where(words != 0, words, _ENDS.min), np.where(words != 0, words, _ENDS.max)


def _detailed(found: Phrases, at: np.ndarray, hashes: np.ndarray, size: int) -> dict:
    """One row for every phrase: times, neighbours, and the hashes of its parts at every cut."""
    order = np.argsort(hashes)
    at, hashes = at[order], hashes[order]
    new = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    # The last number is a 0, so one before the first word and one behind the last are 0 too.
    before, after = _neighbours(found, at - 1), _neighbours(found, at + size)
    one = at[new]
    parts = lambda of: np.stack([of(k) for k in range(1, size)], 1).view(np.int64)
    return {"phrase": hashes[new].view(np.int64), "times": np.diff(np.append(new, len(at))), "lang_key": found.languages(one),
            "before_least": np.minimum.reduceat(before[0], new), "before_most": np.maximum.reduceat(before[1], new),
            "after_least": np.minimum.reduceat(after[0], new), "after_most": np.maximum.reduceat(after[1], new),
            "firsts": parts(lambda k: found.hashes(one, k)), "rests": parts(lambda k: found.hashes(one + k, size - k))}


def _batch(size: int, detail: bool, columns: dict) -> pa.RecordBatch:
    """Rows of the common form of all counts; columns that are not given are null."""
    n = len(columns["phrase"])
    arrays = [pa.array(np.full(n, size, np.int32)), pa.array(columns["phrase"]), pa.array(np.full(n, detail)), pa.array(columns["times"])]
    for name in ("lang_key", "before_least", "before_most", "after_least", "after_most"):
        arrays.append(pa.array(columns[name]) if name in columns else pa.nulls(n, pa.int64()))
    for name in ("firsts", "rests"):
        if name in columns:
            wide = columns[name]
            steps = pa.array(np.arange(n + 1, dtype=np.int32) * wide.shape[1])
            arrays.append(pa.ListArray.from_arrays(steps, pa.array(wide.ravel())))
        else:
            arrays.append(pa.nulls(n, pa.list_(pa.int64())))
    return pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in _COUNTED.split(", ")])


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[Phrases]:
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for texts in slices(batch.column(1), _TOGETHER):
            if len(texts.data):
                yield Phrases(texts, keys[texts.first:texts.first + len(texts)])


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang_key, phrase, times) of every word; the row with a null phrase counts all words of the language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _phrases(batches):
            words, at, times = np.unique(found.words, return_index=True, return_counts=True)
            words, at, times = words[1:], at[1:], times[1:]  # without the 0
            keys = found.languages(at)
            langs, which = np.unique(keys, return_inverse=True)
            totals = np.bincount(which, times, len(langs)).astype(np.int64)
            phrase = pa.array(np.append(words.view(np.int64), langs), mask=np.append(np.zeros(len(words), bool), np.ones(len(langs), bool)))
            yield pa.RecordBatch.from_arrays([pa.array(np.append(keys, langs)), phrase, pa.array(np.append(times, totals))],
                                             ["lang_key", "phrase", "times"])

    rows = texts.mapInArrow(count, "lang_key long, phrase long, times long")
    return rows.groupBy("lang_key", "phrase").agg(F.sum("times").alias("times"))


def phrase_counts(texts: DataFrame, grow: dict[int, np.ndarray], want: dict[int, np.ndarray], least: int) -> DataFrame:
    """Frequent phrases of one word more than those in `grow`, and all about those in `want`.

    Both hold sorted hashes by number of words."""
    sets = texts.sparkSession.sparkContext.broadcast((grow, want))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        growing, wanted = ({size: Among(listed) for size, listed in found.items()} for found in sets.value)
        for found in _phrases(batches):
            for size in growing.keys() | wanted.keys():
                hashes = found.all_hashes(size)
                if size in growing:
                    at = found.whole(growing[size].held(hashes), size + 1)
                    phrases, times = np.unique(found.hashes(at, size + 1), return_counts=True)
                    yield _batch(size + 1, False, {"phrase": phrases.view(np.int64), "times": times})
                if size in wanted:
                    at = found.whole(wanted[size].held(hashes), size)
                    if len(at):
                        yield _batch(size, True, _detailed(found, at, hashes[at], size))

    rows = texts.mapInArrow(count, _COUNTED)
    kept = lambda name, how: how(name).alias(name)
    return rows.groupBy("phrase", "size", "detail").agg(
        F.sum("times").alias("times"), kept("lang_key", F.max), kept("before_least", F.min), kept("before_most", F.max),
        kept("after_least", F.min), kept("after_most", F.max),
        # All rows of a phrase hold the same parts.
        *[F.max(F.get(name, F.lit(k))).alias(f"{name}_{k}") for name in ("firsts", "rests") for k in range(LONGEST - 1)],
    ).filter(F.col("times") >= least)


def _score(first: Column, rest: Column) -> Column:
    """1000 * a * n / (l * r) rounded down; decimals hold the products whole."""
    whole = lambda c: c.cast("decimal(19,0)")
    above = F.lit(1000).cast("decimal(4,0)") * whole(F.col("a")) * whole(F.col("n"))
    return F.call_function("div", above, whole(first) * whole(rest)).cast("long")


def judged(found: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """The phrases with n, the cut that counts (l, r), its score, and the parts still to be counted.

    A part that isn't counted yet occurs at least as often as the phrase, which gives an
    upper bound of the score."""
    found = found.dropDuplicates(["phrase"])  # a part can have been counted before the phrase was found
    counts = words.select("phrase", "times").unionByName(found.select("phrase", "times"))
    cuts = F.filter(F.array(*[F.struct(F.lit(k + 1).alias("k"), F.col(f"firsts_{k}").alias("first"), F.col(f"rests_{k}").alias("rest"))
                              for k in range(LONGEST - 1)]), lambda c: c["first"].isNotNull())
    each = found.join(totals, "lang_key").select("lang_key", "phrase", "size", F.col("times").alias("a"), "n", "kept", F.inline(cuts))
    each = each.join(counts.select(F.col("phrase").alias("first"), F.col("times").alias("l")), "first", "left")
    each = each.join(counts.select(F.col("phrase").alias("rest"), F.col("times").alias("r")), "rest", "left")
    scored = each.withColumn("score", _score(F.coalesce("l", "a"), F.coalesce("r", "a")))
    open_ = F.array_compact(F.array(F.when(F.col("l").isNull(), F.struct(F.col("k").alias("size"), F.col("first").alias("phrase"))),
                                    F.when(F.col("r").isNull(), F.struct((F.col("size") - F.col("k")).alias("size"), F.col("rest").alias("phrase")))))
    best = scored.groupBy("lang_key", "phrase", "size", "a", "n", "kept").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.flatten(F.collect_list(open_)).alias("open"))
    return best.select("lang_key", "phrase", "size", "a", "n", "kept", "cut.score", "cut.l", "cut.r", "open")


def last_places(judged_phrases: DataFrame, top: int) -> DataFrame:
    """(lang_key, last): the score at place `top` of every language that has so many settled phrases."""
    order = Window.partitionBy("lang_key").orderBy(F.col("score").desc())
    settled = judged_phrases.filter("kept and size(open) = 0").select("lang_key", "score").withColumn("place", F.row_number().over(order))
    return settled.filter(F.col("place") <= top).groupBy("lang_key").agg(
        F.min("score").alias("last"), F.max("place").alias("places")).filter(F.col("places") == top).drop("places")


def _by_size(rows: DataFrame) -> dict[int, np.ndarray]:
    """Sorted hashes by number of words, of a table with columns size and phrase."""
    got = rows.select("size", "phrase").toArrow()
    sizes, phrases = got["size"].to_numpy(), got["phrase"].to_numpy().view(np.uint64)
    return {int(s): np.unique(phrases[sizes == s]) for s in np.unique(sizes)}


def _openings(words: DataFrame, least: int, room: int) -> list[Column]:
    """Conditions that choose first words to open together: up to STEP times the count, and no more
    than `room` frequent continuations. Rare words, whose phrases can score most, come first."""
    step = F.floor(F.log2(F.col("times") / least)).cast("int")
    weights = {r[0]: r[1] for r in words.groupBy(step).agg(F.sum(F.floor(F.col("times") / least))).collect()}
    out, low, weight = [], 0, 0
    for high in range(max(weights, default=-1) + 1):
        weight += weights.get(high, 0)
        full = weight + weights.get(high + 1, 0) > room
        if full or 2 ** (high + 1 - low) >= STEP or high == max(weights):
            slices_ = -(-weight // room) or 1
            out += [step.between(low, high) & (F.pmod(F.xxhash64("phrase"), F.lit(slices_)) == i) for i in range(slices_)]
            low, weight = high + 1, 0
    return out


def collocations(documents: DataFrame, top: int = TOP, least: int = LEAST, longest: int = LONGEST, room: int = ROOM) -> DataFrame:
    """The first `top` phrases of every language: lang, rank, phrase, a, l, r, n, score.

    Texts are cut at `.,;:!?` and line ends, and words at blanks and tabs; A-Z count as lower
    case. A phrase has 2 to `longest` (5 at most) words and occurs `a` >= `least` times. One that
    always has the same word before it, or the same word behind it, is part of a longer phrase as
    frequent and doesn't count. l and r are the counts of its parts at the cut with the lowest
    score, the first of equal ones, and n all words of the language. Equal scores rank by a, then
    by phrase in byte order. A null text has no words, a null language is `und`, repeated rows
    count each, and no frequent phrase gives no row. Other columns don't matter."""
    if not 2 <= longest <= LONGEST:
        raise ValueError(f"phrases have 2 to {LONGEST} words")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    named = documents.select(F.xxhash64(lang).alias("lang_key"), F.col("text").cast("string"), lang.alias("lang"))
    texts = stored(coded_texts(named.select("lang_key", "text")), "coded-texts")
    counted = stored(word_counts(texts).filter((F.col("times") >= least) | F.col("phrase").isNull()), "word-counts")
    words, totals = counted.filter("phrase is not null"), counted.filter("phrase is null").select("lang_key", F.col("times").alias("n"))
    found = judged_now = last = None
    waiting, grow, want = _openings(words, least, room), {}, {}
    while waiting or grow or want:
        if waiting:
            opened = words.filter(waiting.pop(0))
            if last is not None:
                bound = F.floor(F.lit(1000) * (F.col("n") / F.col("times"))) + 1
                opened = opened.join(totals, "lang_key").join(last, "lang_key", "left").filter((bound >= F.col("last")) | F.col("last").isNull())
            grow |= _by_size(opened.withColumn("size", F.lit(1)))
        if grow or want:
            now = stored(phrase_counts(texts, grow, want, least), "phrase-counts")
            if want:
                one_way = (F.col("before_least") == F.col("before_most")) | (F.col("after_least") == F.col("after_most"))
                detailed = now.filter("detail").withColumn("kept", ~one_way | (F.col("size") == longest))
                found = detailed if found is None else found.unionByName(detailed)
            want = _by_size(now.filter("not detail"))
            grow = {size: phrases for size, phrases in want.items() if size < longest}
        if found is not None and (waiting or not want):
            judged_now = stored(judged(found, words, totals), "judged-phrases")
            last = stored(last_places(judged_now, top), "last-places")
            if not want:  # parts matter only where the phrase can still reach the last place
                want = _by_size(judged_now.join(last, "lang_key", "left").filter("last is null or score >= last").select(F.inline("open")))
    if judged_now is None:
        return documents.sparkSession.createDataFrame(
            [], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    placed = judged_now.join(last, "lang_key", "left").filter("kept and size(open) = 0 and (last is null or score >= last)")
    spelled = placed.join(phrase_texts(named.select("lang_key", "text"), _by_size(placed)), "phrase").join(
        named.select("lang_key", "lang").distinct(), "lang_key")
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), F.col("words").asc())
    return spelled.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top).select(
        "lang", "rank", F.col("words").alias("phrase"), "a", "l", "r", "n", "score")


def phrase_texts(documents: DataFrame, want: dict[int, np.ndarray]) -> DataFrame:
    """(phrase, words) of the phrases in `want`, in lower case and joined by blanks."""
    sets = documents.sparkSession.sparkContext.broadcast(want)
    lower = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, known = {size: Among(listed) for size, listed in sets.value.items()}, set()
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for texts in slices(batch.column(1), _TOGETHER // 4):
                codes, _, starts, ends = _coded(texts, keys[texts.first:texts.first + len(texts)])
                found = Phrases(Texts(0, codes.view(np.uint8), np.array([0, len(codes) * 8])), keys)
                new = {}
                for size, among in wanted.items():
                    hashes = found.all_hashes(size)
                    at = found.whole(among.held(hashes), size)
                    for phrase, i in zip(*(x.tolist() for x in np.unique(hashes[at].view(np.int64), return_index=True))):
                        if phrase not in known:
                            own = slice(at[i], at[i] + size)
                            new[phrase] = b" ".join(texts.data[a:b].tobytes() for a, b in zip(starts[own], ends[own])).translate(lower).decode()
                known |= new.keys()
                yield pa.RecordBatch.from_arrays([pa.array(new.keys(), pa.int64()), pa.array(new.values(), pa.string())], ["phrase", "words"])

    return documents.mapInArrow(spell, "phrase long, words string").distinct()


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words most belong together, over all documents."""
    return collocations(read_table(spark, folder, "documents").select("lang", "text"))
