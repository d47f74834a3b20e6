"""Rejection of junk and toxic documents by a scorer that learns from overlapping, unsure labellers.

Simple rules and human labels each vote on some documents of a bounded sample.
Expectation-maximisation estimates how often each voter is right and what each document
probably is. These posterior labels train a linear scorer on hashed word beginnings and
the rules' votes, and the scorer alone then judges every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.storage import read_table
from ordermart.llm.textarrays import WHITE, SpanHashes, Texts, lowered, slices, words

#: Labelled documents that the scorer is fitted on, at most.
SAMPLE_ROWS = 20_000
FEATURE_BITS = 20
_PREFIXES = (4, 5, 6)

#: Common English insults.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")

GOOD, BAD, NONE = 0, 1, 2
#: Rule, and the share of a text from which on it votes against it.
RULES = (("words that end in repeated marks", 0.1), ("words without letters or digits", 0.1),
         ("words equal to the one before", 0.1), ("capital letters among ASCII letters", 0.6), ("insults", 0.0))
_MIN_WORDS = 5
#: Share of good texts that a voter votes against, at most. Without this bound a voter that
#: alone sees one kind of bad text would pass for a wrong one.
_FALSE_ALARMS = 0.002

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_MARK = ~_LETTER & ~WHITE & (np.arange(256) > 32)


def _prefix_hashes(texts: Texts, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    spans = SpanHashes(lowered(texts.data))
    return [spans.of(start, np.minimum(end, start + n)) for n in _PREFIXES]


def _insult_hashes() -> np.ndarray:
    data = np.frombuffer("".join(INSULTS).encode(), np.uint8)
    ends = np.cumsum([len(w) for w in INSULTS])
    return SpanHashes(lowered(data)).of(np.concatenate([[0], ends[:-1]]), ends)


def votes_and_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rules' votes for each text, and (text, feature) of all words and votes against."""
    data, n = texts.data, len(texts)
    found = words(texts)
    total = np.bincount(found.text, minlength=n)
    share = lambda hit: np.bincount(found.text[hit], minlength=n) / np.maximum(total, 1)
    last = data[found.end - 1]
    solid = np.concatenate([[0], np.cumsum(_LETTER[data])])
    same = np.zeros(len(last), dtype=bool)
    same[1:] = (found.hash[1:] == found.hash[:-1]) & (found.text[1:] == found.text[:-1])
    bare = found.end - np.where(_MARK[last], 1, 0)
    insult = np.isin(SpanHashes(lowered(data)).of(found.start, np.maximum(bare, found.start)), _insult_hashes())
    count = lambda of: np.diff(np.concatenate([[0], np.cumsum(of)])[texts.offsets])
    upper = count((data >= 65) & (data <= 90))
    shares = [share(_MARK[last] & (found.end - found.start > 1) & (data[found.end - 2] == last)),
              share(solid[found.end] == solid[found.start]), share(same),
              upper / np.maximum(1, upper + count((data >= 97) & (data <= 122))), share(insult)]
    votes = np.stack([np.where(s > least, BAD, GOOD) for s, (_, least) in zip(shares, RULES)], axis=1)
    votes[total < _MIN_WORDS, :-1] = NONE
    votes[votes[:, -1] == GOOD, -1] = NONE  # other insults exist
    features = [h >> np.uint64(64 - FEATURE_BITS) for h in _prefix_hashes(texts, found.start, found.end)]
    against = np.nonzero(votes == BAD)
    return (votes, np.concatenate([*[found.text] * len(features), against[0]]),
            np.concatenate([*features, against[1]]).astype(np.int64))


def posterior(votes: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """For each row of votes the probability that it is bad, and for each class and voter how it votes."""
    patterns, of, times = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    chosen = patterns[:, :, None] == np.arange(3)
    bad = np.where((patterns == BAD).any(1), 0.9, 0.1)
    for _ in range(rounds):
        weights = np.stack([1 - bad, bad]) * times
        table = np.einsum("cp,pvk->cvk", weights, chosen) + 0.1
        table /= table.sum(2, keepdims=True)
        table[GOOD, :, BAD] = np.minimum(table[GOOD, :, BAD], _FALSE_ALARMS)
        prior = (weights.sum(1) + 1) / (weights.sum() + 2)
        fit = np.log(prior)[:, None] + np.einsum("pvk,cvk->cp", chosen, np.log(table))
        bad = 1 / (1 + np.exp(np.clip(fit[0] - fit[1], -50, 50)))
    return bad[of.ravel()], table


@dataclass
class Scorer:
    weights: np.ndarray
    bias: float

    def score(self, text: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
        """Log odds that each text is bad; a feature counts once a text."""
        use = self.weights[feature] != 0
        pairs = np.unique(text[use] << FEATURE_BITS | feature[use])
        return self.bias + np.bincount(pairs >> FEATURE_BITS, self.weights[pairs & (1 << FEATURE_BITS) - 1], minlength=n)


def trained(ends: np.ndarray, feature: np.ndarray, bad: np.ndarray, steps: int = 300) -> Scorer:
    """Logistic regression on features that clearly go with one kind of text.

    `feature` lists those of all texts, `ends` where each text's begin and end in it."""
    n, size = len(bad), 1 << FEATURE_BITS
    held, against = np.zeros(size), np.zeros(size)
    parts = [(i, min(i + 500, n)) for i in range(0, n, 500)]  # counted in parts, for the memory
    for i, j in parts:
        own = feature[ends[i]:ends[j]]
        held += np.bincount(own, minlength=size)
        against += np.bincount(own, np.repeat(bad[i:j], np.diff(ends[i:j + 1])), minlength=size)
    base = np.clip(bad.mean(), 0.01, 0.99)
    rate = np.clip(against / np.maximum(held, 1), 1e-6, 1 - 1e-6)
    gain = held * (rate * np.log(rate / base) + (1 - rate) * np.log((1 - rate) / (1 - base)))
    use = (gain > 12) & (rate > base)
    use[:len(RULES)] |= held[:len(RULES)] > 0
    text = np.concatenate([np.repeat(np.arange(i, j), np.diff(ends[i:j + 1]))[use[feature[ends[i]:ends[j]]]] for i, j in parts])
    feature = feature[use[feature]]
    weights, bias, speed = np.zeros(size), np.log(base / (1 - base)), np.full(size, 1e-8)
    for _ in range(steps):
        off = 1 / (1 + np.exp(-(bias + np.bincount(text, weights[feature], minlength=n)))) - bad
        slope = np.bincount(feature, off[text], minlength=size) + 0.05 * weights
        speed += slope**2
        weights -= 0.5 * slope / np.sqrt(speed)
        bias -= off.mean()
    return Scorer(weights.astype(np.float32), float(bias))


def fitted(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Scorer:
    """A scorer from at most `sample_rows` labelled documents, chosen by a hash of their ids.

    `labels` has doc_id, quality (0: junk) and toxic (1: toxic); nulls are no vote. Without
    labelled documents the scorer knows nothing and accepts all."""
    votes = labels.groupBy(F.col("doc_id").cast("long").alias("_labelled")).agg(
        F.min("quality").alias("_quality"), F.max("toxic").alias("_toxic")).filter("_labelled is not null")
    chosen = votes.orderBy(F.xxhash64("_labelled"), "_labelled").limit(sample_rows)  # so it may be broadcast
    sample = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(
        F.broadcast(chosen), F.col("doc_id") == F.col("_labelled")).select("text", "_quality", "_toxic")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            human = [batch.column(i).cast(pa.float64()).to_numpy(zero_copy_only=False) for i in (1, 2)]
            human = np.stack([np.select([np.isnan(h), h == against], [NONE, BAD], GOOD) for h, against in zip(human, (0, 1))], axis=1)
            for texts in slices(batch.column(0)):
                votes, text, feature = votes_and_features(texts)
                pairs = np.unique(text << FEATURE_BITS | feature)
                ends = np.searchsorted(pairs, np.arange(1, len(texts) + 1) << FEATURE_BITS)
                votes = np.concatenate([votes, human[texts.first:texts.first + len(texts)]], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v.astype(np.int8).tobytes() for v in votes]),
                     pa.array([p.astype("<i4").tobytes() for p in np.split(pairs & (1 << FEATURE_BITS) - 1, ends[:-1])])],
                    ["votes", "features"])

    # Copies teach nothing new.
    rows = sample.mapInArrow(run, "votes binary, features binary").distinct().orderBy("features", "votes").toArrow().combine_chunks()
    if not len(rows):
        return Scorer(np.zeros(1 << FEATURE_BITS, np.float32), -1.0)
    bad, _ = posterior(np.stack([np.frombuffer(v, np.int8) for v in rows["votes"].to_pylist()]))
    features = rows["features"].chunk(0)
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(features).to_numpy())]) // 4
    first = np.frombuffer(features.buffers()[1], np.int32)[features.offset]
    return trained(ends, np.frombuffer(features.buffers()[2], "<i4", offset=first, count=ends[-1]), bad)


def scored(documents: DataFrame, scorer: Scorer, keep_text: bool = True) -> DataFrame:
    """The documents and `badness`, the log odds that one is junk or toxic.

    A null or empty text has nothing against it. Every row is judged by its text alone.
    An input column `badness` is replaced; with `keep_text` off, the text is left out."""
    documents = documents.drop("badness")
    names = documents.columns
    at, kept = names.index("text"), [i for i, c in enumerate(names) if keep_text or c != "text"]
    shared = documents.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(*votes_and_features(t)[1:], len(t)) for t in slices(batch.column(at))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                [*(names[i] for i in kept), "badness"])

    return documents.mapInArrow(run, T.StructType([*(documents.schema.fields[i] for i in kept), T.StructField("badness", T.DoubleType())]))


def accepted(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents that are more likely fit for use than not."""
    return scored(documents, fitted(documents, labels, sample_rows)).filter("badness <= 0").drop("badness")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the log odds that it is junk or toxic, and whether it is accepted."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scorer = fitted(documents, read_table(spark, folder, "labels"))
    return scored(documents, scorer, keep_text=False).withColumn("accepted", F.col("badness") <= 0)
