"""Likelihood of texts under a hidden Markov model of the corpus's words.

Hidden states emit symbols: frequent words are symbols of their own, all others share one
with words of the same ending. Within such a symbol a word is as likely as it is frequent,
so the model covers the whole vocabulary. Baum-Welch rounds run over all training texts;
each task sends expected counts, a row a symbol. A text's score multiplies the chances of
its parts by the forward recursion, scaled at every step, over its whole length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.storage import read_table, stored
from ordermart.llm.textarrays import Texts, Words, slices, words

STATES = 4
ROUNDS = 3
#: Words with symbols of their own, and symbols for endings.
OWN_SYMBOLS, ENDINGS = 4095, 4096
END_SYMBOL, SYMBOLS = OWN_SYMBOLS, OWN_SYMBOLS + 1 + ENDINGS
#: A word with at least this share of all tokens is known to every task; so there are at most as many as its inverse.
COMMON_SHARE = 1 / 2**17
#: Texts from which the first guess of the model comes; all rounds after it read the whole corpus.
SEED_TEXTS = 300
_STEPS = 64
_FLUSH = 1 << 21


@dataclass
class Model:
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # a row a symbol; the last one, for padding, is certain in every state


@dataclass
class Vocabulary:
    """Common words by hash, with count and symbol (-1: that of the ending), and totals of each ending."""

    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    ending_tokens: np.ndarray
    ending_words: np.ndarray
    documents: int
    tokens: int
    words: int

    def look_up(self, found: Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(symbol, count) of each word; a count is 0 for words that aren't common."""
        at = np.minimum(np.searchsorted(self.hashes, found.hash), max(0, len(self.hashes) - 1))
        known = self.hashes[at] == found.hash if len(self.hashes) else np.zeros(len(at), dtype=bool)
        symbols, counts = np.full(len(at), -1), np.zeros(len(at), np.int64)
        symbols[known], counts[known] = self.symbols[at[known]], self.counts[at[known]]
        return np.where(symbols < 0, END_SYMBOL + 1 + endings(found, data), symbols), counts


def endings(found: Words, data: np.ndarray) -> np.ndarray:
    """A number below ENDINGS for the last two bytes of each word."""
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    last = data[found.end - 1] << 8 | np.where(found.end - found.start > 1, data[found.end - 2], 0)
    return ((last * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)


def _pieces(symbols: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols with an end after each of n texts, in rows of _STEPS, and the number of rows of each text."""
    lengths = np.bincount(text, minlength=n) + 1
    rows = -(-lengths // _STEPS)
    before = np.cumsum(lengths) - lengths
    begin = (np.cumsum(rows) - rows) * _STEPS
    out = np.full(rows.sum() * _STEPS, SYMBOLS)
    out[begin[text] + np.arange(len(text)) + text - before[text]] = symbols
    out[begin + lengths - 1] = END_SYMBOL
    return out.reshape(-1, _STEPS), rows


def expected(model: Model, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected emissions, moves and starts of rows of symbols."""
    n, steps = pieces.shape
    chance = model.emits[pieces.T]
    forward, scale = np.empty((steps + 1, n, len(model.start))), np.empty((steps, n, 1))
    forward[0] = model.start
    for t in range(steps):
        now = forward[t] @ model.moves * chance[t]
        scale[t] = now.sum(1, keepdims=True)
        forward[t + 1] = now / scale[t]
    real = (pieces.T < SYMBOLS)[:, :, None]
    back, moves = np.ones_like(forward[0]), np.zeros_like(model.moves)
    held = np.empty_like(chance)
    for t in reversed(range(steps)):
        held[t] = forward[t + 1] * back * real[t]
        ahead = chance[t] * back / scale[t]
        moves += forward[t].T @ (ahead * real[t])
        back = ahead @ model.moves.T
    emits = np.stack([np.bincount(pieces.T.ravel(), held[:, :, k].ravel(), minlength=SYMBOLS + 1) for k in range(len(moves))], axis=1)
    return emits[:SYMBOLS], moves * model.moves, (forward[0] * back).sum(0)


def estimated(emits: np.ndarray, moves: np.ndarray, start: np.ndarray) -> Model:
    """The model that fits expected counts best, with a little of everything."""
    emits, moves, start = emits + 0.01, moves + 0.1, start + 0.1
    return Model(start / start.sum(), moves / moves.sum(1, keepdims=True), np.vstack([emits / emits.sum(0), np.ones(len(start))]))


def likelihood(model: Model, pieces: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Natural logarithm of the chance of each text.

    The recursion runs over all rows side by side, from each state as the one before the
    row; the rows of a text are then chained."""
    n, k = len(pieces), len(model.start)
    through, scale = np.tile(np.eye(k), (n, 1, 1)), np.zeros(n)
    for t in range(_STEPS):
        through = (through.reshape(-1, k) @ model.moves).reshape(n, k, k) * model.emits[pieces[:, t]][:, None, :]
        if t % 8 == 7:  # eight chances can't leave the range of a double
            most = through.max((1, 2))
            through /= most[:, None, None]
            scale += np.log(most)
    order = np.argsort(-rows, kind="stable")
    first, sizes = (np.cumsum(rows) - rows)[order], rows[order]
    state, total = np.tile(model.start, (len(rows), 1)), np.zeros(len(rows))
    for j in range(int(sizes.max(initial=0))):
        live = int(np.searchsorted(-sizes, -j, side="left"))
        now = np.einsum("dk,dkl->dl", state[:live], through[first[:live] + j])
        amount = now.sum(1)
        state[:live] = now / amount[:, None]
        total[:live] += np.log(amount) + scale[first[:live] + j]
    out = np.empty(len(rows))
    out[order] = total
    return out


def _counted(training: DataFrame) -> DataFrame:
    """(token, ending, n): every distinct word by its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            tokens, first, n = np.unique(np.concatenate([h for h, _ in held]), return_index=True, return_counts=True)
            ends = np.concatenate([e for _, e in held])[first]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(ends.astype(np.int32)), pa.array(n)], ["token", "ending", "n"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for texts in slices(batch.column(0)):
                found = words(texts)
                held.append((found.hash, endings(found, texts.data)))
                if sum(len(h) for h, _ in held) > _FLUSH:
                    yield flush()
        if held:
            yield flush()

    return training.select("text").mapInArrow(run, "token long, ending int, n long").groupBy("token").agg(
        F.first("ending").alias("ending"), F.sum("n").alias("n"))


def _vocabulary(counts: DataFrame, documents: int) -> Vocabulary:
    totals = counts.agg(F.sum("n"), F.count("*")).first()
    tokens = (totals[0] or 0) + documents
    common = counts.filter(F.col("n") >= max(1, tokens * COMMON_SHARE)).toPandas().sort_values(["n", "token"], ascending=[False, True])
    hashes, n = common["token"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.int64)
    symbols = np.where(np.arange(len(common)) < OWN_SYMBOLS, np.arange(len(common)), -1)
    sums = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    ending_tokens, ending_words = np.zeros(ENDINGS), np.zeros(ENDINGS)
    ending_tokens[sums["ending"]], ending_words[sums["ending"]] = sums["n"], sums["words"]
    own = common["ending"].to_numpy()[:OWN_SYMBOLS]
    np.subtract.at(ending_tokens, own, n[:OWN_SYMBOLS])
    np.subtract.at(ending_words, own, 1)
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], n[order], symbols[order], ending_tokens, ending_words, documents, tokens, totals[1] + (documents > 0))


def _symbols(texts: Texts, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    found = words(texts)
    return _pieces(vocabulary.look_up(found, texts.data)[0], found.text, len(texts))


def trained(training: DataFrame, vocabulary: Vocabulary, states: int = STATES, rounds: int = ROUNDS) -> Model:
    """A model after `rounds` of Baum-Welch over all texts, from a first guess on a few of them."""
    context = training.sparkSession.sparkContext
    # Only words with a symbol of their own matter here.
    own = vocabulary.symbols >= 0
    small = context.broadcast(replace(vocabulary, hashes=vocabulary.hashes[own], counts=vocabulary.counts[own], symbols=vocabulary.symbols[own]))
    few = training.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SEED_TEXTS)
    seeds = [r.text for r in training.join(F.broadcast(few), "doc_id", "left_semi").select("text").limit(SEED_TEXTS).collect()]
    model = estimated(np.random.default_rng(5).random((SYMBOLS, states)), np.eye(states) * 20, np.zeros(states))
    parts = [_symbols(t, small.value)[0] for t in slices(pa.array(seeds, pa.string()))]
    for _ in range(30):
        model = estimated(*(sum(x) for x in zip(*(expected(model, p) for p in parts)))) if parts else model
    names = [f"s{k}" for k in range(states)]
    for _ in range(rounds):
        shared = context.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((SYMBOLS + states + 1, states))
            for batch in batches:
                for texts in slices(batch.column(0)):
                    total += np.vstack(expected(shared.value, _symbols(texts, small.value)[0]))
            used = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, k]) for k in range(states))], ["row", *names])

        sums = training.select("text").mapInArrow(run, ", ".join(["row long", *(f"{n} double" for n in names)])).groupBy("row").agg(
            *(F.sum(n).alias(n) for n in names)).toPandas()  # a row a symbol at most
        total = np.zeros((SYMBOLS + states + 1, states))
        total[sums["row"].to_numpy(np.int64)] = sums[names]
        model = estimated(total[:SYMBOLS], total[SYMBOLS:-1], total[-1])
    return model


def scored(documents: DataFrame, states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Documents whose crc32(doc_id) is divisible by 10 are held out; the others teach. Tokens
    are words between white space, A-Z in lower case, and one end. `score` is the log10
    chance of the whole text under the model, `base_score` under word frequencies alone
    (0.1 added to each count). A null text is empty and has an end only; a missing doc_id
    counts as an empty one and is held out. Repeated rows count as often as they appear;
    other columns are ignored."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    training = texts.filter(~held_out)
    counts = stored(_counted(training), "word-counts")
    vocabulary = _vocabulary(counts, training.count())
    context = documents.sparkSession.sparkContext
    model, shared = context.broadcast(trained(training, vocabulary, states, rounds)), context.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        spread = np.concatenate([np.zeros(END_SYMBOL + 1), np.log10(v.ending_tokens + 0.1 * (v.ending_words + 1))])
        for batch in batches:
            for texts in slices(batch.column(2)):
                n, found = len(texts), words(texts)
                symbols, known = v.look_up(found, texts.data)
                worth = np.where(known > 0, np.log10(known + 0.1), 0)
                free = symbols > END_SYMBOL
                add = lambda values, of=found.text: np.bincount(of, values, minlength=n)
                rare = known == 0
                chance = likelihood(model.value, *_pieces(symbols, found.text, n)) / np.log(10)
                cuts = np.concatenate([[0], np.cumsum(np.bincount(found.text[rare], minlength=n))])
                part = batch.slice(texts.first, n)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(np.bincount(found.text, minlength=n) + 1),
                     pa.array(np.bincount(found.text[~rare], minlength=n) + (v.documents > 0)), pa.array(add(worth) + np.log10(v.documents + 0.1)),
                     pa.array(chance + add((worth - spread[symbols]) * free)),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(found.hash[rare].view(np.int64)))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "base", "score", "rare"])

    first = stored(texts.select("doc_id", held_out.alias("held_out"), "text").mapInArrow(
        run, "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, rare array<long>").withColumn(
        "row", F.monotonically_increasing_id()), "text-scores")
    # Each rare word has a small share of all tokens, so no task gets many rows of one.
    rare = first.select("row", F.explode("rare").alias("token")).join(counts.select("token", "n"), "token", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.1))).alias("rare_worth"), F.count("n").alias("rare_known"))
    worth = F.coalesce("rare_worth", F.lit(0.0))
    all_words = float(np.log10(vocabulary.tokens + 0.1 * (vocabulary.words + 1)))
    return first.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), (F.col("base") + worth - F.col("n_tokens") * all_words).alias("base_score"),
        (F.col("score") + worth).alias("score"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document under the language model and under word frequencies."""
    return scored(read_table(spark, folder, "documents"))
