"""Phrases that belong together against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ordermart.llm import collocations

LOWER = {i: i + 32 for i in range(65, 91)}


def plain(rows, top, least, longest):
    """Counts every phrase of every length and judges those that are frequent."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p for p in f if len(p) > 1 and f[p] >= least}
        parts = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and f[p] >= f[p[i:j]]}
        found = []
        for p in frequent - parts:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def made_up(seed):
    """Made-up texts of few words, in which some phrases repeat."""
    pick = random.Random(seed)
    words = [*"abcdefghij", "Ünd", "éa", "X", "x"]
    weights = [2.0 ** -i for i in range(len(words))]
    fixed = [" ".join(pick.choices(words, k=pick.randint(2, 7))) for _ in range(12)]
    text = lambda: pick.choice("  \t").join(pick.choice(fixed) if pick.random() < 0.4 else pick.choices(words, weights)[0] for _ in range(pick.randint(0, 60)))
    rows = [(pick.choice(["en", "en", "de", None]), pick.choice([". ", "\n", ", ", " "]).join(text() for _ in range(3))) for _ in range(60)]
    return [*rows, rows[0], ("en", None), ("en", ""), ("de", " \r\n.. "), ("fr", "a"), ("und", "a b a b a b")]


@pytest.mark.parametrize("top, least, longest, room", [(2000, 3, 5, collocations.ROOM), (6, 4, 4, 600)])
def test_same_phrases_as_a_plain_count(spark, monkeypatch, top, least, longest, room):
    monkeypatch.setattr(collocations, "STEP", 8)  # first words are opened in several steps
    rows = made_up(top)
    documents = spark.createDataFrame([(*r, "other") for r in rows], "lang string, text string, phrase string").repartition(3)
    got = collocations.collocations(documents, top, least, longest, room)
    want = plain(rows, top, least, longest)
    assert len(want) > 10
    assert sorted(map(tuple, got.collect())) == want


def test_rare_first_words_settle_a_language(spark, monkeypatch):
    """Frequent first words stay closed once rarer ones fill all places."""
    monkeypatch.setattr(collocations, "STEP", 2)
    texts = [f"r{i} s{i}. " * 4 for i in range(30)] + ["the the end. " * 400]
    grown = []
    whole = collocations.phrase_counts
    monkeypatch.setattr(collocations, "phrase_counts", lambda t, grow, want, least: (grown.append(len(grow.get(1, ()))), whole(t, grow, want, least))[1])
    got = collocations.collocations(spark.createDataFrame([("en", t) for t in texts], "lang string, text string"), 10, 4).collect()
    assert [r.phrase for r in got] == sorted(f"r{i} s{i}" for i in range(30))[:10]
    assert sum(grown) == 60  # of 62 words


def test_nothing_frequent(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(empty).collect() == []
    assert collocations.collocations(spark.createDataFrame([("en", "a b c")], "lang string, text string")).collect() == []
