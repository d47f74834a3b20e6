"""Text operators against plain Python on small texts."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ordermart.llm import decontamination, language_model, line_dedup, packing, privacy, quality, repeated_passages, simhash
from ordermart.llm.components import merge

LOWER = {i: i + 32 for i in range(65, 91)}
WHITE = " \t\n\r\x0b\x0c"
words = lambda text: re.findall("[^\x20\x09-\x0d]+", text or "")
key = lambda row: tuple((x is not None, x) for x in row)
ordered = lambda found: sorted(map(tuple, found), key=key)


def test_lines_held_by_an_earlier_document_go(documents, rows):
    owners, late = defaultdict(set), 2**63
    form = lambda line: line.strip(WHITE).translate(LOWER)
    for i, text in rows:
        for line in (text or "").split("\n"):
            owners[form(line)].add(late if i is None else i)
    want = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(form(x)) < 10 or min(owners[form(x)]) == (late if i is None else i)]
        want.append((i, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = line_dedup.without_repeated_lines(documents)
    assert got.columns == [*documents.columns, "n_lines", "n_dropped"]
    assert ordered(got.select("doc_id", "text", "n_lines", "n_dropped").collect()) == ordered(want)
    # A filter with hardly any room takes all lines for suspects and changes nothing.
    full = line_dedup.without_repeated_lines(documents, bits=1 << 18).select("doc_id", "text", "n_lines", "n_dropped")
    assert ordered(full.collect()) == ordered(want)


def test_long_passages_found_elsewhere_go(documents, rows):
    times = Counter(tuple(w[k:k + 35]) for w in (words(t) for _, t in rows) for k in range(len(w) - 34))
    want = []
    for i, text in rows:
        w = words(text)
        gone = {j for k in range(len(w) - 34) if times[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        want.append((i, " ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone)))
    assert sum(w[3] for w in want) > 100
    assert ordered(repeated_passages.without_repeated_passages(documents).collect()) == ordered(want)


def test_benchmark_passages(spark, documents, rows, monkeypatch):
    items = [(1, rows[0][1][-300:]), (2, "another TEXT!"), (3, None), (4, "..."), (None, "known id"), (2, rows[8][1][:90])]
    pattern = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    split = lambda text: pattern.findall((text or "").translate(LOWER))
    windows = defaultdict(set)
    for i, text in items:
        w = split(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k:k + 10])].add(i)
    want = []
    for i, text in rows:
        w, hit, found = split(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if own := windows.get(tuple(w[k:k + n])):
                    hit.update(range(k, k + n))
                    found |= own
        want.append((i, len(w), len(hit), sorted(str(x) for x in found if x is not None)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for most in (decontamination.BLOCK_WINDOWS, 7):  # in one block and in several
        monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", most)
        got = decontamination.benchmark_passages(documents, benchmark).collect()
        assert ordered((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got) == ordered(want)
    for r in got:  # places lead back to the same words
        assert sum(len(split(r.text[p.start:p.end])) for p in r.passages) == r.n_hit


def test_simhash_groups(documents, rows):
    def bits(text):
        w = words((text or "").translate(LOWER))
        hashes = [xxhash.xxh64(" ".join(w[i:i + 3]).encode(), seed=42).intdigest() for i in range(max(1, len(w) - 2))] if w else [0]
        return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))

    prints = np.array([bits(t) for _, t in rows], dtype=np.uint64)
    labels = np.arange(len(rows))
    merge(labels, *np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3))
    least = {g: min((rows[i][0] for i in np.flatnonzero(labels == g) if rows[i][0] is not None), default=None) for g in set(labels)}
    want = [(i, f"{b:016x}", least[g]) for (i, _), b, g in zip(rows, prints.tolist(), labels)]
    for shard_rows in (40_000, 10):  # in one shard and in many
        assert ordered(simhash.near_duplicates(documents, shard_rows=shard_rows).collect()) == ordered(want)


def test_tree_search_finds_all_close_fingerprints():
    random = np.random.default_rng(4)
    base = random.integers(0, 2**63, 2000, dtype=np.uint64)
    points = np.concatenate([base, base[:500] ^ (np.uint64(1) << random.integers(0, 64, 500, dtype=np.uint64))])
    found = {(a, b) for x, y in simhash.close_pairs(points, points, 3) for a, b in zip(x.tolist(), y.tolist())}
    assert found == set(zip(*(x.tolist() for x in np.nonzero(np.bitwise_count(points[:, None] ^ points) <= 3))))


def block_counts(points, scale=1):
    return [(v, n * scale) for v, n in (np.unique(simhash.block_of(points, b), return_counts=True) for b in range(simhash.BLOCKS))]


@pytest.mark.parametrize("reach", [3, 5])
def test_close_fingerprints_meet_in_a_shard(reach):
    random = np.random.default_rng(7)
    base = random.integers(0, 2**63, 1500, dtype=np.uint64)
    base[:700] = base[:700] >> np.uint64(16) << np.uint64(16)  # many agree in a block
    points = np.unique(np.concatenate([base, *(base[:900] ^ (np.uint64(1) << random.integers(0, 64, 900, dtype=np.uint64)) ^ (
        np.uint64(1) << random.integers(0, 64, 900, dtype=np.uint64)) for _ in range(2))]))
    shards = simhash.BlockShards(block_counts(points), points[::5], reach, 50)
    assert shards.large
    members = {}
    for shard, rows, home in shards.deal(points):
        for s, r, h in zip(shard.tolist(), rows.tolist(), home.tolist()):
            members.setdefault(s, []).append((r, h))
    met = {(a, b) for m in members.values() for a, h in m if h for b, _ in m}
    near = set(zip(*(x.tolist() for x in np.nonzero(np.bitwise_count(points[:, None] ^ points) <= reach))))
    assert len(near) > len(points) and near <= met | {(b, a) for a, b in met}


@pytest.mark.parametrize("total", [10**6, 10**8, 10**9])
def test_shards_stay_small_in_large_corpora(total):
    """Random fingerprints that stand for `total` of them."""
    values = np.arange(1 << 16, dtype=np.uint64)
    numbers = np.random.default_rng(8).poisson(total / len(values), len(values))
    points = np.random.default_rng(9).integers(0, 2**64, 200_000, dtype=np.uint64)
    shards = simhash.BlockShards([(values, numbers)] * simhash.BLOCKS, points[:100], 3, simhash.SHARD_ROWS)
    dealt = np.concatenate([shard for shard, _, _ in shards.deal(points)])
    assert len(dealt) == simhash.BLOCKS * len(points)
    assert np.bincount(dealt).max() * total / len(points) < 2 * simhash.SHARD_ROWS + 20 * total / len(points)


def test_private_data_by_the_plain_patterns(spark):
    # Made-up addresses and numbers.
    texts = ["a@b.c_d@e.f", "x.@a.b.@d.e..", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1111 41  11",
             "+1 (212) 555-0100+442071234567", "é 4111111111111111 \U0001f600 a@b.co", "a@b", "12 34567890123456789012", None, "", "x@y.z " * 300]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    digits = lambda s: [int(c) for c in s if c.isdigit()]
    luhn = lambda d: sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(reversed(d))) % 10 == 0
    valid = {"email": lambda s: True, "ip": lambda s: all(int(x) <= 255 for x in s.split(".")),
             "card": lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s)), "phone": lambda s: 10 <= len(digits(s)) <= 15}
    want = {i: sorted((m.start(), list(plain).index(k), m.end(), k) for k in plain for m in re.finditer(plain[k], t or "") if valid[k](m.group()))
            for i, t in enumerate(texts)}
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: [tuple(s) for s in r.base] for r in privacy.private_spans(frame).collect()} == want


def test_words_that_only_come_with_an_entity_are_removed(spark):
    # Made-up people and addresses.
    texts = [f"note {i} says that blackbird wrote from jo@example.org about number{i}" for i in range(6)] + [f"plain note about number{i}" for i in range(60)]
    clean = {r.doc_id: r.text for r in privacy.sanitised(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert "[email]" in clean[0] and "blackbird" not in clean[0] and "[removed]" in clean[0]
    assert clean[30] == texts[30]


def test_a_name_beside_an_address_that_occurs_once_is_removed(spark):
    # Made-up people and addresses.
    texts = ["this note says that blackbird wrote from jo@example.org", *["this note says that somebody wrote from home"] * 60]
    clean = {r.doc_id: r.text for r in privacy.sanitised(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert clean == dict(enumerate(["this note says that [removed] wrote from [email]", *texts[1:]]))


def test_a_revealing_name_is_removed_in_the_whole_document(spark):
    # Made-up people and addresses.
    plain = "many words that every letter has " * 9
    texts = [f"Blackbird {plain}blackbird jo@example.org {plain}blackbird", *[f"{plain}example"] * 60, f"{plain}whitebird jo@example.com {plain}"]
    clean = {r.doc_id: r.text for r in privacy.sanitised(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert clean == dict(enumerate([f"[removed] {plain}[removed] [email] {plain}[removed]", *texts[1:-1], f"{plain}[removed] [email] {plain}"]))
    far = [f"Blackbird {plain}jo@example.org", *[plain] * 60]
    frame = spark.createDataFrame([*enumerate(far), (0, far[0])], "doc_id long, text string")
    assert [r.text for r in privacy.sanitised(frame).filter("doc_id = 0").collect()] == [f"[removed] {plain}[email]"] * 2


def test_language_model(documents, rows):
    held = lambda i: zlib.crc32(b"" if i is None else str(i).encode()) % 10 == 0
    counts = Counter(w for i, t in rows if not held(i) for w in [*words((t or "").translate(LOWER)), "\n"])
    total, distinct = counts.total(), len(counts)
    want = ordered((i, held(i), len(w), sum(x in counts for x in w), total) for i, t in rows for w in [[*words((t or "").translate(LOWER)), "\n"]])
    got = language_model.scored(documents, rounds=2).collect()
    assert ordered(r[:5] for r in got) == want
    base = sorted(sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (distinct + 1))) for x in [*words((t or "").translate(LOWER)), "\n"]) for _, t in rows)
    assert sorted(r.base_score for r in got) == pytest.approx(base)
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)


def test_forward_recursion_equals_the_plain_one():
    random = np.random.default_rng(1)
    model = language_model.estimated(random.random((language_model.SYMBOLS, 3)), random.random((3, 3)), random.random(3))
    texts = [random.integers(0, language_model.SYMBOLS, n) for n in (0, 1, 63, 64, 300)]
    pieces, rows = language_model._pieces(np.concatenate(texts), np.repeat(np.arange(5), [len(t) for t in texts]), 5)
    for text, got in zip(texts, language_model.likelihood(model, pieces, rows)):
        state = model.start
        for symbol in [*text, language_model.END_SYMBOL]:
            state = state @ model.moves * model.emits[symbol]
        if state.sum() > 0:
            assert got == pytest.approx(math.log(state.sum()))


def test_packing_keeps_every_token_once(documents, rows):
    import os

    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = ordered((i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in rows)
    got = packing.packed(documents, capacity=256, with_ids=True).toPandas()
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length for r in got.itertuples())
    assert got.length.sum() == sum(len(ids) for _, ids in want)
    own = got[got.doc_id == 203].sort_values("start")
    assert [x for ids in own.ids for x in ids] == next(ids for i, ids in want if i == 203)
    placed = got.sort_values(["sequence_id", "offset"]).groupby("sequence_id").length
    assert (placed.cumsum() - got.sort_values(["sequence_id", "offset"]).length == got.sort_values(["sequence_id", "offset"]).offset).all()
    assert placed.sum().max() <= 256


def test_encoding_is_exact_and_keeps_no_words():
    import os

    from tokenizers import Tokenizer

    from ordermart.llm.tokens import Encoder
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, tokenizer, random = Encoder(path), Tokenizer.from_file(path), np.random.default_rng(4)
    held = lambda: {k: len(v) for k, v in vars(encoder).items() if hasattr(v, "__len__")}
    # Made-up texts of rare words, contractions and white space of all kinds.
    parts = [" ", "  ", "\n", "\t ", "\u3000", "'s", "'LL", "é", "漢", "12", "?!", *("".join(random.choice(list("abcdef"), 9)) for _ in range(400))]
    texts, before = ["".join(random.choice(parts, 40)) for _ in range(500)], held()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert held() == before


def test_fullest_finds_the_best_sum():
    random = np.random.default_rng(2)
    for _ in range(50):
        counts = {int(n): int(random.integers(1, 4)) for n in random.integers(5, 60, 5)}
        chosen = packing.fullest(counts, 100)
        sums = {max(counts)}
        for n, k in counts.items():
            sums = {s + n * i for s in sums for i in range(k + 1 - (n == max(counts)))}
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= 100)
        assert all(counts[n] >= k for n, k in chosen.items())


def test_labellers_teach_what_no_rule_knows(spark):
    # Made-up texts; "zzgrim" words stand for abuse that only the human labels know.
    random = np.random.default_rng(5)
    text = lambda bad: " ".join([*("".join(random.choice(list("abcdef"), 6)) for _ in range(40)), *["zzgrim" + "abcdef"[i % 6] for i in range(bad * 2)]])
    rows = [(i, text(i % 5 == 0)) for i in range(400)]
    documents = spark.createDataFrame([*rows, (900, None), (901, ""), (902, "WHAT!! A!! DAY!! THIS!! IS!! NOW!!")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)] + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.accepted(documents, labels).collect()}
    assert {i for i in range(300, 400) if i not in kept} == set(range(300, 400, 5))
    assert {900, 901} <= kept
    assert quality.accepted(documents, labels.limit(0)).count() == 403


def test_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for found in (line_dedup.without_repeated_lines(nothing), repeated_passages.without_repeated_passages(nothing), simhash.near_duplicates(nothing),
                  decontamination.benchmark_passages(nothing, benchmark), privacy.private_spans(nothing), privacy.sanitised(nothing),
                  language_model.scored(nothing, rounds=1), packing.packed(nothing), quality.accepted(nothing, labels)):
        assert found.select(F.count("*")).first()[0] == 0
