"""The manifest against a plain tree over all leaves."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ordermart.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf int"
H = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def plain(leaves):
    """Root, and for every leaf the siblings on its way to the root."""
    nodes, ways = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for i in below:
                    ways[i] += [d for j, (d, _) in enumerate(run) if j != k]
        nodes = [(H(*[d for d, _ in run]), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], ways


@pytest.mark.parametrize("levels", [12, 2])
def test_same_roots_and_proofs_as_a_plain_tree(spark, levels):
    rows = [(i, "s" if i % 3 else None, lang, i, f"té{i}" if i % 5 else None, 0)
            for lang, first, n in (("en", 0, 37), ("de", 100, 16), ("é", 200, 1), (None, 300, 5), ("", 400, 3)) for i in range(first, first + n)]
    rows += [(500, None, "en", None, "", 0), (501, "s", "en", 1, "x" * 100_000, 0), (500, None, "en", None, "", 0), (None, "s", "de", 1, "a", 0)]
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = defaultdict(list)
    for r in rows:
        trees[r[2]].append((r[0] is not None, r[0], H(*map(field, r[:5]))))
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = {lang: plain([leaf for *_, leaf in sorted(trees[lang])]) for lang in names}
    root, above = plain([subroots[lang][0] for lang in names])
    want = []
    for lang, way in zip(names, above):
        for (_, doc, leaf), own in zip(sorted(trees[lang]), subroots[lang][1]):
            want.append((doc, leaf, subroots[lang][0], root, H(*own, *way)))
    changed = F.when(F.col("doc_id") % 2 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    got = manifest.document_manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), {"n_chars": changed}, levels).collect()
    key = lambda r: (r[0] is not None, r[0], *r[1:5])
    assert sorted((tuple(r)[:5] for r in got), key=key) == sorted(want, key=key)
    for r in got:
        same = r.doc_id is None or r.doc_id % 2 == 1 or r.doc_id == 500  # a null stays
        assert r.verified == same == (r.folded_root == root)


def test_no_documents(spark):
    assert manifest.document_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
