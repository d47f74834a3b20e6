"""The stages from raw documents to packed sequences, on made-up texts."""

import random

import corpus_pipeline


def test_odd_rows_through_all_stages(spark, tmp_path):
    pick = random.Random(11)
    vocabulary = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(500)]
    text = lambda n=60: " ".join(pick.choices(vocabulary, k=n)).capitalize() + "."
    copied, item, line = text(), text(30), text(12)
    rows = [(i, text()) for i in range(40)]
    rows += [(50, copied), (50, copied), (None, copied), (51, copied.upper())]  # one of these stays
    rows += [(60, f"{text()} {item} {text()}"), (61, f"{text()}\n{line}"), (62, f"{text()}\n{line}"), (None, text()), (70, None)]
    frame = spark.createDataFrame([(*r, 7, "mine") for r in rows], "doc_id long, text string, n_words int, n_dropped string")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = frame
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == frame.columns, name
    kept = docs.collect()
    assert {(r.n_words, r.n_dropped) for r in kept} == {(7, "mine")}
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept) == [*((False, i) for i in [*range(40), 50, 61, 62, 70]), (True, 0)]
    assert {r.doc_id: r.text for r in kept}[62] == rows[-3][1].split("\n")[0]
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} <= {r.doc_id for r in kept} and len(pieces) > 40
