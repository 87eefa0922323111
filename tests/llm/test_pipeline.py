"""The whole corpus pipeline on a small folder of tables, made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_packs_each_good_document_once(spark, documents, scratch):
    draw = random.Random(12)
    parts = {"aa": ["tion", "the", "ing", "wh", "or", "st"], "bb": ["ción", "que", "ado", "ñ", "lla", "mu"]}  # made-up languages
    texts = {i: " ".join("".join(draw.choices(parts[lang], k=4)) for _ in range(120)) for i, lang in enumerate(["aa", "bb"] * 30)}
    rows = [(i, text, ["aa", "bb"][i % 2], f"s{i % 3}") for i, text in texts.items()]
    rows += [(100, texts[0], "aa", "s9"), (101, texts[1].upper().lower() + " more", None, None), (102, None, "aa", "s1"), (103, "", "bb", "s1"),
             (104, "too short", "aa", None), (105, "12 34 " * 40 + "5 " * 20, None, "s2"), (0, texts[0], "aa", "s0")]
    documents(rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1), (3, 1), (None, 0)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r.doc_id for r in packed if r.piece == 0) == sorted(texts)
    assert sum(r.n_bytes for r in packed) == sum(len(t.encode()) + 1 for t in texts.values())
