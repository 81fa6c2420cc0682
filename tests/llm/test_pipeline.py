"""The corpus pipeline from documents to token files, on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_keeps_one_of_many_edited_copies(spark, tmp_path):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    page = lambda: [" ".join(word() for _ in range(12)) for _ in range(20)]
    copied, leaked = page(), page()
    edited = lambda line: " ".join([word(), *line.split()[1:]])
    docs = [(i, "\n".join(edited(line) if at == i % 20 else line for at, line in enumerate(copied))) for i in range(60)]
    docs += [(100 + i, "\n".join(page())) for i in range(30)]
    docs += [(200, "\n".join(leaked)), (201, "too short"), (202, ""), (203, None)]
    rows = [(i, t, "en", "site", len(t or "")) for i, t in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", leaked[3])], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = [r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert len([i for i in got if i < 60]) == 1
    assert {i for i in got if i >= 100} == set(range(100, 130))
