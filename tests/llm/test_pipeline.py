"""The chain from documents to packed sequences, stage by stage.  Texts and labels are made up for the test."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

import corpus_pipeline
from xmlredact.llm import bpe


def test_every_stage_takes_effect(spark, tmp_path):
    base = "The committee met on day {0} and agreed to publish report {0} with notes on topic {1} for all members of group {0} and their guests"
    rows = [(i, base.format(i, i * 7), "a") for i in range(300)]
    rows += [(1000 + i, f"BUY $$$ {i} !!! NOW ### {i} %%% " * 3, "b") for i in range(300)]
    long = " ".join(f"word{n}" for n in range(200))
    rows += [(2000, rows[5][1], "copy"), (2001, rows[5][1], "copy"), (2002, long, "near"), (2003, long + " end", "near")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = docs.where("doc_id < 2000 and doc_id % 2 = 0").selectExpr("doc_id", "int(doc_id < 1000) as quality")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
        ids.append({r["doc_id"] for r in kept.select("doc_id").collect()})
    good, unique, apart = ids
    assert not {i for i in good if 1000 <= i < 2000} and {i for i in range(300)} <= good
    assert good - unique == {5, 2000} and unique - apart == {2003} & good

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p["start"]):
        found[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
    assert set(found) == apart
    texts, coder = {r[0]: r[1] for r in rows}, bpe.load(bpe.tokenizer_file("word_bpe_49k.json"))
    assert all(ids == [*coder.encode([texts[i]])[1].tolist(), 1] for i, ids in found.items())
