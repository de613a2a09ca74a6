"""The stages of the corpus pipeline on a small table of made-up texts."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_pass_documents_on(spark, documents, folder):
    rng = random.Random(9)
    text = lambda: " ".join(rng.choice("kalomiture") * 2 + rng.choice("xyz") + str(rng.randrange(999)) for _ in range(80))
    rows = [(i, text(), "en", f"s{i % 4}") for i in range(200)]
    item = "one two three four five six seven eight nine ten eleven twelve"
    rows += [(300, rows[0][1], "en", "s0"), (301, rows[1][1] + " more", "en", "s1"), (302, "?!", "en", None),
             (303, None, None, None), (304, f"{text()} {item}", "en", "s2"), (None, text(), None, None)]
    path = folder(documents=documents(rows), benchmark=spark.createDataFrame([(1, item)], "item_id long, text string"))
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, path)
        kept[name] = {r["doc_id"] for r in docs.collect()}
        if name != "sharding":
            assert docs.columns == columns
    everything = {r[0] for r in rows}
    assert kept["language"] == everything - {302, 303}
    assert kept["near duplicates"] == kept["language"] - {300, 301}
    assert kept["decontamination"] == kept["near duplicates"] - {304}
    assert kept["mixing"] <= kept["decontamination"] and kept["sharding"] == kept["mixing"]
    out = corpus_pipeline.run(spark, path)
    assert out.columns == [*columns, "shard", "slot"] and {r["doc_id"] for r in out.collect()} == kept["sharding"]
