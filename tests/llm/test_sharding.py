"""Balance, grouping and slots of the sampled-splitter shards."""

from __future__ import annotations

import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from eventlens.llm import sharding


def test_shards_are_balanced_and_keep_equal_texts_together(spark, documents, folder):
    rows = [(i, f"text {i % 4000} " + "x" * (i % 50), "en", "a") for i in range(6000)]
    rows += [(10_000 + i, "the same", "en", "a") for i in range(300)] + [(20_000, None, None, None), (20_001, "", "", "")]
    out = sharding.document_shards(spark, folder(documents=documents(rows)), shards=8).collect()
    text = {r[0]: r[1] for r in rows}
    assert sorted(r["doc_id"] for r in out) == sorted(text)
    sizes, slots, where = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in out:
        data = (text[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        where[data].add(r["shard"])
    assert set(sizes) == set(range(8))
    assert max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in where.values())


def test_a_group_larger_than_a_shard_is_subdivided(documents):
    docs = documents([(i, "copy" if i % 3 else f"own {i}", "en", "a") for i in range(6000)])
    out = sharding.shard_documents(docs.withColumn("part", F.lit("own")), shards=6)
    assert out.columns == [*docs.columns, "part", "shard", "slot"]
    sizes = [r[1] for r in out.groupBy("shard").agg(F.sum(F.length("text") + 8)).collect()]
    assert len(sizes) == 6 and max(sizes) < 1.25 * min(sizes)


def test_empty_table(documents):
    assert sharding.shard_documents(documents([])).count() == 0
