"""Benchmark items planted in documents, with invented words."""

from __future__ import annotations

import random

import numpy as np

from eventlens.llm import decontamination


def plain_alignment(a, b):
    best, table = 0, [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (2 if x == y else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
            best = max(best, table[i][j])
    return best


def test_alignment_equals_plain_dynamic_programme():
    rng = np.random.default_rng(2)
    a = rng.integers(1, 6, (40, 15)).astype(np.uint64)
    b = rng.integers(1, 6, (40, 33)).astype(np.uint64)
    assert decontamination.alignment_scores(a, b).tolist() == [plain_alignment(x, y) for x, y in zip(a, b)]


def words(rng, n):
    return [f"w{int(abs(rng.gauss(0, 300)))}" for _ in range(n)]


def test_planted_items_are_found_and_clean_documents_are_not(spark, documents, folder):
    rng = random.Random(4)
    items = [words(rng, rng.randint(20, 60)) for _ in range(30)] + [words(rng, 900)]
    rows, planted = [], {}
    for i in range(400):
        text = words(rng, rng.randint(50, 300))
        if i % 4 == 0:
            k = rng.randrange(len(items))
            copy = [w for w in items[k] if rng.random() > 0.05]
            copy = [f"other{i}" if rng.random() < 0.12 else w for w in copy]
            at = rng.randrange(len(text))
            text[at:at] = copy
            planted[i] = k
        rows.append((i, " ".join(text).upper() + ".", "en", "s"))
    rows += [(900, None, None, None), (901, "", "en", "s"), (902, "w1 " * 200_000, "en", "s"), (0, rows[0][1], "en", "s")]
    bench = [(k, ", ".join(w)) for k, w in enumerate(items)] + [(99, ", ".join(items[0])), (98, None), (97, "w1 w2")]
    path = folder(documents=documents(rows), benchmark=spark.createDataFrame(bench, "item_id long, text string"))
    found = decontamination.benchmark_leaks(spark, path).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == set(planted.items())
    kept = decontamination.drop_leaks(documents(rows).withColumnRenamed("source", "matches"),
                                      spark.read.parquet(f"{path}/benchmark.parquet"))
    assert kept.columns[3] == "matches"
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r[0] for r in rows if r[0] not in planted)


def test_empty_tables(spark, documents, folder):
    path = folder(documents=documents([(1, "a", "en", "s")]), benchmark=spark.createDataFrame([], "item_id long, text string"))
    assert decontamination.benchmark_leaks(spark, path).count() == 0
