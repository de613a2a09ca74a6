"""Budgets, repeats and edge rows of the source mix."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from eventlens.llm import mixing


def fill(limits, weights, budget):
    """Share a budget by weight step by step, capping and sharing again."""
    targets = {s: 0.0 for s in limits}
    open_ = {s for s in limits if limits[s] > 0}
    while open_:
        left = budget - sum(limits[s] for s in limits if s not in open_)
        unit = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if unit * weights[s] > limits[s]}
        if not over:
            return targets | {s: limits[s] for s in limits if s not in open_} | {s: unit * weights[s] for s in open_}
        open_ -= over
    return dict(limits)


def test_taken_words_come_near_targets(spark, documents, folder):
    rows = [(i, "w " * (1 + i % 7), "en", f"s{min(i % 9, 4)}" if i % 11 else None) for i in range(3000)]
    rows += [(5000, None, None, "s1"), (5001, "", "en", "s2"), (5002, "w\t\n w", "en", "only"), (5003, None, None, "void")]
    out = mixing.source_mix(spark, folder(documents=documents(rows))).collect()
    assert len(out) == len(rows)
    sizes = {i: len((t or "").split()) for i, t, _, _ in rows}
    source = {r[0]: r[3] for r in rows}
    total, taken, target = defaultdict(int), defaultdict(int), {}
    for r in out:
        assert r["size"] == sizes[r["doc_id"]] and 0 <= r["taken"] <= 2 * r["size"]
        total[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    names = sorted(total, key=lambda s: (s is None, s or ""))
    expected = fill({s: 2 * total[s] for s in names}, {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)},
                    1.5 * sum(total.values()))
    for s in names:
        assert abs(target[s] - expected[s]) < 1e-6 * max(1, expected[s])
        assert abs(taken[s] - target[s]) <= 7


def test_smaller_budget_takes_a_subset(documents):
    docs = documents([(i, "a b c", "en", f"s{i % 3}") for i in range(600)])
    small = {r[0] for r in mixing.mix_documents(docs, budget=0.3).select("doc_id").collect()}
    large = {r[0] for r in mixing.mix_documents(docs, budget=0.6).select("doc_id").collect()}
    assert small < large


def test_mix_keeps_columns_and_repeats_rows(documents):
    docs = documents([(i, "a b", "en", "x") for i in range(50)]).withColumn("mix_hash", F.lit("own")) \
        .withColumn("cut", F.lit(7))
    out = mixing.mix_documents(docs, budget=2.0)
    assert out.columns == docs.columns
    assert out.count() == 100 and out.where("mix_hash = 'own' AND cut = 7").count() == 100
    assert mixing.mix_documents(docs.limit(0)).count() == 0
