"""Near copies against all-pairs Jaccard similarity, with invented words."""

from __future__ import annotations

import random

import pytest

from eventlens.llm import near_copies
from eventlens.operators.components import components


def shingle_set(text):
    w = text.lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    texts = []
    for size in (1, 2, 5, 40, 330):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.randint(60, 300))]
        texts += [edited(rng, base, rng.randint(0, 4)) for _ in range(size)]
    texts += ["same text of six words here"] * 40 + ["two words", "TWO  words", "", "", "  "]
    rng.shuffle(texts)
    return list(enumerate(texts)) + [(5000, None), (5001, None)]


def test_links_and_classes_equal_all_pairs(spark, documents, folder, corpus):
    rows = [(i, t, "en", "s") for i, t in corpus]
    out = {r["doc_id"]: r for r in near_copies.document_classes(spark, folder(documents=documents(rows))).collect()}
    assert len(out) == len(rows)
    sets = {i: shingle_set(t) for i, t in corpus if t and t.split()}
    blank = {i: t for i, t in corpus if t is not None and not t.split()}
    root = {i: i for i, _ in corpus}
    links = dict.fromkeys(root, 0)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for group, alike in ((sets, lambda a, b: len(a & b) >= 0.8 * len(a | b)), (blank, lambda a, b: a == b)):
        ids = sorted(group)
        for n, i in enumerate(ids):
            for j in ids[n + 1:]:
                if alike(group[i], group[j]):
                    links[i] += 1
                    links[j] += 1
                    a, b = sorted((find(i), find(j)))
                    root[b] = a
    assert {i: r["n_links"] for i, r in out.items()} == links
    assert {i: r["class_id"] for i, r in out.items()} == {i: find(i) for i in root}


def test_one_document_of_each_class_stays(documents, corpus):
    rows = [(i, t, "en", "s") for i, t in corpus]
    docs = documents(rows + rows[:30]).withColumnRenamed("source", "copies")
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    classes = {r["class_id"] for r in near_copies.near_copies(docs).collect()}
    ids = [r["doc_id"] for r in kept.where("text IS NOT NULL").collect()]
    assert sorted(ids) == sorted(classes)
    assert kept.where("text IS NULL").count() == 2
    assert near_copies.drop_near_copies(docs.limit(0)).count() == 0


def test_unrelated_texts_with_null_or_shared_ids_stay(documents):
    rng = random.Random(12)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(50)) for _ in range(6)]
    ids = [None, None, None, 7, 7, 8]
    docs = documents([(i, t, "en", "s") for i, t in zip(ids, texts)] + [(None, texts[0], "en", "s"), (9, texts[5], "en", "s")])
    kept = [(r["doc_id"], r["text"]) for r in near_copies.drop_near_copies(docs).collect()]
    assert sorted(kept, key=str) == sorted(zip(ids, texts), key=str)


def test_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, 9), (9, 7), (3, 3)] + [(500, i) for i in range(501, 540)]
    out = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert out == {i: 100 for i in range(100, 161)} | {7: 7, 9: 7} | {i: 500 for i in range(500, 540)}


def test_prefix_is_shortened_until_recall_is_reached():
    depth = near_copies.prefix_depth(0.8, 0.99999)
    missed = [(1 - 0.8 ** d) ** near_copies.TREES for d in (depth, depth + 1)]
    assert missed[0] <= 0.00001 < missed[1]
