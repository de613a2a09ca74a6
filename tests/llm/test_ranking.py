"""Ranked search against scores of all documents; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from eventlens.llm.ranking import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranking(docs, items, top=10):
    """Every document scored for every item."""
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    total = sum(c.total() for _, c in counted)
    uses = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for i, c in counted:
            m = 100 - 75 + (75 * c.total() * len(counted)) // total
            score = sum(math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * uses[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, i is None, i or 0))
        out += [(item, rank, None if null else i, -s) for rank, (s, null, i) in enumerate(sorted(scores)[:top], 1)]
    return Counter(out)


def ranking(spark, docs, items, **options):
    found = rank_documents(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int"),
                           spark.createDataFrame(items, "item_id long, text string"), **options)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return Counter(tuple(r) for r in found.collect())


def test_equals_scores_of_all_documents(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    common = [1 / (i + 1) for i in range(400)]
    docs = [(i, " ".join(rng.choices(words, common, k=rng.choice([3, 20, 100, 1000])))) for i in range(2000)]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(20)] + [(20, docs[7][1]), (21, docs[7][1][:40])]
    assert ranking(spark, docs, items) == plain_ranking(docs, items)
    assert ranking(spark, docs, items, top=3) == plain_ranking(docs, items, 3)


def test_odd_texts_ties_and_copies(spark):
    docs = [(i, "The same text, in many copies") for i in range(900, 0, -1)] + [
        (None, "rare word"), (None, "rare word"), (5000, "rare word"), (5001, None), (5002, ""), (5003, "-- !"),
        (5004, "ÉTÉ été Été"), (5005, "rare " * 50000), (5005, "twice the id, rare"), (5006, "a\x00b_c")]
    items = [(1, "same copies"), (1, "same copies"), (2, "RARE rare unknown"), (3, None), (4, ""), (5, "nothing fits"),
             (6, "Été"), (7, "b c"), (None, "rare"), (2, "another text, one id")]
    assert ranking(spark, docs, items) == plain_ranking(docs, [i for i in items if i[1]])


def test_empty_tables(spark):
    assert not ranking(spark, [], [(1, "word")])
    assert not ranking(spark, [(1, "word")], [])
    assert not ranking(spark, [(1, "word"), (2, None)], [(1, "..."), (2, None)])
