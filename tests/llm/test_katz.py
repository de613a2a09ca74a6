"""The back-off model against a plain version on dictionaries, with made-up words."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from eventlens.llm import katz


def plain_model(texts):
    """Probability of each word after another by the textbook formulas."""
    words, pairs = Counter(), defaultdict(Counter)
    for t in texts:
        chain = [None, *(t or "").split(), "</s>"]
        words.update(chain[1:])
        for a, b in zip(chain, chain[1:]):
            pairs[a][b] += 1
    total, once = sum(words.values()), sum(n == 1 for n in words.values())
    new = min(max(once, 1) / max(total, 2), 0.5)
    own = {w: (1 - new) * n / total for w, n in words.items()}
    other = new / max(once, 1)
    times = np.bincount([n for c in pairs.values() for n in c.values() if n <= katz.HIGHEST + 1],
                        minlength=katz.HIGHEST + 2).astype(float)
    left = np.append(katz.good_turing(times), 1.0)

    def chance(a, b):
        seen = pairs.get(a, {})
        size = sum(seen.values())
        kept = sum(n * left[min(n, katz.HIGHEST + 1) - 1] for n in seen.values())
        size += size - kept <= 1e-9
        if b in seen:
            return seen[b] * left[min(seen[b], katz.HIGHEST + 1) - 1] / size
        return (1 - kept / size) / (1 - sum(own[w] for w in seen)) * own.get(b, other)

    return chance, words


def test_scores_equal_the_plain_model(spark, documents, monkeypatch):
    monkeypatch.setattr(katz, "SPLIT_ABOVE", 50)
    monkeypatch.setattr(katz, "PAIRS_PER_PART", 700)
    rng = random.Random(8)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randint(1, 40))) for _ in range(300)]
    texts += [None, "", "  ", texts[0], texts[0]]
    docs = documents([(i, t, "en", "s") for i, t in enumerate(texts)])
    out = {r["doc_id"]: r for r in katz.score_texts(docs, F.col("doc_id") % 5 == 1).collect()}
    chance, words = plain_model([t for i, t in enumerate(texts) if i % 5 != 1])
    total = sum(words.values())
    assert len(out) == len(texts)
    for i, t in enumerate(texts):
        chain = [None, *(t or "").split(), "</s>"]
        assert out[i]["n_tokens"] == len(chain) - 1 and out[i]["train_tokens"] == total
        assert out[i]["n_known"] == sum(w in words for w in chain[1:])
        base = sum(math.log10((words[w] + 0.5) / (total + 0.5 * (len(words) + 1))) for w in chain[1:])
        assert math.isclose(out[i]["base_score"], base, rel_tol=1e-9)
        score = sum(math.log10(chance(a, b)) for a, b in zip(chain, chain[1:]))
        assert math.isclose(out[i]["score"], score, rel_tol=1e-9)
    once = max(sum(n == 1 for n in words.values()), 1)
    for a in (None, "w1", "w7", "never"):
        assert math.isclose(sum(chance(a, b) for b in words) + once * chance(a, "never seen"), 1, rel_tol=1e-9)


def test_words_outside_the_vocabulary_are_counted(documents, monkeypatch):
    docs = documents([(i, " ".join(f"w{n % (i + 2)}" for n in range(30)), "en", "s") for i in range(40)])
    held = F.col("doc_id") % 5 == 1
    whole = {r["doc_id"]: r for r in katz.score_texts(docs, held).collect()}
    learn = katz.learn_words
    monkeypatch.setattr(katz, "learn_words", lambda texts: learn(texts, 5))
    for r in katz.score_texts(docs, held).collect():
        assert r["n_known"] == whole[r["doc_id"]]["n_known"]
        assert math.isclose(r["base_score"], whole[r["doc_id"]]["base_score"], rel_tol=1e-9)


def test_no_training_text(documents):
    docs = documents([(1, "a b", "en", "s"), (2, None, None, None)])
    out = katz.score_texts(docs, F.lit(True)).collect()
    assert [r["n_known"] for r in out] == [0, 0] and all(r["score"] < 0 for r in out)
    assert katz.score_texts(docs.limit(0), F.lit(True)).count() == 0
