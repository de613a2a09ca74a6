"""Secret spans against Python's regular expressions. All credentials are made up for the test."""

from __future__ import annotations

import random
import re

from eventlens.llm import secrets


def plain_spans(text):
    out = []
    for rank, rule in enumerate(secrets.RULES):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m[rule.group]) >= rule.least:
                out.append((m.start(), rank, rule.kind, m.end()))
    return sorted(out)


def test_spans_equal_plain_search(documents):
    rng = random.Random(2)
    parts = ["password=", "PassWd: '", "api_key =", "APIKEY:", "token", "secret=token:", "AKIA", "ABCDEF123456789012", "é😀", " ",
             "0123456789abcdef", "deadbeef", "xoxb-", "ghp_", "a1B2" * 10, "-----BEGIN RSA PRIVATE KEY-----", "\n", "\"", "eyJ",
             "abcdefghijk", ".eyJ"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(400)] + [None, "", "ab " * 50_000]
    docs = documents([(i, t, "en", "s") for i, t in enumerate([*texts, texts[0]])])
    out = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in secrets.find_secrets(docs).collect()}
    assert len(out) == len(texts) + 1
    assert all(out[i] == plain_spans(t) for i, t in enumerate([*texts, texts[0]]))
    assert sum(map(bool, out.values())) > 200
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_trigrams_follow_from_patterns():
    query = secrets.trigram_query
    assert query("AKIA[A-Z0-9]+") == [frozenset({"aki", "kia"})]
    assert query("[0-9a-f]{16,}") == []
    assert query("[0-9]+(?:foo|bar)z?") == [frozenset({"foo"}), frozenset({"foo", "ooz"}), frozenset({"bar"}),
                                            frozenset({"bar", "arz"})]
