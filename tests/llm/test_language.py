"""Phrase parsing against a direct version, held-out accuracy and edge rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from eventlens.llm import language

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "end", "ung", "ver", "ich"],
             "cc": ["eau", "oix", "que", "ment", "ille"]}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def phrases(text, sample):
    """Greedy longest phrases by plain substring search."""
    count, at = 0, 0
    while at < len(text):
        n = 1
        while at + n < len(text) and text[at:at + n + 1] in sample:
            n += 1
        count, at = count + 1, at + n
    return count


def test_phrase_counts_equal_plain_search():
    rng = random.Random(3)
    samples = tuple((lang, sentence(rng, lang, 60)) for lang in SYLLABLES)
    alphabet, tables, _ = language._parsers(samples)
    texts = [sentence(rng, lang, 12) for lang in SYLLABLES for _ in range(5)]
    got = language.phrase_counts([language._codes(t, alphabet) for t in texts], tables, int(alphabet.max()) + 1)
    assert np.array_equal(got, [[phrases(t, s) for _, s in samples] for t in texts])


def test_held_out_accuracy_and_odd_rows(spark, documents, folder):
    rng = random.Random(5)
    langs = list(SYLLABLES)
    rows = [(i, sentence(rng, langs[i % 3], rng.randint(4, 200)), langs[i % 3], "s") for i in range(600)]
    odd = {900: None, 901: "", 902: "12 $$ ** 3"}
    rows += [(i, t, "aa", None) for i, t in odd.items()] + [(903, "ka " * 200_000, None, "s")]
    out = {r["doc_id"]: r for r in language.document_languages(spark, folder(documents=documents(rows))).collect()}
    assert len(out) == len(rows)
    assert all(out[i]["lang_pred"] == "und" and out[i]["score"] == 0 for i in odd)
    assert out[903]["lang_pred"] == "aa"
    held = [out[i]["lang_pred"] == lang for i, _, lang, _ in rows[:600] if out[i]["held_out"]]
    assert len(held) > 100 and np.mean(held) > 0.98
    assert all(0 <= r["score"] <= 1 for r in out.values())


def test_copies_take_one_place_in_the_sample(documents):
    rng = random.Random(7)
    texts = [sentence(rng, "aa", 8) for _ in range(12)]
    docs = documents([(i, t, "aa", "s") for i, t in enumerate(texts * 10)])
    (lang, sample), = language.labelled_samples(docs, F.lit(True), 6, 6000)
    assert lang == "aa" and len(set(sample.split("\n"))) == 6 and set(sample.split("\n")) <= set(texts)


def test_filter_keeps_rows_as_they_are(documents):
    docs = documents([(1, "ka lo mi", "aa", "s"), (2, "!!", "aa", "s"), (3, None, None, None), (1, "ka lo mi", "aa", "s")])
    kept = language.keep_known_languages(docs.withColumnRenamed("n_chars", "score"))
    assert kept.columns == ["doc_id", "text", "lang", "source", "score"]
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 1]
    assert language.keep_known_languages(docs.limit(0)).count() == 0
