"""Word hashing against Python's own splitting."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from eventlens.llm import words


def test_equal_words_get_equal_hashes(monkeypatch):
    monkeypatch.setattr(words, "STEP", 64)  # many cuts
    rng = random.Random(1)
    alphabet = ["ab", "É", "B", " ", "\n", "  ", "\x0b", "x" * 90, " ", "1", "."]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(300)] + [None, "", " "]
    array = pa.array(["skipped", *texts], pa.string()).slice(1)
    hashes, bounds = words.hashed_words(array)
    lower = {c: c + 32 for c in range(65, 91)}
    split = [bytes(lower.get(b, b) for b in (t or "").encode()).split() for t in texts]
    assert np.diff(bounds).tolist() == [len(s) for s in split]
    flat = [w for s in split for w in s]
    by_word = dict(zip(flat, hashes.tolist()))
    assert [by_word[w] for w in flat] == hashes.tolist()
    assert len(set(by_word.values())) == len(by_word)


def test_runs_and_short_texts():
    hashes, bounds = words.hashed_words(pa.array(["a b c d", "a b", "", "b c d", "b a"]))
    runs, where, first = words.word_runs(hashes, bounds, 3)
    assert where.tolist() == [0, 2, 2, 2, 3, 3] and runs[1] == runs[2] and first.tolist() == [0, 1, 6]
    grams, where = words.shingles(hashes, bounds, 3)
    assert np.diff(where).tolist() == [2, 1, 0, 1, 1] and len(set(grams.tolist())) == 4


def test_pieces_keep_every_row_in_order():
    texts = ["aaaa", None, "", "b" * 50, "cc", "dd", "", "e" * 9]
    batch = pa.RecordBatch.from_arrays([pa.array(range(8)), pa.array(texts, pa.string())], ["id", "text"])
    parts = list(words.pieces(iter([batch, batch.slice(0, 0), batch.slice(2, 3)]), 10))
    assert [i for p in parts for i in p.column("id").to_pylist()] == [*range(8), 2, 3, 4]
    assert [t for p in parts for t in p.column("text").to_pylist()] == [*texts, *texts[2:5]]
    assert len(parts) > 3 and max(len(p) for p in parts) < 8
