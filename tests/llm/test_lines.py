"""Repeated lines against all-pairs edit distance, with made-up lines."""

from __future__ import annotations

import random

from eventlens.llm import lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_places_equal_all_pairs(documents, monkeypatch):
    monkeypatch.setattr(lines, "CROWD", 3)
    rng = random.Random(6)
    letters = "abcdé fgh"
    bases = ["".join(rng.choices(letters, k=rng.randint(18, 45))) for _ in range(30)] + ["", " ", "short"]

    def edited(line):
        line = list(line)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(line) + 1)
            line[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "y"])
        return "".join(line)

    texts = ["\n".join(edited(rng.choice(bases)) if rng.random() < 0.8 else rng.choice(bases)
                       for _ in range(rng.randint(1, 9))) for _ in range(60)] + [None, ""]
    docs = documents([(i, t, "en", "s") for i, t in enumerate(texts)])
    expected, earlier = {}, []
    for i, t in enumerate(texts):
        for place, line in enumerate((t or "").split("\n")):
            if line.strip():
                if line in earlier:
                    expected[i, place] = True
                near = any(line != e and min(len(line), len(e)) >= lines.SHORTEST and distance(line, e) <= lines.EDITS
                           for e in earlier[:earlier.index(line) if line in earlier else None])
                if near:
                    expected.setdefault((i, place), False)
                earlier.append(line)
    found = {(r["doc_id"], r["place"]): r["copy"] for r in lines.repeated_lines(docs).collect()}
    assert found == expected
    kept = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(docs.withColumnRenamed("lang", "places")).collect()}
    assert kept == {i: None if t is None else "\n".join(
        line for place, line in enumerate(t.split("\n")) if (i, place) not in expected) for i, t in enumerate(texts)}
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0
