"""The prefix tree of conversations against a plain trie; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from eventlens.llm.prefix_tree import Slots, prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_nodes(rows, members=()):
    """The same rows from a trie of dictionaries."""
    talks = {c: [] for c in members}
    for conv, turn, role, text in rows:
        talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    nodes = [{"parent": None, "depth": 0, "text": "", "members": [], "ends": [], "next": {}}] if talks else []
    for conv in sorted(talks):
        at = 0
        nodes[0]["members"].append(conv)
        for _, _, role, text in sorted(talks[conv]):
            if (role, text) not in nodes[at]["next"]:
                nodes[at]["next"][role, text] = len(nodes)
                nodes.append({"parent": at, "depth": nodes[at]["depth"] + 1, "text": text, "members": [], "ends": [],
                              "next": {}})
            at = nodes[at]["next"][role, text]
            nodes[at]["members"].append(conv)
        nodes[at]["ends"].append(conv)
    for node in reversed(nodes):
        node["leaves"] = sum(nodes[i]["leaves"] for i in node["next"].values()) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node["text"]))
        node["saved"] = (len(node["members"]) - 1) * words + sum(nodes[i]["saved"] for i in node["next"].values())
    return {(min(n["members"]), n["depth"], None if n["parent"] is None else min(nodes[n["parent"]]["members"]),
             len(n["members"]), len(n["next"]), n["leaves"], n["saved"],
             hashlib.sha256(",".join(map(str, n["ends"])).encode()).hexdigest()) for n in nodes}


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_slots_are_minimal_and_verified():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 1 << 62, (5000, 2), dtype=np.uint64), axis=0)
    slots = Slots(keys[:, 0], keys[:, 1])
    assert sorted(slots.find(keys[:, 0], keys[:, 1])) == list(range(len(keys)))
    assert (slots.find(keys[:, 0], keys[:, 1] + np.uint64(1)) == -1).all()


def test_nodes_equal_a_plain_trie(spark):
    rows = [(1, 0, "user", "hello there"), (1, 1, "bot", "good day to you"), (2, 1, "bot", "good day to you"),
            (2, 0, "user", "hello there"), (3, 0, "user", "hello there"), (3, 0, "user", "hello there"),
            (4, None, None, None), (4, 0, "user", "hello there"), (5, 7, "", ""), (6, 7, "user", " a\tb\n"),
            (-7, 0, "bot", "hello there"), (8, 0, "user", "x " * 30000), (9, 0, "user", "x " * 30000)]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert found(prefix_nodes(turns)) == plain_nodes(rows)
    everyone = spark.createDataFrame([(i,) for i in [-7, *range(1, 12)]], "conv_id long")
    assert found(prefix_nodes(turns, everyone)) == plain_nodes(rows, [-7, *range(1, 12)])


def test_very_long_conversations(spark):
    """Paths longer than a band, which part in its midst, and turn numbers with gaps."""
    rows = [(1, i, "user", f"turn {i}") for i in range(9000)] + [(2, i, "user", f"turn {i}") for i in range(5000)] \
        + [(2, 3 * i, "user", "other words") for i in range(5000, 9500)] + [(3, 0, "user", "turn 0")]
    assert found(prefix_nodes(spark.createDataFrame(rows, SCHEMA))) == plain_nodes(rows)


def test_many_copies_and_other_columns(spark):
    rows = [(c, t, "user", f"turn {t}") for c in range(3000) for t in range(2)]
    turns = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA + ", high long, block long")
    assert found(prefix_nodes(turns)) == plain_nodes(rows)


def test_no_conversations(spark):
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
