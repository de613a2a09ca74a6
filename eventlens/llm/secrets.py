"""Secrets in text, found through a trigram index.

From each rule's regular expression follows which trigrams a text must have: a
choice of sets, one of which must be there whole. An inverted index lists the
texts that hold each of these trigrams; intersecting the lists gives the few
texts a rule can match, and only those are searched. A rule without mandatory
trigrams searches every text.

The whole path runs as DataFrame operations. Spans are code points, end
exclusive, leftmost and not overlapping within a rule. Defined results: a null
or empty text has no spans; equal texts share one entry in the index; repeated
rows get equal results; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import stored


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("hosting_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
"""The first three are the base kinds, in the order that breaks ties."""
BASE = 3
MOST_CHOICES = 64
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _strings(tree) -> list[str] | None:
    """All strings a parsed expression matches, in lower case, or None if they are too many."""
    out = [""]
    for kind, what in tree:
        name = str(kind)
        if name == "LITERAL":
            more = [chr(what).lower()]
        elif name == "SUBPATTERN":
            more = _strings(what[-1])
        elif name == "BRANCH":
            parts = [_strings(branch) for branch in what[1]]
            more = None if None in parts else [s for part in parts for s in part]
        elif name == "MAX_REPEAT" and what[1] == 1:
            once = _strings(what[2])
            more = None if once is None else [*([""] if what[0] == 0 else []), *once]
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in what):
            more = [chr(c).lower() for _, c in what]
        else:
            more = None
        if more is None or len(out) * len(more) > MOST_CHOICES:
            return None
        out = [a + b for a in out for b in more]
    return out


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which is in every text the pattern matches.

    The longest stretch of the pattern with few possible strings decides; no
    sets means that every text must be searched.
    """
    tree = list(re._parser.parse(pattern))
    best: list[frozenset[str]] = []
    for start in range(len(tree)):
        for end in range(len(tree), start, -1):
            strings = _strings(tree[start:end])
            if strings and min(map(len, strings)) >= 3:
                sets = [frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings]
                if not best or min(map(len, sets)) > min(map(len, best)):
                    best = sets
                break
    return list(dict.fromkeys(best))


def candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Which rules can match each text: ``text_key`` and ``kinds``; texts with none are left out."""
    choices = [(rule.kind, n, sorted(grams)) for rule in rules for n, grams in enumerate(trigram_query(rule.pattern))]
    grams = sorted({g for _, _, needed in choices for g in needed})
    lower = texts.select("text_key", F.lower("text").alias("lower"))
    held = F.array(*[F.when(F.col("lower").contains(g), F.lit(g)) for g in grams])
    postings = stored(lower.select("text_key", F.explode(held).alias("trigram")).where("trigram IS NOT NULL").distinct(),
                      "secrets-index")
    needs = texts.sparkSession.createDataFrame(
        [(kind, n, len(needed), g) for kind, n, needed in choices for g in needed],
        "kind string, choice int, needed int, trigram string")
    return (postings.join(F.broadcast(needs), "trigram").groupBy("text_key", "kind", "choice")
            .agg((F.count("*") == F.first("needed")).alias("whole")).where("whole")
            .groupBy("text_key").agg(F.collect_set("kind").alias("kinds")))


def rule_spans(text: Column, rule: Rule) -> Column:
    """All spans of a rule in a text: array of (start, rank, kind, end).

    Splitting at the matches gives the text between them, so their places are
    running sums of lengths.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    sizes = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    steps = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("before"),
                         F.transform(matches, F.length).alias("size"), sizes.alias("part"))
    rank = next(i for i, r in enumerate(RULES) if r.kind == rule.kind) if rule in RULES else len(RULES)

    def step(state: Column, s: Column) -> Column:
        start = state["at"] + s["before"]
        end = start + F.coalesce(s["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(s["part"] >= rule.least, F.array_append(state["found"], span))
                        .otherwise(state["found"]).alias("found"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))
    return F.aggregate(steps, begin, step, lambda state: state["found"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` of every document, sorted by start and then by rule."""
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    # written first, so that its size is known: a short list goes to the texts, which then stay where they are
    found = stored(candidates(keyed, rules), "secrets-candidates")
    none = F.array().cast(SPANS)
    parts = []
    for rule in rules:
        wanted = F.col("text").rlike(rule.pattern)
        if trigram_query(rule.pattern):
            wanted = F.array_contains("kinds", rule.kind) & wanted
        parts.append(F.when(wanted, rule_spans(F.col("text"), rule)).otherwise(none))
    return keyed.join(found, "text_key", "left").select("doc_id", F.array_sort(F.concat(*parts)).alias("spans"))


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in every document, counts of the base kinds and a digest of their spans."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base = F.filter("spans", lambda s: s["rank"] < BASE)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size("spans").cast("long") - F.size(F.array_remove(kinds, rule.kind))
              for rule in RULES[:BASE]]
    counts = [count.alias(f"n_{rule.kind}") for count, rule in zip(counts, RULES)]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
