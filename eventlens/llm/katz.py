"""Scoring text with a Katz back-off model learned from the corpus.

A word's probability after the word before it comes from the discounted count
of the pair if training text has it, and otherwise from the word's own
probability times the back-off weight of the word before. Discounts are Good
and Turing's, from how many pairs occur once, twice and so on. Each weight is
what the discounts leave divided by the own probability of all words not seen
there, so every distribution sums to 1. A text starts after a begin mark and
closes with an end mark, which is scored like a word.

All pairs of neighbouring words, with the text they stand in, are partitioned
by the first word; very common first words are split further by the second.
That partitioned table is shuffled once and read twice: to gather the counts
that discounts need, and to evaluate every text where its pairs lie. Packed
arrays hold the pairs; frequent words stand in them as steps between their
places in the vocabulary, which every task has.

Own probabilities are exact for the ``VOCABULARY`` most frequent words at most;
rarer words and as many unseen ones as occur once share the rest equally.
Defined results: a null or empty text consists of its end mark; without
training text every word counts as unseen; repeated rows score alike.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.words import hashed_words, joined, mixed
from eventlens.session import stored

BEGIN, END = np.uint64(1), np.uint64(2)
VOCABULARY = 1_000_000
SPLIT_ABOVE = 200_000
PAIRS_PER_PART = 1_200_000
BYTES_PER_WORD = 6
SLICE_BYTES = 4_000_000
HIGHEST = 5
"""Pairs seen more often than this keep their full count."""


class Words(NamedTuple):
    """What is known of single words: frequent ones by hash, and the totals."""

    hashes: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int
    texts: int
    unseen: float
    """Probability of any word not among ``hashes``, and of each of them in turn."""
    known: float
    """Probability that frequent words keep of their relative frequency."""

    def count(self, words: np.ndarray) -> np.ndarray:
        """Training counts of frequent words; 0 for all others."""
        if not len(self.hashes):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, self.counts[at], 0)

    def base(self, uses: np.ndarray) -> np.ndarray:
        """Log10 probability of words by smoothed count alone."""
        return np.log10((uses + 0.5) / (self.tokens + 0.5 * (self.types + 1)))

    def packed(self, words: np.ndarray) -> tuple[bytes, bytes]:
        """Sorted distinct words: steps between the places of frequent ones, and hashes of the others."""
        frequent = self.count(words) > 0
        places = np.searchsorted(self.hashes, words[frequent])
        return _small(np.diff(places, prepend=0)), words[~frequent].tobytes()

    def unpacked(self, steps: bytes, others: bytes) -> np.ndarray:
        """The sorted words that ``packed`` was given."""
        places = np.cumsum(_numbers(steps), dtype=np.int64)
        return np.sort(np.concatenate([self.hashes[places], np.frombuffer(others, np.uint64)]))

    def own(self, words: np.ndarray) -> np.ndarray:
        """Probability of each word whatever stands before it."""
        counts = self.count(words)
        return np.where(counts > 0, self.known * counts / max(self.tokens, 1), self.unseen)

    def split(self, first: np.ndarray) -> np.ndarray:
        """Which first words are too common for one part."""
        return (first == BEGIN) | (self.count(first) > SPLIT_ABOVE)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in _slices(whole)):
        words, _ = hashed_words(batch.column("text"))
        found, counts = np.unique(np.append(words, np.full(len(batch), END)), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts, pa.int64())], ["word", "uses"])


def learn_words(texts: DataFrame, vocabulary: int = VOCABULARY) -> Words:
    """Count the words of the training ``texts``."""
    counts = stored(texts.select("text").mapInArrow(_word_counts, "word long, uses long")
                    .groupBy("word").agg(F.sum("uses").alias("uses")), "katz-words")
    total = counts.agg(F.sum("uses"), F.count("*"), F.count_if(F.col("uses") == 1),
                       F.sum(F.when(F.col("word") == int(END), F.col("uses")))).first()
    tokens, types, once, texts_read = (v or 0 for v in total)
    # the least count that at most ``vocabulary`` words reach: a word with c uses has at most tokens / c equals
    levels = counts.groupBy(F.least("uses", F.lit(100_000)).alias("uses")).agg(F.count("*").alias("n")).collect()
    least, held = 100_001, 0
    for level in sorted(levels, key=lambda r: -r["uses"]):
        held += level["n"]
        if held > vocabulary:
            break
        least = level["uses"]
    frequent = counts.where(F.col("uses") >= least).toArrow()
    hashes = np.asarray(frequent["word"]).astype(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    uses = np.asarray(frequent["uses"]).astype(np.int64)[order]
    new = min(max(once, 1) / max(tokens, 2), 0.5)
    rest = new + (1 - new) * (tokens - int(uses.sum())) / max(tokens, 1)
    return Words(hashes[order], uses, tokens, types, texts_read, rest / (types - len(uses) + max(once, 1)), 1 - new)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about ``SLICE_BYTES`` of text each."""
    upto = np.cumsum(np.asarray(pc.binary_length(batch.column("text")).fill_null(0)), dtype=np.int64)
    start = 0
    while start < len(batch):
        done = upto[start - 1] if start else 0
        end = max(int(np.searchsorted(upto, done + SLICE_BYTES, side="right")), start + 1)
        yield batch.slice(start, end - start)
        start = end


def _small(values: np.ndarray) -> bytes:
    """Whole numbers in two or four bytes each, as their maximum allows, after a byte that says which."""
    width = 2 if values.max(initial=0) < 1 << 16 else 4
    return bytes([width]) + values.astype(f"u{width}").tobytes()


def _numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{data[0]}", offset=1)


PAIRS = "part int, batch long, learned int, firsts binary, rare_firsts binary, runs binary, seconds binary, " \
        "rare_seconds binary, second binary, document binary, ids array<long>, tokens binary, known binary, base binary"
"""``learned`` says how many of a batch's texts, which come first in it, are training text."""


def _pairs(shared, parts: int):
    """A batch function: all pairs of neighbouring words, packed by part, and one row on the texts."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary: Words = shared.value
        for n, batch in enumerate(part for batch in batches for part in _slices(batch)):
            number = (TaskContext.get().partitionId() << 32) + n
            held = np.asarray(batch.column("held"))
            batch, learned = batch.take(pa.array(np.argsort(held, kind="stable"))), int((~held).sum())
            words, bounds = hashed_words(batch.column("text"))
            first, second = np.insert(words, bounds[:-1], BEGIN), np.insert(words, bounds[1:], END)
            document = np.repeat(np.arange(len(batch)), np.diff(bounds) + 1)
            spread = np.where(vocabulary.split(first), joined(first, second), mixed(first))
            part = (spread % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.uint32)
            order = np.argsort(part, kind="stable")
            edges = np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])
            uses, text = vocabulary.count(words), np.repeat(np.arange(len(batch)), np.diff(bounds))
            rows = [{"part": int(number % parts), "batch": number, "learned": learned,
                     "ids": batch.column("doc_id").to_pylist(), "tokens": _small(np.diff(bounds) + 1),
                     "known": _small(np.bincount(text, uses > 0, len(batch))),
                     "base": np.bincount(text, vocabulary.base(uses), len(batch)).tobytes()}]
            del uses, text
            for p in np.flatnonzero(np.diff(edges)):
                own = order[edges[p]:edges[p + 1]]
                firsts, place, runs = np.unique(first[own], return_inverse=True, return_counts=True)
                own = own[np.argsort(place, kind="stable")]
                seconds, at = np.unique(second[own], return_inverse=True)
                frequent_firsts, rare_firsts = vocabulary.packed(firsts)
                frequent_seconds, rare_seconds = vocabulary.packed(seconds)
                rows.append({"part": int(p), "batch": number, "learned": learned, "firsts": frequent_firsts,
                             "rare_firsts": rare_firsts, "runs": _small(runs), "seconds": frequent_seconds,
                             "rare_seconds": rare_seconds, "second": _small(at), "document": _small(document[own])})
            kinds = {"part": pa.int32(), "batch": pa.int64(), "learned": pa.int32(), "ids": pa.list_(pa.int64())}
            schema = pa.schema([(c.split()[0], kinds.get(c.split()[0], pa.binary())) for c in PAIRS.split(", ")])
            for at in range(0, len(rows), 64):
                yield pa.RecordBatch.from_pylist(rows[at:at + 64], schema)
    return pack


class Part:
    """The pairs of one part: each distinct one with its training count, and where they occur."""

    def __init__(self, messages: list, words: Words) -> None:
        firsts, seconds, learned, self.document, self.batches = [], [], [], [], []
        for m in messages:
            firsts.append(np.repeat(words.unpacked(m["firsts"], m["rare_firsts"]), _numbers(m["runs"])))
            seconds.append(words.unpacked(m["seconds"], m["rare_seconds"])[_numbers(m["second"])])
            document = _numbers(m["document"])
            learned.append(document < m["learned"])
            self.document.append(document)
            self.batches.append(m["batch"])
        first, second = np.concatenate(firsts), np.concatenate(seconds)
        del firsts, seconds
        _, at, self.pair = np.unique(joined(first, second), return_index=True, return_inverse=True)
        self.uses = np.bincount(self.pair, weights=np.concatenate(learned)).astype(np.int64)
        self.second = second[at]
        self.first, self.group = np.unique(first[at], return_inverse=True)

    def gathered(self, words: Words) -> np.ndarray:
        """Per first word: how many pairs were seen 1 to HIGHEST times, the uses of the others, their own probability."""
        out = np.zeros((len(self.first), HIGHEST + 2))
        low = (self.uses > 0) & (self.uses <= HIGHEST)
        np.add.at(out, (self.group[low], self.uses[low] - 1), 1)
        high = self.uses > HIGHEST
        out[:, HIGHEST] = np.bincount(self.group[high], self.uses[high], len(self.first))
        seen = self.uses > 0
        out[:, HIGHEST + 1] = np.bincount(self.group[seen], words.own(self.second[seen]), len(self.first))
        return out


def _parts(rows: Iterator) -> Iterator[tuple[list, list]]:
    """Messages of each part in turn, and the rows on texts."""
    parts, texts = defaultdict(list), []
    for row in rows:
        (texts if row["ids"] is not None else parts[row["part"]]).append(row)
    yield [], texts
    while parts:
        yield parts.popitem()[1], []


def _statistics(shared):
    """Over one partition: how many pairs occur r times, and what split first words have gathered."""
    def gather(rows: Iterator) -> Iterator[tuple[int, np.ndarray]]:
        words: Words = shared.value
        for messages, _ in _parts(rows):
            if messages:
                part = Part(messages, words)
                yield 0, np.bincount(part.uses[part.uses <= HIGHEST + 1], minlength=HIGHEST + 2).astype(float)
                split = words.split(part.first)
                yield from zip(part.first[split].tolist(), part.gathered(words)[split])
    return gather


def good_turing(times: np.ndarray) -> np.ndarray:
    """What is left of counts 1 to HIGHEST; ``times[r]`` pairs occur ``r`` times.

    Where the counts are too few or uneven for a proper discount, half a use
    is taken off instead.
    """
    r = np.arange(1, HIGHEST + 1)
    plain = (r - 0.5) / r
    if times[1:HIGHEST + 2].min() <= 0:
        return plain
    common = (HIGHEST + 1) * times[HIGHEST + 1] / times[1]
    left = ((r + 1) * times[r + 1] / (r * times[r]) - common) / (1 - common) if common < 1 else plain
    return np.where((left > 0) & (left < 1), left, plain)


def backoff(gathered: np.ndarray, discounts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per first word: its uses, what counts are divided by, and its back-off weight.

    If no count was discounted, one more use is set aside for unseen words.
    """
    r = np.arange(1, HIGHEST + 1)
    uses = gathered[:, :HIGHEST] @ r + gathered[:, HIGHEST]
    kept = gathered[:, :HIGHEST] @ (r * discounts) + gathered[:, HIGHEST]
    total = np.where(uses - kept > 1e-9, uses, uses + 1)
    return uses, total, (1 - kept / total) / (1 - gathered[:, HIGHEST + 1])


SUMS = "batch long, learned int, document binary, score binary, rare binary, known binary, base binary, " \
       "ids array<long>, tokens binary"
"""Texts with their frequent words' sums, then what each part adds: scores, and sums for words counted only there."""


def _scored(shared, split):
    """Over one partition: for each text the sums over its pairs that lie here."""
    def score(rows: Iterator) -> Iterator[tuple]:
        words: Words = shared.value
        discounts, hot = split.value
        for messages, texts in _parts(rows):
            for t in texts:
                yield (t["batch"], t["learned"], None, None, None, bytes(t["known"]), bytes(t["base"]), t["ids"],
                       bytes(t["tokens"]))
            if not messages:
                continue
            part = Part(messages, words)
            gathered = part.gathered(words)
            for i in np.flatnonzero(words.split(part.first)):
                gathered[i] = hot[int(part.first[i])]
            uses, total, weight = backoff(gathered, discounts)
            left = part.uses * np.append(discounts, 1.0)[np.clip(part.uses, 1, HIGHEST + 1) - 1]
            seen = part.uses > 0
            chance = np.where(seen, left / total[part.group], weight[part.group] * words.own(part.second))
            score = np.log10(chance)
            rare = (uses > 0) & (part.first != BEGIN) & (words.count(part.first) == 0)
            more = words.base(uses) - words.base(np.zeros(1))
            at = 0
            for batch, document in zip(part.batches, part.document):
                pair = part.pair[at:at + len(document)]
                at += len(document)
                found, own = np.unique(document, return_inverse=True)
                group = part.group[pair]
                late, place = np.unique(document[rare[group]], return_inverse=True)
                yield (batch, None, _small(found), np.bincount(own, score[pair]).tobytes(),
                       _small(late), _small(np.bincount(place)),
                       np.bincount(place, more[group[rare[group]]]).tobytes(), None, None)
    return score


def _totals(words: Words):
    """Add up the sums of one batch of texts and give each text its row."""
    tokens, end_known, end_base = words.tokens, int(words.texts > 0), words.base(words.texts)

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        head = rows[rows["ids"].notna()].iloc[0]
        size = len(head["ids"])
        known, base = _numbers(head["known"]).astype(np.int64) + end_known, np.frombuffer(head["base"]) + end_base
        score = np.zeros(size)
        for r in rows[rows["ids"].isna()].sort_values("score").itertuples():
            score[_numbers(r.document)] += np.frombuffer(r.score)
            late = _numbers(r.rare)
            known[late] += _numbers(r.known)
            base[late] += np.frombuffer(r.base)
        return pd.DataFrame({
            "doc_id": pd.array([None if pd.isna(i) else int(i) for i in head["ids"]], "Int64"),
            "held_out": np.arange(size) >= head["learned"],
            "n_tokens": _numbers(head["tokens"]).astype(np.int64), "n_known": known,
            "train_tokens": np.full(size, tokens), "base_score": base, "score": score})
    return total


def score_texts(docs: DataFrame, held: Column) -> DataFrame:
    """Score every text of ``docs``, learning from those that are not ``held`` out."""
    spark = docs.sparkSession
    # steps on tables and on packed rows share Python workers only if their tracebacks are alike; idle ones hold memory
    spark.conf.set("spark.sql.execution.pyspark.udf.simplifiedTraceback.enabled", False)
    rows = docs.select("doc_id", "text", F.coalesce(held, F.lit(False)).alias("held"))
    words = learn_words(rows.where(~F.col("held")))
    shared = spark.sparkContext.broadcast(words)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // (BYTES_PER_WORD * PAIRS_PER_PART)
    pairs = rows.mapInArrow(_pairs(shared, parts), PAIRS).repartitionById(parts, F.col("part")).rdd
    gathered = pairs.mapPartitions(_statistics(shared)).reduceByKey(np.add, min(parts, 64)).collectAsMap()
    discounts = good_turing(gathered.pop(0, np.zeros(HIGHEST + 2)))
    split = spark.sparkContext.broadcast((discounts, gathered))
    sums = spark.createDataFrame(pairs.mapPartitions(_scored(shared, split)), SUMS, verifySchema=False)
    return sums.groupBy("batch").applyInPandas(
        _totals(words), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                        "base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document, learned from four fifths of them."""
    held = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 1
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), held)
