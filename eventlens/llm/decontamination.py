"""Finding benchmark items in training documents, edited copies included.

Items are cut into passages of at most 128 words. Their runs of three words
are looked up in all documents, once to count how many documents hold each run
and once to find candidates. Very common runs are left out, but never more
than half of a passage's runs, so each passage keeps its rarest ones. Every
place that a rare run points to is aligned with the passage (Smith-Waterman
over words), and the alignment's score as a share of a full match decides.

Documents are never shuffled. The items are looked up from memory in slices of
bounded size; a larger benchmark takes more passes over the documents.

Defined results: null or empty documents match nothing; items of fewer than
``SHORTEST`` words are too common to prove a copy and match nothing; repeated
items report the least item_id; repeated documents match alike; an empty table
on either side gives no match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.storage import small_batches, whole_row
from eventlens.llm.words import MARKS, hashed_words, pieces, word_runs

RUN = 3
SHORTEST = 8
PASSAGE = 128
SLICE_BYTES = 16_000_000
COMMON_SHARE, COMMON_LEAST = 0.001, 100
SHIFT = 16
WINDOWS = 8192
THRESHOLD = 0.45
MATCHES = "array<struct<item_id:bigint,score:double,first_word:bigint>>"


def _passages(items: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of all passages in rows of equal width, their lengths and item ids."""
    words, bounds = hashed_words(pa.array([i["text"] for i in items], pa.string()), MARKS)
    rows, ids = [], []
    for item, a, b in zip(items, bounds[:-1], bounds[1:]):
        parts = max(-(-(b - a) // PASSAGE), 1) if b - a >= SHORTEST else 0
        for part in np.array_split(words[a:b], parts) if parts else []:
            rows.append(part)
            ids.append(item["item_id"])
    lengths = np.array([len(r) for r in rows], np.int64)
    table = np.zeros((len(rows), int(lengths.max(initial=0))), np.uint64)
    for i, r in enumerate(rows):
        table[i, :len(r)] = r
    return table, lengths, np.array(ids, np.int64)


def _seeds(table: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every passage's word runs, sorted by run: (run, passage, place in it)."""
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    words = table[np.arange(table.shape[1]) < lengths[:, None]]
    runs, where, _ = word_runs(words, bounds, RUN)
    owner = np.repeat(np.arange(len(lengths)), np.diff(where))
    place = np.arange(len(runs)) - where[owner]
    order = np.argsort(runs, kind="stable")
    return runs[order], owner[order], place[order]


def _counted(seeds: np.ndarray):
    """A batch function: in how many of the batch's documents each seed occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            runs, bounds, _ = word_runs(*hashed_words(batch.column("text"), MARKS), RUN)
            at = np.minimum(np.searchsorted(seeds, runs), len(seeds) - 1)
            hit = np.flatnonzero(seeds[at] == runs)
            owner = np.searchsorted(bounds, hit, side="right") - 1
            pairs = np.unique(np.stack([at[hit], owner]), axis=1)
            found, counts = np.unique(pairs[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(counts, pa.int64())],
                                             ["seed", "documents"])
    return count


def _rare(runs: np.ndarray, owner: np.ndarray, documents: np.ndarray, total: int) -> np.ndarray:
    """Which seeds to look up: all but the common ones, and the rarer half of each passage in any case."""
    order = np.lexsort((documents, owner))
    starts = np.searchsorted(owner[order], np.arange(owner.max() + 2))
    rank = np.empty(len(runs), np.int64)
    rank[order] = np.arange(len(runs)) - starts[owner[order]]
    return (documents <= max(COMMON_SHARE * total, COMMON_LEAST)) | (rank * 2 < np.diff(starts)[owner])


def alignment_scores(passages: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Best local alignment of each passage with its window of words.

    A match adds 2; a word changed, added or left out costs 1. All pairs
    advance together, one word of the passages at a time. Zeros match nothing.
    """
    column = np.arange(windows.shape[1] + 1, dtype=np.int16)
    score = np.zeros((len(passages), windows.shape[1] + 1), np.int16)
    best = np.zeros(len(passages), np.int16)
    for i in range(passages.shape[1]):
        word = passages[:, i:i + 1]
        step = np.where((windows == word) & (word != 0), np.int16(2), np.int16(-1))
        now = np.maximum(score - 1, 0)
        now[:, 1:] = np.maximum(now[:, 1:], score[:, :-1] + step)
        score = np.maximum.accumulate(now + column, axis=1) - column
        best = np.maximum(best, score.max(axis=1))
    return best


def _aligned(shared, threshold: float):
    """A batch function: ``row`` of each document with the items found in it."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, lengths, ids, seeds, owner, place = shared.value
        for batch in pieces(batches):
            words, bounds = hashed_words(batch.column("text"), MARKS)
            runs, _, first = word_runs(words, bounds, RUN)
            low, high = np.searchsorted(seeds, runs, "left"), np.searchsorted(seeds, runs, "right")
            hit = np.flatnonzero(high > low)
            uses = (high - low)[hit]
            seed = np.repeat(low[hit] - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())
            at = np.repeat(first[hit], uses)
            document = np.searchsorted(bounds, at, side="right") - 1
            start = (at - bounds[document] - place[seed]) // SHIFT
            spots = np.unique(np.stack([document, owner[seed], start]), axis=1)
            found: list[dict] = [{} for _ in range(len(batch))]
            for a in range(0, spots.shape[1], WINDOWS):
                doc, passage, start = spots[:, a:a + WINDOWS]
                width = int(lengths[passage].max()) + 3 * SHIFT
                begin = bounds[doc] + (start - 1) * SHIFT
                places = begin[:, None] + np.arange(width)
                inside = (places >= bounds[doc][:, None]) & (places < bounds[doc + 1][:, None])
                windows = np.where(inside, words[np.clip(places, 0, len(words) - 1)], np.uint64(0))
                share = alignment_scores(table[passage, :lengths[passage].max()], windows) / (2 * lengths[passage])
                for i in np.flatnonzero(share >= threshold):
                    item = int(ids[passage[i]])
                    new = (float(share[i]), -int(max(begin[i] - bounds[doc[i]], 0)))
                    found[doc[i]][item] = max(new, found[doc[i]].get(item, new))
            matches = [[{"item_id": k, "score": s, "first_word": -w} for k, (s, w) in sorted(f.items())] for f in found]
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("first_word", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(matches, kind)], ["row", "matches"])
    return align


def _slices(items: DataFrame) -> list[list]:
    """The distinct items in slices small enough to look up from memory."""
    distinct = items.where("text IS NOT NULL AND item_id IS NOT NULL").groupBy("text").agg(F.min("item_id").alias("item_id"))
    size = distinct.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // SLICE_BYTES)
    return [distinct.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect() for part in range(parts)]


def _matched(docs: DataFrame, items: list, row: Column, threshold: float) -> DataFrame | None:
    """``row`` of each document and its matches with one slice of items."""
    table, lengths, ids = _passages(items)
    if not len(ids):
        return None
    small_batches(docs.sparkSession)
    runs, owner, place = _seeds(table, lengths)
    distinct = np.unique(runs)
    total = docs.count()
    counts = np.zeros(len(distinct), np.int64)
    for r in docs.select("text").mapInArrow(_counted(distinct), "seed long, documents long") \
            .groupBy("seed").agg(F.sum("documents")).collect():
        counts[r[0]] = r[1]
    keep = _rare(runs, owner, counts[np.searchsorted(distinct, runs)], total)
    shared = docs.sparkSession.sparkContext.broadcast((table, lengths, ids, runs[keep], owner[keep], place[keep]))
    source = docs.select(row.alias("row"), "text")
    kept = source.schema["row"].dataType.simpleString()
    return source.mapInArrow(_aligned(shared, threshold), f"row {kept}, matches {MATCHES}")


def benchmark_leaks(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Every benchmark item found in a document, with its alignment score and place."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    out = spark.createDataFrame([], "doc_id long, item_id long, score double, first_word long")
    for items in _slices(spark.read.parquet(f"{data_dir}/benchmark.parquet")):
        found = _matched(docs, items, F.struct("doc_id"), threshold)
        if found:
            out = out.union(found.select("row.doc_id", F.inline("matches")))
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    for items in _slices(benchmark):
        found = _matched(docs, items, whole_row(docs), threshold)
        if found:
            docs = found.where(F.size("matches") == 0).select("row.*")
    return docs
