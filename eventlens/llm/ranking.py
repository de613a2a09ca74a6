"""The documents that rank highest for each item of a benchmark, exactly.

A document is a sparse vector with one number for each of its terms that some
item uses, growing with the term's uses and shrinking with the document's
length; an item's vector holds the weights of its terms, which are higher for
rarer ones. The score is the inner product, all in integers.

Each task arranges its documents in trees whose leaves hold similar documents.
A node keeps the centroid of its documents and how far they reach beyond it,
for each term: one radius for all terms says too little, as texts differ in
countless terms that an item lacks. An item visits the nodes that promise most
first and ends once none can beat its worst result so far; promises are rounded
up. Results carry over from tree to tree, and one ranking joins the tasks'.

Documents are read once for every ``SLICE_BYTES`` of items and never shuffled
or collected; a task keeps one tree and its best results.

Defined results: null texts and texts without terms count nowhere and are never
found; equal scores go by doc_id, null last; repeated documents rank apart;
repeated items count once, and different texts of one item_id rank apart; items without terms or without any match give no
row; other columns are ignored. Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.words import MARKS, hashed_words, pieces
from eventlens.session import stored

SLICE_BYTES = 16_000_000
LEAF = 16
FAN_OUT = 4
TREE_TERMS = 2_000_000
TURN = 32  # leaves scored at once
LAST = (1 << 63) - 1  # stands for a null doc_id


def _vectors(vocabulary):
    """A batch function: each document's terms that are in ``vocabulary`` (sorted hashes) with their uses."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in pieces(batches):
            words, bounds = hashed_words(batch.column("text"), MARKS)
            term = np.minimum(np.searchsorted(known, words), len(known) - 1)
            found = known[term] == words
            owner = np.repeat(np.arange(len(batch)), np.diff(bounds))[found]
            cell, uses = np.unique(owner * len(known) + term[found], return_counts=True)
            offsets = np.searchsorted(cell, np.arange(len(batch) + 1) * len(known)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array((cell % len(known)).astype(np.int32))),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(uses.astype(np.int32)))],
                ["doc_id", "size", "terms", "uses"])
    return count


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start`` to ``start + size - 1`` of all spans in a row."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def similar_order(owner: np.ndarray, terms: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """``rows`` documents in an order in which every run of ``LEAF * FAN_OUT ** i`` holds similar ones.

    Documents are projected to 16 random directions and halved again and again
    across the direction in which they differ most.
    """
    signs = np.random.default_rng(3).standard_normal((int(terms.max()) + 1, 16))
    points = np.stack([np.bincount(owner, values * signs[terms, i], rows) for i in range(16)], axis=1)
    size = LEAF
    while size < rows:
        size *= FAN_OUT
    order, start = np.arange(rows), [(0, rows, size)]
    while start:
        a, b, size = start.pop()
        if b - a <= LEAF:
            continue
        size //= 2
        if b - a > size:
            part = points[order[a:b]]
            order[a:b] = order[a:b][np.argpartition(part[:, part.std(axis=0).argmax()], size)]
            start.append((a + size, b, size))
        start.append((a, min(a + size, b), size))
    return order


class BallTree:
    """Documents (as rows of terms and values) under nodes that know how far their documents reach.

    Level 0 holds the leaves of ``LEAF`` documents, each further level a
    ``FAN_OUT``-th as many nodes; the last has one.
    """

    def __init__(self, owner: np.ndarray, terms: np.ndarray, values: np.ndarray, rows: int):
        self.order = similar_order(owner, terms, values, rows)
        place = np.empty(rows, np.int64)
        place[self.order] = np.arange(rows)
        sorted_ = np.argsort(place[owner], kind="stable")
        self.terms, self.values = terms[sorted_], values[sorted_]
        places = place[owner][sorted_]
        self.bounds = np.searchsorted(places, np.arange(rows + 1))
        self.levels = []
        span = LEAF
        while True:
            self.levels.append(self._reach(places // span, -(-rows // span), span, rows))
            if span >= rows:
                break
            span *= FAN_OUT

    def _reach(self, node: np.ndarray, nodes: int, span: int, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per term: its nodes, with the centroid plus the radius in that term, rounded up."""
        order = np.argsort(self.terms * nodes + node, kind="stable")
        cell = (self.terms * nodes + node)[order]
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        sizes = np.minimum(span, rows - cell[first] % nodes * span)
        centroid = np.add.reduceat(self.values[order], first) / sizes
        radius = np.maximum.reduceat(self.values[order], first) - centroid
        bounds = np.searchsorted(cell[first] // nodes, np.arange(int(self.terms.max()) + 2))
        return bounds, cell[first] % nodes, np.nextafter((centroid + radius) * (1 + 1e-12), np.inf)

    def promises(self, level: int, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """No document of a node scores above its promise."""
        bounds, nodes, reach = self.levels[level]
        terms, weights = terms[terms < len(bounds) - 1], weights[terms < len(bounds) - 1]
        sizes = bounds[terms + 1] - bounds[terms]
        at = spans(bounds[terms], sizes)
        total = np.bincount(nodes[at], np.repeat(weights, sizes) * reach[at], -(-len(self.order) // (LEAF * FAN_OUT ** level)))
        return total * (1 + 1e-9)

    def scores(self, places: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of the documents at ``places``; ``weights`` has one number per term."""
        sizes = self.bounds[places + 1] - self.bounds[places]
        at = spans(self.bounds[places], sizes)
        sums = np.concatenate([[0], np.cumsum(weights[self.terms[at]] * self.values[at])])
        ends = np.cumsum(sizes)
        return sums[ends] - sums[ends - sizes]


def _search(tree: BallTree, ids: np.ndarray, terms: np.ndarray, weights: np.ndarray, dense: np.ndarray,
            best: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
    """``best`` (scores and ids, highest first) with this tree's documents; nodes that promise most come first."""
    scores, found = best
    promises = {len(tree.levels) - 1: tree.promises(len(tree.levels) - 1, terms, weights)}
    queue = [(-promises[len(tree.levels) - 1][0], len(tree.levels) - 1, 0)]
    leaves: list[int] = []
    while queue or leaves:
        floor = scores[-1] if len(scores) == top else 1
        if queue and -queue[0][0] >= floor and len(leaves) < TURN:
            _, level, node = heapq.heappop(queue)
            if level == 0:
                leaves.append(node)
                continue
            if level - 1 not in promises:
                promises[level - 1] = tree.promises(level - 1, terms, weights)
            children = promises[level - 1][node * FAN_OUT:(node + 1) * FAN_OUT].tolist()
            for i, promise in enumerate(children):
                if promise >= floor:
                    heapq.heappush(queue, (-promise, level - 1, node * FAN_OUT + i))
            continue
        if not leaves:
            break
        starts = np.array(leaves) * LEAF
        places = spans(starts, np.minimum(LEAF, len(ids) - starts))
        new = tree.scores(places, dense)
        some = new >= floor
        scores, found = np.concatenate([scores, new[some]]), np.concatenate([found, ids[tree.order[places[some]]]])
        order = np.lexsort((found, -scores))[:top]
        scores, found, leaves = scores[order], found[order], []
    return scores, found


def _trees(batches: Iterator[pa.RecordBatch], average: tuple[int, int]) -> Iterator[tuple]:
    """Each batch's documents as sparse vectors, in parts of about ``TREE_TERMS`` terms."""
    count, words = average
    for batch in batches:
        bounds = batch.column("terms").offsets.to_numpy().astype(np.int64)
        cuts = np.searchsorted(bounds - bounds[0], np.arange(TREE_TERMS, bounds[-1] - bounds[0], TREE_TERMS))
        edges = np.unique([0, *cuts, len(batch)])
        for a, b in zip(edges[:-1], edges[1:]):
            sizes = np.diff(bounds[a:b + 1])
            terms = batch.column("terms").values[bounds[a]:bounds[b]].to_numpy().astype(np.int64)
            uses = batch.column("uses").values[bounds[a]:bounds[b]].to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(b - a), sizes)
            length = 25 + 75 * batch.column("size")[a:b].to_numpy() * count // words
            values = 1_000_000_000 * uses // (1000 * uses + 8 * length[owner])
            ids = batch.column("doc_id")[a:b].fill_null(LAST).to_numpy()
            if len(terms):
                yield owner, terms, values, ids


def _best(items, average: tuple[int, int], top: int):
    """A batch function over document vectors: the best documents of the task for each item."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, size = items.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in wanted]
        dense = np.zeros(size, np.int64)
        for owner, terms, values, ids in _trees(batches, average):
            tree = BallTree(owner, terms, values, len(ids))
            for i, (item_terms, weights) in enumerate(wanted):
                dense[item_terms] = weights
                best[i] = _search(tree, ids, item_terms, weights, dense, best[i], top)
                dense[item_terms] = 0
        item = np.repeat(np.arange(len(wanted)), [len(s) for s, _ in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(item.astype(np.int32)), pa.array(np.concatenate([s for s, _ in best])), pa.array(np.concatenate([d for _, d in best]))],
            ["item", "score", "doc_id"])
    return search


def _item_slices(items: DataFrame) -> Iterator[pa.Table]:
    """The distinct items, in tables of about ``SLICE_BYTES`` of text."""
    items = stored(items.select("item_id", "text").where(F.col("text").isNotNull()).distinct(), "ranking-items")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // SLICE_BYTES)
    for part in range(parts):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()


def _ranked(docs: DataFrame, items: pa.Table, top: int) -> DataFrame | None:
    """The best documents for one slice of items."""
    spark = docs.sparkSession
    text = items.column("text").combine_chunks()
    words, bounds = hashed_words(text.chunk(0) if isinstance(text, pa.ChunkedArray) else text, MARKS)
    vocabulary = np.unique(words)
    if not len(vocabulary):
        return None
    share = spark.sparkContext.broadcast
    vectors = stored(docs.select("doc_id", "text").mapInArrow(
        _vectors(share(vocabulary)), "doc_id long, size long, terms array<int>, uses array<int>").where("size > 0"),
        "ranking-vectors")
    average = vectors.agg(F.count("*"), F.sum("size")).first()
    if not average[0]:
        return None
    counts = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).toArrow()
    documents = np.zeros(len(vocabulary), np.int64)
    documents[counts.column("term").to_numpy()] = counts.column("n").to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * average[0] + 2) / (2 * int(n) + 1))) for n in documents], np.int64)
    wanted = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        terms, uses = np.unique(np.searchsorted(vocabulary, words[a:b]), return_counts=True)
        wanted.append((terms, uses * weight[terms]))
    found = vectors.select("doc_id", "size", "terms", "uses").where("size(terms) > 0").mapInArrow(
        _best(share((wanted, len(vocabulary))), tuple(average), top), "item int, score long, doc_id long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame(pa.table({"item": pa.array(range(len(items)), pa.int32()), "item_id": items.column("item_id")}))
    return (found.withColumn("rank", rank).where(F.col("rank") <= top).join(F.broadcast(names), "item")
            .select("item_id", "rank", F.when(F.col("doc_id") < LAST, F.col("doc_id")).alias("doc_id"), "score"))


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each item: ``item_id, rank, doc_id, score``."""
    out = docs.sparkSession.createDataFrame(
        [], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    for part in _item_slices(items):
        found = _ranked(docs, part, top)
        out = out if found is None else out.union(found)
    return out


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that resemble each benchmark item most."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
