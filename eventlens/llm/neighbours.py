"""Nearest neighbours by inner product with a hierarchical k-means tree.

The tree is learned from a bounded sample and assigns every vector to a leaf.
A query walks the tree best bin first: a priority queue always opens the node
whose centre has the largest inner product. How many leaves a query visits is
calibrated: for a sample of queries the true neighbours are found by comparing
them with all vectors, and the visits are widened until the wanted share of
those neighbours lies in the leaves visited. A query whose leaves hold too few
vectors goes on until they hold as many as it asks for.

Leaves are cut into blocks of bounded size, and the queries that visit a leaf
into turns of bounded size, so a hot leaf is spread over many tasks. Equal vectors are one entry with their least ids: no more of them than
are asked for can be among the nearest. Defined results: vectors that are null
or zero, or hold a null or non-finite number, take no part; ties go to the
smaller id; repeated rows are one candidate; fewer candidates than asked for
are all returned.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.session import stored

SAMPLE = 20_000
BRANCHES = 8
LEAF = 64
BLOCK = 4096
TURN = 8192
CALIBRATION = 200
RECALL = 0.97


class Tree(NamedTuple):
    """Centres of all nodes; children of a node, none for a leaf; each leaf's number."""

    centres: np.ndarray
    children: list[list[int]]
    leaf: list[int]


def _kmeans(points: np.ndarray, rng: np.random.Generator, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    centres = points[rng.choice(len(points), BRANCHES, replace=False)]
    for _ in range(rounds):
        nearest = (points @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
        for k in range(BRANCHES):
            if (nearest == k).any():
                centres[k] = points[nearest == k].mean(axis=0)
    return centres, (points @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)


def learn_tree(sample: np.ndarray, leaf_size: int = LEAF) -> Tree:
    """Split the sample by k-means until at most ``leaf_size`` points are left."""
    rng = np.random.default_rng(1)
    centres, children, leaf, leaves = [sample.mean(axis=0)], [[]], [-1], 0
    todo = [(0, sample)]
    while todo:
        node, points = todo.pop()
        split = None
        if len(points) > max(leaf_size, BRANCHES):
            split, nearest = _kmeans(points, rng)
        if split is None or np.bincount(nearest).max() == len(points):
            leaf[node], leaves = leaves, leaves + 1
            continue
        for k in np.unique(nearest):
            children[node].append(len(centres))
            todo.append((len(centres), points[nearest == k]))
            centres.append(split[k])
            children.append([])
            leaf.append(-1)
    return Tree(np.array(centres), children, leaf)


def leaves_of(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf each vector belongs to: the nearest centre at every node."""
    out = np.zeros(len(vectors), np.int32)
    todo = [(0, np.arange(len(vectors)))]
    half = (tree.centres ** 2).sum(axis=1) / 2
    while todo:
        node, rows = todo.pop()
        if not tree.children[node]:
            out[rows] = tree.leaf[node]
        elif len(rows):
            below = np.array(tree.children[node])
            nearest = (vectors[rows] @ tree.centres[below].T - half[below]).argmax(axis=1)
            todo += [(child, rows[nearest == k]) for k, child in enumerate(below)]
    return out


def visit_order(tree: Tree, query: np.ndarray, enough: int | None = None, held: np.ndarray | None = None,
                wanted: int = 0) -> list[int]:
    """Leaves in the order a best-bin-first search visits them.

    All of them, or the first ``enough`` and as many more as it takes until
    they hold ``wanted`` ids; ``held`` has the number of ids in each leaf.
    """
    promise = tree.centres @ query
    queue, visited, found = [(-promise[0], 0)], [], 0
    while queue and (enough is None or len(visited) < enough or found < wanted):
        _, node = heapq.heappop(queue)
        if tree.children[node]:
            for child in tree.children[node]:
                heapq.heappush(queue, (-promise[child], child))
        else:
            visited.append(tree.leaf[node])
            found += 0 if held is None else held[tree.leaf[node]]
    return visited


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float64)


def _assigned(tree):
    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(leaf=leaves_of(tree.value, _matrix(frame["vector"])))
    return assign


def _visits(tree, enough: int, held: np.ndarray, wanted: int):
    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(leaves=[visit_order(tree.value, q, enough, held, wanted)
                                           for q in _matrix(frame["vector"])])
    return visit


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, ties to smaller ids."""
    if len(scores) > 4 * k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def _compared(k: int):
    """Compare the queries that visit a block with the vectors in it."""
    def compare(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(block):
            return pd.DataFrame(columns=["query_id", "entry", "score", "leaf", "ids"])
        vectors, ids = _matrix(block["vector"]), block["entry"].to_numpy()
        asked, places, nearness = [], [], []
        for at in range(0, len(queries), 256):
            part = queries.iloc[at:at + 256]
            for query, scores in zip(part["query_id"], _matrix(part["vector"]) @ vectors.T):
                best = _best(scores, ids, k + 1)
                asked.append(np.full(len(best), query))
                places.append(best)
                nearness.append(scores[best])
        found = block[["entry", "leaf", "ids"]].iloc[np.concatenate(places)]
        return found.assign(query_id=np.concatenate(asked), score=np.concatenate(nearness))
    return compare


def _search(asked: DataFrame, placed: DataFrame, sizes: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest ids of each query among the ``leaves`` it visits.

    ``placed`` has the entries with their leaf, ``sizes`` the number of blocks
    of each leaf. Every block of a leaf meets every turn of its queries once.
    """
    visits = asked.select("query_id", "vector", F.explode("leaves").alias("leaf"))
    load = visits.groupBy("leaf").agg(F.ceil(F.count("*") / TURN).cast("int").alias("turns"))
    cells = F.broadcast(sizes.join(load, "leaf"))  # one row per leaf of the tree
    probes = visits.join(cells, "leaf").select(
        "query_id", "vector", "leaf", F.pmod(F.xxhash64("query_id"), "turns").cast("int").alias("turn"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    entries = placed.join(cells, "leaf").select(
        "entry", "vector", "ids", "leaf", F.pmod(F.xxhash64("entry"), "blocks").cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"))
    cell = ["leaf", "block", "turn"]
    found = probes.groupBy(*cell).cogroup(entries.groupBy(*cell)).applyInPandas(
        _compared(k), "query_id long, entry long, score double, leaf int, ids array<long>")
    each = found.select("query_id", "score", "leaf", F.explode("ids").alias("vec_id")).where("vec_id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``embedding``; a query is no neighbour of itself.
    """
    spark = vectors.sparkSession

    def valid(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select("vec_id", vector.alias("vector")).where(
            F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    least = Window.partitionBy("vector").orderBy("vec_id")
    entries = (valid(vectors).distinct().withColumn("n", F.row_number().over(least)).where(F.col("n") <= k + 1)
               .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
               .withColumn("entry", F.col("ids")[0]))
    entries = stored(entries, "neighbours-entries")
    sought = stored(valid(queries).withColumnRenamed("vec_id", "query_id").distinct(), "neighbours-queries")
    count = entries.count()
    sample = entries.where(F.pmod(F.xxhash64("entry"), F.lit(1 << 30)) < (1 << 30) * SAMPLE // max(count, SAMPLE))
    points = _matrix(sample.select("vector").toPandas()["vector"])
    if not len(points):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = learn_tree(points)
    shared = spark.sparkContext.broadcast(tree)

    placed = stored(entries.mapInPandas(_assigned(shared), "vector array<double>, ids array<long>, entry long, leaf int"),
                    "neighbours-leaves")
    sizes = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    held = np.zeros(max(tree.leaf) + 1, np.int64)
    for leaf, ids in placed.groupBy("leaf").agg(F.sum(F.size("ids"))).collect():
        held[leaf] = ids

    # the calibration queries visit every leaf; where their true neighbours lie tells how far to go
    trial = sought.orderBy(F.xxhash64("query_id"), "query_id").limit(CALIBRATION)
    everywhere = F.sequence(F.lit(0), F.lit(max(tree.leaf)))
    truth = _search(trial.withColumn("leaves", everywhere), placed, sizes, k) \
        .groupBy("query_id").agg(F.collect_list("leaf").alias("leaves")).join(trial, "query_id").toPandas()
    steps = []
    for row in truth.itertuples():
        place = {leaf: n for n, leaf in enumerate(visit_order(tree, np.array(row.vector)), 1)}
        steps += [place[leaf] for leaf in row.leaves]
    visits = int(np.quantile(steps, recall, method="higher")) if steps else 1

    visit = _visits(shared, visits, held, k + 1)  # one more, as a query may meet itself
    asked = stored(sought.mapInPandas(visit, "query_id long, vector array<double>, leaves array<int>"),
                   "neighbours-visits")
    return _search(asked, placed, sizes, k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
