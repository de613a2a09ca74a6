"""Near-duplicate documents by an LSH forest and exact Jaccard similarity.

A text's set is its runs of five words. Each tree labels a text with a path of
minimum hashes. Two texts are candidates if their paths share a prefix in some
tree; the prefix starts long and is shortened until texts at the threshold are
found with the target recall. Candidates that share a prefix are verified
exactly, in blocks of bounded size.

Equal texts are counted once and carry their number of copies. A bucket of
texts is cut into blocks that meet pairwise, so a group of any size is spread
over many tasks and no pair of texts is ever a row. Buckets with the same
members in several trees are verified once, and a pair counts only in the first
tree that joins it.

Defined results: a null text is linked to nothing; texts without words are
linked to equal texts only; texts of one to four words have one run; repeated
rows are copies of each other; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.components import components
from eventlens.llm.storage import small_batches, whole_row
from eventlens.llm.words import hashed_words, mixed, pieces, shingles
from eventlens.session import stored

WORDS = 5
TREES = 24
MAX_DEPTH = 12
BLOCK = 256
COLUMNS = 4096


def prefix_depth(similarity: float, recall: float, trees: int = TREES) -> int:
    """The longest prefix at which pairs of this similarity are found with this recall."""
    depth = MAX_DEPTH
    while depth > 1 and 1 - (1 - similarity ** depth) ** trees < recall:
        depth -= 1
    return depth


def _labels(depth: int, trees: int):
    """A batch function: each text's prefix in every tree, none for a text without words."""
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 62, (trees, depth), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            grams, bounds = shingles(*hashed_words(batch.column("text")), WORDS)
            full = np.flatnonzero(np.diff(bounds))
            paths = np.zeros((len(full), trees), np.uint64)
            if len(full):
                for tree in range(trees):
                    for factor in factors[tree]:
                        order = grams * factor
                        order ^= order >> np.uint64(32)
                        order *= factor
                        least = np.minimum.reduceat(order, bounds[full])
                        paths[:, tree] = mixed(paths[:, tree] * np.uint64(31) + least)
            offsets = np.arange(len(full) + 1, dtype=np.int32) * trees
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key").take(pa.array(full)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(paths.ravel().view(np.int64)))],
                ["text_key", "labels"])
    return label


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its sorted distinct shingles, packed."""
    for batch in pieces(batches):
        grams, bounds = shingles(*hashed_words(batch.column("text")), WORDS)
        packed = [np.unique(grams[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pa.array(packed, pa.binary()))


def similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of shingle sets have at least this Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, gram, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(uses > 1) - 1
    keep = uses[gram] > 1
    owner, gram = owner[keep], shared[gram[keep]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(gram[-1]) + 1 if len(gram) else 0, COLUMNS):
        part = slice(*np.searchsorted(gram, [at, at + COLUMNS]))
        inside = np.zeros((len(sets), min(COLUMNS, int(gram[-1]) + 1 - at)), np.float32)
        inside[owner[part], gram[part] - at] = 1
        common += inside @ inside.T
    linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(linked, False)
    return linked


def _roots(linked: np.ndarray) -> np.ndarray:
    """The least member each member is connected to."""
    root = np.arange(len(linked))
    while True:
        least = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _verified(threshold: float):
    """A function over rows sorted by bucket and pair of blocks: links and local roots."""
    def finish(rows: list[dict]) -> tuple[list, list, list]:
        rows = list({r["text_key"]: r for r in rows}.values())
        if len(rows) < 2:
            return [], [], []
        linked = similar([np.frombuffer(r["text"], np.uint64) for r in rows], threshold)
        if not linked.any():
            return [], [], []
        keys = np.array([r["text_key"] for r in rows])
        block = np.array([r["block"] for r in rows])
        labels = np.array([r["labels"] for r in rows])
        here = linked.copy()
        if rows[0]["pair"][0] != rows[0]["pair"][1]:
            here &= block[:, None] != block
        for tree in range(rows[0]["tree"]):
            here &= labels[:, None, tree] != labels[:, tree]
        links = here @ np.array([r["copies"] for r in rows])
        some = linked.any(axis=1)
        return keys[some].tolist(), links[some].tolist(), keys[_roots(linked)][some].tolist()

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, last = [], None
        for batch in batches:
            found = ([], [], [])
            for row in batch.to_pylist():
                row["pair"] = (row.pop("low"), row.pop("high"))
                now = (row["bucket"], row["pair"])
                if now != last:
                    for out, new in zip(found, finish(group)):
                        out.extend(new)
                    group, last = [], now
                group.append(row)
            yield pa.RecordBatch.from_arrays([pa.array(f, pa.int64()) for f in found], ["text_key", "links", "root"])
        yield pa.RecordBatch.from_arrays([pa.array(f, pa.int64()) for f in finish(group)],
                                         ["text_key", "links", "root"])
    return verify


def _members(texts: DataFrame) -> DataFrame:
    """Texts of every bucket of two or more, a set of texts once: with block and bucket size."""
    leaves = texts.select("text_key", F.posexplode("labels").alias("tree", "label"))
    buckets = (leaves.groupBy("tree", "label")
               .agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("text_key")).alias("who"))
               .where("members > 1"))
    once = buckets.groupBy("who", "members").agg(F.min(F.struct("tree", "label")).alias("first")) \
        .select("first.tree", "first.label", "members")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    return (leaves.join(once, ["tree", "label"])
            .select("text_key", "tree", F.xxhash64("tree", "label").alias("bucket"), blocks.alias("blocks"),
                    F.pmod(F.xxhash64("text_key", "tree"), blocks).cast("int").alias("block")))


def near_copies(docs: DataFrame, similarity: float = 0.8, recall: float = 0.99999) -> DataFrame:
    """Distinct texts of ``docs`` with their class and links.

    Returns ``text_key`` (the text's hash), ``first_id`` (its least doc_id),
    ``copies``, ``links`` (documents similar to each of its copies, the other
    copies included), ``root`` (one text_key for all texts connected by links) and
    ``class_id`` (the least doc_id among these texts). Only ``root`` tells
    classes apart: ids may be null, or shared by texts that are no copies.
    """
    small_batches(docs.sparkSession)
    keyed = docs.where(F.col("text").isNotNull()).select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    texts = stored(keyed.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")),
                   "near-copies-texts")
    depth = prefix_depth(similarity, recall)
    labels = keyed.select("text_key", "text").mapInArrow(_labels(depth, TREES), "text_key long, labels array<long>")
    labelled = stored(labels.dropDuplicates(["text_key"]), "near-copies-labels")

    members = stored(_members(labelled), "near-copies-members")
    spots = members.groupBy("text_key").agg(F.collect_list(F.struct("tree", "bucket", "blocks", "block")).alias("spots"))
    wanted = spots.join(labelled, "text_key").join(texts, "text_key")
    w, k = wanted.alias("w"), keyed.alias("k")
    found = k.join(w, (F.col("k.text_key") == F.col("w.text_key")) & F.col("k.doc_id").eqNullSafe(F.col("w.first_id"))) \
        .select("w.text_key", "text", "copies", "spots", "labels")
    sets = found.mapInArrow(_shingle_sets, "text_key long, text binary, copies long, "
                                           "spots array<struct<tree:int,bucket:bigint,blocks:int,block:int>>, "
                                           "labels array<long>")
    other = F.explode(F.sequence(F.lit(0), F.col("spot.blocks") - 1))
    rows = (sets.withColumn("spot", F.explode("spots")).withColumn("other", other)
            .select("text_key", "text", "copies", "labels", "spot.tree", "spot.bucket", "spot.block",
                    F.least("spot.block", "other").alias("low"), F.greatest("spot.block", "other").alias("high")))
    links = stored(rows.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
                   .mapInArrow(_verified(similarity), "text_key long, links long, root long"), "near-copies-links")

    roots = components(links.select("text_key", "root")).withColumnRenamed("node", "text_key")
    counts = links.groupBy("text_key").agg(F.sum("links").alias("links"))
    joined = (texts.join(counts, "text_key", "left").join(roots, "text_key", "left")
              .withColumn("root", F.coalesce("root", "text_key")))
    classes = joined.groupBy("root").agg(F.min("first_id").alias("class_id"))
    return joined.join(classes, "root").select(
        "text_key", "first_id", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        "root", "class_id")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    texts = near_copies(docs).drop("first_id", "copies", "root")
    key = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    return (docs.select("doc_id", key.alias("text_key")).join(texts, "text_key", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("links", F.lit(0)).alias("n_links")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class: the one with the least doc_id."""
    kept = stored(near_copies(docs).groupBy("root").agg(F.min(F.struct("first_id", "text_key", "copies")).alias("k"))
                  .select("k.*"), "near-copies-kept")
    rows = docs.select(whole_row(docs).alias("row"), F.xxhash64("text").alias("key"))
    first = (F.col("key") == F.col("text_key")) & F.col("row.doc_id").eqNullSafe(F.col("first_id"))
    found = rows.where(F.col("row.text").isNotNull()).join(kept, first)
    single = found.where("copies = 1").select("row")
    repeated = found.where("copies > 1").dropDuplicates(["text_key"]).select("row")
    return single.union(repeated).union(rows.where(F.col("row.text").isNull()).select("row")).select("row.*")
