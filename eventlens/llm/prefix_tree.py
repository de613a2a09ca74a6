"""The prefix tree of all conversations, with sums over every subtree.

A node stands for the first turns that some conversations share. Its key is a
128-bit digest of these turns, so that a conversation's path needs no text and
no recursion. Nodes come from one grouping by digest.

Sums over subtrees are linear, so shards can work apart: a node's own values
go to the conversation that names it, and shards hold whole paths of
conversations. A shard lists its distinct digests, gives each a slot by a
minimal perfect hash (every lookup is verified against the stored digest),
scatters the values into flat arrays, and adds them up through an array of
parent slots, deepest first. One grouping then adds the shards' results.

No task holds all turns of a conversation or all conversations of a node: paths
are cut into bands of ``BAND`` turns, a band passes its sums to the one before
it through a small table, and the ids that end at a node are hashed piece by
piece.

Defined results: a null role or text counts as empty; turns follow by number,
null first, turns of the same number by their content; repeated rows are
repeated turns; a conversation without turns belongs to the root; an empty
table has no nodes, not even a root; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_div
from eventlens.llm.mixing import word_count
from eventlens.llm.words import mixed
from eventlens.session import stored

BAND = 4096
SHARD_ROWS = 1 << 17
ID_RANGE = 1 << 16
NO_ENDS = hashlib.sha256(b"").hexdigest()


class Slots:
    """A minimal perfect hash of distinct 128-bit keys: key ``i`` has a slot of its own below their number.

    Keys alone in their place of a table keep it; the others move on to the next table.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.tables: list[np.ndarray] = []
        self.high, self.low = np.empty_like(high), np.empty_like(low)
        given = 0
        while len(high):
            place = self._place(high, low, 2 * len(high) + 1)
            alone = np.bincount(place, minlength=2 * len(high) + 1)[place] == 1
            slots = np.arange(given, given + int(alone.sum()))
            table = np.full(2 * len(high) + 1, -1, np.int64)
            table[place[alone]] = slots
            self.high[slots], self.low[slots] = high[alone], low[alone]
            self.tables.append(table)
            given += len(slots)
            high, low = high[~alone], low[~alone]

    def _place(self, high: np.ndarray, low: np.ndarray, size: int) -> np.ndarray:
        salt = np.uint64(len(self.tables) * 2 + 1)
        return (mixed(high * salt + low) % np.uint64(size)).astype(np.int64)

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The keys' slots, -1 for keys that are not in the table."""
        slots = np.full(len(high), -1, np.int64)
        tables, self.tables = self.tables, []
        for table in tables:
            open_ = np.flatnonzero(slots < 0)
            slots[open_] = table[self._place(high[open_], low[open_], len(table))]
            self.tables.append(table)
        known = slots >= 0
        known[known] = (self.high[slots[known]] == high[known]) & (self.low[slots[known]] == low[known])
        return np.where(known, slots, -1)


def subtree_sums(high: np.ndarray, low: np.ndarray, parent_high: np.ndarray, parent_low: np.ndarray,
                 depth: np.ndarray, values: np.ndarray, band: int = BAND) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct nodes of the given path rows (as digests) and the sums of ``values`` at and below each.

    Links do not lead from one band of depths into the one above.
    """
    order = np.lexsort((low, high))
    first = np.ones(len(order), bool)
    first[1:] = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
    some = order[first]
    slots = Slots(high[some], low[some])
    sums = np.zeros((len(some), values.shape[1]), np.int64)
    np.add.at(sums, slots.find(high, low), values)
    at = slots.find(high[some], low[some])
    parents, depths = np.full(len(some), -1), np.empty(len(some), np.int64)
    parents[at] = np.where(depth[some] % band == 0, -1, slots.find(parent_high[some], parent_low[some]))
    depths[at] = depth[some]
    by_depth = np.argsort(-depths, kind="stable")
    cuts = np.flatnonzero(np.diff(depths[by_depth])) + 1
    for level in np.split(by_depth, cuts):
        linked = level[parents[level] >= 0]
        np.add.at(sums, parents[linked], sums[linked])
    return slots.high, slots.low, sums


def _whole_bands(batches: Iterator[pa.RecordBatch], rows: int = SHARD_ROWS) -> Iterator[pa.Table]:
    """The sorted rows in tables of about ``rows`` rows that cut no conversation's band."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(len(b) for b in held) >= rows:
            table = pa.Table.from_batches(held)
            unit = table.column("conv_id").to_numpy(), table.column("depth").to_numpy() // BAND
            last = (unit[0] == unit[0][-1]) & (unit[1] == unit[1][-1])
            keep = int(np.argmax(last))
            if keep:
                yield table.slice(0, keep)
            held = table.slice(keep).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _shard_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_bands(batches):
        column = {name: table.column(name).to_numpy() for name in table.column_names}
        keys = [column[c].view(np.uint64) for c in ("high", "low", "parent_high", "parent_low")]
        high, low, sums = subtree_sums(*keys, column["depth"], np.stack([column["leaves"], column["saved"]], axis=1))
        some = sums.any(axis=1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(high[some].view(np.int64)), pa.array(low[some].view(np.int64)),
             pa.array(sums[some, 0]), pa.array(sums[some, 1])], ["high", "low", "leaves", "saved"])


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, whose pieces arrive in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for high, low, ids in zip(*(batch.column(c).to_pylist() for c in ("high", "low", "ids"))):
            if (high, low) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (high, low), hashlib.sha256(ids.encode())
        yield _ends(done)
    if node:
        yield _ends([(*node, digest.hexdigest())])


def _ends(rows: list[tuple]) -> pa.RecordBatch:
    high, low, text = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(low, pa.int64()),
                                       pa.array(text, pa.string())], ["high", "low", "ends_sha256"])


def _carried(rows: DataFrame, total: Callable[[str], Column], **columns: str) -> DataFrame:
    """What ``total`` gives for ``columns`` over all earlier blocks of a conversation; null for its first block."""
    blocks = rows.groupBy("conv_id", "block").agg(*[total(c).alias(name) for name, c in columns.items()])
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select("conv_id", "block", *[total(name).over(earlier).alias(name) for name in columns])


def paths(turns: DataFrame) -> DataFrame:
    """Each conversation's nodes but the root: ``conv_id, depth``, digest, parent's digest and ``words`` of its turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        "conv_id", "turn", F.coalesce(floor_div("turn", BAND), F.lit(-1 << 60)).alias("block"), F.lit(1).alias("one"),
        F.xxhash64(role, text).alias("h"), F.xxhash64(F.lit(1), role, text).alias("l"), word_count(text).alias("words"))
    key = ["conv_id", "block"]
    block = Window.partitionBy(*key)
    place = F.row_number().over(block.orderBy(F.col("turn").asc_nulls_first(), "h", "l"))
    placed = stored(rows.join(_carried(rows, F.sum, before="one"), key, "left")
                    .select(*key, "words", "h", "l", (F.coalesce("before", F.lit(0)) + place).alias("depth"))
                    .withColumns({"h": F.xxhash64("depth", "h"), "l": F.xxhash64("depth", "l")}), "prefix-turns")
    sofar = block.orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    digests = {name: F.bit_xor(c).over(sofar).bitwiseXOR(F.coalesce(f"c{c}", F.lit(0)))
               for name, c in (("high", "h"), ("low", "l"))}
    return (placed.join(_carried(placed, F.bit_xor, ch="h", cl="l"), key, "left").withColumns(digests)
            .select("conv_id", "depth", "high", "low", F.col("high").bitwiseXOR(F.col("h")).alias("parent_high"),
                    F.col("low").bitwiseXOR(F.col("l")).alias("parent_low"), "words"))


def _with_later_bands(values: DataFrame) -> DataFrame:
    """``values`` and, for each band of a path, a row at its end with the sums of all later bands."""
    own = (values.where(F.col("depth") >= BAND).groupBy("conv_id", floor_div("depth", BAND).alias("band"))
           .agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")))
    path = Window.partitionBy("conv_id").orderBy("band")
    later = path.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    sums = own.select("conv_id", "band", F.sum("leaves").over(later).alias("leaves"), F.sum("saved").over(later).alias("saved"),
                      F.coalesce(F.lag("band").over(path), F.lit(0)).alias("from"))
    ends = sums.select("conv_id", F.explode(F.sequence("from", F.col("band") - 1)).alias("band"), "leaves", "saved")
    return values.unionByName(ends.select("conv_id", ((F.col("band") + 1) * BAND - 1).alias("depth"), "leaves", "saved"))


def prefix_nodes(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """All nodes of the prefix tree of ``turns`` (``conv_id, turn, role, text``).

    ``members`` lists the ``conv_id`` of all conversations, those without
    turns included; by default, those of ``turns``. A node is named by its
    least member. Returns ``conv_id, depth, parent_conv_id, n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes in its subtree), ``saved_tokens``
    (words that need no second encoding in its subtree) and ``ends_sha256`` (of
    the ids of the conversations that end there).
    """
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    root = (members if members is not None else turns).select("conv_id").distinct().select(
        "conv_id", zero.alias("depth"), zero.alias("high"), zero.alias("low"), none.alias("parent_high"),
        none.alias("parent_low"), zero.alias("words"))
    path = stored(paths(turns).unionByName(root), "prefix-paths")
    key, parent = ["high", "low"], ["parent_high", "parent_low"]
    found = path.groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.min(c).alias(c) for c in ("depth", *parent, "words")])
    children = found.where("depth > 0").groupBy(*[F.col(p).alias(k) for p, k in zip(parent, key)]) \
        .agg(F.count("*").alias("n_children"))
    nodes = stored(found.join(children, key, "left").fillna(0, ["n_children"]), "prefix-nodes")

    values = nodes.select("conv_id", "depth", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("leaves"),
                          ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    shards = (path.join(_with_later_bands(values), ["conv_id", "depth"], "left").fillna(0, ["leaves", "saved"])
              .fillna(0, parent).select("conv_id", "depth", *key, *parent, "leaves", "saved")
              .repartition("conv_id", floor_div("depth", BAND)).sortWithinPartitions("conv_id", "depth"))
    sums = (shards.mapInArrow(_shard_sums, "high long, low long, leaves long, saved long")
            .groupBy(*key).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))

    last = path.groupBy("conv_id").agg(F.max(F.struct("depth", *key)).alias("last"))
    piece = F.concat_ws(",", F.array_sort(F.collect_list("conv_id")).cast("array<string>"))
    ends = (last.groupBy("last.high", "last.low", floor_div("conv_id", ID_RANGE).alias("range")).agg(piece.alias("ids"))
            .repartition(*key).sortWithinPartitions(*key, "range")
            .mapInArrow(_hashed_ids, "high long, low long, ends_sha256 string"))

    names = nodes.select(*[F.col(k).alias(p) for p, k in zip(parent, key)], F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(names, parent, "left").join(sums, key).join(ends, key, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))
