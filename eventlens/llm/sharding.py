"""Range-partitioning records into shards of equal size by sampled splitters.

Records are ordered by a key. A sample drawn in proportion to record size
gives quantiles of the key; they cut the key range into many small ranges, and
a key so heavy that it fills several quantiles gets a range of its own. The
ranges are measured exactly. A range larger than a shard's share is subdivided
by a second hash; all others keep equal keys together. The measured ranges are
then packed into the shards, largest first.

Only the splitters and one row per range reach Spark's driver, at most a few
thousand of either whatever the input. Defined results: null keys form one
group; an empty table gives an empty result; repeated rows keep a slot each;
other columns pass through.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.storage import whole_row
from eventlens.session import stored

RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 16
BLOCKS_PER_RANGE = 16


def _splitters(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Quantiles of the sampled keys; a key that fills more than one ends its own range."""
    if not len(keys):
        return np.array([], dtype=np.int64)
    keys = np.sort(keys)
    quantiles = keys[np.linspace(0, len(keys) - 1, ranges + 1).astype(int)[1:-1]]
    values, counts = np.unique(quantiles, return_counts=True)
    heavy = values[(counts > 1) & (values < np.iinfo(np.int64).max)]
    return np.unique(np.concatenate([values, heavy + 1]))


def _range_of(splitters: np.ndarray):
    """A column function: the number of the range a key lies in."""
    @F.pandas_udf("int")
    def find(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, key.to_numpy(), side="right").astype("int32"))
    return find


def _pack(pieces: list, shards: int, share: float) -> list[tuple[int, int, int, int]]:
    """Assign (range, block) pieces to shards and give each its first slot.

    Blocks of a range stay together unless the range exceeds one shard's share.
    """
    units: dict[tuple, list] = {}
    weight: dict[int, int] = {}
    for p in pieces:
        weight[p["part"]] = weight.get(p["part"], 0) + p["bytes"]
    for p in sorted(pieces, key=lambda p: (p["part"], p["block"])):
        units.setdefault((p["part"], p["block"] if weight[p["part"]] > share else -1), []).append(p)
    filled = [(0, s) for s in range(shards)]
    slots = [0] * shards
    out = []
    for _, members in sorted(units.items(), key=lambda u: (-sum(p["bytes"] for p in u[1]), u[0])):
        size, shard = heapq.heappop(filled)
        for p in members:
            out.append((p["part"], p["block"], shard, slots[shard]))
            slots[shard] += p["n"]
        heapq.heappush(filled, (size + sum(p["bytes"] for p in members), shard))
    return out


def shard_records(df: DataFrame, key: Column, tie: Column, size: Column, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard).

    ``key`` is a long that is equal for records to keep together, ``tie`` a
    long that tells such records apart, ``size`` a record's size. ``df`` is
    read three times: to sample, to measure and to assign.
    """
    spark = df.sparkSession
    rows = df.select(whole_row(df).alias("row"), key.alias("key"), tie.alias("tie"), size.alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    ranges = shards * RANGES_PER_SHARD
    chance = F.col("size") * (ranges * SAMPLES_PER_RANGE / max(total, 1))
    draw = F.shiftrightunsigned(F.xxhash64("key", "tie", F.lit("sample")), 11) / float(1 << 53)
    sample = np.array([r[0] for r in rows.where(draw < chance).select("key").collect()], dtype=np.int64)
    find = _range_of(_splitters(sample, ranges))

    placed = rows.withColumns({"part": find("key"),
                               "block": F.pmod(F.xxhash64("tie"), F.lit(BLOCKS_PER_RANGE)).cast("int")})
    pieces = placed.groupBy("part", "block").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    # an Arrow table and a left join, as a list of rows would start Python workers of its own, and an inner join would
    # look up each key's range twice, in two workers per task; every row has its piece in the plan
    packed = np.array(_pack(pieces, shards, total / shards), dtype=np.int64).reshape(-1, 4)
    plan = spark.createDataFrame(pa.table(
        [pa.array(packed[:, i], kind) for i, kind in enumerate([pa.int32()] * 3 + [pa.int64()])],
        ["part", "block", "shard", "first_slot"]))
    order = Window.partitionBy("part", "block").orderBy("key", "tie")
    numbered = placed.withColumn("place", F.row_number().over(order) - 1)
    return (numbered.join(F.broadcast(plan), ["part", "block"], "left")
            .select(*[F.col(f"row.`{n}`") for n in df.columns if n not in ("shard", "slot")],
                    "shard", (F.col("first_slot") + F.col("place")).alias("slot")))


def document_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text, none if null, plus 8 for the record's frame."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def text_key(text: Column) -> Column:
    """Equal for equal texts; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot; shards hold nearly equal bytes and keep equal texts together."""
    text = F.coalesce("text", F.lit(""))
    slim = stored(spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", document_bytes(F.col("text")).alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), text_key(F.col("text")).alias("text_key")), "sharding-sizes")
    placed = shard_records(slim, F.col("text_key"), F.xxhash64("doc_id"), F.col("size"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, ready to be written by shard."""
    return shard_records(docs, text_key(F.col("text")), F.xxhash64("doc_id", "source"),
                         document_bytes(F.col("text")), shards)
