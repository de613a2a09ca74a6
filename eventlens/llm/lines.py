"""Repeated lines across documents, copies with a few edits included.

A line stays if no earlier line lies within ``EDITS`` edits of it; documents
are read in the order of doc_id. Exact copies are found by grouping. For the
others each line is cut into ``EDITS + 1`` segments: two lines within that many
edits share at least one segment, and only a few places in a line of given
length can hold it. Segments and such places are joined by hash, and the pairs
found are verified: first by bits that few edits cannot change much, then with
a banded edit distance.

The whole path runs as DataFrame operations. A very frequent line is one row
after the first grouping, and lines that share a piece with many others are
compared without listing their pairs. Defined results: blank lines and null texts are left
alone; lines of fewer than ``SHORTEST`` characters only match exact copies;
repeated rows count as copies of each other; an empty table gives an empty
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import stored

EDITS = 2
SHORTEST = 20
CROWD = 8
FILTER = 1 << 20


def _piece(line: Column, start: Column, size: Column, segment: int, length: Column) -> Column:
    """Hash of a piece of a line, as segment number ``segment`` of a line of ``length``."""
    return F.xxhash64(F.substring(line, start + 1, size), F.lit(segment), length)


def _segment(length: Column, segment: int, edits: int) -> tuple[Column, Column]:
    """Start and size of a segment; the last ``length % (edits + 1)`` ones are one longer."""
    parts = edits + 1
    size, longer = F.floor(length / parts), length % parts
    extra = F.greatest(longer - (parts - segment), F.lit(0))
    return (size * segment + extra).cast("int"), (size + (F.lit(segment) >= parts - longer).cast("int")).cast("int")


def own_segments(line: Column, edits: int = EDITS) -> Column:
    """Hashes under which a line can be found: one for each of its segments."""
    length = F.length(line)
    return F.array(*[_piece(line, *_segment(length, i, edits), i, length) for i in range(edits + 1)])


def probed_segments(line: Column, edits: int = EDITS) -> Column:
    """Hashes under which lines within ``edits`` edits, no longer than this one, lie.

    If the first ``i`` segments hold no match, at most ``edits - i`` edits are
    left for the rest, so a segment can only have moved by so much from either
    end.
    """
    out = []
    for shorter in range(edits + 1):
        length = F.length(line) - shorter
        for i in range(edits + 1):
            start, size = _segment(length, i, edits)
            for moved in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                out.append(_piece(line, start + moved, size, i, length))
    return F.array(*out)


def pair_parity(line: Column) -> Column:
    """64 bits, each flipped by some of the line's neighbouring characters.

    One edit changes at most four of these pairs, so the bits of two lines
    within ``k`` edits differ in at most ``4 * k`` places.
    """
    letters = F.split(line, "")
    following = F.slice(letters, F.lit(2), F.length(line))
    pairs = F.transform(F.arrays_zip(letters, following), lambda pair: F.pmod(F.xxhash64(pair), F.lit(64)))
    return F.aggregate(pairs, F.lit(0).cast("long"), lambda bits, at: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), at.cast("int"))))


def line_rows(docs: DataFrame) -> DataFrame:
    """Every line that is not blank: ``doc_id``, ``place`` in its text, ``line``, ``line_key``."""
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
            .where(F.col("line").rlike(r"\S")).withColumn("line_key", F.xxhash64("line")))


def near_copies_of_earlier(lines: DataFrame, firsts: DataFrame, edits: int = EDITS) -> DataFrame:
    """Distinct lines (``line_key``) within ``edits`` edits of a line that first occurs before them.

    ``lines`` has ``line`` and ``line_key``; ``firsts`` has each line's
    ``first`` occurrence. A piece that few lines share gives pairs, at most
    ``CROWD`` for each line. Where many lines share a piece, a semi-join stops
    at the first earlier line that is close, so their pairs are never rows.
    """
    found = stored(lines.where(F.length("line") >= SHORTEST)
                   .select("line_key", own_segments(F.col("line"), edits).alias("own"),
                           probed_segments(F.col("line"), edits).alias("probed"))
                   .groupBy("line_key").agg(F.any_value("own").alias("own"), F.any_value("probed").alias("probed")),
                   "lines-segments")
    index = found.select("line_key", F.explode("own").alias("piece"))
    probes = found.select("line_key", F.explode(F.array_distinct("probed")).alias("piece"))
    crowded = stored(index.groupBy("piece").count().where(F.col("count") > CROWD).select("piece"), "lines-crowded")
    quiet = index.join(crowded, "piece", "left_anti").withColumnRenamed("line_key", "a")
    pairs = stored(quiet.join(probes.withColumnRenamed("line_key", "b"), "piece").where("a <> b")
                   .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "lines-pairs")
    held, sought = (stored(side.join(crowded, "piece"), "lines-crowds") for side in (index, probes))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line_key")) \
        .union(held.select("line_key")).union(sought.select("line_key")).distinct()
    spot = F.pmod("line_key", F.lit(FILTER)).cast("int").alias("spot")  # at most FILTER rows to broadcast
    likely = lines.select("line_key", "line", spot).join(F.broadcast(wanted.select(spot).distinct()), "spot", "left_semi")
    texts = stored(likely.select("line_key", "line").join(wanted, "line_key")
                   .groupBy("line_key").agg(F.min("line").alias("line")).withColumn("parity", pair_parity(F.col("line")))
                   .join(firsts.select("line_key", "first"), "line_key"),
                   "lines-texts")
    alike = F.bit_count(F.col("a.parity").bitwiseXOR(F.col("b.parity"))) <= 4 * edits
    close = alike & (F.levenshtein("a.line", "b.line", edits) >= 0)
    a, b = texts.alias("a"), texts.alias("b")
    later = F.when(F.col("a.first") < F.col("b.first"), F.col("b.line_key")).otherwise(F.col("a.line_key"))
    found = (pairs.join(a, F.col("a.line_key") == pairs.a).join(b, F.col("b.line_key") == pairs.b)
             .where(close).select(later.alias("line_key")))
    held, sought = held.join(texts, "line_key"), sought.join(texts, "line_key")
    for left, right in ((held, sought), (sought, held)):
        earlier = (F.col("a.piece") == F.col("b.piece")) & (F.col("b.first") < F.col("a.first")) & close
        found = found.union(left.alias("a").join(right.alias("b"), earlier, "left_semi").select("line_key"))
    return found.distinct()


def repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """Lines to leave out: ``doc_id``, ``place`` and whether the line is an exact copy."""
    lines = line_rows(docs)
    firsts = stored(lines.groupBy("line_key").agg(F.min(F.struct("doc_id", "place")).alias("first"),
                                                  F.count("*").alias("uses")), "lines-firsts")
    later = near_copies_of_earlier(lines, firsts, edits).withColumn("near", F.lit(True))
    marked = firsts.join(later, "line_key", "left").where("uses > 1 OR near")
    copy = ~F.struct("doc_id", "place").eqNullSafe(F.col("first"))
    return (lines.select("doc_id", "place", "line_key").join(marked, "line_key").withColumn("copy", copy)
            .where(F.col("copy") | F.col("near")).select("doc_id", "place", "copy"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document with repeated lines: how many are exact and near copies, and their places."""
    return (repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
            .groupBy("doc_id").agg(F.count_if("copy").alias("n_copies"), F.count_if(~F.col("copy")).alias("n_near"),
                                   F.array_sort(F.collect_list("place")).alias("places")))


def drop_repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """``docs`` with each ``text`` freed of repeated lines; doc_ids must be unique."""
    places = repeated_lines(docs, edits).groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    d, p = docs.alias("d"), places.alias("p")
    split = F.split("d.text", "\n")
    kept = F.array_join(F.filter(split, lambda line, i: ~F.array_contains("p.places", i)), "\n")
    text = F.when(F.col("p.places").isNull(), F.col("d.text")).otherwise(kept)
    return (d.join(p, F.col("d.doc_id") == F.col("p.doc_id"), "left")
            .select(*[text.alias(n) if n == "text" else F.col(f"d.`{n}`") for n in docs.columns]))
