"""Mixing sources to target weights without sorting.

Every source gets a word budget. Documents carry a uniform hash, and a source
takes those whose hash lies below its cut, so a smaller budget always takes a
subset of what a larger one takes. The cut comes from histograms: sizes are
summed by source and hash bucket, the bucket in which the running sum reaches
the budget is found, and only that boundary bucket is split further. A budget
above the source's size takes every document once (or twice) and the cut
decides who comes once more.

Defined results: a null text has size 0; a null source is a source of its own,
ordered last; rows equal in key and text share one hash and are taken
together; an empty table gives an empty result; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.storage import whole_row
from eventlens.session import stored

LEVELS = 4
LEVEL_BITS = 12
HASH_BITS = 63


def word_count(text: Column) -> Column:
    """Number of runs free of ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def uniform_hash(*cols: Column) -> Column:
    """A hash spread evenly over 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 1)


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float,
                   max_repeat: float) -> DataFrame:
    """Share ``budget`` times all words among the sources of ``sizes``.

    ``sizes`` has one row per source with ``mix_source`` and ``source_size``.
    Sources in code-point order, null last, take the weights in turn. No
    target exceeds ``max_repeat`` times its source's size; what is cut off is
    shared again by weight. In order of ``limit / weight`` the sources that
    hit their limit form a prefix, so one running sum finds the common level.
    Both windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("mix_source").asc_nulls_last())
    by_level = Window.orderBy("level", F.col("mix_source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = (sizes.withColumn("weight", weight)
              .withColumn("limit", F.col("source_size") * float(max_repeat))
              .withColumn("level", F.col("limit") / F.col("weight"))
              .withColumn("all_words", F.sum("source_size").over(everything)))
    rest = F.col("all_words") * float(budget) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = (ranked.withColumn("fill", rest / F.sum("weight").over(from_here))
              .withColumn("place", F.row_number().over(by_level)))
    first = F.min(F.when(F.col("fill") <= F.col("level"), F.struct("place", "fill"))).over(everything)
    return (levels.withColumn("common", first["fill"])
            .select("mix_source", "source_size",
                    F.coalesce(F.least("limit", F.col("common") * F.col("weight")), "limit").alias("target")))


def _refine(rows: DataFrame, cuts: DataFrame, level: int) -> DataFrame:
    """Split each source's boundary bucket once more and move its cut there.

    ``cuts`` has per source the words still to take (``rest``) and the hash
    prefix ``cut`` of the boundary bucket, ``level * LEVEL_BITS`` bits long.
    """
    shift = HASH_BITS - (level + 1) * LEVEL_BITS
    prefix = F.shiftright("mix_hash", shift)
    same = F.col("s.mix_source").eqNullSafe(F.col("c.mix_source"))
    if level:
        same = same & (F.shiftright("mix_hash", shift + LEVEL_BITS) == F.col("c.cut"))
    histogram = (rows.alias("s").join(cuts.alias("c"), same)
                 .groupBy("c.mix_source", "c.rest", prefix.alias("bucket")).agg(F.sum("size").alias("words")))
    running = F.sum("words").over(Window.partitionBy("mix_source").orderBy("bucket"))
    edge = F.min(F.when(F.col("upto") >= F.col("rest"), F.struct("bucket", "upto", "words")))
    last = F.max(F.struct("bucket", "upto", "words"))
    found = (histogram.withColumn("upto", running).groupBy("mix_source", "rest")
             .agg(F.coalesce(edge, last).alias("edge")))
    left = F.col("rest") - (F.col("edge.upto") - F.col("edge.words"))
    if level < LEVELS - 1:
        return found.select("mix_source", F.col("edge.bucket").alias("cut"), left.alias("rest"))
    # at the finest level the boundary bucket is taken whole if that comes nearer
    whole = (left * 2 > F.col("edge.words")).cast("long")
    return found.select("mix_source", (F.col("edge.bucket") + whole).alias("cut"))


def source_cuts(rows: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5,
                max_repeat: float = 2) -> DataFrame:
    """Per source: its size, target, how often all of it is taken, and the cut.

    ``rows`` has ``mix_source``, ``size`` and ``mix_hash``; it is read once
    per level, so pass a stored table.
    """
    sizes = rows.groupBy("mix_source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, budget, max_repeat)
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(targets.withColumn("whole_times", times.cast("long")), "mixing-targets")
    cuts = targets.select("mix_source", (F.col("target") - F.col("whole_times") * F.col("source_size")).alias("rest"))
    for level in range(LEVELS):
        cuts = _refine(rows, cuts, level)
    t, c = targets.alias("t"), cuts.alias("c")
    return (t.join(c, F.col("t.mix_source").eqNullSafe(F.col("c.mix_source")), "left")
            .select("t.*", F.coalesce("c.cut", F.lit(0)).alias("cut")))


def copies_taken() -> Column:
    """How often a row joined with its source's cut is taken."""
    below = F.shiftright("mix_hash", HASH_BITS - LEVELS * LEVEL_BITS) < F.col("cut")
    return F.col("whole_times") + below.cast("long")


def measured(docs: DataFrame, *keep: str) -> DataFrame:
    """``docs`` reduced to ``keep`` and what mixing needs: source, size and hash."""
    return docs.select(*keep, F.col("source").alias("mix_source"), word_count(F.col("text")).alias("size"),
                       uniform_hash(F.col("doc_id"), F.col("text")).alias("mix_hash"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document of ``documents`` contributes to the mix of its sources.

    The mix holds 150 % of all words; sources weigh 3, 1, 2 in turn and none
    is repeated more than twice.
    """
    rows = stored(measured(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"), "mixing-sizes")
    cuts = stored(source_cuts(rows), "mixing-cuts")
    r, c = rows.alias("r"), cuts.alias("c")
    return (r.join(c, F.col("r.mix_source").eqNullSafe(F.col("c.mix_source")))
            .select("doc_id", "size", "source_size", "target", (copies_taken() * F.col("size")).alias("taken"),
                    copies_taken().alias("copies"), F.col("r.mix_source").alias("source")))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5,
                  max_repeat: float = 2) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``."""
    cuts = stored(source_cuts(stored(measured(docs), "mixing-sizes"), weights, budget, max_repeat), "mixing-cuts")
    rows = docs.select(whole_row(docs).alias("row"), F.col("source").alias("mix_source"),
                       uniform_hash(F.col("doc_id"), F.col("text")).alias("mix_hash"))
    r, c = rows.alias("r"), cuts.alias("c")
    return (r.join(c, F.col("r.mix_source").eqNullSafe(F.col("c.mix_source")))
            .select("row", F.explode(F.array_repeat(F.lit(1), copies_taken().cast("int"))))
            .select("row.*"))
