"""Sliding-window counts without a per-window explosion of the input.

``window(ts, size, slide)`` copies every row into ``size / slide`` windows
before aggregating (720 copies for a one-hour window sliding by 5 s). Here
the input is first reduced to one row per key and slide-sized *pane*
(partial aggregation absorbs hot keys), and the per-window count of a key is
then derived as a piecewise-constant function of the window index:

* a pane ``p`` with ``c`` rows adds ``c`` to windows ``p-n+1 .. p``
  (``n = size / slide``), i.e. ``+c`` at index ``p-n+1`` and ``-c`` at ``p+1``;
* the window index line is cut into *chunks* of ``n`` windows, so a pane
  touches at most two chunks and every (key, chunk) group holds a bounded
  number of change points, however hot the key is;
* a running sum over the change points of a (key, chunk) yields *segments*
  ``[k_from, k_to)`` over which the key's count is constant.

Full window counts explode the segments (one output row per window and key,
no further aggregation). Top-N rankings first prune, per chunk, every
segment whose count is below the N-th largest count that N keys hold
through the whole chunk, then do the same in shorter blocks; only the
survivors are exploded and ranked. Both steps are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_div, floor_to

#: Parts of a chunk in which rankings are pruned a second time.
BLOCKS = 24
#: Parts of a chunk by which full counts are ordered.
TILES = 6
_BLOCK = "_block"
_CHUNK = "_chunk"
_K = "_k"


def first_open_window(prior_max: str | Column, size: int, slide: int, lateness: int = 0) -> Column:
    """Smallest window index whose end (plus ``lateness``) lies after ``prior_max``.

    Windows ending at or before the largest event time seen earlier (minus
    the allowed lateness) are closed; NULL ``prior_max`` means nothing is
    closed yet.
    """
    m = F.col(prior_max) if isinstance(prior_max, str) else prior_max
    bound = m - F.lit(size + lateness)
    return (floor_to(bound, slide) / F.lit(slide)).cast("long") + F.lit(1)


def _pane_index(time_col: str | Column, slide: int) -> Column:
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    return (floor_to(t, slide) / F.lit(slide)).cast("long")


def window_segments(df: DataFrame, keys: Sequence[str], time_col: str | Column,
                    size: int, slide: int, sum_col: str | Column | None = None,
                    min_window: Column | None = None) -> DataFrame:
    """Constant-count segments of every key's sliding-window count.

    ``time_col`` is an integer epoch (seconds or milliseconds) and ``size``
    and ``slide`` are in the same unit; ``slide`` must divide ``size``.
    Returns ``keys..., _chunk, seg_from, seg_to, cnt`` (plus ``total`` when
    ``sum_col`` is given): windows with index ``k`` in ``[seg_from, seg_to)``
    (window start ``k * slide``) hold ``cnt`` rows of the key.

    ``min_window``, when given, is a per-row lower bound on the window index:
    the row counts only in its windows with index at least this value (used
    to leave a late row out of windows that had already closed).
    """
    if size % slide:
        raise ValueError("the slide must divide the window size")
    n = size // slide
    keys = list(keys)
    aggs = [F.count(F.lit(1)).alias("_c")]
    if sum_col is not None:
        s = F.col(sum_col) if isinstance(sum_col, str) else sum_col
        aggs.append(F.sum(s).alias("_s"))
    # 1. one row per key and pane (map-side combine handles hot keys)
    pane = _pane_index(time_col, slide)
    if min_window is None:
        panes = df.groupBy(*keys, pane.alias("_p")).agg(*aggs) \
            .withColumn("_lo", F.col("_p") - F.lit(n - 1))
    else:
        lo_expr = F.greatest(pane - F.lit(n - 1), F.coalesce(min_window, pane - F.lit(n - 1)))
        panes = df.where(lo_expr <= pane) \
            .groupBy(*keys, pane.alias("_p"), lo_expr.alias("_lo")).agg(*aggs)
    # 2. clip each pane's window range to the (at most two) chunks it touches
    first = F.col("_lo")
    chunk_lo = (floor_to(first, n) / F.lit(n)).cast("long")
    chunk_hi = (floor_to(F.col("_p"), n) / F.lit(n)).cast("long")
    touched = panes.withColumn(_CHUNK, F.explode(F.sequence(chunk_lo, chunk_hi)))
    lo = F.greatest(first, F.col(_CHUNK) * F.lit(n))
    hi = F.least(F.col("_p") + F.lit(1), (F.col(_CHUNK) + F.lit(1)) * F.lit(n))
    sums = ["_s"] if sum_col is not None else []
    # Each pane is shuffled once per chunk and becomes two change points afterwards.
    # Neighbouring windows stay together, which lets files of counts be packed small.
    dealt = touched.select(*keys, _CHUNK, lo.alias("_from"), hi.alias("_to"), "_c", *sums).repartitionByRange(_CHUNK, *keys)
    change = [F.struct(F.col(at).alias("k"), *[(F.col(c) * sign).alias(c) for c in ("_c", *sums)])
              for at, sign in (("_from", 1), ("_to", -1))]
    changes = dealt.select(*keys, _CHUNK, F.explode(F.array(*change)).alias("_d")) \
        .select(*keys, _CHUNK, F.col("_d.k").alias(_K), *[F.col(f"_d.{c}") for c in ("_c", *sums)])
    # 3. integrate the change points within each (key, chunk). Coinciding
    #    points need no merge: only the last of a tie carries the full running
    #    sum and a following point; the others give empty segments.
    w = Window.partitionBy(_CHUNK, *keys).orderBy(_K)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seg = changes.select(
        *keys, _CHUNK,
        F.col(_K).alias("seg_from"),
        F.lead(_K).over(w).alias("seg_to"),
        F.sum("_c").over(running).alias("cnt"),
        *([F.sum("_s").over(running).alias("total")] if sum_col is not None else []),
    )
    return seg.where((F.col("seg_to") > F.col("seg_from")) & (F.col("cnt") > 0))


def _explode_windows(seg: DataFrame, keys: Sequence[str], size: int, slide: int,
                     unit_ms: bool) -> DataFrame:
    to_ts = F.timestamp_millis if unit_ms else F.timestamp_seconds
    out = seg.withColumn(_K, F.explode(F.sequence(F.col("seg_from"), F.col("seg_to") - 1)))
    start = F.col(_K) * F.lit(slide)
    return out.withColumn("window_start", to_ts(start)) \
              .withColumn("window_end", to_ts(start + F.lit(size)))


def _cut(seg: DataFrame, length: int) -> DataFrame:
    """Cut segments at multiples of ``length`` windows; ``_block`` numbers the parts of the window line."""
    return seg.withColumn(_BLOCK, F.explode(F.sequence(
        floor_div("seg_from", length), floor_div(F.col("seg_to") - 1, length)))).withColumns({
            "seg_from": F.greatest("seg_from", F.col(_BLOCK) * length),
            "seg_to": F.least("seg_to", (F.col(_BLOCK) + 1) * length)})


def sliding_counts(df: DataFrame, keys: Sequence[str], time_col: str | Column,
                   size: int, slide: int, unit_ms: bool = False,
                   sum_col: str | Column | None = None,
                   min_window: Column | None = None) -> DataFrame:
    """Rows per key in every window ``[k*slide, k*slide + size)`` holding any.

    Returns ``window_start, window_end, keys..., cnt`` (and ``total``, the sum
    of ``sum_col``, when given). Windows are epoch-aligned and half-open.
    """
    keys = list(keys)
    seg = window_segments(df, keys, time_col, size, slide, sum_col, min_window)
    # Pieces that fill a tile repeat the same windows, key after key: columnar
    # files store such rows in a fraction of a byte. The rest of a tile follows.
    length = max(1, size // slide // TILES)
    partial = F.col("seg_to") - F.col("seg_from") < length
    tiles = _cut(seg, length).sortWithinPartitions(_BLOCK, partial, *keys, "seg_from")
    out = _explode_windows(tiles, keys, size, slide, unit_ms)
    cols = ["window_start", "window_end", *keys, "cnt"]
    if sum_col is not None:
        cols.append("total")
    return out.select(*cols)


def _can_lead(seg: DataFrame, key: str, block: str, length: int, n: int) -> DataFrame:
    """Drop segments that ``n`` keys outnumber throughout their block of ``length`` windows.

    ``n`` keys present through the whole block with at least T rows each put
    every segment counting fewer than T rows out of the top ``n`` of its windows.
    """
    per_key = Window.partitionBy(block, key)
    seg = seg.select(
        "*", F.min("cnt").over(per_key).alias("_least"),
        F.sum(F.col("seg_to") - F.col("seg_from")).over(per_key).alias("_covered"))
    full = seg.where(F.col("_covered") == F.lit(length)).select(key, block, "_least").distinct()
    by_floor = Window.partitionBy(block).orderBy(F.col("_least").desc())
    floors = (full.withColumn("_r", F.row_number().over(by_floor))
              .where(F.col("_r") == F.lit(n))
              .select(block, F.col("_least").alias("_floor")))
    return seg.join(floors, block, "left") \
        .where(F.col("cnt") >= F.coalesce(F.col("_floor"), F.lit(0))) \
        .drop("_least", "_covered", "_floor")


def sliding_top_n(df: DataFrame, key: str, time_col: str | Column, size: int,
                  slide: int, n: int, unit_ms: bool = False,
                  min_window: Column | None = None) -> DataFrame:
    """Top ``n`` keys by row count in every sliding window holding a row.

    Order is count descending, then key ascending; ``rank`` counts from 1.
    Returns ``window_start, window_end, key, cnt, rank``.
    """
    seg = window_segments(df.where(F.col(key).isNotNull()), [key], time_col, size, slide,
                          min_window=min_window)
    chunk_len = size // slide
    seg = _can_lead(seg, key, _CHUNK, chunk_len, n)
    # In a chunk that the input enters or leaves midway, no key is present
    # throughout, so the survivors are cut into short blocks and pruned again.
    length = max(1, chunk_len // BLOCKS)
    exploded = _explode_windows(_can_lead(_cut(seg, length), key, _BLOCK, length, n), [key], size, slide, unit_ms)
    rank_w = Window.partitionBy(_CHUNK, _K).orderBy(F.col("cnt").desc(), F.col(key).asc())
    ranked = exploded.withColumn("rank", F.row_number().over(rank_w)).where(F.col("rank") <= n)
    return ranked.select("window_start", "window_end", key, "cnt", "rank")
