"""Order-dependent operators that stay distributed under skewed keys.

Looking at the previous row of a key, or at a running maximum, needs the
key's rows in order. A plain ``Window.partitionBy(key)`` would sort a hot
key's rows in one task. Here each key's order is cut into *blocks* (a
monotone function of the order, such as ``seq // 65536`` or the event hour):
the window runs per (key, block), and the only cross-block information, the
last row (or the maximum) of earlier blocks, is a small per-block table. Where
a question looks only a few seconds away, blocks overlap instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLK = "_blk"


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  block: Column, fields: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<field>`` from the previous row of the same key in ``order``.

    ``block`` must be non-decreasing along ``order`` within a key. The first
    row of a key gets nulls.
    """
    keys, order, fields = list(keys), list(order), list(fields)
    d = df.withColumn(_BLK, block)
    w = Window.partitionBy(*keys, _BLK).orderBy(*order)
    lagged = d.select("*", F.row_number().over(w).alias("_rn"),
                      *[F.lag(f).over(w).alias(prefix + f) for f in fields])
    # last row of every block, then the nearest earlier block's last row
    last = d.groupBy(*keys, _BLK).agg(
        F.max_by(F.struct(*fields), F.struct(*order)).alias("_last"))
    by_block = Window.partitionBy(*keys).orderBy(_BLK)
    carry = last.select(*keys, _BLK, F.lag("_last").over(by_block).alias("_carry"))
    joined = lagged.join(carry, [*keys, _BLK], "left")
    first = F.col("_rn") == 1
    out = joined.select(
        *[c for c in lagged.columns if c not in {"_rn", _BLK} and not
          (c.startswith(prefix) and c[len(prefix):] in fields)],
        *[F.when(first, F.col("_carry")[f]).otherwise(F.col(prefix + f)).alias(prefix + f)
          for f in fields])
    return out


def with_running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     block: Column, value: Column, out_col: str,
                     inclusive: bool = True) -> DataFrame:
    """Add ``out_col``: the maximum of ``value`` over the key's rows up to this one.

    With ``inclusive=False`` the row itself is left out (rows strictly
    before it). Nulls are ignored, as by ``max``. ``block`` must be
    non-decreasing along ``order`` within a key; ``keys`` may be empty for a
    running maximum over the whole input.
    """
    keys, order = list(keys), list(order)
    d = df.withColumn(_BLK, block).withColumn("_v", value)
    w = Window.partitionBy(*keys, _BLK).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    local = d.withColumn("_local", F.max("_v").over(w))
    block_max = d.groupBy(*keys, _BLK).agg(F.max("_v").alias("_bmax"))
    earlier = Window.partitionBy(*keys).orderBy(_BLK) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.select(*keys, _BLK, F.max("_bmax").over(earlier).alias("_carry"))
    joined = local.join(carry, [*keys, _BLK], "left")
    result = F.greatest(F.col("_local"), F.col("_carry"))
    return joined.withColumn(out_col, result).drop(_BLK, "_v", "_local", "_carry")


def overlapping_blocks(df: DataFrame, time_col: str, size: int, before: int = 0, after: int = 0) -> DataFrame:
    """Cut event time into blocks of ``size`` that share the rows near their edges.

    Adds ``block`` (its start) and ``inside``. A row is inside one block; the
    next one also gets it if it lies at most ``before`` ahead of that block's
    start, and the one before if it lies less than ``after`` past that
    block's end. Neither may exceed ``size``. Questions that look no further
    than that are answered within (key, block), in one shuffle, however many
    rows a key has.
    """
    time = F.col(time_col)
    own = time - F.pmod(time, F.lit(size))
    places = [own]
    if before:
        places.append(F.when(time >= own + F.lit(size - before), own + F.lit(size)))
    if after:
        places.append(F.when(time < own + F.lit(after), own - F.lit(size)))
    return df.select("*", F.explode(F.array_compact(F.array(*places))).alias("block")) \
        .withColumn("inside", F.col("block") == own)


def adjacent_events(df: DataFrame, keys: Sequence[str], time_col: str, tie: str,
                    steps: Sequence[Callable[[Column], Column]], within: int, block: int = 60) -> DataFrame:
    """Runs of strictly adjacent rows of a key, in (``time_col``, ``tie``) order, that meet ``steps`` one by one.

    Each step is a condition on a row, given as a struct of all its columns.
    The last row lies less than ``within`` after the first. Returns the rows
    of each run as structs ``step_1``, ``step_2`` and so on.
    """
    row = F.struct(*df.columns)
    order = Window.partitionBy(*keys, "block").orderBy(time_col, tie)
    count = len(steps)
    runs = overlapping_blocks(df, time_col, max(block, within), before=within - 1).select(
        "inside", *[(F.lag(row, count - i).over(order) if i < count else row).alias(f"step_{i}") for i in range(1, count + 1)])
    met = F.col("inside") & (F.col(f"step_{count}.{time_col}") - F.col(f"step_1.{time_col}") < F.lit(within))
    for i, step in enumerate(steps, 1):
        met &= step(F.col(f"step_{i}"))
    return runs.where(met).drop("inside")
