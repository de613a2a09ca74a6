"""Bounded top-N per group.

``row_number() <= n`` over a partition is recognised by Spark's optimizer,
which inserts a partial per-group limit before the shuffle, so no task ever
holds more than ``n`` rows of a group per input partition, however large or
skewed the group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: Sequence[str | Column],
                    order_cols: Sequence[str | Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in the given order, numbered from 1."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def position_in_group(df: DataFrame, group_cols: Sequence[str | Column],
                      order_cols: Sequence[str | Column], up_to: int,
                      pos_col: str = "pos") -> DataFrame:
    """Rows whose 1-based position in their group is at most ``up_to``."""
    return top_n_per_group(df, group_cols, order_cols, up_to, pos_col)
