"""How rows travel between the steps of a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` in one struct, out of the way of names a step adds."""
    return F.struct(*[F.col(f"`{name}`") for name in df.columns])


def small_batches(spark: SparkSession, size: int = 4 << 20) -> None:
    """Have texts travel to Python tasks in batches of about ``size`` bytes.

    Both sides of the way hold whole batches outside the Java heap, and keep that memory for later steps.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
