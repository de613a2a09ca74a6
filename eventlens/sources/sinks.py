"""Writing job results: one table per output, split by a status column."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_outputs(results: DataFrame, path: str, status_col: str = "status", mode: str = "overwrite") -> None:
    """Write a job's main and side outputs as one folder per status value.

    ``path/status=<value>`` then holds, for example, the paid orders apart
    from the timed-out ones, or matched payments apart from each unmatched
    side. Rows are clustered by status first, and a large output is split
    over several tasks.
    """
    (results.hint("rebalance", status_col).write.mode(mode)
     .partitionBy(status_col).parquet(path))
