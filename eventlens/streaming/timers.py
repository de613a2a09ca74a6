"""Decisions that fall when event time passes a deadline, for each key by itself.

A job states its rule as one plain function,

    ``decide(rows, now) -> (results, kept, due)``

over the ``rows`` a key has so far (tuples that begin with the key). ``now`` is the largest event time
that has arrived, of any key. The function returns what is certain by now, the
rows still needed, and the event time after which it wants to be asked again.
:func:`decide_in_time` hashes keys into buckets with one state and one timer
each, as a call per key would take far longer than the rule itself. What is
still open when the input ends is decided from the stored state with ``now`` at
infinity; that changes nothing in the state, so a later run goes on as if it
had not been asked.

Rows come from :func:`eventlens.streaming.arrival.log_arrivals`. The watermark
follows arrival, not each row's own time, so no row is dropped as late; the
rule itself sees from ``prior_max`` what had arrived before a row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

END_OF_INPUT = 1 << 60
BUCKETS = 2048
Decide = Callable[[list[tuple], int], tuple[list[tuple], list[tuple], int | None]]


def for_each_key(decide: Decide) -> Decide:
    """The same rule over the rows of many keys; it is due when the first of them is."""
    def decide_all(rows, now):
        keys = defaultdict(list)
        for row in rows:
            keys[row[0]].append(row)
        results, kept, due = [], [], None
        for own in keys.values():
            found, still, when = decide(own, now)
            results += found
            kept += still
            if when is not None and (due is None or when < due):
                due = when
        return results, kept, due
    return decide_all


def _new_rows(frame: pd.DataFrame, columns: Sequence[str]) -> list[tuple]:
    """The rows of ``frame`` as tuples; each set bit of ``missing`` stands for a null."""
    rows, missing = zip(*[frame[c].tolist() for c in columns]), frame["missing"]
    if not missing.any():
        return list(rows)
    return [tuple(None if gaps >> i & 1 else value for i, value in enumerate(row)) for row, gaps in zip(rows, missing.tolist())]


def keep_until_due(decide: Decide, columns: Sequence[str], results: Sequence[str]):
    """Keep a bucket's rows, by column, and ask ``decide`` on new rows and when the bucket is due."""
    def keep(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = list(zip(*state.get)) if state.exists else []
        if not state.hasTimedOut:
            for frame in frames:
                rows += _new_rows(frame, columns)
        reached = state.getCurrentWatermarkMs()
        found, kept, due = decide(rows, reached // 1000 + 1)
        if kept:
            state.update(tuple(list(values) for values in zip(*kept)))
            if due is not None:  # asked again once event time is past this moment
                state.setTimeoutTimestamp(max(due * 1000 - 1, reached + 1))
        elif state.exists:
            state.remove()
        if found:
            yield pd.DataFrame(found, columns=results, dtype=object)
    return keep


def decide_in_time(arrivals: Sequence[DataFrame], base: str, key: str, row_schema: str, decide: Decide,
                   result_schema: str, buckets: int = BUCKETS) -> DataFrame:
    """Run ``decide`` on the rows of each ``key`` in one or more logs of arrivals; return all decisions.

    Schemas are written ``name type, name type``. With several logs, event
    time is that of the slowest. Decisions are appended to ``base/decisions``,
    each once. A bucket's state is read and written whole, so ``buckets``
    should grow with the number of keys, to some thousands of keys in each.
    """
    spark = arrivals[0].sparkSession
    decide = for_each_key(decide)
    results = [c.split()[0] for c in result_schema.split(", ")]
    columns, kinds = zip(*[c.split() for c in row_schema.split(", ")])
    moving = F.timestamp_seconds(F.greatest("epoch_s", "prior_max"))
    missing = reduce(Column.__add__, [F.when(F.col(c).isNull(), 1 << i).otherwise(0) for i, c in enumerate(columns)])
    values = [F.coalesce(F.col(c).cast(kind), F.lit(0).cast(kind)).alias(c) for c, kind in zip(columns, kinds)]
    # rows at the watermark itself would count as late, so it stays a second behind
    timed = [log.withColumn("moved_to", moving).withWatermark("moved_to", "1 second").select(
        F.pmod(F.xxhash64(key), F.lit(buckets)).alias("of"), *values, missing.alias("missing"), "moved_to") for log in arrivals]
    decided = reduce(DataFrame.union, timed).groupBy("of").applyInPandasWithState(
        keep_until_due(decide, columns, results), result_schema, ", ".join(f"{c} array<{kind}>" for c, kind in zip(columns, kinds)),
        "append", GroupStateTimeout.EventTimeTimeout)
    (decided.writeStream.format("parquet").option("path", f"{base}/decisions")
     .option("checkpointLocation", f"{base}/checkpoint-decisions").trigger(availableNow=True).start().awaitTermination())

    def at_the_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = {"long": pa.int64(), "string": pa.string()}
        for batch in batches:
            for bucket in zip(*[batch.column(c).to_pylist() for c in columns]):
                found = decide(list(zip(*bucket)), END_OF_INPUT)[0]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(values, arrow[c.split()[1]]) for values, c in zip(zip(*found), result_schema.split(", "))], results)

    waiting = spark.read.format("statestore").option("path", f"{base}/checkpoint-decisions").load()
    return spark.read.schema(result_schema).parquet(f"{base}/decisions").union(
        waiting.select("value.groupState.*").mapInArrow(at_the_end, result_schema))
