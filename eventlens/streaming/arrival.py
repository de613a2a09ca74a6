"""Arrival-order lateness for Structured Streaming jobs.

A record is late for a window when some record that *arrived before it*
already carried an event time at or past the window's end (plus any allowed
lateness). Spark's own watermark advances only between micro-batches, so its
verdict depends on how the input happens to be batched. Here lateness follows
from each record's place in the arrival order, which the records themselves
tell (broker time and offset, or a sequence number), not from the micro-batch
that brought it. A job's output therefore depends on the data alone: files may
land in any order.

:class:`ArrivalStream` keeps three tables in the job's folder:

* ``accepted``: the records to count, one folder per micro-batch;
* ``index-0`` and ``index-1``: the largest event time in each block of the
  arrival order, by micro-batch. They are written in turn, and the newer one
  that is complete says which micro-batches count;
* ``output``: one layer of results per micro-batch.

From the index, a micro-batch learns ``low``, the largest event time that
arrived before its first record. Windows closed by then stay as they are. All
others are computed anew from the few micro-batches with records near ``low``,
and those that are now closed form the new layer, which hides what earlier
layers said of them. If records land in order, that is each closing window,
once; a file that lands late costs the windows that followed it.

Windows still open are never written: :meth:`ArrivalStream.result` computes
them as if the input ended here.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventlens.functions.columns import floor_div
from eventlens.operators.sequence import with_running_max


def annotate_prior_max(df: DataFrame, order: Sequence[str], block: Column, time_col: str) -> DataFrame:
    """Add ``prior_max``: the largest ``time_col`` among the records of ``df`` that arrived earlier.

    ``order`` is the arrival order; ``block`` a coarse monotone function of it.
    """
    return with_running_max(df, [], order, block, F.col(time_col), "prior_max", inclusive=False)


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def log_arrivals(stream: DataFrame, base: str, order: Sequence[str], block: Column, time_col: str) -> DataFrame:
    """Store a stream's rows with ``prior_max`` and return that log as a stream.

    For rows that land in their arrival order. Each micro-batch continues from
    the largest event time that the one before it left in ``base/marks``.
    """
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        before = spark.read.parquet(f"{base}/marks/batch={batch_id - 1}").first()[0] if batch_id else None
        rows = annotate_prior_max(batch, order, block, time_col) \
            .withColumn("prior_max", F.greatest("prior_max", F.lit(before).cast("long")))
        rows.write.mode("overwrite").parquet(f"{base}/arrivals/batch={batch_id}")
        high = spark.read.parquet(f"{base}/arrivals/batch={batch_id}").agg(
            F.greatest(F.max(time_col), F.lit(before).cast("long")).alias("max_time"))
        high.write.mode("overwrite").parquet(f"{base}/marks/batch={batch_id}")

    (stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/checkpoint-arrivals")
     .trigger(availableNow=True).start().awaitTermination())
    schema = StructType([*stream.schema, StructField("prior_max", LongType())])
    return spark.readStream.schema(schema).parquet(f"{base}/arrivals/batch=*")


class ArrivalStream:
    """A stream whose windows close by arrival order, not by batch.

    ``prepare`` turns a micro-batch into the records to keep (with the
    ``order`` columns and ``time_col``), and ``finalize`` turns these records
    (with ``prior_max``) into result rows with ``close_col``, the event time at
    which a row becomes final. ``horizon`` says how much earlier than its
    close a row's records can lie. Result rows that name a record in
    ``record_col`` are final once that record has arrived.

    With ``every``, a result row stands for a run of equal windows, the first
    closing at ``close_col``, the next ``every`` later, and the last at
    ``last_col``. Runs are stored as such and become one row per window only
    in the result.
    """

    def __init__(self, spark: SparkSession, state_dir: str, order: Sequence[str], block: Column,
                 time_col: str, prepare: Callable[[DataFrame], DataFrame],
                 finalize: Callable[[DataFrame], DataFrame], close_col: str, horizon: int,
                 columns: Sequence[str], quarantine: Callable[[DataFrame], DataFrame] | None = None,
                 split_col: str | None = None, record_col: str | None = None,
                 every: int | None = None, last_col: str = "_last"):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.order = list(order)
        self.block = block
        self.time_col = time_col
        self.prepare = prepare
        self.finalize = finalize
        self.close_col = close_col
        self.horizon = horizon
        self.columns = list(columns)
        self.quarantine = quarantine
        self.split_col = split_col
        self.record_col = record_col
        self.every = every
        self.last_col = last_col

    # -- the index: batch, low, start, last, max_time

    def _index(self, before: int | None = None) -> tuple[DataFrame | None, int]:
        """The newest complete index of the batches below ``before``, and its number."""
        best = (None, 0, -1)
        for number in (0, 1):
            path = f"{self.state_dir}/index-{number}"
            if _exists(self.spark, f"{path}/_SUCCESS"):
                index = self.spark.read.parquet(path)
                batch = index.agg(F.max("batch")).first()[0]
                if batch > best[2] and (before is None or batch < before):
                    best = (index, number, batch)
        return best[:2]

    def _annotated(self, index: DataFrame, low: int | None) -> DataFrame:
        """Records that can matter for windows closing after ``low``, each with ``prior_max``.

        Earlier records are left out of ``prior_max``, as they cannot close such a window.
        """
        near = index if low is None else index.where(F.col("max_time") >= low - self.horizon)
        batches = sorted(r[0] for r in near.select("batch").distinct().collect())
        rows = self.spark.read.parquet(*[f"{self.state_dir}/accepted/batch={b}" for b in batches])
        if low is not None:
            rows = rows.where(F.col(self.time_col) >= low - self.horizon)
        return annotate_prior_max(rows, self.order, self.block, self.time_col)

    def _after(self, low: int | None, start: int | None) -> Column:
        """Result rows that are not yet final at ``low``, or name a record from ``start`` on."""
        later = F.lit(True) if low is None else F.col(self.close_col) > low
        if self.record_col is None:
            return later
        record = F.col(self.record_col)
        return F.when(record.isNull(), later).otherwise(F.lit(True) if start is None else record >= start)

    def _run_part(self, runs: DataFrame, after: int | None, until: Column) -> DataFrame:
        """The part of each run of windows that closes after ``after`` and not after ``until``."""
        first, last = F.col(self.close_col), F.col(self.last_col)
        if after is not None:
            passed = F.greatest(floor_div(F.lit(after) - first, self.every) + 1, F.lit(0))
            runs = runs.withColumn(self.close_col, first + passed * self.every)
        beyond = F.greatest(floor_div(last - until - 1, self.every) + 1, F.lit(0))
        runs = runs.withColumn(self.last_col, last - beyond * self.every)
        return runs.where(first <= last)

    def _shown(self, rows: DataFrame) -> DataFrame:
        """Result rows with the job's columns, one per window."""
        if self.every:
            rows = rows.withColumn(self.close_col, F.explode(F.sequence(self.close_col, self.last_col, F.lit(self.every).cast("long"))))
        return rows.select(self.columns)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch; processing it again changes nothing."""
        spark = self.spark
        batch = batch.persist()  # feeds two writes: its source and its state are read once
        try:
            if batch.isEmpty() and self._index()[0] is not None:
                return
            if self.quarantine is not None:
                self.quarantine(batch).write.mode("overwrite").parquet(f"{self.state_dir}/quarantine/batch={batch_id}")
            accepted = f"{self.state_dir}/accepted/batch={batch_id}"
            self.prepare(batch).write.mode("overwrite").parquet(accepted)
        finally:
            batch.unpersist()
        rows = spark.read.parquet(accepted)
        place = F.struct(*[(F.unix_micros(c) if kind == "timestamp" else F.col(c).cast("long")).alias(c)
                           for c, kind in rows.select(self.order).dtypes])
        blocks = rows.groupBy(self.block.alias("block")).agg(
            F.min(place).alias("first"), F.max(place).alias("last"), F.max(self.time_col).alias("max_time")).drop("block")
        first = blocks.agg(F.min("first")).first()[0]
        if first is None:
            return
        index, number = self._index(batch_id)
        low = None
        if index is not None:
            start = F.struct(*[F.lit(v).cast("long").alias(c) for c, v in zip(self.order, first)])
            low = index.where(F.col("last") < start).agg(F.max("max_time")).first()[0]
        entries = blocks.select(F.lit(batch_id).alias("batch"), F.lit(low).cast("long").alias("low"),
                                F.lit(first[0] if self.record_col else None).cast("long").alias("start"), "last", "max_time")
        index = entries if index is None else index.unionByName(entries)
        high = index.agg(F.max("max_time")).first()[0]
        found = self.finalize(self._annotated(index, low))
        if self.every:
            final = self._run_part(found, low, F.lit(high))
        else:
            done = F.col(self.close_col) <= high
            final = found.where(self._after(low, first[0])) \
                .where(done if self.record_col is None else done | F.col(self.record_col).isNotNull())
        writer = final.write
        if self.split_col:
            writer = writer.partitionBy(self.split_col)
        writer.mode("overwrite").parquet(f"{self.state_dir}/output/batch={batch_id}")
        index.coalesce(1).write.mode("overwrite").parquet(f"{self.state_dir}/index-{1 - number}")

    def run(self, stream: DataFrame) -> DataFrame:
        """Process all input available now, then return the results so far."""
        (stream.writeStream.foreachBatch(lambda df, batch_id: self.process_batch(df, batch_id))
         .option("checkpointLocation", f"{self.state_dir}/checkpoint").trigger(availableNow=True)
         .start().awaitTermination())
        return self.result()

    def result(self) -> DataFrame:
        """All results, windows still open included."""
        index, _ = self._index()
        if index is None:  # only empty input so far
            nothing = self.spark.read.parquet(f"{self.state_dir}/accepted")
            return self._shown(self.finalize(annotate_prior_max(nothing, self.order, self.block, self.time_col)))
        layers = sorted(tuple(r) for r in index.select("batch", "low", "start").distinct().collect())
        kept, low, start = [], None, None
        lowest = -(1 << 62)
        for i, (batch, next_low, next_start) in enumerate(reversed(layers)):
            kept.append((batch, low, start))
            low = min(lowest if next_low is None else next_low, low if i else 1 << 62)
            start = min(next_start or 0, start if i else 1 << 62)
        high = index.agg(F.max("max_time")).first()[0]
        ends = self.finalize(self._annotated(index, high))
        hidden = self.spark.createDataFrame(kept, "batch long, hidden_after long, hidden_from long")
        closed = (self.spark.read.schema(StructType([*ends.schema, StructField("batch", LongType())])).option("basePath", f"{self.state_dir}/output")
                  .parquet(*[f"{self.state_dir}/output/batch={b}" for b, *_ in kept])
                  .join(F.broadcast(hidden), "batch"))
        if self.every:
            closed = self._run_part(closed, None, F.col("hidden_after"))
            return self._shown(closed).union(self._shown(self._run_part(ends, high, F.lit(None).cast("long"))))
        shown = F.coalesce(F.col(self.close_col) <= F.col("hidden_after"), F.lit(True))
        if self.record_col:
            record = F.col(self.record_col)
            shown = F.when(record.isNull(), shown).otherwise(F.coalesce(record < F.col("hidden_from"), F.lit(True)))
        still_open = F.col(self.close_col) > high
        if self.record_col:
            still_open &= F.col(self.record_col).isNull()
        return closed.where(shown).select(self.columns).union(ends.where(still_open).select(self.columns))
