"""Order payment outcomes: timeouts, late payments and payment delays.

``event_type`` is trimmed of white space and compared with case, so ``PAY``
is neither a create nor a pay. Per order, ``c`` is the earliest create and
``p`` the earliest pay (epoch seconds); a payment is due within 900 s.
Grouped minima use partial aggregation, so a hot order id is combined
map-side before any shuffle.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens import __version__
from eventlens.functions.columns import seconds_ts, utc_day, ws_trim
from eventlens.operators.sequence import overlapping_blocks
from eventlens.session import job_dir
from eventlens.sources.tables import read_table, read_table_stream

TIMEOUT_S = 900
TIME_BLOCK_S = 4 * 3600
PAID = "payed successfully"
PAID_LATE = "payed but already timeout"
UNPAID = "order timeout"
NO_CREATE = "already payed but not found create log"


def _kind():
    return ws_trim("event_type")


def follow_create_with_pay(orders: DataFrame, timeout_s: int = TIMEOUT_S) -> DataFrame:
    """For each create, the first later pay of the order in (epoch_s, seq) order.

    Paid when that pay is less than ``timeout_s`` after the create, else a
    timeout with no pay time. A lone pay gives nothing.
    """
    events = orders.select("seq", "order_id", "epoch_s", _kind().alias("kind")).where(F.col("kind").isin("create", "pay"))
    pay = F.when(F.col("kind") == "pay", F.struct("epoch_s", "seq"))
    # latest first, so that the rows so far are those that follow
    later = (Window.partitionBy("order_id", "block").orderBy(F.desc("epoch_s"), F.desc("seq"))
             .rowsBetween(Window.unboundedPreceding, -1))
    paid = overlapping_blocks(events, "epoch_s", max(TIME_BLOCK_S, timeout_s), after=timeout_s) \
        .withColumn("_next_pay", F.min(pay).over(later))
    creates = paid.where(F.col("inside") & (F.col("kind") == "create"))
    in_time = F.coalesce(F.col("_next_pay.epoch_s") - F.col("epoch_s") < F.lit(timeout_s), F.lit(False))
    return creates.select(
        "order_id", F.col("seq").alias("create_seq"), seconds_ts("epoch_s").alias("create_ts"),
        F.when(in_time, seconds_ts("_next_pay.epoch_s")).alias("pay_ts"),
        F.when(in_time, F.lit(PAID)).otherwise(F.lit("timeout")).alias("status"))


def order_timeout_pattern(spark: SparkSession, data_dir: str, timeout_s: int = TIMEOUT_S) -> DataFrame:
    """Create-then-pay pattern per order creation: paid within 15 minutes, or timeout."""
    return follow_create_with_pay(read_table(spark, data_dir, "order_events"), timeout_s)


ORDER_TIMEOUT_PATTERN_SQL = """
WITH o AS (SELECT seq, order_id, epoch_s, trim(event_type, ' \t\n\r') AS kind FROM order_events),
x AS (
  SELECT c.order_id, c.seq AS create_seq, c.epoch_s AS ce,
         (SELECT min({'e': p.epoch_s, 's': p.seq}) FROM o p
          WHERE p.order_id = c.order_id AND p.kind = 'pay'
            AND (p.epoch_s > c.epoch_s OR (p.epoch_s = c.epoch_s AND p.seq > c.seq))) AS np
  FROM o c WHERE c.kind = 'create'
)
SELECT order_id, create_seq, make_timestamp(ce * 1000000) AS create_ts,
       CASE WHEN np.e - ce < 900 THEN make_timestamp(np.e * 1000000) END AS pay_ts,
       CASE WHEN np.e - ce < 900 THEN 'payed successfully' ELSE 'timeout' END AS status
FROM x
"""


def earliest_create_and_pay(orders: DataFrame) -> DataFrame:
    """``order_id, c, p``: earliest create and pay epoch of orders having either."""
    kind = _kind()
    return orders.select("order_id", "epoch_s", kind.alias("kind")) \
        .where(F.col("kind").isin("create", "pay")) \
        .groupBy("order_id").agg(
            F.min(F.when(F.col("kind") == "create", F.col("epoch_s"))).alias("c"),
            F.min(F.when(F.col("kind") == "pay", F.col("epoch_s"))).alias("p"))


def payment_status_of(c, p, timeout_s: int = TIMEOUT_S):
    """The five-way outcome from earliest create ``c`` and earliest pay ``p``."""
    return (F.when(c.isNotNull() & p.isNotNull() & (p >= c + F.lit(timeout_s)), F.lit(PAID_LATE))
            .when(c.isNotNull() & p.isNotNull(), F.lit(PAID))
            .when(c.isNotNull(), F.lit(UNPAID))
            .otherwise(F.lit(NO_CREATE)))


def payment_status(orders: DataFrame, timeout_s: int = TIMEOUT_S) -> DataFrame:
    m = earliest_create_and_pay(orders)
    return m.select("order_id", seconds_ts("c").alias("create_ts"), seconds_ts("p").alias("pay_ts"),
                    payment_status_of(F.col("c"), F.col("p"), timeout_s).alias("status"))


def order_payment_status(spark: SparkSession, data_dir: str, timeout_s: int = TIMEOUT_S) -> DataFrame:
    """One outcome per order, a payment before the creation allowed."""
    return payment_status(read_table(spark, data_dir, "order_events"), timeout_s)


def split_paid(status: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Main output (paid in time) and the timeout side output (every other status)."""
    paid = F.col("status") == F.lit(PAID)
    return status.where(paid), status.where(~paid)


def write_paid_and_timeouts(status: DataFrame, out_dir: str) -> None:
    """Write paid orders to ``out_dir/paid`` and every other outcome to ``out_dir/timeout``."""
    paid, rest = split_paid(status)
    paid.write.mode("overwrite").parquet(f"{out_dir}/paid")
    rest.write.mode("overwrite").parquet(f"{out_dir}/timeout")


_MINIMA_SQL = """
m AS (
  SELECT order_id,
         min(epoch_s) FILTER (WHERE trim(event_type, ' \t\n\r') = 'create') AS c,
         min(epoch_s) FILTER (WHERE trim(event_type, ' \t\n\r') = 'pay') AS p
  FROM order_events WHERE trim(event_type, ' \t\n\r') IN ('create', 'pay') GROUP BY order_id
)"""

ORDER_PAYMENT_STATUS_SQL = f"""
WITH {_MINIMA_SQL}
SELECT order_id, make_timestamp(c * 1000000) AS create_ts, make_timestamp(p * 1000000) AS pay_ts,
       CASE WHEN c IS NOT NULL AND p IS NOT NULL AND p >= c + 900 THEN 'payed but already timeout'
            WHEN c IS NOT NULL AND p IS NOT NULL THEN 'payed successfully'
            WHEN c IS NOT NULL THEN 'order timeout'
            ELSE 'already payed but not found create log' END AS status
FROM m
"""


def order_deadline_check(spark: SparkSession, data_dir: str, timeout_s: int = TIMEOUT_S) -> DataFrame:
    """Verdict at each created order's deadline (create + 900 s, inclusive)."""
    m = earliest_create_and_pay(read_table(spark, data_dir, "order_events"))
    live = m.where(F.col("c").isNotNull() & (F.col("p").isNull() | (F.col("p") >= F.col("c"))))
    paid = F.col("p").isNotNull() & (F.col("p") <= F.col("c") + F.lit(timeout_s))
    return live.select(
        "order_id", seconds_ts("c").alias("create_ts"),
        seconds_ts(F.col("c") + F.lit(timeout_s)).alias("decided_at"),
        F.when(paid, seconds_ts("p")).alias("pay_ts"),
        F.when(paid, F.lit("order payed successfully")).otherwise(F.lit("order timeout")).alias("status"))


ORDER_DEADLINE_CHECK_SQL = f"""
WITH {_MINIMA_SQL}
SELECT order_id, make_timestamp(c * 1000000) AS create_ts, make_timestamp((c + 900) * 1000000) AS decided_at,
       CASE WHEN p <= c + 900 THEN make_timestamp(p * 1000000) END AS pay_ts,
       CASE WHEN p <= c + 900 THEN 'order payed successfully' ELSE 'order timeout' END AS status
FROM m WHERE c IS NOT NULL AND (p IS NULL OR p >= c)
"""


def order_outcome_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per outcome and UTC day (of the create, else of the pay)."""
    m = earliest_create_and_pay(read_table(spark, data_dir, "order_events"))
    day = utc_day(F.coalesce(F.col("c"), F.col("p")))
    return m.groupBy(day.alias("day"), payment_status_of(F.col("c"), F.col("p")).alias("status")) \
        .agg(F.count(F.lit(1)).alias("orders"))


ORDER_OUTCOME_DAILY_SQL = f"""
WITH s AS ({ORDER_PAYMENT_STATUS_SQL})
SELECT coalesce(create_ts, pay_ts)::DATE AS day, status, count(*) AS orders FROM s GROUP BY 1, 2
"""


def _paid_delays(orders: DataFrame) -> DataFrame:
    m = earliest_create_and_pay(orders).where(F.col("p") >= F.col("c"))
    return m.select(utc_day("c").alias("day"), (F.col("p") - F.col("c")).alias("d"))


def order_payment_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC creation day: paid orders, mean, exact median and 95th percentile, max delay."""
    d = _paid_delays(read_table(spark, data_dir, "order_events"))
    return d.groupBy("day").agg(
        F.count(F.lit(1)).alias("paid_orders"),
        F.avg("d").alias("mean_delay_s"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY d)").cast("long").alias("p50_delay_s"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY d)").cast("long").alias("p95_delay_s"),
        F.max("d").alias("max_delay_s"))


ORDER_PAYMENT_DELAY_STATS_SQL = f"""
WITH {_MINIMA_SQL},
d AS (SELECT (make_timestamp((c - c % 86400) * 1000000))::DATE AS day, p - c AS d FROM m WHERE p >= c)
SELECT day, count(*) AS paid_orders, avg(d)::DOUBLE AS mean_delay_s,
       quantile_disc(d, 0.5)::BIGINT AS p50_delay_s, quantile_disc(d, 0.95)::BIGINT AS p95_delay_s,
       max(d) AS max_delay_s
FROM d GROUP BY day
"""


def order_payment_delay_quantiles_approx(spark: SparkSession, data_dir: str,
                                         accuracy: int = 10000) -> DataFrame:
    """Approximate delay quantiles per UTC creation day (rank error about 1 / accuracy)."""
    d = _paid_delays(read_table(spark, data_dir, "order_events"))
    q = d.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


# ---------------------------------------------------------------- merging

STATE_BUCKETS = 64


def merge_order_increment(spark: SparkSession, increment: DataFrame, table_dir: str,
                          increment_id: str, buckets: int = STATE_BUCKETS) -> bool:
    """Merge one increment of order events into the order-outcome table.

    The table keeps, per order, the earliest create and pay seen so far in
    ``buckets`` hash partitions. Only the partitions the increment touches are
    rewritten (dynamic partition overwrite, staged first so the table is
    never read and written at once). Earliest-wins merging is idempotent and
    order-free, and a marker per merged increment makes re-running one a
    no-op. Returns False when the increment was already merged.
    """
    marker = f"{table_dir}/_merged/{increment_id}"
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(marker)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        return False
    now = F.lit(_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(buckets))
    inc = earliest_create_and_pay(increment).withColumn("bucket", bucket)
    state_path = f"{table_dir}/state"
    state_exists = fs.exists(spark._jvm.org.apache.hadoop.fs.Path(state_path))
    if state_exists:
        touched = inc.select("bucket").distinct()
        old = spark.read.parquet(state_path).join(touched, "bucket", "left_semi")
        merged = old.join(inc.withColumnRenamed("c", "ic").withColumnRenamed("p", "ip"),
                          ["bucket", "order_id"], "full")
        c = F.least("c", "ic")
        p = F.least("p", "ip")
        changed = ~(c.eqNullSafe(F.col("c")) & p.eqNullSafe(F.col("p")))
        new = merged.select("order_id", c.alias("c"), p.alias("p"),
                            F.when(changed, now).otherwise(F.col("updated_at")).alias("updated_at"),
                            "bucket")
    else:
        new = inc.select("order_id", "c", "p", now.alias("updated_at"), "bucket")
    staging = f"{table_dir}/_staging/{increment_id}"
    new.write.mode("overwrite").parquet(staging)
    (spark.read.parquet(staging).repartition("bucket").write
     .option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy("bucket").parquet(state_path))
    spark.createDataFrame([(increment_id,)], "increment STRING").write.mode("overwrite").json(marker)
    return True


def read_order_status_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged table with its outcome columns."""
    s = spark.read.parquet(f"{table_dir}/state")
    return s.select("order_id", seconds_ts("c").alias("create_ts"), seconds_ts("p").alias("pay_ts"),
                    payment_status_of(F.col("c"), F.col("p")).alias("status"), "updated_at")


def order_status_merge(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Maintain the order-outcome table from the files of order events that landed since the last run.

    Each landed file is merged once, whatever days or ``seq`` it holds. A run
    stopped midway merges the same increment again, which changes nothing.
    The table lives under the session's checkpoint folder unless
    ``table_dir`` is given.
    """
    if table_dir is None:
        tag = hashlib.sha1(f"{data_dir.rstrip('/')}|{__version__}".encode()).hexdigest()[:12]
        table_dir = job_dir(spark, "order_status_merge", tag)
    (read_table_stream(spark, data_dir, "order_events").writeStream
     .foreachBatch(lambda batch, number: merge_order_increment(spark, batch, table_dir, f"batch-{number}") and None)
     .option("checkpointLocation", f"{table_dir}/_checkpoint").trigger(availableNow=True).start().awaitTermination())
    return read_order_status_table(spark, table_dir)
