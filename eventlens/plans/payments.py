"""Payment-to-receipt matching and reconciliation.

A payment is an ``order_events`` row with a non-empty trimmed ``tx_id``
(whatever its event type); a receipt is any ``receipt_events`` row. ``tx_id``
is trimmed and compared with case on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import seconds_ts, utc_day, ws_trim
from eventlens.sources.tables import read_table

MATCHED = "matched"
UNMATCHED_PAY = "unmatched_pay"
UNMATCHED_RECEIPT = "unmatched_receipt"
RECONCILE_COLUMNS = ["tx_id", "order_id", "pay_ts", "receipt_ts", "pay_channel", "status"]


def payments(orders: DataFrame) -> DataFrame:
    tx = ws_trim("tx_id")
    return orders.select(tx.alias("tx_id"), "order_id", "seq", "epoch_s").where(F.col("tx_id") != "")


def receipts(rcpts: DataFrame) -> DataFrame:
    return rcpts.select(ws_trim("tx_id").alias("tx_id"), ws_trim("pay_channel").alias("pay_channel"),
                        "seq", "epoch_s")


def pair_payments(orders: DataFrame, rcpts: DataFrame, lower_s: int = -5, upper_s: int = 5) -> DataFrame:
    """Every (payment, receipt) of one transaction with receipt - pay in [lower, upper] s.

    An equi-join on ``tx_id`` with a range condition: Spark plans a
    sort-merge join on the id, and adaptive execution splits skewed ids.
    """
    p = payments(orders).alias("p")
    r = receipts(rcpts).alias("r")
    cond = (F.col("p.tx_id") == F.col("r.tx_id")) & \
        F.col("r.epoch_s").between(F.col("p.epoch_s") + F.lit(lower_s), F.col("p.epoch_s") + F.lit(upper_s))
    return p.join(r, cond).select(
        F.col("p.tx_id").alias("tx_id"), F.col("p.order_id").alias("order_id"),
        F.col("p.seq").alias("pay_seq"), F.col("r.seq").alias("receipt_seq"),
        seconds_ts("p.epoch_s").alias("pay_ts"), seconds_ts("r.epoch_s").alias("receipt_ts"),
        F.col("r.pay_channel").alias("pay_channel"))


def match_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """All payment-receipt pairs of a transaction stamped within 5 s of each other."""
    return pair_payments(read_table(spark, data_dir, "order_events"),
                         read_table(spark, data_dir, "receipt_events"))


_SIDES_SQL = """
p AS (SELECT trim(tx_id, ' \t\n\r') AS tx_id, order_id, seq, epoch_s FROM order_events
      WHERE trim(tx_id, ' \t\n\r') <> ''),
r AS (SELECT trim(tx_id, ' \t\n\r') AS tx_id, trim(pay_channel, ' \t\n\r') AS pay_channel, seq, epoch_s
      FROM receipt_events)"""

MATCH_PAYMENTS_SQL = f"""
WITH {_SIDES_SQL}
SELECT p.tx_id, p.order_id, p.seq AS pay_seq, r.seq AS receipt_seq,
       make_timestamp(p.epoch_s * 1000000) AS pay_ts, make_timestamp(r.epoch_s * 1000000) AS receipt_ts,
       r.pay_channel
FROM p JOIN r ON p.tx_id = r.tx_id AND r.epoch_s BETWEEN p.epoch_s - 5 AND p.epoch_s + 5
"""


def reconcile(orders: DataFrame, rcpts: DataFrame, tolerance_s: int | None = 5) -> DataFrame:
    """One-to-one reconciliation of the earliest payment and receipt per transaction.

    The earliest row per side and id is a grouped ``min_by`` (map-side
    combined, so repeated ids never pile up in one task); the two sides then
    meet in one full outer join on ``tx_id``. Within ``tolerance_s`` seconds
    (or on the id alone when ``None``) they match; otherwise each present
    side is reported unmatched.
    """
    order_key = F.struct(F.col("epoch_s"), F.col("seq"))
    p = payments(orders).groupBy("tx_id").agg(
        F.min_by(F.struct("order_id", "epoch_s"), order_key).alias("p"))
    r = receipts(rcpts).groupBy("tx_id").agg(
        F.min_by(F.struct("pay_channel", "epoch_s"), order_key).alias("r"))
    return reconciled(p.join(r, "tx_id", "full"), tolerance_s)


def reconciled(both: DataFrame, tolerance_s: int | None) -> DataFrame:
    """Outcome rows of transactions with a payment ``p`` and a receipt ``r``, either of them null if absent."""
    has_p, has_r = F.col("p").isNotNull(), F.col("r").isNotNull()
    close = F.lit(True) if tolerance_s is None else \
        F.abs(F.col("r.epoch_s") - F.col("p.epoch_s")) <= F.lit(tolerance_s)
    matched = has_p & has_r & close
    null_ts = F.lit(None).cast("timestamp")
    rows = F.when(matched, F.array(F.struct(
        F.col("p.order_id").alias("order_id"), seconds_ts("p.epoch_s").alias("pay_ts"),
        seconds_ts("r.epoch_s").alias("receipt_ts"), F.col("r.pay_channel").alias("pay_channel"),
        F.lit(MATCHED).alias("status")))).otherwise(F.filter(F.array(
            F.when(has_p, F.struct(
                F.col("p.order_id").alias("order_id"), seconds_ts("p.epoch_s").alias("pay_ts"),
                null_ts.alias("receipt_ts"), F.lit(None).cast("string").alias("pay_channel"),
                F.lit(UNMATCHED_PAY).alias("status"))),
            F.when(has_r, F.struct(
                F.lit(None).cast("long").alias("order_id"), null_ts.alias("pay_ts"),
                seconds_ts("r.epoch_s").alias("receipt_ts"), F.col("r.pay_channel").alias("pay_channel"),
                F.lit(UNMATCHED_RECEIPT).alias("status")))), lambda x: x.isNotNull()))
    return both.select("tx_id", F.explode(rows).alias("o")).select(
        "tx_id", "o.order_id", "o.pay_ts", "o.receipt_ts", "o.pay_channel", "o.status")


def split_reconciled(rec: DataFrame) -> dict[str, DataFrame]:
    """Main output (matched) and the two side outputs, by status."""
    return {s: rec.where(F.col("status") == F.lit(s)) for s in (MATCHED, UNMATCHED_PAY, UNMATCHED_RECEIPT)}


def reconcile_payments(spark: SparkSession, data_dir: str, tolerance_s: int = 5) -> DataFrame:
    """Matched within 5 s, payment without receipt, or receipt without payment."""
    return reconcile(read_table(spark, data_dir, "order_events"),
                     read_table(spark, data_dir, "receipt_events"), tolerance_s)


def reconcile_payments_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation on the transaction id alone, with no time limit."""
    return reconcile(read_table(spark, data_dir, "order_events"),
                     read_table(spark, data_dir, "receipt_events"), None)


def _reconcile_sql(cond: str) -> str:
    return f"""
WITH {_SIDES_SQL},
fp AS (SELECT tx_id, arg_min(order_id, (epoch_s, seq)) AS order_id, min(epoch_s) AS pe FROM p GROUP BY tx_id),
fr AS (SELECT tx_id, arg_min(pay_channel, (epoch_s, seq)) AS pay_channel, min(epoch_s) AS re FROM r GROUP BY tx_id),
j AS (SELECT coalesce(fp.tx_id, fr.tx_id) AS tx_id, order_id, pe, pay_channel, re FROM fp FULL JOIN fr USING (tx_id))
SELECT tx_id, order_id, make_timestamp(pe * 1000000) AS pay_ts, make_timestamp(re * 1000000) AS receipt_ts,
       pay_channel, 'matched' AS status FROM j WHERE pe IS NOT NULL AND re IS NOT NULL AND {cond}
UNION ALL
SELECT tx_id, order_id, make_timestamp(pe * 1000000), NULL, NULL, 'unmatched_pay' FROM j
WHERE pe IS NOT NULL AND NOT (re IS NOT NULL AND {cond})
UNION ALL
SELECT tx_id, NULL, NULL, make_timestamp(re * 1000000), pay_channel, 'unmatched_receipt' FROM j
WHERE re IS NOT NULL AND NOT (pe IS NOT NULL AND {cond})
"""


RECONCILE_PAYMENTS_SQL = _reconcile_sql("abs(re - pe) <= 5")
RECONCILE_PAYMENTS_BY_ID_SQL = _reconcile_sql("TRUE")


def channel_daily(orders: DataFrame, rcpts: DataFrame, tolerance_s: int = 5) -> DataFrame:
    r = receipts(rcpts)
    matched = reconcile(orders, rcpts, tolerance_s).where(F.col("status") == MATCHED) \
        .select("tx_id", F.lit(True).alias("_m"))
    flagged = r.join(matched, "tx_id", "left")
    return flagged.groupBy(utc_day("epoch_s").alias("day"), "pay_channel").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.countDistinct("tx_id").alias("transactions"),
        F.countDistinct(F.when(F.col("_m"), F.col("tx_id"))).alias("matched"))


def payment_channel_daily(spark: SparkSession, data_dir: str, tolerance_s: int = 5) -> DataFrame:
    """Receipts, transactions and reconciled transactions per UTC day and channel."""
    return channel_daily(read_table(spark, data_dir, "order_events"),
                         read_table(spark, data_dir, "receipt_events"), tolerance_s)


PAYMENT_CHANNEL_DAILY_SQL = f"""
WITH rec AS ({RECONCILE_PAYMENTS_SQL}),
m AS (SELECT tx_id FROM rec WHERE status = 'matched'),
r AS (SELECT trim(tx_id, ' \t\n\r') AS tx_id, trim(pay_channel, ' \t\n\r') AS pay_channel, epoch_s
      FROM receipt_events)
SELECT (make_timestamp((epoch_s - epoch_s % 86400) * 1000000))::DATE AS day, pay_channel,
       count(*) AS receipts, count(DISTINCT r.tx_id) AS transactions,
       count(DISTINCT CASE WHEN m.tx_id IS NOT NULL THEN r.tx_id END) AS matched
FROM r LEFT JOIN m USING (tx_id) GROUP BY 1, 2
"""
