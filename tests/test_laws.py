"""Relations that must hold between jobs on the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from eventlens.plans import ads, marketing, orders, payments, traffic


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request):
    return f"{data_root()}/{request.param}"


def test_bitmap_le_exact_le_views(spark, data):
    pv = traffic.page_views(spark, data)
    uv = traffic.unique_visitors(spark, data)
    bm = traffic.unique_visitors_bitmap(spark, data).withColumnRenamed("uv", "bm")
    j = pv.join(uv, ["window_start", "window_end"]).join(bm, ["window_start", "window_end"])
    assert j.count() == pv.count()
    assert j.where("NOT (bm <= uv AND uv <= pv)").count() == 0


def test_channel_counts_sum_to_total(spark, data):
    by_channel = marketing.marketing_by_channel(spark, data).groupBy("window_end").agg(F.sum("cnt").alias("s"))
    total = marketing.marketing_total(spark, data)
    j = total.join(by_channel, "window_end", "full")
    assert j.where("s IS NULL OR cnt IS NULL OR s <> cnt").count() == 0


def test_reconciliation_accounts_for_each_id_once_per_side(spark, data):
    rec = payments.reconcile_payments(spark, data)
    per_tx = rec.groupBy("tx_id").agg(
        F.count(F.when(F.col("status") == "matched", 1)).alias("m"),
        F.count(F.when(F.col("status") == "unmatched_pay", 1)).alias("p"),
        F.count(F.when(F.col("status") == "unmatched_receipt", 1)).alias("r"))
    assert per_tx.where("(m = 1 AND p + r > 0) OR m > 1 OR p > 1 OR r > 1").count() == 0
    receipts = spark.read.parquet(f"{data}/receipt_events.parquet") \
        .select(F.btrim("tx_id", F.lit(" \t\n\r\f\u000b")).alias("tx_id")).distinct()
    with_receipt = rec.where("status <> 'unmatched_pay'").select("tx_id").distinct()
    assert receipts.count() == with_receipt.count()


def test_summary_laws(spark, data):
    daily = ads.blacklist_daily_summary(spark, data)
    passing = ads.cap_clicks(spark, data).groupBy(F.to_date(F.timestamp_seconds("epoch_s")).alias("day")).count()
    j = daily.join(passing, "day", "left").fillna(0, ["count"])
    assert j.where("clicks - dropped_clicks <> count").count() == 0
    outcomes = orders.order_outcome_daily(spark, data).agg(F.sum("orders")).first()[0]
    assert outcomes == orders.order_payment_status(spark, data).count()
    ch = payments.payment_channel_daily(spark, data)
    assert ch.where("NOT (matched <= transactions AND transactions <= receipts)").count() == 0
