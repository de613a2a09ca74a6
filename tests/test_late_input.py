"""Input that lands late, twice or under similar names; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from eventlens.plans import ingest, orders
from eventlens.streaming import jobs

FEED = "topic string, feed_partition int, feed_offset long, feed_ts timestamp, value string"
ORDERS = "seq long, order_id long, event_type string, tx_id string, epoch_s long"
DAY = 1_795_392_000


def test_messages_that_land_days_late_are_kept(spark, tmp_path, state_dir):
    path = str(tmp_path / "behavior_feed.parquet")
    noon = dt.datetime(2026, 11, 25, 12)

    def land(offset, when, value):
        spark.createDataFrame([("b", 0, offset, when, value)], FEED).write.mode("append").parquet(path)
        return jobs.ingest_behavior_feed_stream(spark, str(tmp_path), state_dir)

    land(9, noon, f"1,2,3,pv,{DAY}")
    land(8, noon - dt.timedelta(days=1), f"4,5,6,pv,{DAY}")
    land(9, noon, f"1,2,3,pv,{DAY}")
    rows = land(7, noon - dt.timedelta(days=2), "not a row")
    assert sorted(r["user_id"] for r in rows.collect()) == [1, 4]
    assert spark.read.parquet(f"{state_dir}/quarantine").count() == 1


def test_order_events_of_a_merged_day_still_count(spark, tmp_path, state_dir):
    path = str(tmp_path / "order_events.parquet")

    def land(*rows):
        spark.createDataFrame(rows, ORDERS).write.mode("append").parquet(path)
        out = orders.order_status_merge(spark, str(tmp_path), state_dir).drop("updated_at")
        assert sorted(out.collect()) == sorted(orders.order_payment_status(spark, str(tmp_path)).select(out.columns).collect())
        return out.count()

    assert land((1, 1, "create", "", DAY), (2, 2, "create", "", DAY + 90_000)) == 2
    assert land((5, 1, "pay", "t", DAY + 60), (7, 3, "create", "", DAY + 10)) == 3
    assert land((3, 4, "create", "", DAY), (4, 2, "pay", "t", DAY + 90_900)) == 4


def test_similar_file_names_keep_their_rows(spark, tmp_path):
    out = str(tmp_path / "landed")
    for n, name in enumerate(["login/a b.csv", "login/a_b.csv"]):
        lines = spark.createDataFrame([(n, name, f"{n},1.1.1.1,fail,{DAY}")], "line_no long, file_name string, line string")
        assert ingest.land_new_files(spark, lines, out) == 1
    assert spark.read.parquet(f"{out}/records").count() == 2


def test_other_parameters_start_afresh(spark, tmp_path):
    clicks = [(n, 1, 2, "p", "c", DAY + n) for n in range(8)]
    spark.createDataFrame(clicks, "seq long, user_id long, ad_id long, province string, city string, epoch_s long") \
        .write.parquet(str(tmp_path / "ad_clicks.parquet"))
    found = [jobs.click_blacklist_stream(spark, str(tmp_path), cap).collect() for cap in (5, 2, 5)]
    assert [[r["seq"] for r in rows] for rows in found] == [[5], [2], [5]]
