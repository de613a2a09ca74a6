"""Streaming jobs: final output against DuckDB statements, restarts, and late input."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.errors import StreamingQueryException

from conftest import assert_same_rows, data_root
from eventlens.plans import ads, ingest, logins, orders, payments
from eventlens.streaming import jobs

EXACT = [
    ("hot_items_stream", jobs.HOT_ITEMS_STREAM_SQL),
    ("page_views_stream", jobs.PAGE_VIEWS_STREAM_SQL),
    ("unique_visitors_stream", jobs.UNIQUE_VISITORS_STREAM_SQL),
    ("marketing_by_channel_stream", jobs.MARKETING_BY_CHANNEL_STREAM_SQL),
    ("hot_urls_stream", jobs.HOT_URLS_STREAM_SQL),
    ("url_window_counts_late", jobs.URL_WINDOW_COUNTS_LATE_SQL),
    ("url_window_revisions", jobs.URL_WINDOW_REVISIONS_SQL),
    ("item_window_counts_stream", jobs.ITEM_WINDOW_COUNTS_STREAM_SQL),
    ("marketing_total_stream", jobs.MARKETING_TOTAL_STREAM_SQL),
    ("login_fail_burst_stream", jobs.LOGIN_FAIL_BURST_STREAM_SQL),
    ("order_deadline_check_stream", jobs.ORDER_DEADLINE_CHECK_STREAM_SQL),
    ("order_payment_status_stream", orders.ORDER_PAYMENT_STATUS_SQL),
    ("reconcile_payments_stream", payments.RECONCILE_PAYMENTS_SQL),
    ("login_fail_pattern_stream", jobs.LOGIN_FAIL_PATTERN_STREAM_SQL),
    ("order_timeout_stream", jobs.ORDER_TIMEOUT_STREAM_SQL),
    ("login_fail_consecutive_stream", logins.LOGIN_FAIL_CONSECUTIVE_SQL),
    ("ingest_behavior_feed_stream", ingest.INGEST_BEHAVIOR_FEED_SQL),
    ("ingest_landing_csv_runs", ingest.INGEST_LANDING_CSV_SQL),
    ("match_payments_stream", payments.MATCH_PAYMENTS_SQL),
    ("click_blacklist_stream", ads.CLICK_BLACKLIST_SQL),
    ("ad_clicks_by_province_stream", ads.AD_CLICKS_BY_PROVINCE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", EXACT, ids=[e[0] for e in EXACT])
def test_stream_final_output(spark, tmp_path, state_dir, name, sql, folder):
    data_dir = f"{data_root()}/{folder}"
    df = getattr(jobs, name)(spark, data_dir, state_dir=state_dir)
    assert_same_rows(spark, df, sql, data_dir, tmp_path)


def test_uv_upsert_holds_one_row_per_hour(spark, tmp_path, state_dir):
    data_dir = f"{data_root()}/sf0.001"
    df = jobs.uv_window_upsert(spark, data_dir, state_dir=state_dir).drop("updated_at")
    assert_same_rows(spark, df, jobs.UV_WINDOW_UPSERT_COUNTS_SQL, data_dir, tmp_path)
    again = jobs.uv_window_upsert(spark, data_dir, state_dir=state_dir).drop("updated_at")
    assert_same_rows(spark, again, jobs.UV_WINDOW_UPSERT_COUNTS_SQL, data_dir, tmp_path)


def _split_table(src_dir: str, dst_dir: str, table: str, order: str, part: int, parts: int = 2):
    """Write the part-th slice (by arrival order) of a table as one more file of a folder table."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    folder = f"{dst_dir}/{table}.parquet"
    os.makedirs(folder, exist_ok=True)
    con.execute(f"""
        COPY (SELECT * EXCLUDE (_b) FROM (
                SELECT *, ntile({parts}) OVER (ORDER BY {order}) AS _b FROM read_parquet('{src_dir}/{table}.parquet'))
              WHERE _b = {part + 1} ORDER BY {order})
        TO '{folder}/part-{part:03d}.parquet' (FORMAT PARQUET)""")


ANY_ORDER = {"hot_items_stream", "item_window_counts_stream", "page_views_stream", "url_window_revisions"}
RESUMABLE = [
    ("hot_items_stream", "behavior_feed", "feed_ts, feed_partition, feed_offset", jobs.HOT_ITEMS_STREAM_SQL),
    ("item_window_counts_stream", "behavior_feed", "feed_ts, feed_partition, feed_offset",
     jobs.ITEM_WINDOW_COUNTS_STREAM_SQL),
    ("login_fail_burst_stream", "login_events", "seq", jobs.LOGIN_FAIL_BURST_STREAM_SQL),
    ("order_deadline_check_stream", "order_events", "seq", jobs.ORDER_DEADLINE_CHECK_STREAM_SQL),
    ("order_payment_status_stream", "order_events", "seq", orders.ORDER_PAYMENT_STATUS_SQL),
    ("login_fail_pattern_stream", "login_events", "seq", jobs.LOGIN_FAIL_PATTERN_STREAM_SQL),
    ("order_timeout_stream", "order_events", "seq", jobs.ORDER_TIMEOUT_STREAM_SQL),
    ("marketing_by_channel_stream", "marketing_events", "seq", jobs.MARKETING_BY_CHANNEL_STREAM_SQL),
    ("page_views_stream", "behavior_feed", "feed_ts, feed_partition, feed_offset", jobs.PAGE_VIEWS_STREAM_SQL),
    ("url_window_revisions", "access_log", "line_no", jobs.URL_WINDOW_REVISIONS_SQL),
    ("login_fail_consecutive_stream", "login_events", "seq", logins.LOGIN_FAIL_CONSECUTIVE_SQL),
    ("ingest_behavior_feed_stream", "behavior_feed", "feed_ts, feed_partition, feed_offset",
     ingest.INGEST_BEHAVIOR_FEED_SQL),
]


@pytest.mark.parametrize("name,table,order,sql", RESUMABLE, ids=[r[0] for r in RESUMABLE])
def test_stream_resumes_without_loss_or_repeat(spark, tmp_path, state_dir, name, table, order, sql):
    """Input lands in three files over three runs; the last run's output covers it all once."""
    src = f"{data_root()}/sf0.001"
    data_dir = str(tmp_path / "data")
    for part in range(3):
        _split_table(src, data_dir, table, order, part, parts=3)
        getattr(jobs, name)(spark, data_dir, state_dir=state_dir).count()
    final = getattr(jobs, name)(spark, data_dir, state_dir=state_dir)
    assert_same_rows(spark, final, sql, src, tmp_path)


@pytest.mark.parametrize("name,table,order,sql", [r for r in RESUMABLE if r[0] in ANY_ORDER], ids=sorted(ANY_ORDER))
def test_files_may_land_in_any_order(spark, tmp_path, state_dir, name, table, order, sql):
    """Each run's output is that of the files that have landed so far."""
    src = f"{data_root()}/sf0.001"
    data_dir = str(tmp_path / "data")
    for part in (2, 0, 3, 1):
        _split_table(src, data_dir, table, order, part, parts=4)
        streamed = getattr(jobs, name)(spark, data_dir, state_dir=state_dir)
        seen = str(tmp_path / f"seen-{part}")
        con = duckdb.connect()
        os.makedirs(seen)
        con.execute(f"COPY (FROM read_parquet('{data_dir}/{table}.parquet/*.parquet')) TO '{seen}/{table}.parquet'")
        assert assert_same_rows(spark, streamed, sql, seen, tmp_path, [table]) > 0


def test_a_run_stopped_midway_is_made_good(spark, tmp_path, state_dir, monkeypatch):
    """A micro-batch that stored its records but no results counts for nothing until it is repeated."""
    src, data_dir = f"{data_root()}/sf0.001", str(tmp_path / "data")
    order = "feed_ts, feed_partition, feed_offset"
    _split_table(src, data_dir, "behavior_feed", order, 0)
    before = jobs.page_views_stream(spark, data_dir, state_dir=state_dir)
    hours = sorted(before.collect())
    _split_table(src, data_dir, "behavior_feed", order, 1)

    def fails(rows):
        raise ValueError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "_hourly_feed", fails)
        with pytest.raises(StreamingQueryException):
            jobs.page_views_stream(spark, data_dir, state_dir=state_dir)
    assert sorted(before.collect()) == hours
    assert_same_rows(spark, jobs.page_views_stream(spark, data_dir, state_dir=state_dir), jobs.PAGE_VIEWS_STREAM_SQL, src, tmp_path)
