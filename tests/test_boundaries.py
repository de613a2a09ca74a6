"""Edge cases on small hand-built tables, one per semantic decision.

Times are seconds after a UTC midnight (T0). All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from eventlens.functions.columns import polynomial_offset
from eventlens.plans import ads, ingest, logins, marketing, orders, payments, traffic, urls
from eventlens.sources.tables import SCHEMAS

T0 = 1795392000  # 2026-11-23 00:00:00 UTC
MS0 = T0 * 1000


def ts(sec: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=sec)


@pytest.fixture()
def tables(spark, tmp_path):
    """Write rows as the named tables of a fresh data folder and return the folder."""
    def make(**rows):
        folder = tmp_path / "data"
        for name, data in rows.items():
            spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.mode("overwrite") \
                .parquet(str(folder / f"{name}.parquet"))
        return str(folder)
    return make


def behavior(*rows):
    return [(u, i, 1, b, T0 + t) for u, i, b, t in rows]


def test_hourly_views_and_visitors(spark, tables):
    d = tables(user_behavior=behavior((1, 9, "pv", 0), (1, 9, "pv", 3599), (2, 9, "buy", 5),
                                      (1, 9, "pv", 3600)))
    pv = {r.window_start: r.pv for r in traffic.page_views(spark, d).collect()}
    uv = {r.window_start: r.uv for r in traffic.unique_visitors(spark, d).collect()}
    assert pv == {ts(T0): 2, ts(T0 + 3600): 1}
    assert uv == {ts(T0): 1, ts(T0 + 3600): 1}


def test_bitmap_offsets(spark):
    df = spark.createDataFrame([(0,), (10,), (543462,), (9223372036854775807,)], "v BIGINT")
    got = [r.o for r in df.select(polynomial_offset("v", 1 << 29).alias("o")).collect()]
    assert got == [48, 3037, 398203944, 206843804]


def test_bitmap_collisions_undercount(spark, tables):
    d = tables(user_behavior=behavior((58, 1, "pv", 1), (100, 1, "pv", 2)))
    approx = traffic.unique_visitors_bitmap(spark, d, bits=1 << 8).collect()
    exact = traffic.unique_visitors(spark, d).collect()
    assert approx[0].uv == 1 and exact[0].uv == 2


def test_running_visitors_count_each_second(spark, tables):
    d = tables(user_behavior=behavior((1, 1, "pv", 1), (2, 1, "pv", 2), (1, 1, "pv", 3), (3, 1, "pv", 4),
                                      (4, 1, "pv", 4)))
    got = sorted((r.ts, r.user_id, r.uv_so_far) for r in traffic.running_unique_visitors(spark, d).collect())
    assert [g[2] for g in got] == [1, 2, 2, 4, 4]


def test_marketing_total_leaves_out_uninstalls(spark, tables):
    d = tables(marketing_events=[(1, "u1", "CLICK", "c", MS0), (2, "u2", "INSTALL", "c", MS0),
                                 (3, "u3", "UNINSTALL", "c", MS0)])
    totals = {r.cnt for r in marketing.marketing_total(spark, d).collect()}
    by_channel = marketing.marketing_by_channel(spark, d).where(f"window_end = window_start + INTERVAL 1 HOUR")
    assert totals == {2}
    assert {(r.behavior, r.cnt) for r in by_channel.collect()} == {("CLICK", 1), ("INSTALL", 1)}


def test_daily_click_cap(spark, tables):
    clicks = [(i, 7, 3, "North", "A", T0 + t) for i, t in enumerate([1, 2, 3, 4, 86400], start=1)]
    d = tables(ad_clicks=clicks)
    passing = sorted(r.epoch_s - T0 for r in ads.cap_clicks(spark, d, cap=2).collect())
    warnings = ads.click_blacklist(spark, d, cap=2).collect()
    assert passing == [1, 2, 86400]
    assert [(w.seq, w.msg) for w in warnings] == [(3, "Click over 2 times today.")]


def test_province_trimmed_case_kept(spark, tables):
    d = tables(ad_clicks=[(1, 1, 1, " Eastvale", None, T0), (2, 2, 1, "Eastvale", "x", T0),
                          (3, 3, 1, "EASTVALE", "x", T0)])
    rows = ads.ad_clicks_by_city(spark, d).collect()
    assert sorted(((r.province, r.city or "", r.clicks) for r in rows)) == [
        ("EASTVALE", "x", 1), ("Eastvale", "", 1), ("Eastvale", "x", 1)]
    assert sum(r.city is None for r in rows) == 1


def logins_table(*rows):
    return [(i, 5, "10.0.0.1", kind, T0 + t) for i, (kind, t) in enumerate(rows, start=1)]


@pytest.mark.parametrize("rows,consecutive,pattern", [
    ([("fail", 0), ("fail", 1), ("fail", 3)], [(1, 2)], [(1, 2)]),
    ([("fail", 0), ("success", 0), ("fail", 1)], [], []),
    ([("fail", 10), ("fail", 3)], [(1, 2)], []),
    # "fail " trims to a failure; "FAIL" is not one and breaks the chain
    ([("fail", 0), ("FAIL", 1), ("fail ", 1)], [], []),
])
def test_login_failure_pairs(spark, tables, rows, consecutive, pattern):
    d = tables(login_events=logins_table(*rows))
    got_c = sorted((r.first_seq, r.last_seq) for r in logins.login_fail_consecutive(spark, d).collect())
    got_p = sorted((r.first_seq, r.last_seq) for r in logins.login_fail_pattern(spark, d).collect())
    assert got_c == consecutive
    assert got_p == pattern


def test_login_burst(spark, tables):
    d = tables(login_events=logins_table(("fail", 0), ("fail", 1), ("fail", 2), ("fail", 3)))
    got = [(r.first_fail_ts, r.last_fail_ts, r.fail_count, r.msg)
           for r in logins.login_fail_burst(spark, d, threshold=2).collect()]
    assert got == [(ts(T0), ts(T0 + 2), 3, "login fail in 2 seconds for 3 times.")]


def test_login_burst_cancelled_by_success(spark, tables):
    d = tables(login_events=logins_table(("fail", 0), ("fail", 1), ("success", 2), ("fail", 5)))
    assert logins.login_fail_burst(spark, d, threshold=2).count() == 0


def order_rows(order_id, *events, start_seq=1):
    return [(start_seq + i, order_id, kind, tx, T0 + t) for i, (kind, tx, t) in enumerate(events)]


def test_order_outcomes(spark, tables):
    rows = (order_rows(1, ("create", "", 0), ("pay", "t1", 899), start_seq=1)
            + order_rows(2, ("create", "", 0), ("pay", "t2", 900), start_seq=10)
            + order_rows(3, ("create", "", 0), ("pay", "t3", 901), start_seq=20)
            + order_rows(4, ("pay", "t4", 0), ("create", "", 10), start_seq=30)
            + order_rows(5, ("create", "", 0), start_seq=40)
            + order_rows(6, ("pay", "t6", 0), start_seq=50)
            + order_rows(7, ("create", "", 0), ("pay", "t7", 0), start_seq=60))
    d = tables(order_events=rows)
    status = {r.order_id: r.status for r in orders.order_payment_status(spark, d).collect()}
    assert status == {1: "payed successfully", 2: "payed but already timeout", 3: "payed but already timeout",
                      4: "payed successfully", 5: "order timeout",
                      6: "already payed but not found create log", 7: "payed successfully"}
    pattern = {r.order_id: r.status for r in orders.order_timeout_pattern(spark, d).collect()}
    assert pattern == {1: "payed successfully", 2: "timeout", 3: "timeout", 4: "timeout", 5: "timeout",
                       7: "payed successfully"}
    deadline = {r.order_id: r.status for r in orders.order_deadline_check(spark, d).collect()}
    assert deadline == {1: "order payed successfully", 2: "order payed successfully", 3: "order timeout",
                        5: "order timeout", 7: "order payed successfully"}


def test_interval_join_bounds(spark, tables):
    d = tables(order_events=[(1, 9, "pay", "tx", T0 + 10)],
               receipt_events=[(i, "tx", "card", T0 + t) for i, t in enumerate([4, 5, 15, 16], start=1)])
    got = sorted(r.receipt_ts for r in payments.match_payments(spark, d).collect())
    assert got == [ts(T0 + 5), ts(T0 + 15)]


def test_reconcile_outside_tolerance_gives_two_rows(spark, tables):
    d = tables(order_events=[(1, 9, "pay", " tx ", T0 + 10)],
               receipt_events=[(1, "tx", None, T0 + 16)])
    got = sorted(r.status for r in payments.reconcile_payments(spark, d).collect())
    assert got == ["unmatched_pay", "unmatched_receipt"]
    by_id = [r.status for r in payments.reconcile_payments_by_id(spark, d).collect()]
    assert by_id == ["matched"]


def test_feed_decoding(spark, tables):
    now = dt.datetime(2026, 11, 23)
    values = ["7,501,12,pv,1795392000", " 7 , 501 , 12 , pv , 1795392000 ", "7,501,12,pv,1795392000,web",
              "7,501,12", "u7,501,12,pv,1795392000", "7,501,,pv,1795392000", "7;501;12;pv;1795392000",
              "7,501,12,pv,1795392000000", "7,501,12,pv,2026-11-23", None]
    feed = [("t", 0, i, now, v) for i, v in enumerate(values)] + [("t", 0, 0, now, values[0])]
    d = tables(behavior_feed=feed)
    got = sorted(r.feed_offset for r in ingest.ingest_behavior_feed(spark, d).collect())
    assert got == [0, 1, 2]


def test_access_log_needs_numeric_month(spark, tables):
    lines = ["1.2.3.4 - - 23/11/2026:00:00:03 +0000 GET /a", "1.2.3.4 - - 23/Nov/2026:00:00:03 +0000 GET /a",
             "1.2.3.4 - - 31/02/2026:00:00:03 +0000 GET /a", "1.2.3.4 - -  23/11/2026:00:00:03 +0000 GET /a",
             "1.2.3.4 - - 23/11/2026:00:00:03"]
    d = tables(access_log=list(enumerate(lines, start=1)))
    got = [(r.line_no, r.ip, r.method, r.url) for r in urls.ingest_access_log(spark, d).collect()]
    assert got == [(1, "1.2.3.4", "GET", "/a")]
    rejected = {r.line_no for r in urls.access_log_rejects(spark, d).collect()}
    assert rejected == {2, 3, 4, 5}


def test_landing_lines(spark, tables):
    lines = [(1, "ad_click/20261123.csv", " 7 ,\t30,north,alpha,1795392000"),
             (2, "ad_click/20261123.csv", "7,30,north,alpha,1795392000,extra"),
             (3, "ad_click/20261123.csv", "7,30,north"),
             (4, "login/20261123.csv", "x7,10.0.0.1,fail,1795392000"),
             (5, "order/20261123.csv", "9,create,,1795392000"),
             (6, "receipt/20261123.csv", "tx9,card,1795392003"),
             (7, "order/20261123.csv", "1234567890123456789012345,pay,tx,1795392000"),
             (8, "other/20261123.csv", "1,2,3")]
    d = tables(landing_lines=lines)
    got = {r.line_no: r for r in ingest.ingest_landing_csv(spark, d).collect()}
    assert sorted(got) == [1, 2, 5, 6]
    assert (got[1].user_id, got[1].ad_id, got[1].province) == (7, 30, "north")
    assert got[5].tx_id is None and got[6].tx_id == "tx9"


def test_publish_round_trip(spark, tables):
    d = tables(user_behavior=[(7, 501, 12, "pv", T0), (8, 502, None, "buy", T0)])
    values = sorted(r.value for r in ingest.publish_behavior_feed(spark, d).collect())
    assert values == ["7,501,12,pv,1795392000", "8,502,,buy,1795392000"]


def test_text_logs_read_and_parse(spark, tmp_path):
    from eventlens.sources.parsers import parse_access_log, valid_rows
    from eventlens.sources.tables import read_lines

    log = tmp_path / "logs" / "access.log"
    log.parent.mkdir()
    # made-up log lines for the test
    log.write_text("10.0.0.1 - - 23/11/2026:00:00:03 +0000 GET /a\nbroken line\n")
    parsed = valid_rows(parse_access_log(read_lines(spark, str(log.parent))))
    assert [(r.ip, r.url) for r in parsed.collect()] == [("10.0.0.1", "/a")]
