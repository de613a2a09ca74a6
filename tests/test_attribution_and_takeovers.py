"""Purchases credited to clicks, guessed passwords and late arrivals on rows made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.plans.attribution import last_click_purchases
from eventlens.plans.lateness import late_rows
from eventlens.plans.logins import takeovers

DAY = 86400


def _credited(spark, clicks, purchases):
    found = last_click_purchases(spark.createDataFrame(clicks, "seq long, user_id long, ad_id long, epoch_s long"),
                                 spark.createDataFrame(purchases, "user_id long, epoch_s long"))
    return {r["ad_id"]: (r["clicks"], r["purchases"]) for r in found.collect()}


def test_purchase_counts_for_the_last_click(spark):
    clicks = [(1, 1, 100, 10), (2, 1, 200, 20)]
    assert _credited(spark, clicks, [(1, 15), (1, 20)]) == {100: (1, 1), 200: (1, 1)}


def test_clicks_are_credited_for_exactly_a_day_and_ties_go_to_the_highest_seq(spark):
    clicks = [(1, 1, 100, 5), (3, 1, 300, 5), (2, 1, 200, 5), (4, 2, 400, DAY - 1)]
    purchases = [(1, 5 + DAY), (1, 6 + DAY), (2, 2 * DAY - 1), (2, 2 * DAY), (2, DAY - 2), (3, 7)]
    assert _credited(spark, clicks, purchases) == {100: (1, 0), 200: (1, 0), 300: (1, 1), 400: (1, 1)}


def test_no_clicks_and_no_purchases(spark):
    assert _credited(spark, [], [(1, 5)]) == {}
    assert _credited(spark, [(1, 1, 100, 5)], []) == {100: (1, 0)}


def _alerts(spark, rows):
    logins = spark.createDataFrame([(i, 1, *r) for i, r in enumerate(rows)],
                                   "seq long, user_id long, epoch_s long, event_type string, ip string")
    return [(r["seq"], r["fail_count"]) for r in takeovers(logins).orderBy("seq").collect()]


def test_guessed_password_from_a_new_address(spark):
    assert _alerts(spark, [(3590, "fail", "a"), (3599, " fail", "b"), (3605, "success", " a ")]) == [(2, 2)]


def test_known_addresses_short_or_broken_runs_and_old_failures_give_no_alert(spark):
    known = [(1, "success", "a"), (2, "fail", "a"), (3, "fail", "a"), (4, "success", "a")]
    broken = [(1, "fail", "a"), (2, None, "a"), (3, "fail", "a"), (4, "success", "a")]
    old = [(1, "fail", "a"), (2, "fail", "a"), (602, "success", "a")]
    nowhere = [(1, "fail", "a"), (2, "fail", "a"), (3, "success", None)]
    assert [_alerts(spark, rows) for rows in (known, broken, old, nowhere)] == [[], [], [], []]
    assert _alerts(spark, [(1, "fail", "a"), (2, "fail", "a"), (601, "success", "a")]) == [(2, 2)]


def test_lag_is_measured_from_the_latest_earlier_arrival_in_any_block(spark):
    events = spark.createDataFrame([(1, 10), (2, 20), (3, 18), (4, 15), (5, 21)], "seq long, epoch_s long")
    report = late_rows(events, "log", F.col("epoch_s") * 1000, ["seq"], F.floor(F.col("seq") / 2))
    assert [r["late"] for r in report.orderBy("delay_s").collect()] == [2, 2, 1, 0, 0, 0]
    assert late_rows(events.where("seq > 9"), "log", F.col("epoch_s") * 1000, ["seq"], F.col("seq")).count() == 0
