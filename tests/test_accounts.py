"""Groups of accounts on logins made up for these tests."""

from __future__ import annotations

from eventlens.plans.accounts import groups_by_address


def _groups(spark, rows):
    logins = spark.createDataFrame(rows, "user_id long, ip string, event_type string")
    return {r["user_id"]: (r["group_id"], r["accounts"], r["addresses"]) for r in groups_by_address(logins).collect()}


def test_links_carry_on_through_other_accounts(spark):
    rows = [(3, "a", "success"), (2, " a", "success "), (2, "b", "success"), (1, "b", "success"), (1, "b", "success"), (9, "c", "success")]
    assert _groups(spark, rows) == {1: (1, 3, 2), 2: (1, 3, 2), 3: (1, 3, 2), 9: (9, 1, 1)}


def test_long_chain_is_one_group(spark):
    rows = [(user, f"ip-{(user * 7) % 60 + step}", "success") for user in range(60) for step in (0, 1)]
    assert _groups(spark, rows) == {user: (0, 60, 61) for user in range(60)}


def test_failures_and_missing_addresses_link_nobody(spark):
    assert _groups(spark, [(1, "a", "fail"), (2, "a", "success"), (3, None, "success"), (4, " ", "success")]) == {2: (2, 1, 1)}
    assert _groups(spark, []) == {}
