"""Accounts that belong together because they were used from the same addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import ws_trim
from eventlens.operators.components import components
from eventlens.session import stored
from eventlens.sources.tables import read_table


def groups_by_address(logins: DataFrame) -> DataFrame:
    """The group of every user with a successful login; groups share no address.

    Each user of an address is linked to its lowest user only, so an address
    with very many users adds one link per user, not one per pair. Logins
    without an address link nobody and count for nothing.
    """
    used = stored(logins.where((ws_trim("event_type") == "success") & (ws_trim("ip") != ""))
                  .select("user_id", ws_trim("ip").alias("ip")).distinct(), "account-addresses")
    lowest = used.groupBy("ip").agg(F.min("user_id").alias("lowest"))
    roots = components(used.join(lowest, "ip").select("user_id", "lowest"))
    groups = (used.select("user_id").distinct().join(roots, F.col("user_id") == F.col("node"), "left")
              .select("user_id", F.coalesce("root", "user_id").alias("group_id")))
    accounts = groups.groupBy("group_id").agg(F.count("*").alias("accounts"))
    addresses = (lowest.join(groups, F.col("lowest") == F.col("user_id"))
                 .groupBy("group_id").agg(F.count("*").alias("addresses")))
    return groups.join(accounts.join(addresses, "group_id"), "group_id").select("user_id", "group_id", "accounts", "addresses")


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's group with the number of its accounts and addresses."""
    return groups_by_address(read_table(spark, data_dir, "login_events"))


LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE u AS (SELECT DISTINCT user_id, trim(ip, ' \t\n\r') AS ip FROM login_events
                     WHERE trim(event_type, ' \t\n\r') = 'success' AND trim(ip, ' \t\n\r') <> ''),
l AS (SELECT user_id, min(user_id) OVER (PARTITION BY ip) AS lowest FROM u),
e AS (SELECT user_id AS a, lowest AS b FROM l UNION SELECT lowest, user_id FROM l),
r(a, b) AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a),
g AS (SELECT a AS user_id, min(b) AS group_id FROM r GROUP BY a),
n AS (SELECT group_id, count(DISTINCT user_id) AS accounts, count(DISTINCT ip) AS addresses FROM g JOIN u USING (user_id) GROUP BY group_id)
SELECT user_id, group_id, accounts, addresses FROM g JOIN n USING (group_id)
"""
