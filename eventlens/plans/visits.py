"""How users come back: visits within the behaviour log, and days on which users return.

Whatever a user does counts as activity. Behaviour values are trimmed of white
space and compared with case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_to, ratio, seconds_ts, utc_day, ws_trim
from eventlens.sources.tables import read_table

PAUSE_S = 1800


def sessions(behavior: DataFrame, pause_s: int = PAUSE_S) -> DataFrame:
    """Each user's visits; a visit ends where the user does nothing for ``pause_s`` seconds.

    What a user does within one slot of ``pause_s`` seconds is always one visit.
    Where visits begin therefore follows from the first and last second of
    each slot, a few rows a day however active the user is. Rows join their
    visit by user and slot.
    """
    did = ws_trim("behavior")
    slot = floor_to("epoch_s", pause_s).alias("slot")
    slots = behavior.groupBy("user_id", slot).agg(F.min("epoch_s").alias("first"), F.max("epoch_s").alias("last"))
    order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(order)
    visits = slots.select("user_id", "slot", F.when(pause.isNull() | (pause >= pause_s), F.col("first")).alias("begin")) \
        .select("user_id", "slot", F.max("begin").over(order).alias("begin"))
    rows = behavior.select("user_id", slot, "epoch_s", "item_id", *[
        (did == kind).alias(name) for name, kind in (("views", "pv"), ("carts", "cart"), ("buys", "buy"))])
    return rows.join(visits, ["user_id", "slot"]).groupBy("user_id", "begin").agg(
        F.max("epoch_s").alias("end"), F.count("*").alias("events"), F.countDistinct("item_id").alias("items"),
        *[F.count_if(c).alias(c) for c in ("views", "carts", "buys")]).select(
        "user_id", seconds_ts("begin").alias("session_start"), seconds_ts("end").alias("session_end"),
        "events", "items", "views", "carts", "buys")


def behavior_sessions(spark: SparkSession, data_dir: str, pause_s: int = PAUSE_S) -> DataFrame:
    """Every visit in the behaviour log, with what the user did in it."""
    return sessions(read_table(spark, data_dir, "user_behavior"), pause_s)


BEHAVIOR_SESSIONS_SQL = """
WITH r AS (SELECT *, trim(behavior, ' \t\n\r') AS b,
                  lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) AS prev FROM user_behavior),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_s - prev >= 1800 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY epoch_s RANGE UNBOUNDED PRECEDING) AS n FROM r)
SELECT user_id, make_timestamp(min(epoch_s) * 1000000) AS session_start, make_timestamp(max(epoch_s) * 1000000) AS session_end,
       count(*) AS events, count(DISTINCT item_id) AS items, count(*) FILTER (WHERE b = 'pv') AS views,
       count(*) FILTER (WHERE b = 'cart') AS carts, count(*) FILTER (WHERE b = 'buy') AS buys
FROM s GROUP BY user_id, n
"""


def user_retention_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users first seen on a UTC day, how many are active on each later day.

    Users are counted by their first day and how long after it they return,
    so only one small row per user and day is shuffled.
    """
    days = read_table(spark, data_dir, "user_behavior").select("user_id", utc_day("epoch_s").alias("day")).distinct()
    seen = days.groupBy("user_id").agg(F.min("day").alias("first_day"), F.collect_set("day").alias("days"))
    back = (seen.select("first_day", F.explode("days").alias("day"))
            .groupBy("first_day", F.date_diff("day", "first_day").alias("days_after")).agg(F.count("*").alias("active_users")))
    users = back.where("days_after = 0").select("first_day", F.col("active_users").alias("users"))
    return back.join(users, "first_day").select("first_day", "days_after", "users", "active_users",
                                                ratio("active_users", "users").alias("retention"))


USER_RETENTION_DAILY_SQL = """
WITH d AS (SELECT DISTINCT user_id, make_timestamp(epoch_s * 1000000)::DATE AS day FROM user_behavior),
f AS (SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS first_day FROM d),
n AS (SELECT first_day, (day - first_day)::INTEGER AS days_after, count(*) AS active_users FROM f GROUP BY 1, 2)
SELECT first_day, days_after, max(active_users) FILTER (WHERE days_after = 0) OVER (PARTITION BY first_day) AS users,
       active_users, active_users / (max(active_users) FILTER (WHERE days_after = 0) OVER (PARTITION BY first_day)) AS retention
FROM n
"""
