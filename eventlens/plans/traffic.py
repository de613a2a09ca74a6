"""Site traffic from the behaviour log: page views and visitors per clock hour.

Hours are tumbling UTC hours of ``epoch_s``; windows are computed with plain
integer arithmetic, so a row belongs to exactly one hour and no Expand is
planned. Distinct counts are exact unless the job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import (floor_to, hour_bounds, polynomial_offset,
                                         ratio, seconds_ts, utc_day, ws_trim)
from eventlens.plans.items import views
from eventlens.sources.tables import read_table

HOUR = 3600
#: How many rows a task takes when nearly all of them are distinct.
ROWS_PER_TASK = 250_000

_HOUR_SQL = """make_timestamp((epoch_s - epoch_s % 3600) * 1000000) AS window_start,
       make_timestamp((epoch_s - epoch_s % 3600 + 3600) * 1000000) AS window_end"""
_DAY_SQL = "(make_timestamp((epoch_s - epoch_s % 86400) * 1000000))::DATE"
_PV_SQL = "trim(behavior, ' \t\n\r') = 'pv'"


def count_page_views(behavior: DataFrame) -> DataFrame:
    start, end = hour_bounds("epoch_s")
    return views(behavior).groupBy(start, end).agg(F.count(F.lit(1)).alias("pv"))


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views in every clock hour."""
    return count_page_views(read_table(spark, data_dir, "user_behavior"))


PAGE_VIEWS_SQL = f"""
SELECT {_HOUR_SQL}, count(*) AS pv FROM user_behavior WHERE {_PV_SQL} GROUP BY 1, 2
"""


def count_unique_visitors(behavior: DataFrame) -> DataFrame:
    start, end = hour_bounds("epoch_s")
    return views(behavior).groupBy(start, end).agg(F.countDistinct("user_id").alias("uv"))


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct viewing users per clock hour."""
    return count_unique_visitors(read_table(spark, data_dir, "user_behavior"))


UNIQUE_VISITORS_SQL = f"""
SELECT {_HOUR_SQL}, count(DISTINCT user_id) AS uv FROM user_behavior WHERE {_PV_SQL} GROUP BY 1, 2
"""


def unique_visitors_bitmap(spark: SparkSession, data_dir: str, bits: int = 1 << 29) -> DataFrame:
    """Hourly visitor count from a fixed-size bitmap (can only undercount).

    Each viewer sets the bit at :func:`polynomial_offset` of its id. The
    bitmap of an hour is split into 32768-bit buckets built with Spark's
    ``bitmap_construct_agg``; a bucket is aggregated where its rows are, and
    the hour's count is the sum of the buckets' set bits.
    """
    v = views(read_table(spark, data_dir, "user_behavior"))
    start, end = hour_bounds("epoch_s")
    # each (hour, viewer) once, so the per-character hash runs once per viewer and hour
    viewers = v.select(start, end, "user_id").distinct()
    off = polynomial_offset("user_id", bits)
    buckets = (viewers.select("window_start", "window_end", off.alias("_off"))
               .groupBy("window_start", "window_end",
                        F.bitmap_bucket_number("_off").alias("_bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_off")).alias("_bm")))
    return buckets.groupBy("window_start", "window_end").agg(
        F.sum(F.bitmap_count("_bm")).alias("uv"))


UNIQUE_VISITORS_BITMAP_SQL = f"""
WITH RECURSIVE ids AS (SELECT DISTINCT user_id FROM user_behavior WHERE {_PV_SQL}),
h(user_id, s, i, r) AS (
  SELECT user_id, user_id::VARCHAR, 1, 0::BIGINT FROM ids
  UNION ALL
  SELECT user_id, s, i + 1, (r * 61 + ascii(substr(s, i, 1))) % 536870912
  FROM h WHERE i <= length(s)
), offs AS (SELECT user_id, r AS off FROM h WHERE i = length(s) + 1)
SELECT {_HOUR_SQL}, count(DISTINCT off) AS uv
FROM user_behavior JOIN offs USING (user_id)
WHERE {_PV_SQL} GROUP BY 1, 2
"""


def running_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every view, its hour's distinct visitors up to and including its second.

    Distributed form: the first second at which each user is seen in an
    hour is found by a grouped ``min``; new-visitor counts per (hour, second)
    are accumulated with a window over at most 3600 seconds per hour; every
    view is then joined to its second's running total. No task ever holds a
    whole hour of views.
    """
    v = views(read_table(spark, data_dir, "user_behavior")).select(
        "user_id", "epoch_s", floor_to("epoch_s", HOUR).alias("_hs"))
    firsts = (v.groupBy("_hs", "user_id").agg(F.min("epoch_s").alias("epoch_s"))
              .groupBy("_hs", "epoch_s").agg(F.count(F.lit(1)).alias("_new")))
    seconds = v.select("_hs", "epoch_s").distinct()
    per_second = seconds.join(firsts, ["_hs", "epoch_s"], "left").fillna(0, ["_new"])
    w = Window.partitionBy("_hs").orderBy("epoch_s").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = per_second.select("_hs", "epoch_s", F.sum("_new").over(w).alias("uv_so_far"))
    out = v.join(cumulative, ["_hs", "epoch_s"])
    return out.select(
        seconds_ts("_hs").alias("window_start"),
        seconds_ts(F.col("_hs") + F.lit(HOUR)).alias("window_end"),
        "user_id", seconds_ts("epoch_s").alias("ts"), "uv_so_far")


RUNNING_UNIQUE_VISITORS_SQL = f"""
WITH v AS (SELECT user_id, epoch_s, epoch_s - epoch_s % 3600 AS hs FROM user_behavior WHERE {_PV_SQL})
SELECT make_timestamp(a.hs * 1000000) AS window_start, make_timestamp((a.hs + 3600) * 1000000) AS window_end,
       a.user_id, make_timestamp(a.epoch_s * 1000000) AS ts,
       (SELECT count(DISTINCT b.user_id) FROM v b WHERE b.hs = a.hs AND b.epoch_s <= a.epoch_s) AS uv_so_far
FROM v a
"""


def unique_visitors_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate hourly distinct visitors with HyperLogLog++ (relative sd ``rsd``)."""
    v = views(read_table(spark, data_dir, "user_behavior"))
    start, end = hour_bounds("epoch_s")
    return v.groupBy(start, end).agg(F.approx_count_distinct("user_id", rsd).alias("uv_approx"))


def hourly_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clock hour with a view: page views, visitors, purchases, views per visitor."""
    b = read_table(spark, data_dir, "user_behavior")
    kind = ws_trim("behavior")
    start, end = hour_bounds("epoch_s")
    agg = b.select(start, end, "user_id", kind.alias("_kind")).groupBy("window_start", "window_end").agg(
        F.count(F.when(F.col("_kind") == "pv", 1)).alias("pv"),
        F.countDistinct(F.when(F.col("_kind") == "pv", F.col("user_id"))).alias("uv"),
        F.count(F.when(F.col("_kind") == "buy", 1)).alias("buys"))
    return agg.where(F.col("pv") > 0).withColumn("views_per_visitor", ratio("pv", "uv"))


HOURLY_TRAFFIC_SUMMARY_SQL = f"""
SELECT {_HOUR_SQL},
       count(*) FILTER (WHERE {_PV_SQL}) AS pv,
       count(DISTINCT user_id) FILTER (WHERE {_PV_SQL}) AS uv,
       count(*) FILTER (WHERE trim(behavior, ' \t\n\r') = 'buy') AS buys,
       (count(*) FILTER (WHERE {_PV_SQL}))::DOUBLE / count(DISTINCT user_id) FILTER (WHERE {_PV_SQL}) AS views_per_visitor
FROM user_behavior GROUP BY 1, 2 HAVING count(*) FILTER (WHERE {_PV_SQL}) > 0
"""


def item_conversion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and UTC day: distinct viewers, distinct buyers and their ratio."""
    b = read_table(spark, data_dir, "user_behavior")
    kind = ws_trim("behavior")
    rows = b.select(utc_day("epoch_s").alias("day"), "item_id", "user_id", kind.alias("_kind")) \
        .where(F.col("_kind").isin("pv", "buy"))
    # one row per (day, item, user, kind) first: repeated rows and hot items
    # are collapsed by a map-side combine before any distinct counting
    distinct = rows.dropDuplicates(["day", "item_id", "user_id", "_kind"])
    agg = distinct.groupBy("day", "item_id").agg(
        F.count(F.when(F.col("_kind") == "pv", 1)).alias("viewers"),
        F.count(F.when(F.col("_kind") == "buy", 1)).alias("buyers"))
    return agg.withColumn("conversion", ratio("buyers", "viewers"))


ITEM_CONVERSION_DAILY_SQL = f"""
SELECT {_DAY_SQL} AS day, item_id,
       count(DISTINCT user_id) FILTER (WHERE {_PV_SQL}) AS viewers,
       count(DISTINCT user_id) FILTER (WHERE trim(behavior, ' \t\n\r') = 'buy') AS buyers,
       CASE WHEN count(DISTINCT user_id) FILTER (WHERE {_PV_SQL}) = 0 THEN NULL
            ELSE (count(DISTINCT user_id) FILTER (WHERE trim(behavior, ' \t\n\r') = 'buy'))::DOUBLE
                 / count(DISTINCT user_id) FILTER (WHERE {_PV_SQL}) END AS conversion
FROM user_behavior WHERE trim(behavior, ' \t\n\r') IN ('pv', 'buy') GROUP BY 1, 2
"""


def user_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and UTC day: events, views, distinct items touched, purchases.

    Nearly every row is another user, day and item, so adding them up before
    the shuffle saves nothing and fills memory: rows are dealt out first, the
    same number to each task whatever the size of the log.
    """
    b = read_table(spark, data_dir, "user_behavior")
    kind = ws_trim("behavior")
    rows = b.select("user_id", utc_day("epoch_s").alias("day"), "item_id",
                    (kind == "pv").alias("_view"), (kind == "buy").alias("_buy"))
    return rows.repartition(1 + b.count() // ROWS_PER_TASK, "user_id", "day", "item_id") \
        .groupBy("user_id", "day").agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if("_view").alias("views"),
            F.countDistinct("item_id").alias("items"),
            F.count_if("_buy").alias("buys"))


USER_ACTIVITY_DAILY_SQL = f"""
SELECT user_id, {_DAY_SQL} AS day, count(*) AS events,
       count(*) FILTER (WHERE {_PV_SQL}) AS views, count(DISTINCT item_id) AS items,
       count(*) FILTER (WHERE trim(behavior, ' \t\n\r') = 'buy') AS buys
FROM user_behavior GROUP BY 1, 2
"""
