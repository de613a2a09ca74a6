"""App-marketing statistics per acquisition channel.

Marketing events carry millisecond epochs (``epoch_ms``). Behaviour and
channel values are compared exactly as stored; a null channel is a group of
its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import ratio, utc_day_ms
from eventlens.operators.sliding import sliding_counts
from eventlens.sources.tables import read_table

HOUR_MS = 3_600_000


def without_uninstalls(events: DataFrame) -> DataFrame:
    """Every row except those whose behaviour is exactly ``UNINSTALL``."""
    return events.where(F.col("behavior") != F.lit("UNINSTALL"))


def count_by_channel(events: DataFrame, size_ms: int = HOUR_MS, slide_ms: int = 10_000) -> DataFrame:
    kept = without_uninstalls(events).select("channel", "behavior", "epoch_ms")
    return sliding_counts(kept, ["channel", "behavior"], "epoch_ms", size_ms, slide_ms, unit_ms=True)


def marketing_by_channel(spark: SparkSession, data_dir: str, size_ms: int = HOUR_MS,
                         slide_ms: int = 10_000) -> DataFrame:
    """Actions per channel and behaviour in 1 h windows sliding by 10 s, no uninstalls."""
    return count_by_channel(read_table(spark, data_dir, "marketing_events"), size_ms, slide_ms)


_SLIDING_SQL = """
FROM (SELECT *, unnest(range(floor(epoch_ms / 10000)::BIGINT - 359, floor(epoch_ms / 10000)::BIGINT + 1)) AS k
      FROM marketing_events WHERE behavior IS DISTINCT FROM 'UNINSTALL')
"""

MARKETING_BY_CHANNEL_SQL = f"""
SELECT make_timestamp(k * 10000 * 1000) AS window_start,
       make_timestamp((k * 10000 + 3600000) * 1000) AS window_end,
       channel, behavior, count(*) AS cnt
{_SLIDING_SQL}
GROUP BY k, channel, behavior
"""


def marketing_total(spark: SparkSession, data_dir: str, size_ms: int = HOUR_MS,
                    slide_ms: int = 10_000) -> DataFrame:
    """All non-uninstall actions per sliding window, labelled as the total."""
    kept = without_uninstalls(read_table(spark, data_dir, "marketing_events")).select("epoch_ms")
    counts = sliding_counts(kept, [], "epoch_ms", size_ms, slide_ms, unit_ms=True)
    return counts.select("window_start", "window_end", F.lit("app marketing").alias("channel"),
                         F.lit("total").alias("behavior"), "cnt")


MARKETING_TOTAL_SQL = f"""
SELECT make_timestamp(k * 10000 * 1000) AS window_start,
       make_timestamp((k * 10000 + 3600000) * 1000) AS window_end,
       'app marketing' AS channel, 'total' AS behavior, count(*) AS cnt
{_SLIDING_SQL}
GROUP BY k
"""

_DAY_MS_SQL = "(make_timestamp((epoch_ms - epoch_ms % 86400000) * 1000))::DATE"


def marketing_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users and events per channel and UTC day."""
    e = read_table(spark, data_dir, "marketing_events")
    return e.groupBy(utc_day_ms("epoch_ms").alias("day"), "channel").agg(
        F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("events"))


MARKETING_DAILY_USERS_SQL = f"""
SELECT {_DAY_MS_SQL} AS day, channel, count(DISTINCT user_id) AS users, count(*) AS events
FROM marketing_events GROUP BY 1, 2
"""


def marketing_daily_users_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per channel and UTC day (HyperLogLog++)."""
    e = read_table(spark, data_dir, "marketing_events")
    return e.groupBy(utc_day_ms("epoch_ms").alias("day"), "channel").agg(
        F.approx_count_distinct("user_id", rsd).alias("users_approx"))


def marketing_channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, downloads, installs, uninstalls and installs per click, per channel and day."""
    e = read_table(spark, data_dir, "marketing_events").where(
        F.col("behavior").isin("CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL"))
    agg = e.groupBy(utc_day_ms("epoch_ms").alias("day"), "channel").agg(
        *[F.count(F.when(F.col("behavior") == b, 1)).alias(name) for b, name in
          [("CLICK", "clicks"), ("DOWNLOAD", "downloads"), ("INSTALL", "installs"),
           ("UNINSTALL", "uninstalls")]])
    return agg.withColumn("install_rate", ratio("installs", "clicks"))


MARKETING_CHANNEL_FUNNEL_SQL = f"""
SELECT {_DAY_MS_SQL} AS day, channel,
       count(*) FILTER (WHERE behavior = 'CLICK') AS clicks,
       count(*) FILTER (WHERE behavior = 'DOWNLOAD') AS downloads,
       count(*) FILTER (WHERE behavior = 'INSTALL') AS installs,
       count(*) FILTER (WHERE behavior = 'UNINSTALL') AS uninstalls,
       CASE WHEN count(*) FILTER (WHERE behavior = 'CLICK') = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE behavior = 'INSTALL'))::DOUBLE
                 / count(*) FILTER (WHERE behavior = 'CLICK') END AS install_rate
FROM marketing_events WHERE behavior IN ('CLICK', 'DOWNLOAD', 'INSTALL', 'UNINSTALL')
GROUP BY 1, 2
"""
