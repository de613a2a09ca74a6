"""Ad-click statistics with a daily click-spam cap.

A user may click one ad at most ``cap`` times per day (UTC by default);
clicks are numbered per (user, ad, day) in (epoch_s, seq) order. Clicks up to
the cap pass; the first click over it raises one warning. Every statistic
below counts only passing clicks.

Numbering uses ``row_number() <= cap + 1``, which Spark turns into a partial
per-group limit before the shuffle, so even a (user, ad, day) group holding
a large share of all clicks never reaches one task whole. The number of
clicks beyond the cap comes from a grouped count, not from numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import hour_bounds, utc_day, ws_trim
from eventlens.operators.ranking import position_in_group, top_n_per_group
from eventlens.operators.sliding import sliding_counts
from eventlens.sources.tables import read_table

HOUR = 3600
CLICK_COLUMNS = ["seq", "user_id", "ad_id", "province", "city", "epoch_s"]


def number_clicks(clicks: DataFrame, cap: int = 100, time_zone: str = "UTC") -> DataFrame:
    """Clicks at positions ``1 .. cap + 1`` of their (user, ad, day) group, with ``pos``."""
    with_day = clicks.withColumn("_day", utc_day("epoch_s", time_zone))
    return position_in_group(with_day, ["user_id", "ad_id", "_day"], ["epoch_s", "seq"], cap + 1)


def capped_clicks(clicks: DataFrame, cap: int = 100, time_zone: str = "UTC") -> DataFrame:
    """The clicks that pass the cap, input columns unchanged."""
    numbered = number_clicks(clicks, cap, time_zone)
    return numbered.where(F.col("pos") <= cap).select(*CLICK_COLUMNS)


def blacklist_warnings(clicks: DataFrame, cap: int = 100, time_zone: str = "UTC") -> DataFrame:
    """One warning per (user, ad, day) over the cap, on its click number ``cap + 1``."""
    numbered = number_clicks(clicks, cap, time_zone)
    return numbered.where(F.col("pos") == cap + 1).select(
        "user_id", "ad_id", F.timestamp_seconds("epoch_s").alias("ts"), "seq",
        F.lit(f"Click over {cap} times today.").alias("msg"))


def cap_clicks(spark: SparkSession, data_dir: str, cap: int = 100, time_zone: str = "UTC") -> DataFrame:
    """Clicks within the first ``cap`` per user, ad and day."""
    return capped_clicks(read_table(spark, data_dir, "ad_clicks"), cap, time_zone)


_NUMBERED_SQL = """
numbered AS (
  SELECT *, (make_timestamp((epoch_s - epoch_s % 86400) * 1000000))::DATE AS day,
         row_number() OVER (PARTITION BY user_id, ad_id, (epoch_s - epoch_s % 86400)
                            ORDER BY epoch_s, seq) AS pos
  FROM ad_clicks
)"""

CAP_CLICKS_SQL = f"""
WITH {_NUMBERED_SQL}
SELECT seq, user_id, ad_id, province, city, epoch_s FROM numbered WHERE pos <= 100
"""


def click_blacklist(spark: SparkSession, data_dir: str, cap: int = 100, time_zone: str = "UTC") -> DataFrame:
    """Click-spam warnings: one per user, ad and day whose clicks exceed the cap."""
    return blacklist_warnings(read_table(spark, data_dir, "ad_clicks"), cap, time_zone)


CLICK_BLACKLIST_SQL = f"""
WITH {_NUMBERED_SQL}
SELECT user_id, ad_id, make_timestamp(epoch_s * 1000000) AS ts, seq,
       'Click over 100 times today.' AS msg
FROM numbered WHERE pos = 101
"""


def count_province_clicks(passing: DataFrame, size_s: int = HOUR, slide_s: int = 5) -> DataFrame:
    kept = passing.select(ws_trim("province").alias("province"), "epoch_s")
    return sliding_counts(kept, ["province"], "epoch_s", size_s, slide_s)


def ad_clicks_by_province(spark: SparkSession, data_dir: str, cap: int = 100,
                          size_s: int = HOUR, slide_s: int = 5) -> DataFrame:
    """Capped clicks per trimmed province in 1 h windows sliding by 5 s."""
    return count_province_clicks(cap_clicks(spark, data_dir, cap), size_s, slide_s)


def ad_clicks_by_province_outputs(spark: SparkSession, data_dir: str, cap: int = 100):
    """The province counts and, as a side output, the click warnings."""
    clicks = read_table(spark, data_dir, "ad_clicks")
    return count_province_clicks(capped_clicks(clicks, cap)), blacklist_warnings(clicks, cap)


def write_province_counts(spark: SparkSession, data_dir: str, out_dir: str, cap: int = 100) -> None:
    """Write the capped province counts and, in their own folder, the click warnings."""
    counts, warnings = ad_clicks_by_province_outputs(spark, data_dir, cap)
    counts.write.mode("overwrite").parquet(f"{out_dir}/province_counts")
    warnings.write.mode("overwrite").parquet(f"{out_dir}/warnings")


AD_CLICKS_BY_PROVINCE_SQL = f"""
WITH {_NUMBERED_SQL}
SELECT make_timestamp(k * 5 * 1000000) AS window_start,
       make_timestamp((k * 5 + 3600) * 1000000) AS window_end,
       province, count(*) AS cnt
FROM (SELECT trim(province, ' \t\n\r') AS province,
             unnest(range(floor(epoch_s / 5)::BIGINT - 719, floor(epoch_s / 5)::BIGINT + 1)) AS k
      FROM numbered WHERE pos <= 100)
GROUP BY k, province
"""


def ad_clicks_by_city(spark: SparkSession, data_dir: str, cap: int = 100) -> DataFrame:
    """Capped clicks and distinct users per province and city in every clock hour."""
    passing = cap_clicks(spark, data_dir, cap)
    start, end = hour_bounds("epoch_s")
    return passing.groupBy(start, end, ws_trim("province").alias("province"),
                           ws_trim("city").alias("city")).agg(
        F.count(F.lit(1)).alias("clicks"), F.countDistinct("user_id").alias("users"))


AD_CLICKS_BY_CITY_SQL = f"""
WITH {_NUMBERED_SQL}
SELECT make_timestamp((epoch_s - epoch_s % 3600) * 1000000) AS window_start,
       make_timestamp((epoch_s - epoch_s % 3600 + 3600) * 1000000) AS window_end,
       trim(province, ' \t\n\r') AS province, trim(city, ' \t\n\r') AS city,
       count(*) AS clicks, count(DISTINCT user_id) AS users
FROM numbered WHERE pos <= 100 GROUP BY 1, 2, 3, 4
"""


def top_ads_by_province_daily(spark: SparkSession, data_dir: str, cap: int = 100, n: int = 3) -> DataFrame:
    """Top 3 ads by capped clicks per trimmed province and UTC day."""
    passing = cap_clicks(spark, data_dir, cap)
    counts = passing.groupBy(utc_day("epoch_s").alias("day"), ws_trim("province").alias("province"),
                             "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    return top_n_per_group(counts, ["day", "province"], [F.col("clicks").desc(), F.col("ad_id")], n) \
        .select("day", "province", "ad_id", "clicks", "rank")


TOP_ADS_BY_PROVINCE_DAILY_SQL = f"""
WITH {_NUMBERED_SQL},
c AS (SELECT day, trim(province, ' \t\n\r') AS province, ad_id, count(*) AS clicks
      FROM numbered WHERE pos <= 100 GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY day, province ORDER BY clicks DESC, ad_id) AS rank FROM c)
SELECT day, province, ad_id, clicks, rank::INTEGER AS rank FROM r WHERE rank <= 3
"""


def blacklist_daily_summary(spark: SparkSession, data_dir: str, cap: int = 100) -> DataFrame:
    """Per UTC day: clicks, pairs over the cap, spamming users, clicks dropped."""
    clicks = read_table(spark, data_dir, "ad_clicks")
    groups = clicks.groupBy(utc_day("epoch_s").alias("day"), "user_id", "ad_id") \
        .agg(F.count(F.lit(1)).alias("_n"))
    over = F.col("_n") > cap
    return groups.groupBy("day").agg(
        F.sum("_n").alias("clicks"),
        F.count(F.when(over, 1)).alias("capped_pairs"),
        F.countDistinct(F.when(over, F.col("user_id"))).alias("spam_users"),
        F.coalesce(F.sum(F.when(over, F.col("_n") - cap)), F.lit(0)).cast("long").alias("dropped_clicks"))


BLACKLIST_DAILY_SUMMARY_SQL = """
WITH g AS (
  SELECT (make_timestamp((epoch_s - epoch_s % 86400) * 1000000))::DATE AS day, user_id, ad_id, count(*) AS n
  FROM ad_clicks GROUP BY 1, 2, 3
)
SELECT day, sum(n)::BIGINT AS clicks, count(*) FILTER (WHERE n > 100) AS capped_pairs,
       count(DISTINCT user_id) FILTER (WHERE n > 100) AS spam_users,
       coalesce(sum(n - 100) FILTER (WHERE n > 100), 0)::BIGINT AS dropped_clicks
FROM g GROUP BY day
"""
