"""Web traffic from server log lines: parsing, hot URLs and client statistics.

Requests are the log lines that parse (see
:func:`eventlens.sources.parsers.parse_access_log`); URLs and addresses are
compared exactly as parsed, in byte order where they are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_to, seconds_ts, utc_day
from eventlens.operators.ranking import top_n_per_group
from eventlens.operators.sliding import sliding_top_n
from eventlens.sources.parsers import parse_access_log, rejected_rows, valid_rows
from eventlens.sources.tables import read_table

TEN_MINUTES = 600
HOUR = 3600
REQUEST_COLUMNS = ["line_no", "ip", "user_id", "ts", "method", "url"]


def requests_from_lines(lines: DataFrame) -> DataFrame:
    return valid_rows(parse_access_log(lines)).select(*REQUEST_COLUMNS)


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed requests of the server log; unparseable lines are left out."""
    return requests_from_lines(read_table(spark, data_dir, "access_log"))


def access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines: ``line_no, line, reason``."""
    return rejected_rows(parse_access_log(read_table(spark, data_dir, "access_log"))) \
        .select("line_no", "line", "reason")


def write_access_log(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write parsed requests partitioned by UTC day, and the quarantine beside them."""
    parsed = parse_access_log(read_table(spark, data_dir, "access_log")).cache()
    try:
        (valid_rows(parsed).select(*REQUEST_COLUMNS)
         .withColumn("day", utc_day(F.unix_seconds("ts")))
         .hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{out_dir}/requests"))
        rejected_rows(parsed).select("line_no", "line", "reason") \
            .write.mode("overwrite").parquet(f"{out_dir}/rejects")
    finally:
        parsed.unpersist()


_FIELDS_SQL = """
WITH f AS (SELECT line_no, string_split(line, ' ') AS a FROM access_log),
req AS (
  SELECT line_no, trim(a[1], ' \t\n\r') AS ip, trim(a[2], ' \t\n\r') AS user_id,
         try_strptime(trim(a[4], ' \t\n\r'), '%d/%m/%Y:%H:%M:%S') AS ts,
         trim(a[6], ' \t\n\r') AS method, trim(a[7], ' \t\n\r') AS url
  FROM f
  WHERE len(a) >= 7
    AND regexp_full_match(trim(a[4], ' \t\n\r'), '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(trim(a[4], ' \t\n\r'), '%d/%m/%Y:%H:%M:%S') IS NOT NULL
)"""

INGEST_ACCESS_LOG_SQL = f"""
{_FIELDS_SQL}
SELECT line_no, ip, user_id, ts, method, url FROM req
"""


def hot_urls(spark: SparkSession, data_dir: str, n: int = 5, size_s: int = TEN_MINUTES,
             slide_s: int = 5) -> DataFrame:
    """Top 5 URLs by requests in 10-minute windows sliding by 5 s."""
    r = ingest_access_log(spark, data_dir).select("url", F.unix_seconds("ts").alias("epoch_s"))
    return sliding_top_n(r, "url", "epoch_s", size_s, slide_s, n)


HOT_URLS_SQL = f"""
{_FIELDS_SQL},
e AS (SELECT url, floor(epoch(ts) / 5)::BIGINT AS p FROM req),
w AS (SELECT k, url, count(*) AS cnt FROM (SELECT url, unnest(range(p - 119, p + 1)) AS k FROM e) GROUP BY k, url),
r AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY cnt DESC, url) AS rank FROM w)
SELECT make_timestamp(k * 5 * 1000000) AS window_start, make_timestamp((k * 5 + 600) * 1000000) AS window_end,
       url, cnt, rank::INTEGER AS rank
FROM r WHERE rank <= 5
"""


def top_ips_per_window(spark: SparkSession, data_dir: str, n: int = 5,
                       size_s: int = TEN_MINUTES) -> DataFrame:
    """Top 5 client addresses by requests per 10-minute tumbling window."""
    r = ingest_access_log(spark, data_dir)
    start = floor_to(F.unix_seconds("ts"), size_s)
    counts = r.groupBy(start.alias("_ws"), "ip").agg(
        F.count(F.lit(1)).alias("cnt"), F.countDistinct("url").alias("urls"))
    ranked = top_n_per_group(counts, ["_ws"], [F.col("cnt").desc(), F.col("ip")], n)
    return ranked.select(seconds_ts("_ws").alias("window_start"),
                         seconds_ts(F.col("_ws") + F.lit(size_s)).alias("window_end"),
                         "ip", "cnt", "urls", "rank")


TOP_IPS_PER_WINDOW_SQL = f"""
{_FIELDS_SQL},
c AS (SELECT epoch(ts)::BIGINT - epoch(ts)::BIGINT % 600 AS ws, ip, count(*) AS cnt, count(DISTINCT url) AS urls
      FROM req GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, ip) AS rank FROM c)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 600) * 1000000) AS window_end,
       ip, cnt, urls, rank::INTEGER AS rank
FROM r WHERE rank <= 5
"""


def _hourly(r: DataFrame):
    start = floor_to(F.unix_seconds("ts"), HOUR)
    return start, seconds_ts(start).alias("window_start"), seconds_ts(start + F.lit(HOUR)).alias("window_end")


def url_unique_ips_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct client addresses per URL and clock hour."""
    r = ingest_access_log(spark, data_dir)
    _, ws, we = _hourly(r)
    return r.groupBy(ws, we, "url").agg(F.count(F.lit(1)).alias("requests"),
                                         F.countDistinct("ip").alias("ips"))


URL_UNIQUE_IPS_HOURLY_SQL = f"""
{_FIELDS_SQL}
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       url, count(*) AS requests, count(DISTINCT ip) AS ips
FROM req GROUP BY 1, 2, 3
"""


def request_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct addresses per HTTP method and clock hour."""
    r = ingest_access_log(spark, data_dir)
    _, ws, we = _hourly(r)
    return r.groupBy(ws, we, "method").agg(F.count(F.lit(1)).alias("requests"),
                                            F.countDistinct("ip").alias("ips"))


REQUEST_METHOD_MIX_SQL = f"""
{_FIELDS_SQL}
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       method, count(*) AS requests, count(DISTINCT ip) AS ips
FROM req GROUP BY 1, 2, 3
"""
