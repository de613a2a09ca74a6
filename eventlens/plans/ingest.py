"""Ingest and export: queue messages, landing CSV files, and the outgoing feed.

Batch forms return DataFrames; the continuous forms live in
:mod:`eventlens.streaming.ingest`. Invalid input is never dropped silently:
each job has a quarantine output carrying the raw text and a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources.parsers import (LANDING_COLUMNS, parse_behavior_value, parse_landing_line,
                                       rejected_rows, valid_rows)
from eventlens.sources.tables import read_table

MESSAGE_KEY = ["topic", "feed_partition", "feed_offset"]
FEED_COLUMNS = ["topic", "feed_partition", "feed_offset", "feed_ts", "user_id", "item_id",
                "category_id", "behavior", "ts"]


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per message id; replays of a message are copies of it."""
    return feed.dropDuplicates(MESSAGE_KEY)


def decode_feed(feed: DataFrame) -> DataFrame:
    """Typed behaviour rows of the valid, de-duplicated messages."""
    return valid_rows(parse_behavior_value(distinct_messages(feed))).select(*FEED_COLUMNS)


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Quarantined messages: id, raw value and reason."""
    return rejected_rows(parse_behavior_value(distinct_messages(feed))).select(
        *MESSAGE_KEY, "feed_ts", "value", "reason")


def behavior_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue messages that do not decode, once each, with the raw value and a reason."""
    return feed_rejects(read_table(spark, data_dir, "behavior_feed"))


def ingest_behavior_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed behaviour rows decoded once per queue message."""
    return decode_feed(read_table(spark, data_dir, "behavior_feed"))


_FEED_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, feed_partition, feed_offset) * FROM behavior_feed),
f AS (SELECT *, string_split(value, ',') AS a FROM m WHERE value IS NOT NULL),
t AS (
  SELECT topic, feed_partition, feed_offset, feed_ts,
         CASE WHEN regexp_full_match(trim(a[1], ' \t\n\r'), '[+-]?[0-9]+') THEN TRY_CAST(trim(a[1], ' \t\n\r') AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(trim(a[2], ' \t\n\r'), '[+-]?[0-9]+') THEN TRY_CAST(trim(a[2], ' \t\n\r') AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(trim(a[3], ' \t\n\r'), '[+-]?[0-9]+') THEN TRY_CAST(trim(a[3], ' \t\n\r') AS INTEGER) END AS category_id,
         trim(a[4], ' \t\n\r') AS behavior,
         CASE WHEN regexp_full_match(trim(a[5], ' \t\n\r'), '[+-]?[0-9]+') THEN TRY_CAST(trim(a[5], ' \t\n\r') AS BIGINT) END AS epoch_s
  FROM f WHERE len(a) >= 5
),
valid AS (
  SELECT * FROM t WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND epoch_s >= 946684800 AND epoch_s < 4102444800
)"""

INGEST_BEHAVIOR_FEED_SQL = f"""
{_FEED_SQL}
SELECT topic, feed_partition, feed_offset, feed_ts::TIMESTAMP AS feed_ts, user_id, item_id, category_id, behavior,
       make_timestamp(epoch_s * 1000000) AS ts
FROM valid
"""


# ------------------------------------------------------------------ landing

LANDING_OUTPUT = ["line_no", "kind", *LANDING_COLUMNS, "ts"]


def parse_landing(lines: DataFrame) -> DataFrame:
    return valid_rows(parse_landing_line(lines)).select(*LANDING_OUTPUT)


def ingest_landing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ad-click, login, order and receipt rows from landed CSV lines."""
    return parse_landing(read_table(spark, data_dir, "landing_lines"))


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV lines that do not parse: line_no, file_name, the line and a reason."""
    return rejected_rows(parse_landing_line(read_table(spark, data_dir, "landing_lines"))) \
        .select("line_no", "file_name", "line", "reason")


def land_new_files(spark: SparkSession, lines: DataFrame, out_dir: str) -> int:
    """Parse only files not landed before, writing each kind to its own table.

    Output folders are keyed by kind and then by landed file, and written
    with dynamic partition overwrite: landing a file again (after a failure
    between the writes, say) replaces its rows instead of adding them. Landed
    file names are recorded last in ``out_dir/_files`` so the next run skips
    them. Bad lines go to ``out_dir/quarantine``, also keyed by file.
    Returns the number of newly landed files.
    """
    jpath = spark._jvm.org.apache.hadoop.fs.Path(f"{out_dir}/_files")
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath):
        lines = lines.join(spark.read.parquet(f"{out_dir}/_files"), "file_name", "left_anti")
    # readable, and different for names that differ only in characters unfit for a folder
    file_key = F.concat_ws("-", F.regexp_replace("file_name", "[^A-Za-z0-9_.-]", "_"), F.hex(F.xxhash64("file_name")))
    parsed = parse_landing_line(lines).withColumn("file_key", file_key).cache()
    try:
        files = parsed.select("file_name").distinct()
        n_files = files.count()
        if n_files == 0:
            return 0
        (valid_rows(parsed).select(*LANDING_OUTPUT, "file_key").repartition("kind", "file_key")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("kind", "file_key").parquet(f"{out_dir}/records"))
        (rejected_rows(parsed).select("line_no", "file_name", "line", "reason", "file_key")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_key").parquet(f"{out_dir}/quarantine"))
        files.write.mode("append").parquet(f"{out_dir}/_files")
        return n_files
    finally:
        parsed.unpersist()


_LANDING_SQL = """
WITH f AS (SELECT line_no, split_part(file_name, '/', 1) AS kind, string_split(line, ',') AS a FROM landing_lines),
g AS (SELECT line_no, kind, a, len(a) AS n, list_transform(a, lambda x: trim(x, ' \t\n\r')) AS t FROM f),
i AS (
  SELECT line_no, kind, n, t,
         CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS i1,
         CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS i2,
         CASE WHEN regexp_full_match(t[3], '[+-]?[0-9]+') THEN TRY_CAST(t[3] AS BIGINT) END AS i3,
         CASE WHEN regexp_full_match(t[4], '[+-]?[0-9]+') THEN TRY_CAST(t[4] AS BIGINT) END AS i4,
         CASE WHEN regexp_full_match(t[5], '[+-]?[0-9]+') THEN TRY_CAST(t[5] AS BIGINT) END AS i5
  FROM g
)
SELECT line_no, kind, i1 AS user_id, i2 AS ad_id, t[3] AS province, t[4] AS city, NULL AS ip, NULL AS event_type,
       NULL::BIGINT AS order_id, NULL AS tx_id, NULL AS pay_channel, make_timestamp(i5 * 1000000) AS ts
FROM i WHERE kind = 'ad_click' AND n >= 5 AND i1 IS NOT NULL AND i2 IS NOT NULL AND i5 >= 946684800 AND i5 < 4102444800
UNION ALL
SELECT line_no, kind, i1, NULL, NULL, NULL, t[2], t[3], NULL, NULL, NULL, make_timestamp(i4 * 1000000)
FROM i WHERE kind = 'login' AND n >= 4 AND i1 IS NOT NULL AND i4 >= 946684800 AND i4 < 4102444800
UNION ALL
SELECT line_no, kind, NULL, NULL, NULL, NULL, NULL, t[2], i1, nullif(t[3], ''), NULL, make_timestamp(i4 * 1000000)
FROM i WHERE kind = 'order' AND n >= 4 AND i1 IS NOT NULL AND i4 >= 946684800 AND i4 < 4102444800
UNION ALL
SELECT line_no, kind, NULL, NULL, NULL, NULL, NULL, NULL, NULL, nullif(t[1], ''), t[2], make_timestamp(i3 * 1000000)
FROM i WHERE kind = 'receipt' AND n >= 3 AND i3 >= 946684800 AND i3 < 4102444800
"""

INGEST_LANDING_CSV_SQL = _LANDING_SQL


# ------------------------------------------------------------------ publish

def feed_messages(behavior: DataFrame) -> DataFrame:
    """One unkeyed text message per behaviour row: the five fields joined by ','.

    Integers in plain decimal, behaviour exactly as stored, an empty field
    for a null category.
    """
    def text(c: str):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    value = F.concat_ws(",", *[text(c) for c in ["user_id", "item_id", "category_id", "behavior", "epoch_s"]])
    return behavior.select(F.lit(None).cast("string").alias("key"), value.alias("value"))


def publish_behavior_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The behaviour log as queue messages (``key``, ``value``)."""
    return feed_messages(read_table(spark, data_dir, "user_behavior"))


def send_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str = "hotitems") -> None:
    """Publish the messages to a Kafka topic (see :mod:`eventlens.sources.kafka`)."""
    from eventlens.sources.kafka import write_to_kafka

    write_to_kafka(messages, bootstrap_servers, topic)


PUBLISH_BEHAVIOR_FEED_SQL = """
SELECT NULL::VARCHAR AS key,
       user_id::VARCHAR || ',' || item_id::VARCHAR || ',' || coalesce(category_id::VARCHAR, '') || ',' ||
       behavior || ',' || epoch_s::VARCHAR AS value
FROM user_behavior
"""
