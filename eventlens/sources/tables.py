"""Readers for the event tables, in batch and as streams.

Each table is a Parquet dataset named ``<name>.parquet`` inside a data
folder. Schemas are declared, never inferred, so a stream and a batch read of
the same table agree and a drifting file fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "user_behavior": "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, epoch_s BIGINT",
    "behavior_feed": "topic STRING, feed_partition INT, feed_offset BIGINT, feed_ts TIMESTAMP, value STRING",
    "access_log": "line_no BIGINT, line STRING",
    "marketing_events": "seq BIGINT, user_id STRING, behavior STRING, channel STRING, epoch_ms BIGINT",
    "ad_clicks": "seq BIGINT, user_id BIGINT, ad_id BIGINT, province STRING, city STRING, epoch_s BIGINT",
    "login_events": "seq BIGINT, user_id BIGINT, ip STRING, event_type STRING, epoch_s BIGINT",
    "order_events": "seq BIGINT, order_id BIGINT, event_type STRING, tx_id STRING, epoch_s BIGINT",
    "receipt_events": "seq BIGINT, tx_id STRING, pay_channel STRING, epoch_s BIGINT",
    "landing_lines": "line_no BIGINT, file_name STRING, line STRING",
}


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Parsed log times, calendar days and hours are UTC throughout; time-zone
    aware expressions take the session zone when a plan is built, so every
    reader pins it before building one.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table; column pruning and filters reach the scan."""
    use_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a file stream: new files under its path are new input.

    The path is given as a glob so that both a single Parquet file and a
    folder of part files can be followed.
    """
    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(data_dir, name)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Headerless text logs, one record per line: ``file_name, line``.

    For raw files (server logs, CSV drops) before they become tables; the
    parsers in :mod:`eventlens.sources.parsers` take the ``line`` column.
    """
    use_utc(spark)
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"),
                                        F.col("value").alias("line"))


def read_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files under ``path`` as a stream of ``file_name, line``."""
    use_utc(spark)
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(F.col("_metadata.file_path").alias("file_name"),
                                    F.col("value").alias("line"))
