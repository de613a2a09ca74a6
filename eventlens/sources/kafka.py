"""Kafka connectors for the behaviour feed.

Both need Spark's Kafka package (``spark-sql-kafka``) on the cluster's
classpath; without it Spark raises when the query starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_feed_from_kafka(spark: SparkSession, bootstrap_servers: str, topic: str = "hotitems",
                         starting_offsets: str = "latest") -> DataFrame:
    """The topic as a stream shaped like the ``behavior_feed`` table.

    Columns: ``topic, feed_partition, feed_offset, feed_ts, value`` (the
    message value as text), so every feed job can run on it unchanged.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select("topic", F.col("partition").alias("feed_partition"),
                      F.col("offset").alias("feed_offset"), F.col("timestamp").alias("feed_ts"),
                      F.col("value").cast("string").alias("value"))


def write_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str = "hotitems") -> None:
    """Publish ``key``/``value`` text messages (batch) to a topic."""
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())
