"""eventlens: clickstream and transaction analytics on Apache Spark.

Every job takes Spark DataFrames (or a folder of Parquet tables) and returns a
DataFrame, so Catalyst plans the whole pipeline: filters reach the Parquet
scan, aggregations combine map-side, and rankings use bounded per-group
limits. Streaming jobs read the same tables with Structured Streaming and
keep their progress in the session's checkpoint directory.
"""

__version__ = "0.2.0"
