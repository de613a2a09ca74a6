"""Session construction and shared-storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC time, adaptive execution (runtime
# coalescing, skew-join splitting and size-checked broadcast), Arrow transfer.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "eventlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming state, incremental tables and lineage cuts live below it, so
    they survive the loss of any executor. Raises if the session has none.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set for this session")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A stable folder for one job's state under the checkpoint root."""
    return "/".join([checkpoint_root(spark), "eventlens", job, *parts])


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, never-used folder under the checkpoint root for one run."""
    return job_dir(spark, job, uuid.uuid4().hex)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the checkpoint root and return it read back.

    Later steps start from the written table, so a lost executor costs no
    recomputation of what led to it, and several readers share one pass.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
