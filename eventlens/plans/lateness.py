"""How late events arrive in each log, to choose the watermark delays of the streaming jobs.

A row's lag is how far its event time lies behind the latest event time that
arrived before it. A stream that waits for a delay loses the rows whose lag is
greater.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import floor_to
from eventlens.operators.sequence import with_running_max
from eventlens.plans.ingest import INGEST_BEHAVIOR_FEED_SQL, ingest_behavior_feed
from eventlens.plans.urls import INGEST_ACCESS_LOG_SQL, ingest_access_log
from eventlens.sources.tables import read_table

DELAYS_S = (0, 1, 2, 5, 60, 900)
ROWS = 1 << 16
MINUTE_S = 60


def late_rows(events: DataFrame, source: str, time_ms: Column, order: Sequence[str], block: Column,
              delays_s: Sequence[int] = DELAYS_S) -> DataFrame:
    """How many rows of ``events`` have a lag greater than each delay; nothing for an empty table.

    Rows arrive by ``order``; ``block`` must not fall along it. Blocks are
    ordered each on its own, and only their latest event times meet.
    """
    rows = events.select(*order, time_ms.alias("time_ms"), block.alias("part"))
    lagged = with_running_max(rows, [], order, F.col("part"), F.col("time_ms"), "latest", inclusive=False)
    lag = F.coalesce(F.col("latest") - F.col("time_ms"), F.lit(0))
    counts = lagged.agg(F.count("*").alias("total"), *[F.count_if(lag > d * 1000).alias(f"late_{d}") for d in delays_s])
    by_delay = F.array(*[F.struct(F.lit(d).alias("delay_s"), F.col(f"late_{d}").alias("late")) for d in delays_s])
    return (counts.where("total > 0").select("total", F.inline(by_delay))
            .select(F.lit(source).alias("source"), "delay_s", "total", "late", (F.col("late") / F.col("total")).alias("late_share")))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rows of every event log for each delay."""
    seconds = F.col("epoch_s") * 1000
    by_seq = floor_to("seq", ROWS)
    reports = [late_rows(read_table(spark, data_dir, name), name, seconds, ["seq"], by_seq)
               for name in ("ad_clicks", "login_events", "order_events", "receipt_events")]
    reports.append(late_rows(read_table(spark, data_dir, "marketing_events"), "marketing_events", F.col("epoch_ms"), ["seq"], by_seq))
    reports.append(late_rows(ingest_access_log(spark, data_dir), "access_log", F.unix_millis("ts"), ["line_no"], floor_to("line_no", ROWS)))
    reports.append(late_rows(ingest_behavior_feed(spark, data_dir), "behavior_feed", F.unix_millis("ts"),
                             ["feed_ts", "feed_partition", "feed_offset"], floor_to(F.unix_seconds("feed_ts"), MINUTE_S)))
    return reduce(DataFrame.unionByName, reports)


LATE_ARRIVAL_REPORT_SQL = f"""
WITH e AS (
  SELECT 'ad_clicks' AS source, epoch_s * 1000 AS t, row_number() OVER (ORDER BY seq) AS n FROM ad_clicks
  UNION ALL SELECT 'login_events', epoch_s * 1000, row_number() OVER (ORDER BY seq) FROM login_events
  UNION ALL SELECT 'order_events', epoch_s * 1000, row_number() OVER (ORDER BY seq) FROM order_events
  UNION ALL SELECT 'receipt_events', epoch_s * 1000, row_number() OVER (ORDER BY seq) FROM receipt_events
  UNION ALL SELECT 'marketing_events', epoch_ms, row_number() OVER (ORDER BY seq) FROM marketing_events
  UNION ALL SELECT 'access_log', epoch_ms(ts), row_number() OVER (ORDER BY line_no) FROM ({INGEST_ACCESS_LOG_SQL})
  UNION ALL SELECT 'behavior_feed', epoch_ms(ts), row_number() OVER (ORDER BY feed_ts, feed_partition, feed_offset)
            FROM ({INGEST_BEHAVIOR_FEED_SQL})),
l AS (SELECT source, coalesce(max(t) OVER (PARTITION BY source ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t, 0) AS lag
      FROM e)
SELECT source, delay_s, count(*) AS total, count(*) FILTER (WHERE lag > delay_s * 1000) AS late,
       count(*) FILTER (WHERE lag > delay_s * 1000) / count(*) AS late_share
FROM l, (SELECT unnest([0, 1, 2, 5, 60, 900])::INTEGER AS delay_s) GROUP BY source, delay_s
"""
