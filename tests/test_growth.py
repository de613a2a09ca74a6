"""Large results stay small on disk, and no side of a join that grows with the input goes to every task.

All rows are made up for the tests.
"""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlens.operators import sliding
from eventlens.plans import traffic, visits
from eventlens.streaming import jobs
from eventlens.streaming.timers import for_each_key, keep_until_due

DAY = 1_795_392_000


def bytes_per_row(spark, counts, path: str) -> float:
    counts.write.parquet(path)
    return sum(f.stat().st_size for f in Path(path).glob("*.parquet")) / spark.read.parquet(path).count()


def some_views(spark):
    """Views of 2,000 items, spread over a week."""
    return spark.range(6000).select(
        F.lit(1).cast("long").alias("user_id"), (F.col("id") % 2000).alias("item_id"), F.lit(1).alias("category_id"),
        F.lit("pv").alias("behavior"), (DAY + F.col("id") * 7919 * 37 % 604_800).alias("epoch_s"))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_late_requests_do_not_send_all_counts_to_every_task(spark):
    requests = spark.createDataFrame([(1, "/a", DAY + 60, None), (2, "/b", DAY + 700, DAY + 60), (3, "/a", DAY + 90, DAY + 700)],
                                     "line_no long, url string, epoch_s long, prior_max long")
    revised = jobs._revised_counts(requests, 600, 5, 1, 60)
    assert "BroadcastHashJoin" not in plan_of(revised)
    assert {r["cnt"] for r in revised.where("line_no = 3").collect()} == {1, 2}


def test_counts_stay_off_the_driver_even_where_they_pack_small(spark):
    """Spark may change a join while it runs, as soon as one side takes few bytes in its shuffle files."""
    requests = spark.range(300).select(
        F.col("id").alias("line_no"), F.concat(F.lit("/"), F.col("id") % 3).alias("url"),
        (DAY + F.col("id") * 7 - F.when(F.col("id") % 10 == 9, 620).otherwise(0)).alias("epoch_s"),
        (DAY + (F.col("id") - 1) * 7).alias("prior_max")).repartition(4)
    revised = jobs._revised_counts(requests, 600, 5, 1, 60)
    assert any(r["line_no"] is not None for r in revised.collect())
    ran = plan_of(revised)
    assert "isFinalPlan=true" in ran and "SortMergeJoin" in ran and "BroadcastExchange" not in ran


def test_visits_take_few_shuffles(spark):
    assert plan_of(visits.sessions(some_views(spark))).count("Exchange hashpartitioning") <= 6


def test_keys_of_a_bucket_are_decided_by_themselves():
    def decide(rows, now):
        return [(rows[0][0], len(rows))], rows[:1], rows[0][1]

    found, kept, due = for_each_key(decide)([("a", 9), ("b", 4), ("a", 7)], 0)
    assert (found, kept, due) == ([("a", 2), ("b", 1)], [("a", 9), ("b", 4)], 4)


def test_a_bucket_is_decided_in_one_call_with_its_rows_kept_by_column():
    asked, stored, due = [], [], []

    def decide(rows, now):
        asked.append((rows, now))
        return [(rows[0][0], None)], rows, 70

    state = SimpleNamespace(exists=True, get=([1], [None]), hasTimedOut=False, getCurrentWatermarkMs=lambda: 60_000,
                            update=stored.append, setTimeoutTimestamp=due.append)
    large = 2 ** 60 + 1  # does not fit a double
    frames = [pd.DataFrame({"id": [large, 3], "other": [large, 0], "missing": [0, 2]})]
    found = list(keep_until_due(decide, ["id", "other"], ["id", "paid"])(("0",), iter(frames), state))
    assert asked == [([(1, None), (large, large), (3, None)], 61)]
    assert stored == [([1, large, 3], [None, large, None])] and due == [69_999]
    assert [tuple(r) for f in found for r in f.itertuples(index=False)] == [(1, None)]


def test_tasks_take_the_same_number_of_rows_however_long_the_log(spark, tmp_path, monkeypatch):
    some_views(spark).write.parquet(str(tmp_path / "user_behavior.parquet"))
    monkeypatch.setattr(traffic, "ROWS_PER_TASK", 500)
    plan = plan_of(traffic.user_activity_daily(spark, str(tmp_path)))
    dealt = plan.index("REPARTITION_BY_NUM")
    assert ", 13)" in plan[:dealt].splitlines()[-1] and "Aggregate" not in plan[dealt:]


def test_rankings_copy_few_counts_into_windows_where_the_log_ends(spark, monkeypatch):
    """An hour of views of 200 items, the first items most often; no item is seen throughout a chunk of windows."""
    seen, explode = [], sliding._explode_windows
    monkeypatch.setattr(sliding, "_explode_windows", lambda seg, *a: seen.append(seg) or explode(seg, *a))
    busy = spark.range(20_000).select((F.col("id") * F.col("id") % 211 % (1 + F.col("id") % 200)).alias("item_id"),
                                      (DAY + 1800 + F.col("id") * 7919 % 3600).alias("epoch_s"))
    ranked = sliding.sliding_top_n(busy, "item_id", "epoch_s", 3600, 5, 3)
    every = sliding.sliding_counts(busy, ["item_id"], "epoch_s", 3600, 5).count()
    assert seen[0].agg(F.sum(F.col("seg_to") - F.col("seg_from"))).first()[0] < every / 10
    assert ranked.count() == 3 * ranked.select("window_start").distinct().count()


def test_neighbouring_windows_with_equal_counts_are_stored_once(spark, tmp_path, state_dir):
    views = some_views(spark).withColumn("n", F.row_number().over(Window.orderBy("epoch_s")))
    views.select(F.lit("views").alias("topic"), F.lit(0).alias("feed_partition"), F.col("n").cast("long").alias("feed_offset"),
                 F.timestamp_seconds("epoch_s").alias("feed_ts"),
                 F.concat_ws(",", "user_id", "item_id", "category_id", "behavior", "epoch_s").alias("value")) \
        .write.parquet(str(tmp_path / "behavior_feed.parquet"))
    counts = jobs.item_window_counts_stream(spark, str(tmp_path), state_dir=state_dir).count()
    assert spark.read.parquet(f"{state_dir}/output").count() < counts / 100
