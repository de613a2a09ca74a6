"""Continuous jobs: the tables read with Structured Streaming.

Each job reads its table as a file stream (new files under the table's path
are new input), keeps its progress and state in one folder under the
session's checkpoint directory, runs until the input available now is
processed, and returns its output table. Running a job again resumes from
its checkpoint: processed input is neither lost nor repeated.

Jobs whose windows close by arrival order use
:class:`eventlens.streaming.arrival.ArrivalStream`; per-key state machines
use ``applyInPandasWithState``; two-stream pairings use Spark's
stream-stream joins with watermarks.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from eventlens import __version__
from eventlens.functions.columns import floor_div, floor_to, seconds_ts, utc_day, ws_trim
from eventlens.operators.sliding import first_open_window, sliding_counts, sliding_top_n, window_segments
from eventlens.plans.ads import CLICK_COLUMNS
from eventlens.plans.ingest import FEED_COLUMNS, LANDING_OUTPUT, MESSAGE_KEY, land_new_files
from eventlens.plans.logins import ALERT_COLUMNS, LOGIN_FAIL_BURST_SQL, adjacent_failures, burst_message
from eventlens.plans.marketing import without_uninstalls
from eventlens.plans.orders import TIMEOUT_S, follow_create_with_pay, payment_status_of
from eventlens.plans.payments import payments, receipts, reconciled
from eventlens.session import job_dir
from eventlens.sources.parsers import parse_access_log, parse_behavior_value
from eventlens.sources.tables import read_table, read_table_stream
from eventlens.streaming.arrival import ArrivalStream, log_arrivals
from eventlens.streaming.timers import BUCKETS, decide_in_time

HOUR = 3600
SEQ_BLOCK = 1 << 20
ARRIVAL_BLOCK_S = 60


def state_folder(spark: SparkSession, job: str, data_dir: str, state_dir: str | None = None,
                 *params: object) -> str:
    """The job's folder: ``state_dir`` when given, else one under the checkpoint root.

    The default is stable across runs for the same input folder, library
    version and parameters, so a stopped job resumes where it left off and a
    job run with other parameters starts afresh.
    """
    if state_dir:
        return state_dir.rstrip("/")
    tag = hashlib.sha1(repr((data_dir.rstrip("/"), __version__, *params)).encode()).hexdigest()[:12]
    return job_dir(spark, job, tag)


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep large keyed state off the JVM heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _run_to_sink(spark: SparkSession, stream: DataFrame, path: str, checkpoint: str,
                 partition_by: list[str] | None = None, mode: str = "append") -> DataFrame:
    """Run a stream into an exactly-once Parquet file sink and read the sink back."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint) \
        .option("path", path).outputMode(mode).trigger(availableNow=True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.start().awaitTermination()
    return spark.read.parquet(path)


# ------------------------------------------------------------ behaviour feed

def _feed_stream(spark: SparkSession, data_dir: str, feed: DataFrame | None = None) -> DataFrame:
    """The feed as a stream, each message once, however late it or its replay lands.

    The keys of all messages stay in the state store (on disk, in RocksDB): a
    time limit would also drop messages that land late for the first time.
    """
    _use_rocksdb(spark)
    feed = read_table_stream(spark, data_dir, "behavior_feed") if feed is None else feed
    return feed.dropDuplicates(MESSAGE_KEY)


def _feed_arrival_block():
    return floor_to(F.unix_seconds("feed_ts"), ARRIVAL_BLOCK_S)


def _feed_valid(batch: DataFrame) -> DataFrame:
    parsed = parse_behavior_value(batch)
    return parsed.where(F.col("reason").isNull()).select(
        *MESSAGE_KEY, "feed_ts", "user_id", "item_id", "category_id", "behavior", "epoch_s")


def _feed_quarantine(batch: DataFrame) -> DataFrame:
    parsed = parse_behavior_value(batch)
    return parsed.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "feed_ts", "value", "reason")


def _feed_views(acc: DataFrame) -> DataFrame:
    return acc.where(F.col("behavior") == "pv")


def _feed_job(spark, data_dir, job, finalize, horizon, columns, state_dir=None, params=(), feed=None, every=None) -> DataFrame:
    job_state = state_folder(spark, job, data_dir, state_dir, *params)
    runner = ArrivalStream(spark, job_state, ["feed_ts", "feed_partition", "feed_offset"],
                           _feed_arrival_block(), "epoch_s", _feed_valid, finalize,
                           "_close", horizon, columns, quarantine=_feed_quarantine, every=every)
    return runner.run(_feed_stream(spark, data_dir, feed))


def hot_items_stream(spark: SparkSession, data_dir: str, n: int = 3, size_s: int = HOUR, slide_s: int = 5,
                     state_dir: str | None = None, feed: DataFrame | None = None) -> DataFrame:
    """Hot items from the behaviour feed as a stream; each window's ranking appended once final.

    ``feed`` is any stream with the columns of ``behavior_feed``, such as a
    topic read by :func:`eventlens.sources.kafka.read_feed_from_kafka`; by
    default, the table in ``data_dir``. So it is for all jobs on the feed.
    """
    def finalize(acc: DataFrame) -> DataFrame:
        ranked = sliding_top_n(_feed_views(acc), "item_id", "epoch_s", size_s, slide_s, n,
                               min_window=first_open_window("prior_max", size_s, slide_s))
        return ranked.withColumn("_close", F.unix_seconds("window_end"))

    return _feed_job(spark, data_dir, "hot_items_stream", finalize, size_s + slide_s,
                     ["window_start", "window_end", "item_id", "cnt", "rank"], state_dir, (n, size_s, slide_s), feed)


def item_window_counts_stream(spark: SparkSession, data_dir: str, size_s: int = HOUR, slide_s: int = 5,
                              state_dir: str | None = None, feed: DataFrame | None = None) -> DataFrame:
    """Views of every item per sliding window from the feed as a stream; windows appended once closed.

    An item's neighbouring windows with equal counts are stored as one row.
    """
    def finalize(acc: DataFrame) -> DataFrame:
        runs = window_segments(_feed_views(acc), ["item_id"], "epoch_s", size_s, slide_s,
                               min_window=first_open_window("prior_max", size_s, slide_s))
        return runs.select("item_id", "cnt", (F.col("seg_from") * slide_s + size_s).alias("_close"),
                           ((F.col("seg_to") - 1) * slide_s + size_s).alias("_last"))

    return _feed_job(spark, data_dir, "item_window_counts_stream", finalize, size_s + slide_s,
                     [seconds_ts(F.col("_close") - size_s).alias("window_start"), seconds_ts("_close").alias("window_end"),
                      "item_id", "cnt"], state_dir, (size_s, slide_s, "runs"), feed, every=slide_s)


def _hourly_feed(acc: DataFrame) -> DataFrame:
    hs = floor_to("epoch_s", HOUR)
    views = _feed_views(acc).withColumn("_hs", hs)
    open_hour = F.col("prior_max").isNull() | (F.col("prior_max") < F.col("_hs") + F.lit(HOUR))
    return views.where(open_hour)


def page_views_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                      feed: DataFrame | None = None) -> DataFrame:
    """Hourly page views from the feed as a stream; late views dropped, hours appended once."""
    def finalize(acc: DataFrame) -> DataFrame:
        return _hourly_feed(acc).groupBy("_hs").agg(F.count(F.lit(1)).alias("pv")).select(
            seconds_ts("_hs").alias("window_start"), seconds_ts(F.col("_hs") + F.lit(HOUR)).alias("window_end"),
            "pv", (F.col("_hs") + F.lit(HOUR)).alias("_close"))

    return _feed_job(spark, data_dir, "page_views_stream", finalize, HOUR,
                     ["window_start", "window_end", "pv"], state_dir, feed=feed)


def unique_visitors_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                           feed: DataFrame | None = None) -> DataFrame:
    """Hourly distinct viewers from the feed as a stream; late views dropped."""
    def finalize(acc: DataFrame) -> DataFrame:
        return _hourly_feed(acc).groupBy("_hs").agg(F.countDistinct("user_id").alias("uv")).select(
            seconds_ts("_hs").alias("window_start"), seconds_ts(F.col("_hs") + F.lit(HOUR)).alias("window_end"),
            "uv", (F.col("_hs") + F.lit(HOUR)).alias("_close"))

    return _feed_job(spark, data_dir, "unique_visitors_stream", finalize, HOUR,
                     ["window_start", "window_end", "uv"], state_dir, feed=feed)


def ingest_behavior_feed_stream(spark: SparkSession, data_dir: str,
        state_dir: str | None = None) -> DataFrame:
    """Decode the feed from its earliest offset into a day-partitioned table, once per message.

    Two exactly-once file sinks share the de-duplicated stream: typed rows
    (partitioned by UTC event day) and the quarantine (raw value and reason).
    """
    base = state_folder(spark, "ingest_behavior_feed", data_dir, state_dir)
    parsed = parse_behavior_value(_feed_stream(spark, data_dir))
    rows = parsed.where(F.col("reason").isNull()).select(*FEED_COLUMNS) \
        .withColumn("day", utc_day(F.unix_seconds("ts")))
    rejects = parsed.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "feed_ts", "value", "reason")
    _run_to_sink(spark, rejects, f"{base}/quarantine", f"{base}/checkpoint-quarantine")
    out = _run_to_sink(spark, rows, f"{base}/rows", f"{base}/checkpoint-rows", ["day"])
    return out.select(*FEED_COLUMNS)


def uv_window_upsert(spark: SparkSession, data_dir: str,
        state_dir: str | None = None) -> DataFrame:
    """Hourly distinct viewers kept in a table updated in place as the feed streams in.

    A streaming de-duplication of (hour, user) followed by a count per hour
    in update mode gives each micro-batch's changed hours; ``foreachBatch``
    overwrites just those hours' partitions of the table. Replaying a batch
    rewrites the same values.
    """
    base = state_folder(spark, "uv_window_upsert", data_dir, state_dir)
    table = f"{base}/table"
    _use_rocksdb(spark)
    parsed = parse_behavior_value(_feed_stream(spark, data_dir))
    views = parsed.where(F.col("reason").isNull() & (F.col("behavior") == "pv"))
    hours = views.select(floor_to("epoch_s", HOUR).alias("hs"), "user_id") \
        .dropDuplicates(["hs", "user_id"]).groupBy("hs").agg(F.count(F.lit(1)).alias("uv"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            seconds_ts("hs").alias("window_start"), seconds_ts(F.col("hs") + F.lit(HOUR)).alias("window_end"),
            "uv", F.current_timestamp().alias("updated_at"), F.col("hs").alias("hour_key"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("hour_key").parquet(table))

    (hours.writeStream.outputMode("update").foreachBatch(upsert)
     .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True)
     .start().awaitTermination())
    return spark.read.parquet(table).select("window_start", "window_end", "uv", "updated_at")


# ------------------------------------------------------------ marketing

def _marketing_job(spark, data_dir, job, keys, size_ms, slide_ms, state_dir, events, **labels) -> DataFrame:
    def finalize(acc: DataFrame) -> DataFrame:
        counts = sliding_counts(without_uninstalls(acc), keys, "epoch_ms", size_ms, slide_ms, unit_ms=True,
                                min_window=first_open_window("prior_max", size_ms, slide_ms))
        return counts.withColumns({k: F.lit(v) for k, v in labels.items()}) \
            .withColumn("_close", F.unix_millis("window_end"))

    runner = ArrivalStream(spark, state_folder(spark, job, data_dir, state_dir, size_ms, slide_ms), ["seq"],
                           floor_to("seq", SEQ_BLOCK), "epoch_ms",
                           lambda batch: batch.select("seq", "channel", "behavior", "epoch_ms"), finalize, "_close",
                           size_ms + slide_ms, ["window_start", "window_end", "channel", "behavior", "cnt"])
    return runner.run(read_table_stream(spark, data_dir, "marketing_events") if events is None else events)


def marketing_by_channel_stream(spark: SparkSession, data_dir: str, size_ms: int = 3_600_000, slide_ms: int = 10_000,
                                state_dir: str | None = None, events: DataFrame | None = None) -> DataFrame:
    """Marketing counts per channel and behaviour from the event table (or a stream like it)."""
    return _marketing_job(spark, data_dir, "marketing_by_channel_stream", ["channel", "behavior"], size_ms, slide_ms,
                          state_dir, events)


def marketing_total_stream(spark: SparkSession, data_dir: str, size_ms: int = 3_600_000, slide_ms: int = 10_000,
                           state_dir: str | None = None, events: DataFrame | None = None) -> DataFrame:
    """All marketing actions but uninstalls per sliding window from the event table (or a stream like it)."""
    return _marketing_job(spark, data_dir, "marketing_total_stream", [], size_ms, slide_ms, state_dir, events,
                          channel="app marketing", behavior="total")


# ------------------------------------------------------------ web server log

def _log_job(spark, data_dir, job, finalize, horizon, columns, state_dir=None, params=(), lines=None,
             record_col=None) -> DataFrame:
    def prepare(batch: DataFrame) -> DataFrame:
        parsed = parse_access_log(batch)
        return parsed.where(F.col("reason").isNull()).select(
            "line_no", "url", F.unix_seconds("ts").alias("epoch_s"))

    def quarantine(batch: DataFrame) -> DataFrame:
        return parse_access_log(batch).where(F.col("reason").isNotNull()).select("line_no", "line", "reason")

    runner = ArrivalStream(spark, state_folder(spark, job, data_dir, state_dir, *params), ["line_no"],
                           floor_to("line_no", SEQ_BLOCK), "epoch_s", prepare, finalize, "_close", horizon, columns,
                           quarantine=quarantine, record_col=record_col)
    return runner.run(read_table_stream(spark, data_dir, "access_log") if lines is None else lines)


def hot_urls_stream(spark: SparkSession, data_dir: str, n: int = 5, size_s: int = 600, slide_s: int = 5,
                    disorder_s: int = 1, lateness_s: int = 60, state_dir: str | None = None,
                    lines: DataFrame | None = None) -> DataFrame:
    """Hot URLs from the log (or a stream of ``line_no, line``); each window ranked once, after its lateness."""
    late = disorder_s + lateness_s

    def finalize(acc: DataFrame) -> DataFrame:
        ranked = sliding_top_n(acc, "url", "epoch_s", size_s, slide_s, n,
                               min_window=first_open_window("prior_max", size_s, slide_s, late))
        return ranked.withColumn("_close", F.unix_seconds("window_end") + F.lit(late))

    return _log_job(spark, data_dir, "hot_urls_stream", finalize, size_s + late + slide_s,
                    ["window_start", "window_end", "url", "cnt", "rank"], state_dir,
                    (n, size_s, slide_s, disorder_s, lateness_s), lines)


def _revised_counts(requests: DataFrame, size_s: int, slide_s: int, disorder_s: int, lateness_s: int) -> DataFrame:
    """On-time counts per URL and window, and one further count for each late request of a window.

    Late requests are numbered within their window and URL. They are few (a
    request is late only for windows that ended less than ``lateness_s`` before
    what had arrived), so that only they are copied into their windows. They look
    up on-time counts in segments of windows, of which there are far fewer than
    counts; both sides are sorted, as neither need fit in memory.
    """
    counted = (requests, ["url"], "epoch_s", size_s, slide_s)
    open_window = first_open_window("prior_max", size_s, slide_s, disorder_s)
    on_time = sliding_counts(*counted, min_window=open_window)
    segments = window_segments(*counted, min_window=open_window).withColumnRenamed("url", "_url").hint("merge")
    first = first_open_window("prior_max", size_s, slide_s, disorder_s + lateness_s)
    newest = floor_div("epoch_s", slide_s)
    low, high = F.greatest(first, newest - (size_s // slide_s - 1)), F.least(open_window - 1, newest)
    late = requests.where(F.col("prior_max").isNotNull() & (low <= high)).select("line_no", "url", F.explode(F.sequence(low, high)).alias("k"))
    number = F.row_number().over(Window.partitionBy("k", "url").orderBy("line_no"))
    within = (F.col("url") == F.col("_url")) & (floor_div("k", size_s // slide_s) == F.col("_chunk")) \
        & (F.col("k") >= F.col("seg_from")) & (F.col("k") < F.col("seg_to"))
    start = F.col("k") * slide_s
    revised = late.withColumn("more", number).join(segments, within, "left").select(
        seconds_ts(start).alias("window_start"), seconds_ts(start + size_s).alias("window_end"), "url",
        (F.coalesce("cnt", F.lit(0)) + F.col("more")).alias("cnt"), "line_no")
    return on_time.withColumn("line_no", F.lit(None).cast("long")).unionByName(revised) \
        .withColumn("_close", F.unix_seconds("window_end") + disorder_s)


def url_window_revisions(spark: SparkSession, data_dir: str, size_s: int = 600, slide_s: int = 5, disorder_s: int = 1,
                         lateness_s: int = 60, state_dir: str | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Each request count per URL and window as it becomes known, from the log (or a stream of ``line_no, line``).

    The first count comes when the window ends; each late request within
    ``lateness_s`` then appends one with its ``line_no`` and changes no other.
    """
    params = (size_s, slide_s, disorder_s, lateness_s)
    return _log_job(spark, data_dir, "url_window_revisions", lambda acc: _revised_counts(acc, *params),
                    size_s + disorder_s + lateness_s + slide_s, ["window_start", "window_end", "url", "cnt", "line_no"],
                    state_dir, params, lines, record_col="line_no")


def url_window_counts_late(spark: SparkSession, data_dir: str, size_s: int = 600, slide_s: int = 5, disorder_s: int = 1,
                           lateness_s: int = 60, state_dir: str | None = None,
                           lines: DataFrame | None = None) -> DataFrame:
    """The current request count per URL and window, late requests included: the last of its revisions."""
    revisions = url_window_revisions(spark, data_dir, size_s, slide_s, disorder_s, lateness_s, state_dir, lines)
    return revisions.groupBy("window_start", "window_end", "url").agg(F.max("cnt").alias("cnt"))


# ------------------------------------------------------------ logins

def login_fail_pattern_stream(spark: SparkSession, data_dir: str, disorder_s: int = 2,
        state_dir: str | None = None) -> DataFrame:
    """Adjacent-failure alerts on login events read as a stream, 2 s of disorder tolerated."""
    def prepare(batch: DataFrame) -> DataFrame:
        return batch.select("seq", "user_id", "ip", "event_type", "epoch_s")

    def finalize(acc: DataFrame) -> DataFrame:
        on_time = acc.where(F.col("prior_max").isNull()
                            | (F.col("epoch_s") > F.col("prior_max") - F.lit(disorder_s)))
        alerts = adjacent_failures(on_time)
        return alerts.withColumn("_close", F.unix_seconds("last_fail_ts") + F.lit(disorder_s))

    job_state = state_folder(spark, "login_fail_pattern_stream", data_dir, state_dir, disorder_s)
    runner = ArrivalStream(spark, job_state, ["seq"], floor_to("seq", SEQ_BLOCK), "epoch_s",
                           prepare, finalize, "_close", 2 * disorder_s + 2, ALERT_COLUMNS)
    return runner.run(read_table_stream(spark, data_dir, "login_events"))


FAIL, OTHER, SPAN = 0, 1, 2


def burst_rule(threshold: int, span_s: int, disorder_s: int):
    """Failure bursts of some users, as a rule for :func:`eventlens.streaming.timers.decide_in_time`.

    Rows are (user, time, seq, kind). Events are taken in event-time order once
    nothing on time can come before them. A SPAN row stands for a user's open
    span: it lies at the span's start and its ``seq`` packs what the span holds,
    the number of failures and the seconds up to the last one.
    """
    def decide(rows, now):
        settled = now - disorder_s  # later arrivals are newer than this, or late
        alerts, kept, spans = [], [], {}

        def end(user):
            start, count, last = spans.pop(user)
            if count >= threshold:
                alerts.append((user, start, start + last, count))

        for user, time, seq, kind in sorted(rows, key=lambda r: (r[1], r[3] != SPAN, r[2])):
            if kind == SPAN:
                spans[user] = (time, seq // (span_s + 1), seq % (span_s + 1))
                continue
            if time > settled:
                kept.append((user, time, seq, kind))
                continue
            if user in spans and time > spans[user][0] + span_s:
                end(user)
            if kind == OTHER:
                spans.pop(user, None)
            elif user in spans:
                start, count, _ = spans[user]
                spans[user] = (start, count + 1, time - start)
            else:
                spans[user] = (time, 1, 0)
        for user in [u for u, span in spans.items() if span[0] + span_s <= settled]:
            end(user)
        kept += [(user, start, count * (span_s + 1) + last, SPAN) for user, (start, count, last) in spans.items()]
        waits = [time + (span_s if kind == SPAN else 0) for _, time, _, kind in kept]
        return alerts, kept, min(waits) + disorder_s if waits else None
    return decide


def login_fail_burst_stream(spark: SparkSession, data_dir: str, threshold: int = 2, span_s: int = 2, disorder_s: int = 5,
                            buckets: int = 256, state_dir: str | None = None, events: DataFrame | None = None) -> DataFrame:
    """Failure bursts on login events (or a stream like them) in event-time order, ``disorder_s`` of disorder tolerated.

    A state holds the last seconds of the users in one of ``buckets`` groups.
    """
    base = state_folder(spark, "login_fail_burst_stream", data_dir, state_dir, threshold, span_s, disorder_s, buckets)
    _use_rocksdb(spark)
    logins = read_table_stream(spark, data_dir, "login_events") if events is None else events
    arrivals = log_arrivals(logins.select("seq", "user_id", "epoch_s", ws_trim("event_type").alias("kind")),
                            base, ["seq"], floor_to("seq", SEQ_BLOCK), "epoch_s")
    on_time = arrivals.where(F.col("prior_max").isNull() | (F.col("epoch_s") > F.col("prior_max") - disorder_s))
    rows = on_time.withColumn("kind", F.when(F.col("kind") == "fail", FAIL).otherwise(OTHER))
    found = decide_in_time([rows], base, "user_id", "user_id long, epoch_s long, seq long, kind int",
                           burst_rule(threshold, span_s, disorder_s),
                           "user_id long, first_s long, last_s long, fail_count long", buckets)
    return found.select("user_id", seconds_ts("first_s").alias("first_fail_ts"), seconds_ts("last_s").alias("last_fail_ts"),
                        "fail_count", burst_message("fail_count"))


_LAST_FAILS_SCHEMA = ("users ARRAY<LONG>, seqs ARRAY<LONG>, epochs ARRAY<LONG>, "
                      "arrived ARRAY<LONG>")
_ALERT_SCHEMA = ("user_id LONG, first_seq LONG, last_seq LONG, first_fail_ts TIMESTAMP, "
                 "last_fail_ts TIMESTAMP, msg STRING")


def _consecutive_state_fn(within_s: int, msg: str, idle_ms: int):
    """Per user bucket: remembered last failures in, alerts out (vectorised with pandas)."""
    def fn(key, frames, state):
        if state.hasTimedOut:
            state.remove()
            return
        pdf = pd.concat(list(frames), ignore_index=True)
        now_ms = int(pd.Timestamp(pdf["arrived"].max()).value // 1_000_000)
        if state.exists:
            users, seqs, epochs, arrived = state.get
            old = pd.DataFrame({"user_id": users, "seq": seqs, "epoch_s": epochs, "arrived_ms": arrived})
            old = old[old["arrived_ms"] > now_ms - idle_ms]
        else:
            old = pd.DataFrame({"user_id": [], "seq": [], "epoch_s": [], "arrived_ms": []}, dtype="int64")
        pdf = pdf.sort_values(["user_id", "seq"], kind="stable").reset_index(drop=True)
        # previous row of the user: within the batch, else the remembered failure
        same_user = pdf["user_id"].shift(1) == pdf["user_id"]
        carried = pdf[["user_id"]].merge(old, on="user_id", how="left")
        prev_seq = pdf["seq"].shift(1).where(same_user, carried["seq"])
        prev_t = pdf["epoch_s"].shift(1).where(same_user, carried["epoch_s"])
        prev_fail = (pdf["kind"].shift(1) == "fail").where(same_user, carried["seq"].notna())
        hit = (pdf["kind"] == "fail") & prev_fail.astype(bool) & (pdf["epoch_s"] < prev_t + within_s)
        # new memory: each batch user's last row if it is a failure, others kept
        last = pdf.groupby("user_id", sort=False).tail(1)
        last_fails = last[last["kind"] == "fail"]
        kept = old[~old["user_id"].isin(last["user_id"])]
        mem = pd.concat([kept, pd.DataFrame({"user_id": last_fails["user_id"], "seq": last_fails["seq"],
                                             "epoch_s": last_fails["epoch_s"], "arrived_ms": now_ms})])
        if len(mem):
            state.update((mem["user_id"].astype("int64").tolist(), mem["seq"].astype("int64").tolist(),
                          mem["epoch_s"].astype("int64").tolist(), mem["arrived_ms"].astype("int64").tolist()))
            state.setTimeoutTimestamp(now_ms + idle_ms)
        else:
            state.remove()
        if hit.any():
            h = pdf[hit]
            yield pd.DataFrame({
                "user_id": h["user_id"].to_numpy(), "first_seq": prev_seq[hit].astype("int64").to_numpy(),
                "last_seq": h["seq"].to_numpy(),
                "first_fail_ts": pd.to_datetime(prev_t[hit].astype("int64").to_numpy(), unit="s"),
                "last_fail_ts": pd.to_datetime(h["epoch_s"].to_numpy(), unit="s"), "msg": msg})
    return fn


def login_fail_consecutive_stream(spark: SparkSession, data_dir: str, within_s: int = 2,
                                  idle_ms: int = 3_600_000, buckets: int = 512,
                                  state_dir: str | None = None) -> DataFrame:
    """Consecutive-failure alerts decided in arrival order as login events stream in.

    Only each user's last failure is remembered (its seq and time); any other
    event clears it, and it expires ``idle_ms`` after it arrived. Users are
    hashed into ``buckets`` groups, so one state-machine call handles many
    users with vectorised pandas code and the state holds only users whose
    last event was a recent failure; size ``buckets`` so that a bucket holds
    at most about a hundred thousand of them. Expiry runs on arrival time (the
    micro-batch time, which never goes back), so no event is dropped as late.
    """
    base = state_folder(spark, "login_fail_consecutive_stream", data_dir, state_dir, within_s, idle_ms, buckets)
    _use_rocksdb(spark)
    logins = read_table_stream(spark, data_dir, "login_events") \
        .select("seq", "user_id", "epoch_s", ws_trim("event_type").alias("kind"),
                F.current_timestamp().alias("arrived"),
                F.pmod(F.xxhash64("user_id"), F.lit(buckets)).alias("bucket")) \
        .withWatermark("arrived", "0 seconds")
    alerts = logins.groupBy("bucket").applyInPandasWithState(
        _consecutive_state_fn(within_s, "login fail in 2 seconds.", idle_ms), _ALERT_SCHEMA,
        _LAST_FAILS_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    return _run_to_sink(spark, alerts, f"{base}/alerts", f"{base}/checkpoint")


# ------------------------------------------------------------ orders

def order_timeout_stream(spark: SparkSession, data_dir: str, timeout_s: int = TIMEOUT_S,
        state_dir: str | None = None) -> DataFrame:
    """Create-then-pay decisions on order events read as a stream with ascending event time."""
    def prepare(batch: DataFrame) -> DataFrame:
        return batch.select("seq", "order_id", "event_type", "tx_id", "epoch_s")

    def finalize(acc: DataFrame) -> DataFrame:
        on_time = acc.where(F.col("prior_max").isNull() | (F.col("epoch_s") >= F.col("prior_max")))
        decided = follow_create_with_pay(on_time, timeout_s)
        return decided.withColumn("_close", F.unix_seconds("create_ts") + F.lit(timeout_s))

    job_state = state_folder(spark, "order_timeout_stream", data_dir, state_dir, timeout_s)
    runner = ArrivalStream(spark, job_state, ["seq"], floor_to("seq", SEQ_BLOCK), "epoch_s",
                           prepare, finalize, "_close", timeout_s,
                           ["order_id", "create_seq", "create_ts", "pay_ts", "status"], split_col="status")
    return runner.run(read_table_stream(spark, data_dir, "order_events"))


CREATE, PAY, DONE, OTHER_EVENT = range(4)


def deadline_rule(timeout_s: int):
    """The verdict on one order at its deadline, as a rule for :func:`eventlens.streaming.timers.decide_in_time`.

    Rows are (order, time, seq, kind, prior_max). Only the first create and the
    earliest payment that counts are kept, and a DONE row once the verdict has fallen.
    """
    def decide(rows, now):
        done = [r for r in rows if r[3] == DONE]
        if done:
            return [], done, None
        create = min((r for r in rows if r[3] == CREATE), key=lambda r: r[2], default=None)
        pays = [r for r in rows if r[3] == PAY]
        if create is None:
            return [], sorted(pays, key=lambda r: r[1])[:1], None
        order, created, first = create[:3]
        deadline = created + timeout_s
        # a payment counts unless the verdict fell before it arrived
        pays = [r for r in pays if r[2] < first or r[4] <= deadline]
        pay = min(pays, key=lambda r: r[1], default=None)
        if now <= deadline:
            return [], [create] + ([pay] if pay else []), deadline
        verdict = [] if pay and pay[1] < created else [(order, created, pay[1] if pay and pay[1] <= deadline else None)]
        return verdict, [(order, created, first, DONE, deadline)], None
    return decide


def order_deadline_check_stream(spark: SparkSession, data_dir: str, timeout_s: int = TIMEOUT_S,
                                state_dir: str | None = None, events: DataFrame | None = None,
                                buckets: int = BUCKETS) -> DataFrame:
    """The verdict on each created order once event time passes its deadline, from order events (or a stream like them)."""
    base = state_folder(spark, "order_deadline_check_stream", data_dir, state_dir, timeout_s, buckets)
    _use_rocksdb(spark)
    orders = read_table_stream(spark, data_dir, "order_events") if events is None else events
    arrivals = log_arrivals(orders.select("seq", "order_id", "epoch_s", ws_trim("event_type").alias("event")),
                            base, ["seq"], floor_to("seq", SEQ_BLOCK), "epoch_s")
    kind = F.when(F.col("event") == "create", CREATE).when(F.col("event") == "pay", PAY)
    rows = arrivals.withColumn("kind", F.coalesce(kind, F.lit(OTHER_EVENT))).fillna({"prior_max": 0})
    found = decide_in_time([rows], base, "order_id", "order_id long, epoch_s long, seq long, kind int, prior_max long",
                           deadline_rule(timeout_s),
                           "order_id long, created long, paid long", buckets)
    status = F.when(F.col("paid").isNotNull(), "order payed successfully").otherwise("order timeout")
    return found.select("order_id", seconds_ts("created").alias("create_ts"),
                        seconds_ts(F.col("created") + timeout_s).alias("decided_at"), seconds_ts("paid").alias("pay_ts"),
                        status.alias("status"))


def outcome_rule(timeout_s: int, grace_s: int):
    """The payment outcome of one order, as a rule for :func:`eventlens.streaming.timers.decide_in_time`.

    Rows are (order, time, kind). The earliest create and payment are kept
    until ``grace_s`` after the time by which either could change the outcome.
    """
    def decide(rows, now):
        if any(r[2] == DONE for r in rows):
            return [], [r for r in rows if r[2] == DONE][:1], None
        first = {kind: min((r for r in rows if r[2] == kind), default=None) for kind in (CREATE, PAY)}
        kept = [r for r in first.values() if r]
        if not kept:
            return [], [], None
        due = max(r[1] + (timeout_s if r[2] == CREATE else 0) for r in kept) + grace_s
        if now <= due:
            return [], kept, due
        times = [first[kind] and first[kind][1] for kind in (CREATE, PAY)]
        return [(kept[0][0], *times)], [(kept[0][0], 0, DONE)], None
    return decide


def order_payment_status_stream(spark: SparkSession, data_dir: str, timeout_s: int = TIMEOUT_S, grace_s: int = 1800,
                                state_dir: str | None = None, events: DataFrame | None = None,
                                buckets: int = BUCKETS) -> DataFrame:
    """Order outcomes decided as order events (or a stream like them) arrive, payments allowed before creations.

    Each order gets one outcome, ``grace_s`` after its deadline. If no event
    comes later than that, outcomes are those of ``order_payment_status``.
    """
    base = state_folder(spark, "order_payment_status_stream", data_dir, state_dir, timeout_s, grace_s, buckets)
    _use_rocksdb(spark)
    orders = read_table_stream(spark, data_dir, "order_events") if events is None else events
    arrivals = log_arrivals(orders.select("seq", "order_id", "epoch_s", ws_trim("event_type").alias("event")),
                            base, ["seq"], floor_to("seq", SEQ_BLOCK), "epoch_s")
    kind = F.when(F.col("event") == "create", CREATE).when(F.col("event") == "pay", PAY)
    found = decide_in_time([arrivals.withColumn("kind", F.coalesce(kind, F.lit(OTHER_EVENT)))], base, "order_id",
                           "order_id long, epoch_s long, kind int", outcome_rule(timeout_s, grace_s),
                           "order_id long, c long, p long", buckets)
    return found.select("order_id", seconds_ts("c").alias("create_ts"), seconds_ts("p").alias("pay_ts"),
                        payment_status_of(F.col("c"), F.col("p"), timeout_s).alias("status"))


# ------------------------------------------------------------ payments

def _pay_receipt_streams(spark: SparkSession, data_dir: str, delay: str):
    pays = payments(read_table_stream(spark, data_dir, "order_events")) \
        .withColumn("pay_ts", seconds_ts("epoch_s")).withWatermark("pay_ts", delay)
    rcpts = receipts(read_table_stream(spark, data_dir, "receipt_events")) \
        .withColumn("receipt_ts", seconds_ts("epoch_s")).withWatermark("receipt_ts", delay)
    return pays, rcpts


def match_payments_stream(spark: SparkSession, data_dir: str, tolerance_s: int = 5,
                          delay: str = "30 minutes",
        state_dir: str | None = None) -> DataFrame:
    """The 5 s payment-receipt pairing as a stream-stream interval join."""
    base = state_folder(spark, "match_payments_stream", data_dir, state_dir, tolerance_s, delay)
    _use_rocksdb(spark)
    pays, rcpts = _pay_receipt_streams(spark, data_dir, delay)
    p, r = pays.alias("p"), rcpts.alias("r")
    cond = (F.col("p.tx_id") == F.col("r.tx_id")) & F.col("r.receipt_ts").between(
        F.col("p.pay_ts") - F.expr(f"INTERVAL {tolerance_s} SECONDS"),
        F.col("p.pay_ts") + F.expr(f"INTERVAL {tolerance_s} SECONDS"))
    pairs = p.join(r, cond).select(
        F.col("p.tx_id").alias("tx_id"), F.col("p.order_id").alias("order_id"),
        F.col("p.seq").alias("pay_seq"), F.col("r.seq").alias("receipt_seq"),
        F.col("p.pay_ts").alias("pay_ts"), F.col("r.receipt_ts").alias("receipt_ts"),
        F.col("r.pay_channel").alias("pay_channel"))
    return _run_to_sink(spark, pairs, f"{base}/pairs", f"{base}/checkpoint")


PAYMENT, RECEIPT, SETTLED = range(3)


def reconcile_rule(tolerance_s: int, grace_s: int):
    """The two sides of one transaction, as a rule for :func:`eventlens.streaming.timers.decide_in_time`.

    Rows are (transaction, time, seq, side, order, pay channel). The earliest
    row of each side is kept until ``grace_s`` after its partner is due.
    """
    def decide(rows, now):
        if any(r[3] == SETTLED for r in rows):
            return [], [r for r in rows if r[3] == SETTLED][:1], None
        first = [min((r for r in rows if r[3] == side), key=lambda r: r[1:3], default=None) for side in (PAYMENT, RECEIPT)]
        kept = [r for r in first if r]
        due = max(r[1] for r in kept) + tolerance_s + grace_s
        if now <= due:
            return [], kept, due
        pay, receipt = first
        sides = (pay and pay[4], pay and pay[1], receipt and receipt[5], receipt and receipt[1])
        return [(kept[0][0], *sides)], [(kept[0][0], 0, 0, SETTLED, None, None)], None
    return decide


def reconcile_payments_stream(spark: SparkSession, data_dir: str, tolerance_s: int = 5, grace_s: int = 1800,
                              state_dir: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Payment-receipt reconciliation over both streams, each side waiting for the other.

    Both streams meet in one state per transaction. Once event time has passed
    in both, the transaction is settled: matched, or unmatched on either side.
    If no row comes later than that, the result is that of ``reconcile_payments``.
    """
    base = state_folder(spark, "reconcile_payments_stream", data_dir, state_dir, tolerance_s, grace_s, buckets)
    _use_rocksdb(spark)
    nothing = F.lit(None)
    sides = {
        "payments": payments(read_table_stream(spark, data_dir, "order_events")).select(
            "tx_id", "epoch_s", "seq", F.lit(PAYMENT).alias("side"), "order_id", nothing.cast("string").alias("pay_channel")),
        "receipts": receipts(read_table_stream(spark, data_dir, "receipt_events")).select(
            "tx_id", "epoch_s", "seq", F.lit(RECEIPT).alias("side"), nothing.cast("long").alias("order_id"), "pay_channel")}
    logs = [log_arrivals(rows, f"{base}/{name}", ["seq"], floor_to("seq", SEQ_BLOCK), "epoch_s") for name, rows in sides.items()]
    found = decide_in_time(logs, base, "tx_id",
                           "tx_id string, epoch_s long, seq long, side int, order_id long, pay_channel string",
                           reconcile_rule(tolerance_s, grace_s),
                           "tx_id string, order_id long, pay_s long, pay_channel string, receipt_s long", buckets)
    pay = F.when(F.col("pay_s").isNotNull(), F.struct("order_id", F.col("pay_s").alias("epoch_s")))
    receipt = F.when(F.col("receipt_s").isNotNull(), F.struct("pay_channel", F.col("receipt_s").alias("epoch_s")))
    return reconciled(found.select("tx_id", pay.alias("p"), receipt.alias("r")), tolerance_s)


# ------------------------------------------------------------ ad clicks

_CAP_STATE = "days ARRAY<LONG>, users ARRAY<LONG>, ads ARRAY<LONG>, counts ARRAY<LONG>"
_CAP_OUT = ("seq LONG, user_id LONG, ad_id LONG, province STRING, city STRING, epoch_s LONG, "
            "pos LONG")
_CAP_KEY = ["day_s", "user_id", "ad_id"]


def _cap_fn():
    """Per user bucket: click counts so far per (day, user, ad) in, numbered clicks out.

    Counters of days that the watermark has passed are dropped on each call;
    the whole bucket expires when no click arrives before its last day ends.
    """
    def fn(key, frames, state):
        if state.hasTimedOut:
            state.remove()
            return
        pdf = pd.concat(list(frames), ignore_index=True) \
            .sort_values([*_CAP_KEY, "epoch_s", "seq"], kind="stable").reset_index(drop=True)
        if state.exists:
            days, users, ads, counts = state.get
            seen = pd.DataFrame({"day_s": days, "user_id": users, "ad_id": ads, "seen": counts})
            closed_before = state.getCurrentWatermarkMs() // 1000 - 86400
            seen = seen[seen["day_s"] > closed_before]
        else:
            seen = pd.DataFrame({c: [] for c in [*_CAP_KEY, "seen"]}, dtype="int64")
        before = pdf[_CAP_KEY].merge(seen, on=_CAP_KEY, how="left")["seen"]
        pos = pdf.groupby(_CAP_KEY, sort=False).cumcount() + 1 + before.fillna(0).astype("int64")
        pdf = pdf.assign(pos=pos.to_numpy())
        totals = pdf.groupby(_CAP_KEY, as_index=False)["pos"].max().rename(columns={"pos": "seen"})
        merged = pd.concat([seen, totals]).groupby(_CAP_KEY, as_index=False)["seen"].max()
        state.update(tuple(merged[c].astype("int64").tolist() for c in [*_CAP_KEY, "seen"]))
        state.setTimeoutTimestamp((int(merged["day_s"].max()) + 86400) * 1000)
        yield pdf[["seq", "user_id", "ad_id", "province", "city", "epoch_s", "pos"]]
    return fn


def _capped_click_tables(spark: SparkSession, data_dir: str, cap: int, delay: str,
                         state_dir: str | None = None, buckets: int = 256) -> str:
    """Stream clicks through per-(user, ad, UTC day) counters; keep positions up to cap + 1.

    Users are hashed into ``buckets`` groups, so one state-machine call
    numbers the clicks of many users at once; a day's counters are dropped
    once the watermark passes the day's end. Size ``buckets`` so that one
    bucket holds at most about a hundred thousand live (day, user, ad)
    counters: a bucket's state is read and written whole when it is touched. Writes passing clicks
    and warnings (click number ``cap + 1``) as two tables under the job
    folder; returns the folder.
    """
    base = state_folder(spark, "capped_clicks_stream", data_dir, state_dir, cap, delay, buckets)
    _use_rocksdb(spark)
    clicks = read_table_stream(spark, data_dir, "ad_clicks") \
        .withColumn("day_s", floor_to("epoch_s", 86400)) \
        .withColumn("ts", seconds_ts("epoch_s")).withWatermark("ts", delay)
    numbered = clicks.withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(buckets))) \
        .groupBy("bucket").applyInPandasWithState(
        _cap_fn(), _CAP_OUT, _CAP_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    kept = numbered.where(F.col("pos") <= cap + 1)

    def split(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.where(F.col("pos") <= cap).select(*CLICK_COLUMNS) \
                .write.mode("overwrite").parquet(f"{base}/passing/batch={batch_id}")
            batch.where(F.col("pos") == cap + 1).select(
                "user_id", "ad_id", seconds_ts("epoch_s").alias("ts"), "seq",
                F.lit(f"Click over {cap} times today.").alias("msg")) \
                .write.mode("overwrite").parquet(f"{base}/warnings/batch={batch_id}")
        finally:
            batch.unpersist()

    (kept.writeStream.foreachBatch(split).option("checkpointLocation", f"{base}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return base


def click_blacklist_stream(spark: SparkSession, data_dir: str, cap: int = 100,
                           delay: str = "15 minutes",
        state_dir: str | None = None) -> DataFrame:
    """Click-spam warnings emitted as clicks stream in, one per user, ad and day."""
    base = _capped_click_tables(spark, data_dir, cap, delay, state_dir)
    return spark.read.parquet(f"{base}/warnings").drop("batch")


def ad_clicks_by_province_stream(spark: SparkSession, data_dir: str, cap: int = 100,
                                 delay: str = "15 minutes", size_s: int = HOUR,
                                 slide_s: int = 5,
        state_dir: str | None = None) -> DataFrame:
    """Province counts of the clicks passing the streamed cap (warnings kept as a side table)."""
    base = _capped_click_tables(spark, data_dir, cap, delay, state_dir)
    passing = spark.read.parquet(f"{base}/passing").drop("batch")
    kept = passing.select(ws_trim("province").alias("province"), "epoch_s")
    return sliding_counts(kept, ["province"], "epoch_s", size_s, slide_s)


# ------------------------------------------------------------ landing files

def ingest_landing_csv_runs(spark: SparkSession, data_dir: str,
        state_dir: str | None = None) -> DataFrame:
    """Land newly arrived CSV files into per-kind tables; earlier files are not reloaded."""
    base = state_folder(spark, "ingest_landing_csv", data_dir, state_dir)
    land_new_files(spark, read_table(spark, data_dir, "landing_lines"), base)
    return spark.read.parquet(f"{base}/records").select(*LANDING_OUTPUT)


# ------------------------------------------------------------ DuckDB statements
# DuckDB statements of what the arrival-order jobs return, over the tables
# registered as views under their names. Lateness is decided per record from
# the largest event time of the records that arrived before it.

def _feed_arrivals_sql() -> str:
    from eventlens.plans.ingest import _FEED_SQL
    return _FEED_SQL + """,
arr AS (SELECT *, max(epoch_s) OVER (ORDER BY feed_ts, feed_partition, feed_offset
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
        FROM valid)"""


HOT_ITEMS_STREAM_SQL = _feed_arrivals_sql() + """,
v AS (SELECT item_id, floor(epoch_s / 5)::BIGINT AS p, pm FROM arr WHERE behavior = 'pv'),
w AS (SELECT k, item_id, count(*) AS cnt
      FROM (SELECT item_id, pm, unnest(range(p - 719, p + 1)) AS k FROM v)
      WHERE pm IS NULL OR k * 5 + 3600 > pm GROUP BY k, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY cnt DESC, item_id) AS rank FROM w)
SELECT make_timestamp(k * 5 * 1000000) AS window_start, make_timestamp((k * 5 + 3600) * 1000000) AS window_end,
       item_id, cnt, rank::INTEGER AS rank
FROM r WHERE rank <= 3
"""

PAGE_VIEWS_STREAM_SQL = _feed_arrivals_sql() + """
SELECT make_timestamp((epoch_s - epoch_s % 3600) * 1000000) AS window_start,
       make_timestamp((epoch_s - epoch_s % 3600 + 3600) * 1000000) AS window_end, count(*) AS pv
FROM arr WHERE behavior = 'pv' AND (pm IS NULL OR pm < epoch_s - epoch_s % 3600 + 3600)
GROUP BY 1, 2
"""

UNIQUE_VISITORS_STREAM_SQL = _feed_arrivals_sql() + """
SELECT make_timestamp((epoch_s - epoch_s % 3600) * 1000000) AS window_start,
       make_timestamp((epoch_s - epoch_s % 3600 + 3600) * 1000000) AS window_end, count(DISTINCT user_id) AS uv
FROM arr WHERE behavior = 'pv' AND (pm IS NULL OR pm < epoch_s - epoch_s % 3600 + 3600)
GROUP BY 1, 2
"""

UV_WINDOW_UPSERT_COUNTS_SQL = _feed_arrivals_sql() + """
SELECT make_timestamp((epoch_s - epoch_s % 3600) * 1000000) AS window_start,
       make_timestamp((epoch_s - epoch_s % 3600 + 3600) * 1000000) AS window_end, count(DISTINCT user_id) AS uv
FROM arr WHERE behavior = 'pv' GROUP BY 1, 2
"""

MARKETING_BY_CHANNEL_STREAM_SQL = """
WITH arr AS (SELECT *, max(epoch_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
             FROM marketing_events)
SELECT make_timestamp(k * 10000 * 1000) AS window_start, make_timestamp((k * 10000 + 3600000) * 1000) AS window_end,
       channel, behavior, count(*) AS cnt
FROM (SELECT *, unnest(range(floor(epoch_ms / 10000)::BIGINT - 359, floor(epoch_ms / 10000)::BIGINT + 1)) AS k
      FROM arr WHERE behavior IS DISTINCT FROM 'UNINSTALL')
WHERE pm IS NULL OR k * 10000 + 3600000 > pm
GROUP BY k, channel, behavior
"""


def _log_arrivals_sql() -> str:
    from eventlens.plans.urls import _FIELDS_SQL
    return _FIELDS_SQL + """,
arr AS (SELECT *, epoch(ts)::BIGINT AS epoch_s,
               max(epoch(ts)::BIGINT) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
        FROM req),
w AS (SELECT k, url, count(*) AS cnt
      FROM (SELECT url, pm, unnest(range(floor(epoch_s / 5)::BIGINT - 119, floor(epoch_s / 5)::BIGINT + 1)) AS k FROM arr)
      WHERE pm IS NULL OR k * 5 + 600 + 61 > pm GROUP BY k, url)"""


HOT_URLS_STREAM_SQL = _log_arrivals_sql() + """,
r AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY cnt DESC, url) AS rank FROM w)
SELECT make_timestamp(k * 5 * 1000000) AS window_start, make_timestamp((k * 5 + 600) * 1000000) AS window_end,
       url, cnt, rank::INTEGER AS rank
FROM r WHERE rank <= 5
"""

URL_WINDOW_REVISIONS_SQL = _log_arrivals_sql() + """,
r AS (SELECT url, line_no, pm, unnest(range(floor(epoch_s / 5)::BIGINT - 119, floor(epoch_s / 5)::BIGINT + 1)) AS k FROM arr),
t AS (SELECT k, url, line_no, coalesce(pm >= k * 5 + 601, false) AS late FROM r
      WHERE pm IS NULL OR pm < k * 5 + 661)
SELECT make_timestamp(k * 5 * 1000000) AS window_start, make_timestamp((k * 5 + 600) * 1000000) AS window_end,
       url, cnt, line_no
FROM (SELECT k, url, count(*) AS cnt, NULL::BIGINT AS line_no FROM t WHERE NOT late GROUP BY k, url
      UNION ALL
      SELECT k, url, (SELECT count(*) FROM t o WHERE o.k = t.k AND o.url = t.url AND NOT o.late)
                     + row_number() OVER (PARTITION BY k, url ORDER BY line_no), line_no FROM t WHERE late)
"""

ITEM_WINDOW_COUNTS_STREAM_SQL = _feed_arrivals_sql() + """,
v AS (SELECT item_id, floor(epoch_s / 5)::BIGINT AS p, pm FROM arr WHERE behavior = 'pv')
SELECT make_timestamp(k * 5 * 1000000) AS window_start, make_timestamp((k * 5 + 3600) * 1000000) AS window_end,
       item_id, count(*) AS cnt
FROM (SELECT item_id, pm, unnest(range(p - 719, p + 1)) AS k FROM v)
WHERE pm IS NULL OR k * 5 + 3600 > pm GROUP BY k, item_id
"""

MARKETING_TOTAL_STREAM_SQL = f"""
SELECT window_start, window_end, 'app marketing' AS channel, 'total' AS behavior, sum(cnt)::BIGINT AS cnt
FROM ({MARKETING_BY_CHANNEL_STREAM_SQL}) GROUP BY window_start, window_end
"""

URL_WINDOW_COUNTS_LATE_SQL = _log_arrivals_sql() + """
SELECT make_timestamp(k * 5 * 1000000) AS window_start, make_timestamp((k * 5 + 600) * 1000000) AS window_end,
       url, cnt
FROM w
"""

LOGIN_FAIL_PATTERN_STREAM_SQL = """
WITH arr AS (SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
             FROM login_events),
t AS (SELECT seq, user_id, epoch_s, trim(event_type, ' \t\n\r') AS kind FROM arr
      WHERE pm IS NULL OR epoch_s > pm - 2),
p AS (SELECT *, lag(seq) OVER w AS pseq, lag(epoch_s) OVER w AS pe, lag(kind) OVER w AS pk
      FROM t WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq))
SELECT user_id, pseq AS first_seq, seq AS last_seq, make_timestamp(pe * 1000000) AS first_fail_ts,
       make_timestamp(epoch_s * 1000000) AS last_fail_ts, 'login fail!' AS msg
FROM p WHERE kind = 'fail' AND pk = 'fail' AND epoch_s - pe < 2
"""

ORDER_TIMEOUT_STREAM_SQL = """
WITH arr AS (SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
             FROM order_events),
o AS (SELECT seq, order_id, epoch_s, trim(event_type, ' \t\n\r') AS kind FROM arr WHERE pm IS NULL OR epoch_s >= pm),
x AS (
  SELECT c.order_id, c.seq AS create_seq, c.epoch_s AS ce,
         (SELECT min({'e': p.epoch_s, 's': p.seq}) FROM o p
          WHERE p.order_id = c.order_id AND p.kind = 'pay'
            AND (p.epoch_s > c.epoch_s OR (p.epoch_s = c.epoch_s AND p.seq > c.seq))) AS np
  FROM o c WHERE c.kind = 'create'
)
SELECT order_id, create_seq, make_timestamp(ce * 1000000) AS create_ts,
       CASE WHEN np.e - ce < 900 THEN make_timestamp(np.e * 1000000) END AS pay_ts,
       CASE WHEN np.e - ce < 900 THEN 'payed successfully' ELSE 'timeout' END AS status
FROM x
"""

LOGIN_FAIL_BURST_STREAM_SQL = f"""
WITH login_events AS (
  SELECT * EXCLUDE (pm) FROM (
    SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM login_events)
  WHERE pm IS NULL OR epoch_s > pm - 5)
FROM ({LOGIN_FAIL_BURST_SQL})
"""

ORDER_DEADLINE_CHECK_STREAM_SQL = """
WITH arr AS (SELECT seq, order_id, epoch_s, trim(event_type, ' \t\n\r') AS kind,
                    max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
             FROM order_events),
c AS (SELECT order_id, min(seq) AS cs, arg_min(epoch_s, seq) AS c FROM arr WHERE kind = 'create' GROUP BY order_id),
d AS (SELECT c.order_id, c, min(a.epoch_s) AS p
      FROM c LEFT JOIN arr a ON a.order_id = c.order_id AND a.kind = 'pay' AND (a.seq < cs OR a.pm <= c + 900) GROUP BY 1, 2)
SELECT order_id, make_timestamp(c * 1000000) AS create_ts, make_timestamp((c + 900) * 1000000) AS decided_at,
       CASE WHEN p <= c + 900 THEN make_timestamp(p * 1000000) END AS pay_ts,
       CASE WHEN p <= c + 900 THEN 'order payed successfully' ELSE 'order timeout' END AS status
FROM d WHERE p IS NULL OR p >= c
"""
