"""Login-failure detection.

``event_type`` is trimmed of white space and compared with case, so only
``fail`` is a failure and only ``success`` a success. Two orders are used:
arrival order (``seq``) for the live check, and event-time order
(``epoch_s`` then ``seq``) for the pattern and burst checks. All of them cut a
user's events into blocks, so a user with a huge share of the events is still
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import SECONDS_PER_HOUR, floor_to, hour_bounds, ratio, seconds_ts, ws_trim
from eventlens.operators.sequence import adjacent_events, overlapping_blocks, with_previous
from eventlens.sources.tables import read_table

SEQ_BLOCK = 1 << 16
BURST_BLOCK_S = 600
ALERT_COLUMNS = ["user_id", "first_seq", "last_seq", "first_fail_ts", "last_fail_ts", "msg"]


def _typed(logins: DataFrame) -> DataFrame:
    return logins.select("seq", "user_id", "epoch_s", ws_trim("event_type").alias("kind"))


def consecutive_failures(logins: DataFrame, within_s: int = 2,
                         msg: str = "login fail in 2 seconds.") -> DataFrame:
    """Fail directly after a fail of the same user in arrival order, stamped < prev + 2 s.

    There is no lower bound: an older failure arriving later alerts too.
    """
    t = _typed(logins)
    prev = with_previous(t, ["user_id"], ["seq"], floor_to("seq", SEQ_BLOCK),
                         ["seq", "epoch_s", "kind"])
    hit = prev.where((F.col("kind") == "fail") & (F.col("prev_kind") == "fail")
                     & (F.col("epoch_s") < F.col("prev_epoch_s") + F.lit(within_s)))
    return hit.select("user_id", F.col("prev_seq").alias("first_seq"), F.col("seq").alias("last_seq"),
                      seconds_ts("prev_epoch_s").alias("first_fail_ts"),
                      seconds_ts("epoch_s").alias("last_fail_ts"), F.lit(msg).alias("msg"))


def login_fail_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive-failure alerts in arrival order."""
    return consecutive_failures(read_table(spark, data_dir, "login_events"))


_TYPED_SQL = "SELECT seq, user_id, epoch_s, trim(event_type, ' \t\n\r') AS kind FROM login_events"

LOGIN_FAIL_CONSECUTIVE_SQL = f"""
WITH t AS ({_TYPED_SQL}),
p AS (SELECT *, lag(seq) OVER w AS pseq, lag(epoch_s) OVER w AS pe, lag(kind) OVER w AS pk
      FROM t WINDOW w AS (PARTITION BY user_id ORDER BY seq))
SELECT user_id, pseq AS first_seq, seq AS last_seq, make_timestamp(pe * 1000000) AS first_fail_ts,
       make_timestamp(epoch_s * 1000000) AS last_fail_ts, 'login fail in 2 seconds.' AS msg
FROM p WHERE kind = 'fail' AND pk = 'fail' AND epoch_s < pe + 2
"""


def adjacent_failures(logins: DataFrame, within_s: int = 2, msg: str = "login fail!") -> DataFrame:
    """Two strictly adjacent failures of a user in (epoch_s, seq) order, < 2 s apart."""
    failed = [lambda row: row["kind"] == "fail"] * 2
    pairs = adjacent_events(_typed(logins), ["user_id"], "epoch_s", "seq", failed, within_s)
    return pairs.select("step_2.user_id", F.col("step_1.seq").alias("first_seq"), F.col("step_2.seq").alias("last_seq"),
                        seconds_ts("step_1.epoch_s").alias("first_fail_ts"),
                        seconds_ts("step_2.epoch_s").alias("last_fail_ts"), F.lit(msg).alias("msg"))


def login_fail_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent-failure pattern alerts in event-time order."""
    return adjacent_failures(read_table(spark, data_dir, "login_events"))


LOGIN_FAIL_PATTERN_SQL = f"""
WITH t AS ({_TYPED_SQL}),
p AS (SELECT *, lag(seq) OVER w AS pseq, lag(epoch_s) OVER w AS pe, lag(kind) OVER w AS pk
      FROM t WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq))
SELECT user_id, pseq AS first_seq, seq AS last_seq, make_timestamp(pe * 1000000) AS first_fail_ts,
       make_timestamp(epoch_s * 1000000) AS last_fail_ts, 'login fail!' AS msg
FROM p WHERE kind = 'fail' AND pk = 'fail' AND epoch_s - pe < 2
"""


def burst_message(count: str) -> Column:
    return F.concat(F.lit("login fail in 2 seconds for "), F.col(count).cast("string"), F.lit(" times.")).alias("msg")


def _seconds(logins: DataFrame) -> DataFrame:
    """What a user's second does to a span: failures before the first other event, whether there is one, failures after the last."""
    second = Window.partitionBy("user_id", "epoch_s")
    other = F.when(F.coalesce(F.col("kind") != "fail", F.lit(True)), F.col("seq"))
    edges = _typed(logins).withColumns({"first": F.min(other).over(second), "last": F.max(other).over(second)})
    failed = F.col("kind") == "fail"
    return edges.groupBy("user_id", "epoch_s").agg(
        F.count_if(failed & (F.col("first").isNull() | (F.col("seq") < F.col("first")))).alias("before"),
        F.first("first").isNotNull().alias("cut"), F.count_if(failed & (F.col("seq") > F.col("last"))).alias("after"))


def _span_after(seconds: Column, start: Column, span_s: int) -> Column:
    """Start of the span that is open after ``seconds`` if the one from ``start`` (or none) is open before."""
    def step(start, second):
        start = F.when(second["epoch_s"] <= start + F.lit(span_s), start)
        start = F.when(second["before"] > 0, F.coalesce(start, second["epoch_s"])).otherwise(start)
        start = F.when(~second["cut"], start)
        return F.when(second["after"] > 0, F.coalesce(start, second["epoch_s"])).otherwise(start)
    return F.aggregate(seconds, start.cast("long"), step)


def _spans(seconds: Column, start: Column, block: Column, span_s: int) -> Column:
    """All spans of ``seconds`` with their failures, last failure and whether another event cancelled them.

    Cancelled spans are left out unless they began before ``block``.
    """
    span = "struct<start:bigint,failures:bigint,last:bigint,cancelled:boolean>"
    nothing = F.lit(None).cast("long")

    def state(start, failures, last, spans):
        return F.struct(start.alias("start"), failures.alias("failures"), last.alias("last"), spans.alias("spans"))

    def ended(s, cancelled):
        one = F.array(F.struct(s["start"].alias("start"), s["failures"].alias("failures"), s["last"].alias("last"),
                               F.lit(cancelled).alias("cancelled")))
        return F.concat(s["spans"], one)

    def failing(s, count, time):
        opens = s["start"].isNull()
        return (F.when(count == 0, s).otherwise(state(
            F.coalesce(s["start"], time), F.when(opens, count).otherwise(s["failures"] + count), time, s["spans"])))

    def step(s, second):
        time = second["epoch_s"]
        s = F.when(time > s["start"] + F.lit(span_s), state(nothing, F.lit(0).cast("long"), nothing, ended(s, False))).otherwise(s)
        s = failing(s, second["before"], time)
        s = F.when(second["cut"], state(nothing, F.lit(0).cast("long"), nothing,
                                        F.when(s["start"] < block, ended(s, True)).otherwise(s["spans"]))).otherwise(s)
        return failing(s, second["after"], time)

    begin = state(start.cast("long"), F.lit(0).cast("long"), nothing, F.array().cast(f"array<{span}>"))
    return F.aggregate(seconds, begin, step, lambda s: F.when(s["start"].isNotNull(), ended(s, False)).otherwise(s["spans"]))


def failure_bursts(logins: DataFrame, threshold: int = 2, span_s: int = 2, block_s: int = BURST_BLOCK_S) -> DataFrame:
    """Failure spans of ``span_s`` seconds opened by a failure, cancelled by any other event.

    Where a span starts depends on the one before it, back to the beginning
    of an attack. So a user's events are first counted per second and put in
    blocks of ``block_s`` seconds. For each second in which a span could have begun
    just before a block, the block tells where the span open at its end began.
    Few blocks end in an open span; these are chained, which gives every block
    its true beginning. Then all blocks find their spans side by side, and the
    two parts of a span across an edge are added up. No list grows with the
    length or the rate of an attack, but for one number per block of it.
    """
    size = max(block_s, span_s + 1)
    seconds = _seconds(logins).groupBy("user_id", floor_to("epoch_s", size).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("epoch_s", "before", "cut", "after"))).alias("seconds"))
    end = F.col("block") + F.lit(size)
    starts = [F.lit(None), *[F.col("block") - F.lit(i) for i in range(1, span_s + 1)]]
    open_ = F.array(*[F.when(s >= end - F.lit(span_s), s)
                      for s in (_span_after(F.col("seconds"), start, span_s) for start in starts)])
    # open spans at the end of each block, by how the block began: without one, or with one begun 1, 2, ... seconds before
    links = seconds.select("user_id", "block", open_.alias("open")).where(F.exists("open", lambda s: s.isNotNull()))

    def chain(found, link):
        last = F.try_element_at(found, F.lit(-1))
        begun = F.when(last["block"] == link["block"], link["block"] - last["start"]).otherwise(F.lit(0))
        start = F.element_at(link["open"], (F.coalesce(begun, F.lit(0)) + F.lit(1)).cast("int"))
        return F.concat(found, F.array(F.struct((link["block"] + F.lit(size)).alias("block"), start.alias("start"))))

    begun = links.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("block", "open"))).alias("links")).select(
        "user_id", F.inline(F.aggregate("links", F.array().cast("array<struct<block:bigint,start:bigint>>"), chain))) \
        .where("start IS NOT NULL")
    found = seconds.join(begun, ["user_id", "block"], "left").select(
        "user_id", "block", F.inline(_spans(F.col("seconds"), F.col("start"), F.col("block"), span_s)))
    whole = found.groupBy("user_id", F.col("start")).agg(
        F.sum("failures").alias("failures"), F.max("last").alias("last"), F.max("cancelled").alias("cancelled"))
    return whole.where(~F.col("cancelled") & (F.col("failures") >= threshold)).select(
        "user_id", seconds_ts("start").alias("first_fail_ts"), seconds_ts("last").alias("last_fail_ts"),
        F.col("failures").alias("fail_count"), burst_message("failures"))


def login_fail_burst(spark: SparkSession, data_dir: str, threshold: int = 2, span_s: int = 2) -> DataFrame:
    """Alerts for at least ``threshold`` failures in a span opened by a failure."""
    return failure_bursts(read_table(spark, data_dir, "login_events"), threshold, span_s)


LOGIN_FAIL_BURST_SQL = f"""
WITH RECURSIVE t AS (
  SELECT user_id, epoch_s, kind = 'fail' AS f,
         row_number() OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS i
  FROM ({_TYPED_SQL})
), walk(user_id, i, open, t0, cnt, last, alert) AS (
  SELECT user_id, i, f, epoch_s, 1::BIGINT, epoch_s, NULL::STRUCT(t0 BIGINT, last BIGINT, cnt BIGINT)
  FROM t WHERE i = 1
  UNION ALL
  SELECT w.user_id, t.i,
         t.f,
         CASE WHEN w.open AND t.epoch_s <= w.t0 + 2 THEN w.t0 ELSE t.epoch_s END,
         CASE WHEN w.open AND t.epoch_s <= w.t0 + 2 THEN w.cnt + 1 ELSE 1 END,
         t.epoch_s,
         CASE WHEN w.open AND t.epoch_s > w.t0 + 2 AND w.cnt >= 2
              THEN {{'t0': w.t0, 'last': w.last, 'cnt': w.cnt}} END
  FROM walk w JOIN t ON t.user_id = w.user_id AND t.i = w.i + 1
)
SELECT w.user_id, make_timestamp(a.t0 * 1000000) AS first_fail_ts,
       make_timestamp(a.last * 1000000) AS last_fail_ts, a.cnt AS fail_count,
       'login fail in 2 seconds for ' || a.cnt || ' times.' AS msg
FROM (SELECT user_id, alert AS a FROM walk WHERE alert IS NOT NULL
      UNION ALL
      SELECT w.user_id, {{'t0': w.t0, 'last': w.last, 'cnt': w.cnt}} FROM walk w
      WHERE w.open AND w.cnt >= 2 AND w.i = (SELECT max(i) FROM t WHERE t.user_id = w.user_id)) w(user_id, a)
"""


def login_fail_by_ip(spark: SparkSession, data_dir: str, threshold: int = 5, window_s: int = 60) -> DataFrame:
    """Addresses with at least ``threshold`` failures in a one-minute window."""
    e = read_table(spark, data_dir, "login_events")
    fails = e.where((ws_trim("event_type") == "fail") & F.col("ip").isNotNull())
    start = floor_to("epoch_s", window_s)
    agg = fails.groupBy(ws_trim("ip").alias("ip"), start.alias("_ws")).agg(
        F.count(F.lit(1)).alias("failures"), F.countDistinct("user_id").alias("users"))
    return agg.where(F.col("failures") >= threshold).select(
        "ip", seconds_ts("_ws").alias("window_start"),
        seconds_ts(F.col("_ws") + F.lit(window_s)).alias("window_end"), "failures", "users")


LOGIN_FAIL_BY_IP_SQL = """
SELECT trim(ip, ' \t\n\r') AS ip, make_timestamp((epoch_s - epoch_s % 60) * 1000000) AS window_start,
       make_timestamp((epoch_s - epoch_s % 60 + 60) * 1000000) AS window_end,
       count(*) AS failures, count(DISTINCT user_id) AS users
FROM login_events WHERE trim(event_type, ' \t\n\r') = 'fail' AND ip IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 5
"""


def login_success_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, successes, failures, other outcomes and failure rate per clock hour."""
    e = read_table(spark, data_dir, "login_events")
    kind = ws_trim("event_type")
    start, end = hour_bounds("epoch_s")
    agg = e.select(start, end, kind.alias("k")).groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("k") == "success", 1)).alias("successes"),
        F.count(F.when(F.col("k") == "fail", 1)).alias("failures"))
    return agg.select("window_start", "window_end", "attempts", "successes", "failures",
                      (F.col("attempts") - F.col("successes") - F.col("failures")).alias("others"),
                      ratio("failures", F.col("successes") + F.col("failures")).alias("fail_rate"))


LOGIN_SUCCESS_RATE_HOURLY_SQL = """
SELECT make_timestamp((epoch_s - epoch_s % 3600) * 1000000) AS window_start,
       make_timestamp((epoch_s - epoch_s % 3600 + 3600) * 1000000) AS window_end,
       count(*) AS attempts,
       count(*) FILTER (WHERE trim(event_type, ' \t\n\r') = 'success') AS successes,
       count(*) FILTER (WHERE trim(event_type, ' \t\n\r') = 'fail') AS failures,
       count(*) FILTER (WHERE trim(event_type, ' \t\n\r') NOT IN ('success', 'fail')) AS others,
       CASE WHEN count(*) FILTER (WHERE trim(event_type, ' \t\n\r') IN ('success', 'fail')) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE trim(event_type, ' \t\n\r') = 'fail'))::DOUBLE
                 / count(*) FILTER (WHERE trim(event_type, ' \t\n\r') IN ('success', 'fail')) END AS fail_rate
FROM login_events GROUP BY 1, 2
"""


def suspicious_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who trip the login pattern and get a click warning on the same UTC day."""
    from eventlens.plans.ads import click_blacklist

    logins = login_fail_pattern(spark, data_dir).groupBy(
        "user_id", F.to_date("last_fail_ts").alias("day")).agg(F.count(F.lit(1)).alias("login_alerts"))
    clicks = click_blacklist(spark, data_dir).groupBy(
        "user_id", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("click_warnings"))
    return logins.join(clicks, ["user_id", "day"]).select("user_id", "day", "login_alerts", "click_warnings")


def _suspicious_sql() -> str:
    from eventlens.plans.ads import CLICK_BLACKLIST_SQL
    return f"""
WITH la AS ({LOGIN_FAIL_PATTERN_SQL}), cw AS ({CLICK_BLACKLIST_SQL}),
l AS (SELECT user_id, last_fail_ts::DATE AS day, count(*) AS login_alerts FROM la GROUP BY 1, 2),
c AS (SELECT user_id, ts::DATE AS day, count(*) AS click_warnings FROM cw GROUP BY 1, 2)
SELECT user_id, day, login_alerts, click_warnings FROM l JOIN c USING (user_id, day)
"""


SUSPICIOUS_USERS_DAILY_SQL = _suspicious_sql()


def takeovers(logins: DataFrame, failures: int = 2, within_s: int = 600) -> DataFrame:
    """Successes right after repeated failures, from an address the user never logged in from before.

    Only the unbroken run of failures directly before the success counts, as
    far as it lies within ``within_s`` seconds. Time is cut into blocks that
    overlap by as much, so each run is found in one block.
    """
    rows = logins.select("seq", "user_id", "epoch_s", ws_trim("ip").alias("ip"), ws_trim("event_type").alias("kind"))
    order = Window.partitionBy("user_id", "block").orderBy("epoch_s", "seq")
    failed = F.coalesce(F.col("kind") == "fail", F.lit(False))
    runs = overlapping_blocks(rows, "epoch_s", max(SECONDS_PER_HOUR, within_s), before=within_s).withColumn(
        "run", F.count_if(~failed).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.when(failed, 0).otherwise(1))
    won = F.when(F.col("inside") & (F.col("kind") == "success"), F.struct("epoch_s", "seq", "ip"))
    ended = runs.withColumn("won", F.max(won).over(Window.partitionBy("user_id", "block", "run")))
    kept = ended.where(failed & (F.col("epoch_s") >= F.col("won.epoch_s") - F.lit(within_s)) & F.col("won.ip").isNotNull())
    guessed = (kept.groupBy("user_id", "block", "run").agg(
        F.first("won").alias("won"), F.min("epoch_s").alias("first_fail"), F.count("*").alias("fail_count"))
        .where(F.col("fail_count") >= failures).select("user_id", "won.*", "first_fail", "fail_count"))
    first = (rows.where("kind = 'success' AND ip IS NOT NULL").groupBy("user_id", "ip")
             .agg(F.min(F.struct("epoch_s", "seq")).alias("first")).select("user_id", "ip", "first.*"))
    return guessed.join(first, ["user_id", "ip", "epoch_s", "seq"]).select(
        "seq", "user_id", "ip", seconds_ts("epoch_s").alias("success_ts"), seconds_ts("first_fail").alias("first_fail_ts"), "fail_count")


def login_takeover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins that look like a guessed password."""
    return takeovers(read_table(spark, data_dir, "login_events"))


LOGIN_TAKEOVER_ALERTS_SQL = """
WITH t AS (SELECT seq, user_id, epoch_s, trim(ip, ' \t\n\r') AS ip, coalesce(trim(event_type, ' \t\n\r'), '') AS kind FROM login_events),
r AS (SELECT *, coalesce(sum(CASE WHEN kind <> 'fail' THEN 1 ELSE 0 END)
                         OVER (PARTITION BY user_id ORDER BY epoch_s, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run FROM t),
s AS (SELECT *, row_number() OVER (PARTITION BY user_id, ip ORDER BY epoch_s, seq) AS nth FROM r WHERE kind = 'success')
SELECT s.seq, s.user_id, s.ip, make_timestamp(s.epoch_s * 1000000) AS success_ts,
       make_timestamp(min(f.epoch_s) * 1000000) AS first_fail_ts, count(*) AS fail_count
FROM s JOIN r f ON f.user_id = s.user_id AND f.run = s.run AND f.kind = 'fail' AND f.epoch_s >= s.epoch_s - 600
WHERE s.nth = 1 AND s.ip IS NOT NULL GROUP BY s.seq, s.user_id, s.ip, s.epoch_s HAVING count(*) >= 2
"""
