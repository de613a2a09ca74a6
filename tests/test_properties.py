"""Property tests on generated inputs: the sliding-window operators against brute force."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.operators.sliding import first_open_window, sliding_counts, sliding_top_n
from eventlens.operators.sequence import adjacent_events, with_previous, with_running_max

events = st.lists(st.tuples(st.integers(0, 4), st.integers(0, 200)), min_size=1, max_size=60)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def brute_counts(rows, size, slide, floors=None):
    out = Counter()
    for i, (key, t) in enumerate(rows):
        k = t // slide
        while k * slide + size > t:
            if k * slide <= t and (floors is None or floors[i] is None or k * slide + size > floors[i]):
                out[(k * slide, key)] += 1
            k -= 1
    return out


@SETTINGS
@given(rows=events, slide=st.sampled_from([1, 5, 10]), mult=st.integers(1, 6))
def test_sliding_counts_equal_brute_force(spark, rows, slide, mult):
    size = slide * mult
    df = spark.createDataFrame(rows, "key INT, t BIGINT")
    got = Counter({(r.s, r.key): r.cnt for r in sliding_counts(df, ["key"], "t", size, slide)
                   .select(F.unix_seconds("window_start").alias("s"), "key", "cnt").collect()})
    assert got == brute_counts(rows, size, slide)


@SETTINGS
@given(rows=events, slide=st.sampled_from([1, 5]), mult=st.integers(1, 6), n=st.integers(1, 3))
def test_sliding_top_n_equal_brute_force(spark, rows, slide, mult, n):
    size = slide * mult
    df = spark.createDataFrame(rows, "key INT, t BIGINT")
    got = sorted((r.s, r.rank, r.key, r.cnt) for r in sliding_top_n(df, "key", "t", size, slide, n)
                 .select(F.unix_seconds("window_start").alias("s"), "rank", "key", "cnt").collect())
    by_window = {}
    for (s, key), c in brute_counts(rows, size, slide).items():
        by_window.setdefault(s, []).append((-c, key))
    expected = sorted((s, i + 1, key, -negc) for s, lst in by_window.items()
                      for i, (negc, key) in enumerate(sorted(lst)[:n]))
    assert got == expected


@SETTINGS
@given(rows=events, mult=st.integers(1, 6))
def test_window_floor_leaves_out_closed_windows(spark, rows, mult):
    slide, size = 5, 5 * mult
    seq_rows = [(i, key, t) for i, (key, t) in enumerate(rows)]
    floors, m = [], None
    for _, _, t in seq_rows:
        floors.append(m)
        m = t if m is None else max(m, t)
    df = spark.createDataFrame([(i, k, t, f) for (i, k, t), f in zip(seq_rows, floors)],
                               "seq BIGINT, key INT, t BIGINT, prior BIGINT")
    got = Counter({(r.s, r.key): r.cnt for r in sliding_counts(
        df, ["key"], "t", size, slide, min_window=first_open_window("prior", size, slide))
        .select(F.unix_seconds("window_start").alias("s"), "key", "cnt").collect()})
    assert got == brute_counts(rows, size, slide, floors)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 50)), min_size=1, max_size=50),
       block=st.sampled_from([1, 3, 1000]))
def test_blocked_previous_row_and_running_max(spark, rows, block):
    data = [(i, k, t) for i, (k, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq BIGINT, key INT, t BIGINT")
    blk = (F.col("seq") / F.lit(block)).cast("long")
    prev = {r.seq: r.prev_t for r in with_previous(df, ["key"], ["seq"], blk, ["t"]).collect()}
    run = {r.seq: r.m for r in with_running_max(df, ["key"], ["seq"], blk, F.col("t"), "m",
                                                 inclusive=False).collect()}
    last, best = {}, {}
    for i, k, t in data:
        assert prev[i] == last.get(k)
        assert run[i] == best.get(k)
        last[k] = t
        best[k] = t if k not in best else max(best[k], t)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 1), st.sampled_from("aab"), st.integers(0, 40)), min_size=1, max_size=60),
       steps=st.sampled_from(["a", "aa", "aba", "aab"]), within=st.integers(1, 6), block=st.sampled_from([6, 10, 60]))
def test_adjacent_events_equal_a_walk(spark, rows, steps, within, block):
    """Runs of one to three adjacent rows, whatever edges of blocks they cross."""
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "seq BIGINT, key INT, kind STRING, t BIGINT")
    wanted = [lambda row, kind=kind: row["kind"] == kind for kind in steps]
    found = sorted(tuple(r[i].seq for i in range(len(steps)))
                   for r in adjacent_events(df, ["key"], "t", "seq", wanted, within, block).collect())
    expected = []
    for key in (0, 1):
        own = sorted((t, i, kind) for i, (k, kind, t) in enumerate(rows) if k == key)
        for run in zip(*[own[i:] for i in range(len(steps))]):
            if "".join(r[2] for r in run) == steps and run[-1][0] - run[0][0] < within:
                expected.append(tuple(r[1] for r in run))
    assert found == sorted(expected)


def brute_bursts(rows, threshold=2, span=2):
    """The span state machine walked row by row, per user, in (time, seq) order."""
    out = []
    by_user = {}
    for seq, (user, kind, t) in enumerate(rows):
        by_user.setdefault(user, []).append((t, seq, kind))
    for user, events in by_user.items():
        open_, t0, cnt, last = False, 0, 0, 0
        for t, _, kind in sorted(events):
            if open_ and t > t0 + span:
                if cnt >= threshold:
                    out.append((user, t0, last, cnt))
                open_ = False
            if open_:
                if kind == "fail":
                    cnt, last = cnt + 1, t
                else:
                    open_ = False
            elif kind == "fail":
                open_, t0, cnt, last = True, t, 1, t
        if open_ and cnt >= threshold:
            out.append((user, t0, last, cnt))
    return sorted(out)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 2), st.sampled_from(["fail", "fail", "success", "FAIL"]),
                               st.integers(0, 30)), min_size=1, max_size=60),
       block=st.sampled_from([3, 5, 600]))
def test_failure_bursts_equal_state_machine(spark, rows, block):
    from eventlens.plans.logins import failure_bursts

    df = spark.createDataFrame([(i, u, "10.0.0.1", k, t) for i, (u, k, t) in enumerate(rows)],
                               "seq BIGINT, user_id BIGINT, ip STRING, event_type STRING, epoch_s BIGINT")
    got = sorted((r.user_id, int(r.first_fail_ts.timestamp()), int(r.last_fail_ts.timestamp()), r.fail_count)
                 for r in failure_bursts(df, block_s=block).collect())
    assert got == brute_bursts(rows)
