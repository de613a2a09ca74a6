"""Approximate jobs against exact counts, and the incrementally merged order table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from eventlens.plans import marketing, orders, traffic


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_error(spark, folder):
    d = f"{data_root()}/{folder}"
    pairs = [
        (traffic.unique_visitors_approx(spark, d), "uv_approx", traffic.unique_visitors(spark, d), "uv",
         ["window_start"]),
        (marketing.marketing_daily_users_approx(spark, d), "users_approx",
         marketing.marketing_daily_users(spark, d), "users", ["day", "channel"]),
    ]
    for approx, a_col, exact, e_col, keys in pairs:
        joined = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in keys]).select(a_col, e_col).collect()
        assert len(joined) == exact.count() == approx.count()
        loose = sum(abs(r[0] - r[1]) > max(1, 0.05 * r[1]) for r in joined)
        assert loose <= 0.01 * len(joined)
        assert all(abs(r[0] - r[1]) <= 0.10 * r[1] + 1 for r in joined)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delay_quantiles_rank_error(spark, folder):
    d = f"{data_root()}/{folder}"
    events = spark.read.parquet(f"{d}/order_events.parquet")
    m = orders.earliest_create_and_pay(events).where("p >= c")
    delays = {}
    for r in m.select(F.to_date(F.timestamp_seconds("c")).alias("day"), (F.col("p") - F.col("c")).alias("d")).collect():
        delays.setdefault(r.day, []).append(r.d)
    for r in orders.order_payment_delay_quantiles_approx(spark, d).collect():
        ds = delays[r.day]
        n = len(ds)
        assert r.n == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in ds
            assert sum(x < v for x in ds) <= (q + 0.01) * n
            assert sum(x <= v for x in ds) >= (q - 0.01) * n


def test_order_merge_equals_status_and_is_idempotent(spark, state_dir):
    d = f"{data_root()}/sf0.001"
    events = spark.read.parquet(f"{d}/order_events.parquet")
    table = f"{state_dir}/orders"
    # increments by seq range, merged out of order, one of them twice
    bounds = events.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // 3 + 1
    parts = [(f"seq-{i}", events.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step)))
             for i in range(3)]
    for inc_id, inc in [parts[2], parts[0], parts[1]]:
        assert orders.merge_order_increment(spark, inc, table, inc_id)
    assert not orders.merge_order_increment(spark, parts[0][1], table, parts[0][0])
    merged = orders.read_order_status_table(spark, table).drop("updated_at")
    expected = orders.order_payment_status(spark, d)
    assert merged.count() == expected.count()
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0


def test_order_merge_job_resumes(spark, state_dir):
    d = f"{data_root()}/sf0.001"
    first = orders.order_status_merge(spark, d, table_dir=state_dir).drop("updated_at")
    again = orders.order_status_merge(spark, d, table_dir=state_dir)
    assert again.select("updated_at").distinct().count() >= 1
    assert first.exceptAll(again.drop("updated_at")).count() == 0
    assert first.exceptAll(orders.order_payment_status(spark, d)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quarantines_complete_the_inputs(spark, folder):
    from eventlens.plans import ingest, urls

    d = f"{data_root()}/{folder}"
    feed = spark.read.parquet(f"{d}/behavior_feed.parquet")
    distinct = feed.select("topic", "feed_partition", "feed_offset").distinct().count()
    good = ingest.ingest_behavior_feed(spark, d).count()
    bad = ingest.behavior_feed_quarantine(spark, d)
    assert good + bad.count() == distinct
    assert bad.where("reason IS NULL").count() == 0
    lines = spark.read.parquet(f"{d}/landing_lines.parquet").count()
    assert ingest.ingest_landing_csv(spark, d).count() + ingest.landing_quarantine(spark, d).count() == lines
    log = spark.read.parquet(f"{d}/access_log.parquet").count()
    assert urls.ingest_access_log(spark, d).count() + urls.access_log_rejects(spark, d).count() == log


def test_landing_skips_landed_files_and_never_duplicates(spark, tmp_path):
    import shutil

    from eventlens.plans import ingest

    d = f"{data_root()}/sf0.001"
    lines = spark.read.parquet(f"{d}/landing_lines.parquet")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    first = lines.where(F.col("file_name").isin(names[: len(names) // 2]))
    out = str(tmp_path / "landing")
    assert ingest.land_new_files(spark, first, out) == len(names) // 2
    # a run that wrote its records but stopped before recording the landed files
    shutil.rmtree(f"{out}/_files")
    assert ingest.land_new_files(spark, lines, out) == len(names)
    assert ingest.land_new_files(spark, lines, out) == 0
    landed = spark.read.parquet(f"{out}/records").select(*ingest.LANDING_OUTPUT)
    expected = ingest.parse_landing(lines)
    assert landed.count() == expected.count()
    assert landed.exceptAll(expected).count() == 0


def test_side_outputs(spark, tmp_path):
    from eventlens.plans import ads, payments
    from eventlens.sources.sinks import write_outputs

    d = f"{data_root()}/sf0.001"
    out = str(tmp_path / "ads")
    ads.write_province_counts(spark, d, out)
    assert spark.read.parquet(f"{out}/warnings").count() == ads.click_blacklist(spark, d).count()
    status = orders.order_payment_status(spark, d)
    orders.write_paid_and_timeouts(status, str(tmp_path / "orders"))
    paid = spark.read.parquet(str(tmp_path / "orders" / "paid"))
    rest = spark.read.parquet(str(tmp_path / "orders" / "timeout"))
    assert paid.where("status <> 'payed successfully'").count() == 0
    assert paid.count() + rest.count() == status.count()
    rec = payments.reconcile_payments(spark, d)
    write_outputs(rec, str(tmp_path / "rec"))
    for s in ("matched", "unmatched_pay", "unmatched_receipt"):
        part = spark.read.parquet(str(tmp_path / "rec" / f"status={s}"))
        assert part.count() == rec.where(F.col("status") == s).count()
