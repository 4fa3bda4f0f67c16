"""Streaming jobs and keyed upserts: results equal the batch answers and survive restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.plans import trading
from tessera.sources import read_table
from tessera.sources.tables import SCHEMAS
from tessera.streaming import jobs as J
from tessera.streaming.upsert import merge_batch, read_merged


def _land(spark, df, folder, parts):
    """Write ``df`` as ``parts`` separate delivery files, one folder per delivery."""
    df = df.withColumn("__p", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        df.where(F.col("__p") == p).drop("__p").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part{p}"))


def test_event_ingest_restart_equals_distinct_rows(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    events = read_table(spark, odd, "shop_events")
    folder = os.path.join(scratch, "job")
    # First delivery, run, then a second delivery (with repeats of the first) and a restart.
    _land(spark, events.sample(fraction=0.5, seed=3), os.path.join(landing, "a"), 2)
    J.event_table(spark, os.path.join(landing, "*", "*"), folder)
    _land(spark, events, os.path.join(landing, "b"), 3)
    out = J.event_table(spark, os.path.join(landing, "*", "*"), folder)
    assert out.count() == events.distinct().count()
    assert out.exceptAll(events.distinct()).count() == 0


def test_daily_active_users_matches_batch(spark, odd, scratch):
    src = os.path.join(odd, "shop_events.parquet")
    folder = os.path.join(scratch, "dau")
    got = J.daily_active_users(spark, src, folder)
    again = J.daily_active_users(spark, src, folder)
    ev = read_table(spark, odd, "shop_events")
    want = ev.groupBy(F.to_date("event_date").alias("day")).agg(
        F.count_distinct("user_id").alias("dau"), F.count_distinct("event_id").alias("events"))
    assert sorted(got.collect()) == sorted(want.collect()) == sorted(again.collect())


def test_monthly_revenue_matches_batch(spark, odd, scratch):
    got = J.monthly_revenue(spark, os.path.join(odd, "shop_orders.parquet"), os.path.join(scratch, "rev"))
    o = read_table(spark, odd, "shop_orders").dropDuplicates(["order_id"])
    want = {r.month: r for r in o.groupBy(F.trunc(F.to_date("order_date"), "month").alias("month")).agg(
        F.count("*").alias("orders"), F.sum("total_price").alias("revenue"),
        F.count_distinct("user_id").alias("buyers")).collect()}
    rows = got.collect()
    assert len(rows) == len(want)
    for r in rows:
        w = want[r.month]
        assert (r.orders, r.buyers) == (w.orders, w.buyers)
        assert abs(r.revenue - w.revenue) < 1e-6 * max(1.0, w.revenue)


def test_trade_funnel_stream_equals_batch(spark, odd, scratch):
    got = J.trade_funnel(spark, os.path.join(odd, "trade_abt.parquet"), os.path.join(scratch, "funnel"))
    want = trading.trade_funnel_by_group(spark, odd)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_deposit_monitor_equals_batch_welch(spark, odd, scratch):
    src_rows = read_table(spark, odd, "trade_abt")
    landing = os.path.join(scratch, "landing")
    _land(spark, src_rows, landing, 4)
    folder = os.path.join(scratch, "monitor")
    got = J.deposit_monitor(spark, os.path.join(landing, "*"), folder).first()
    want = trading.deposit_per_user_welch(spark, odd).first()
    assert got.events_seen == src_rows.count()
    assert (got.n1, got.n2) == (want.n1, want.n2)
    for c in ("mean1", "mean2", "t", "df", "p"):
        assert abs(getattr(got, c) - getattr(want, c)) <= 1e-6 * max(1.0, abs(getattr(want, c)))


def test_upsert_replay_changes_nothing(spark, scratch):
    # Made-up orders; id 2 is delivered twice and id 3 changes price in the second batch.
    schema = SCHEMAS["shop_orders"]
    row = "2024-01-0{d} 10:00:00"
    def order(i, price):
        return (i, 7, row.format(d=i), "p", 1, price, price, "c", None, None)
    cols = "order_id bigint, user_id bigint, t string, product_name string, quantity int, unit_price double, " \
           "total_price double, category_name string, order_week date, order_month date"
    def frame(rows):
        return spark.createDataFrame(rows, cols).withColumn("order_date", F.to_timestamp_ntz("t")).select(
            *[f.split()[0] for f in schema.split(", ")])
    target = os.path.join(scratch, "orders")
    b1 = frame([order(1, 10.0), order(2, 20.0), order(3, 30.0)])
    b2 = frame([order(2, 20.0), order(3, 35.0), order(4, 40.0), order(4, 40.0)])
    merge_batch(spark, target, b1, "order_id", buckets=4)
    merge_batch(spark, target, b2, "order_id", buckets=4)
    first = sorted(read_merged(spark, target, schema).collect())
    merge_batch(spark, target, b2, "order_id", buckets=4)
    second = sorted(read_merged(spark, target, schema).collect())
    assert first == second
    assert [(r.order_id, r.total_price) for r in first] == [(1, 10.0), (2, 20.0), (3, 35.0), (4, 40.0)]
