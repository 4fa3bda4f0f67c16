"""Ingest jobs: clean and quarantined rows partition the distinct input, and reruns replace output."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.plans import ingest
from tessera.sources import read_table
from tessera.sources.store import table_location


def _read(spark, job, name):
    return spark.read.parquet(table_location(spark, job, name))


def test_shop_ingest_rerun_replaces_output(spark, odd, scratch):
    first = {r.table_name: tuple(r) for r in ingest.shop_ingest(spark, odd).collect()}
    clean = _read(spark, "shop_ingest", "clean/shop_events").count()
    second = {r.table_name: tuple(r) for r in ingest.shop_ingest(spark, odd).collect()}
    assert first == second
    assert _read(spark, "shop_ingest", "clean/shop_events").count() == clean
    for t, (_, read, dropped, quarantined, written) in second.items():
        assert read == dropped + quarantined + written
        assert _read(spark, "shop_ingest", f"clean/{t}").count() == written
        assert _read(spark, "shop_ingest", f"quarantine/{t}").count() == quarantined


def test_shop_ingest_clean_rows_are_distinct_and_keyed(spark, odd, scratch):
    ingest.shop_ingest(spark, odd)
    raw = read_table(spark, odd, "shop_orders")
    clean = _read(spark, "shop_ingest", "clean/shop_orders")
    quarantined = _read(spark, "shop_ingest", "quarantine/shop_orders")
    assert clean.count() == clean.distinct().count()
    assert clean.groupBy("order_id").count().where(F.col("count") > 1).count() == 0
    assert clean.where(F.col("order_id").isNull() | F.col("order_date").isNull()).count() == 0
    # Clean rows plus quarantined rows are exactly the distinct raw rows.
    both = clean.unionByName(quarantined.drop("table_name", "rule"))
    assert both.exceptAll(raw.distinct()).count() == 0
    assert raw.distinct().exceptAll(both).count() == 0


def test_trade_ingest_rules_are_recorded(spark, odd, scratch):
    counts = {r.table_name: r for r in ingest.trade_ingest(spark, odd).collect()}
    q = _read(spark, "trade_ingest", "quarantine/trade_history")
    assert q.count() == counts["trade_history"].rows_quarantined
    rules = {r.rule for r in q.select("rule").distinct().collect()}
    assert rules <= {"missing_required", "event_before_first_seen", "amount_on_non_deposit"}
    clean = _read(spark, "trade_ingest", "clean/trade_history")
    assert clean.where(F.col("event_ts") < F.col("first_ts")).count() == 0
