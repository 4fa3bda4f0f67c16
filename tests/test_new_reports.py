"""Session funnel, new users around a date, exact rank sums at any size, and repeated order deliveries."""

from __future__ import annotations

import os
from datetime import date
from math import comb

import pytest
from pyspark.sql import functions as F

from tessera.operators.experiments import exact_u_tail
from tessera.operators.funnels import ordered_steps
from tessera.plans import listings, marketplace, purchase_experiment, trading
from tessera.sources.tables import SCHEMAS
from tessera.streaming.upsert import orders_upsert


def test_sessions_go_through_steps_in_order(spark):
    # Made-up visits: (session, event, position).
    rows = [(1, "a", 1), (1, "b", 2), (1, "c", 3), (2, "b", 1), (2, "a", 2), (2, "c", 3), (3, "a", 5), (3, "b", 5),
            (4, "a", 1), (4, "x", 2), (4, "b", 3), (4, "a", 4), (4, "b", 3), (5, "b", 1), (None, "a", 1)]
    events = spark.createDataFrame(rows, "s long, e string, at int")
    assert {r.step: r.users for r in ordered_steps(events, "s", "e", "at", ["a", "b", "c"]).collect()} == {"a": 4, "b": 2, "c": 1}


def test_session_funnel_never_rises(spark, sf001):
    rows = marketplace.session_funnel(spark, sf001).orderBy("step_no").collect()
    assert [r.step for r in rows] == marketplace.SESSION_STEPS and rows[0].pct_of_first == 100 and rows[0].pct_of_previous is None
    assert all(a.sessions >= b.sessions for a, b in zip(rows, rows[1:], strict=False)) and rows[0].sessions > 0


def test_new_users_before_and_after_a_date(spark, tmp_path):
    # Made-up first days: 1, 3 and 2 new users before the date, 4 on it.
    days = [(1, 1), (2, 3), (3, 2), (10, 4)]
    users = [(f"{d}-{i}", date(2025, 4, d)) for d, n in days for i in range(n)]
    rows = spark.createDataFrame(users + users[:3], "user_id string, first_dt date")
    kinds = [c.split(" ") for c in SCHEMAS["trade_history"].split(", ")]
    rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(k).alias(c) for c, k in kinds]).write.parquet(f"{tmp_path}/trade_history.parquet")
    found = {r.period: tuple(r)[1:] for r in trading.new_users_before_after(spark, str(tmp_path), "2025-04-10").collect()}
    assert found == {"before": (3, 2.0, 1.0, 1, 1.5, 2.0, 2.5, 3), "after": (1, 4.0, None, 4, 4.0, 4.0, 4.0, 4)}
    assert {r.period: r.days for r in trading.new_users_before_after(spark, str(tmp_path), "2020-01-01").collect()} == {"before": 0, "after": 4}


@pytest.mark.parametrize(("n1", "n2"), [(8, 74), (150, 150), (1, 60)])
def test_rank_sum_tail_equals_integer_arithmetic(n1, n2):
    ways = [1] + [0] * (n1 * n2)
    for i in range(1, n1 + 1):
        for k in range(n1 * n2, n2 + i - 1, -1):
            ways[k] -= ways[k - n2 - i]
        for k in range(i, n1 * n2 + 1):
            ways[k] += ways[k - i]
    for u in (1, n1 * n2 // 3, n1 * n2 // 2, n1 * n2 - 1):
        assert exact_u_tail(n1, n2, u, "greater") == pytest.approx(sum(ways[u:]) / comb(n1 + n2, n1), abs=1e-12)
        assert exact_u_tail(n2, n1, u, "less") == pytest.approx(sum(ways[: u + 1]) / comb(n1 + n2, n1), abs=1e-12)


@pytest.mark.parametrize("n", [500, 5000])
def test_rank_sum_tail_is_symmetric_for_large_samples(n):
    for d in (0, n * 10, n * 40):
        p = exact_u_tail(n, n, n * n / 2 + d, "greater")
        assert p == pytest.approx(exact_u_tail(n, n, n * n / 2 - d, "less"), abs=1e-12) and 0 < p < 0.51


def test_rank_tests_keep_their_rows_without_buyers(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = {r["sample"]: r for r in purchase_experiment.revenue_mann_whitney_exact(spark, root).collect()}
    assert set(rows) == {"arppu", "aov", "total_revenue"}
    assert all(r.p is None for r in rows.values() if r.n1 == 0 or r.n2 == 0)
    card = purchase_experiment.purchase_experiment_scorecard(spark, root).collect()
    assert {r.metric for r in card} == {"first_purchase", "arpu", "arppu", "aov", "total_revenue"}


def test_seasonality_counts_flats_of_unlisted_cities(spark, sf001, tmp_path):
    for name in ("flats", "advertisement", "flat_types"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{sf001}/cities.parquet").limit(0).write.parquet(f"{tmp_path}/cities.parquet")
    counts = lambda root: sorted((r.month, r.published, r.removed) for r in listings.listing_seasonality(spark, root).collect())
    assert counts(str(tmp_path)) == counts(sf001)


def test_order_deliveries_merge_once_and_per_source(spark, data_dir, tmp_path, scratch):
    distinct = lambda df: df.select("order_id").distinct().count()
    for folder in ("sf0.01", "sf0.001"):
        root = os.path.join(data_dir, folder)
        found = orders_upsert(spark, root)
        assert found.count() == distinct(spark.read.parquet(f"{root}/shop_orders.parquet"))
    orders = spark.read.schema(SCHEMAS["shop_orders"]).parquet(f"{data_dir}/sf0.001/shop_orders.parquet").dropDuplicates(["order_id"])
    source = f"{tmp_path}/in/shop_orders.parquet"
    orders.where("order_id % 3 < 2").coalesce(1).write.parquet(source)
    first = orders_upsert(spark, f"{tmp_path}/in").count()
    orders.where("order_id % 3 > 0").coalesce(1).write.mode("append").parquet(source)
    assert first < orders_upsert(spark, f"{tmp_path}/in").count() == orders.count() == orders_upsert(spark, f"{tmp_path}/in").count()
