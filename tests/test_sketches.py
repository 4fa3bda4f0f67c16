"""Approximate jobs stay within their stated error against exact answers computed by DuckDB."""

from __future__ import annotations

import math

import pytest

from tessera.operators.listings import outlier_limits
from tessera.plans import marketplace, quality
from tessera.sources import read_table
from tests.compare import duck_rows

EXACT_ACTIVE_SQL = """
SELECT 'day' AS grain, CAST(event_date AS DATE) AS period, count(DISTINCT user_id) AS users FROM shop_events
WHERE event_date >= TIMESTAMP '2024-01-01' AND event_date < TIMESTAMP '2025-01-01' GROUP BY 2
UNION ALL
SELECT 'month', CAST(date_trunc('month', event_date) AS DATE), count(DISTINCT user_id) FROM shop_events
WHERE event_date >= TIMESTAMP '2024-01-01' AND event_date < TIMESTAMP '2025-01-01' GROUP BY 2
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_active_users_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    exact = {(g, p): n for g, p, n in duck_rows(root, EXACT_ACTIVE_SQL, ["grain", "period", "users"])}
    got = {(r.grain, r.period): r.users_approx for r in marketplace.approx_daily_active_users(spark, root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 10:
            assert got[k] == n, k
        else:
            assert abs(got[k] - n) <= 0.05 * n, k


ORDER_VALUES_SQL = "SELECT category_name, total_price FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders)"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_order_quantiles_rank_error(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    values: dict = {}
    for c, v in duck_rows(root, ORDER_VALUES_SQL, ["category_name", "total_price"]):
        if v is not None:
            values.setdefault(c, []).append(v)
    rows = quality.approx_order_value_quantiles(spark, root).collect()
    assert {r.category_name for r in rows} == set(values)
    for r in rows:
        xs = sorted(values[r.category_name])
        n = len(xs)
        assert r.n == n
        est = [r.q25, r.q50, r.q75, r.q90, r.q99]
        assert est == sorted(est)
        for q, e in zip([0.25, 0.5, 0.75, 0.9, 0.99], est):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == e]
            assert ranks, "estimate must be an observed value"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_outlier_limits_rank_error(spark, data_dir, folder):
    flats = read_table(spark, f"{data_dir}/{folder}", "flats")
    lim = outlier_limits(flats, accuracy=10000).first()
    rows = flats.collect()
    for name, col, q in [("lim_area", "total_area", 0.99), ("lim_rooms", "rooms", 0.99),
                         ("lim_balcony", "balcony", 0.99), ("lim_ceiling_hi", "ceiling_height", 0.99),
                         ("lim_ceiling_lo", "ceiling_height", 0.01)]:
        xs = sorted(float(r[col]) for r in rows if r[col] is not None)
        n = len(xs)
        target = max(math.ceil(q * n), 1)
        ranks = [i + 1 for i, x in enumerate(xs) if x == lim[name]]
        assert ranks, name
        assert min(abs(k - target) for k in ranks) <= 0.001 * n, name
