"""Regression, level changes, sequential test and purchase propensity on rows that the tests make up."""

from __future__ import annotations

import itertools
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import breaks, experiments, propensity
from tessera.operators.regression import least_squares
from tessera.plans.visits import LEARNED_MONTHS, SCORED_MONTH
from tessera.sources import read_table


def test_least_squares_equal_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 3)) * [1, 100, 0.1] + [5, 3000, 0]
    y = x @ [1.5, -0.02, 3] + 7 + rng.normal(size=200)
    # b is twice a, and c is constant: neither can be fitted.
    rows = [("g", float(a), 2 * float(a), 4.0, float(d), float(e), float(v)) for (a, d, e), v in zip(x, y)] + [(None, 1.0, 2.0, 4.0, 0.0, 0.0, 3.0)]
    inputs = ["a", "b", "c", "d", "e"]
    found = {(r.k, r.input): r for r in least_squares(spark.createDataFrame(rows, ["k", *inputs, "y"]), ["k"], "y", inputs).collect()}
    full = np.c_[np.ones(200), x]
    beta, rest = np.linalg.lstsq(full, y)[:2]
    errors = np.sqrt(rest[0] / 196 * np.diag(np.linalg.inv(full.T @ full)))
    got = [found["g", i] for i in ("intercept", "a", "d", "e")]
    assert np.allclose([r.coefficient for r in got], beta, rtol=1e-6) and np.allclose([r.std_error for r in got], errors, rtol=1e-6)
    assert got[0].r2 == pytest.approx(1 - rest[0] / ((y - y.mean()) ** 2).sum()) and got[0].n == 200
    assert all(found["g", i].coefficient is None and found["g", i].std_error is None for i in ("b", "c"))
    assert (found[None, "intercept"].coefficient, found[None, "intercept"].std_error, found[None, "a"].coefficient, found[None, "a"].r2) == (3, None, None, None)


@pytest.mark.parametrize("seed", range(6))
def test_level_runs_equal_brute_force(monkeypatch, seed):
    monkeypatch.setattr(breaks, "SHORTEST", 3)
    rng = np.random.default_rng(seed)
    x = np.repeat(rng.integers(0, 5, 5) * 400, 3) + rng.integers(0, 2 if seed < 3 else 200, 15)
    price = 3 * log(15) * float((np.diff(x) ** 2).sum()) / 28
    cost = lambda cuts: sum(((p - p.mean()) ** 2).sum() for p in np.split(x, cuts)) + price * len(cuts)
    options = [c for k in range(5) for c in itertools.combinations(range(3, 13), k) if all(b - a >= 3 for a, b in itertools.pairwise(c))]
    assert cost(breaks.level_runs(x)[1:]) == pytest.approx(min(map(cost, options)))


def test_level_changes_find_planted_breaks_only(spark):
    # Made-up revenue: one flat series, and one that falls to a tenth on day 50; its zero days have no row.
    days = [("fall", d, 10000 + 100 * (d % 3) if d < 50 else 1000) for d in range(100) if d % 10] + [("flat", d, 777) for d in range(100)] + [("none", None, None)]
    rows = spark.createDataFrame(days, "k string, d int, cents long").withColumn("day", F.date_add(F.lit("2024-01-01").cast("date"), F.col("d")))
    found = sorted((r.k, r.from_day.isoformat(), r.to_day.isoformat(), r.change is None) for r in breaks.level_changes(rows, "k", "2024-01-01", "2024-04-09").collect())
    assert found == [("fall", "2024-01-01", "2024-02-19", True), ("fall", "2024-02-20", "2024-04-09", False), ("flat", "2024-01-01", "2024-04-09", True), ("none", "2024-01-01", "2024-04-09", True)]


def test_equal_arms_are_seldom_rejected_and_unequal_ones_soon(spark):
    rng = np.random.default_rng(2)
    days = np.repeat(np.arange(15), 100)

    def found(lift):
        rows = []
        for i in range(60):
            arm = rng.random(1500) < 0.5
            value = rng.exponential(60, 1500).round(2) + arm * lift
            rows += [(i, "test" if a else "control", int(d), float(v)) for a, d, v in zip(arm, days, value)]
        units = spark.createDataFrame(rows, "i int, arm string, d int, value double").withColumn("day", F.date_add(F.lit("2025-06-10").cast("date"), F.col("d"))).cache()
        last = [experiments.sequential_test(units.where(F.col("i") == i), "arm", "day", "value", "test", "control").orderBy("day").collect() for i in range(0, 60, 3)]
        assert all(a.p_value >= b.p_value for r in last for a, b in itertools.pairwise(r))
        return sum(r[-1].significant for r in last)

    assert found(0) <= 2 and found(25) == 20


def test_later_events_change_no_score(spark, sf001):
    users, events, orders = (read_table(spark, sf001, f"shop_{t}") for t in ("users", "events", "orders"))
    early = lambda df, c: df.where(F.col(c) < F.lit(SCORED_MONTH).cast("timestamp_ntz"))

    def scores(users, events, orders):
        return {r.user_id: r.score for r in propensity.order_scores(users, propensity.monthly_activity(events, orders, SCORED_MONTH), LEARNED_MONTHS, SCORED_MONTH).collect()}

    whole = scores(users, events.union(events.limit(500)), orders.union(orders.limit(50)))
    assert len(whole) == early(users, "registration_date").count() and all(0 <= s <= 1 for s in whole.values())
    cut = scores(early(users, "registration_date"), early(events, "event_date"), early(orders, "order_date"))
    assert whole == pytest.approx(cut, abs=1e-4)
    nobody = scores(users, events, orders.limit(0))
    assert set(nobody.values()) == {0.0}


def test_ranking_quality_counts_pairs(spark):
    scores = spark.createDataFrame([(1, 0.9), (2, 0.5), (3, 0.5), (4, 0.1), (5, 0.7)], "user_id long, score double")
    buyers = spark.createDataFrame([(1,), (2,), (2,), (9,)], "user_id long")
    row = propensity.ranking_quality(scores, buyers).first()
    assert (row.buyers, row.others, row.quality) == (2, 3, pytest.approx((3 + 1.5) / 6))
