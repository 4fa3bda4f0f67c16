"""Significance tests on small frames built here, checked against known values and definitions."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import experiments as X
from tessera.operators.activity import linear_trend


def _units(spark, treatment, control, arm_names=("t", "c")):
    rows = [(arm_names[0], i, float(v)) for i, v in enumerate(treatment)]
    rows += [(arm_names[1], 1000 + i, float(v)) for i, v in enumerate(control)]
    return spark.createDataFrame(rows, "arm string, unit long, value double")


def test_welch_known_example(spark):
    u = _units(spark, [2, 4, 6, 8, 10], [1, 2, 3, 4, 5])
    r = X.welch_ttest(u, "arm", "value", "t", "c", "two-sided").first()
    assert r.t == pytest.approx(1.897367, abs=1e-6)
    assert r.df == pytest.approx(5.882353, abs=1e-6)
    assert r.p == pytest.approx(0.107531, abs=1e-6)


def test_welch_one_sided_and_swap(spark):
    u = _units(spark, [2, 4, 6, 8, 10], [1, 2, 3, 4, 5])
    g = X.welch_ttest(u, "arm", "value", "t", "c", "greater").first()
    swapped = X.welch_ttest(u, "arm", "value", "c", "t", "two-sided").first()
    assert g.p == pytest.approx(0.107531 / 2, abs=1e-6)
    assert swapped.t == pytest.approx(-1.897367, abs=1e-6)


def test_welch_undefined_when_arm_too_small(spark):
    u = _units(spark, [1.0], [1.0, 2.0, 3.0])
    r = X.welch_ttest(u, "arm", "value", "t", "c").first()
    assert r.t is None and r.p is None


def test_proportion_ztest_known_example(spark):
    rows = [("control", i < 8) for i in range(1112)] + [("treatment", i < 74) for i in range(1065)]
    units = spark.createDataFrame(rows, "arm string, buyer boolean")
    r = X.proportion_ztest(units, "arm", "buyer", "treatment", "control", "greater").first()
    assert r.z == pytest.approx(7.630818, abs=1e-5)
    assert r.p < 1e-10


def test_sample_ratio_known_example(spark):
    rows = [("control",)] * 1065 + [("treatment",)] * 1112
    units = spark.createDataFrame(rows, "arm string")
    r = X.sample_ratio_test(units, "arm", "control", "treatment").first()
    assert r.chi2 == pytest.approx(1.014699, abs=1e-6)
    assert r.p == pytest.approx(0.313780, abs=1e-6)
    assert r.mismatch is False


def test_mann_whitney_known_example(spark):
    u = _units(spark, [0, 0, 3, 5, 5], [0, 0, 0, 1, 3])
    r = X.mann_whitney(u, "arm", "value", "t", "c", "greater").first()
    assert r.u1 == pytest.approx(17.5)
    assert r.z == pytest.approx(1.009743, abs=1e-6)
    assert r.p == pytest.approx(0.156309, abs=1e-6)


def _pairwise_u(t, c):
    return sum((x > y) + 0.5 * (x == y) for x in t for y in c)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_u_statistic_matches_pairwise_definition(spark, seed):
    import random

    rnd = random.Random(seed)
    t = [rnd.choice([0, 0, 0, 1.5, 2, 7, 9.25]) for _ in range(40)]
    c = [rnd.choice([0, 0, 1.5, 3, 7, 11]) for _ in range(33)]
    u = _units(spark, t, c)
    r = X.u_statistic(u, "arm", "value", "t", "c").first()
    assert r.u1 == pytest.approx(_pairwise_u(t, c))
    assert r.n1 * r.n2 - r.u1 == pytest.approx(_pairwise_u(c, t))


def test_exact_tail_known_examples():
    assert X.exact_u_tail(74, 8, 214, "greater") == pytest.approx(0.8993, abs=1e-4)
    assert X.exact_u_tail(74, 8, 214, "less") == pytest.approx(0.1035, abs=1e-4)


def test_exact_tail_matches_enumeration():
    n1, n2 = 4, 5
    ranks = range(n1 + n2)
    us = []
    for pick in itertools.combinations(ranks, n1):
        others = [r for r in ranks if r not in pick]
        us.append(sum(a > b for a in pick for b in others))
    for u1 in range(0, n1 * n2 + 1, 3):
        expect = sum(u >= u1 for u in us) / len(us)
        assert X.exact_u_tail(n1, n2, u1, "greater") == pytest.approx(expect)


def test_mann_whitney_exact_small_sample(spark):
    u = _units(spark, [3, 5, 7], [1, 2, 4, 6]).withColumn("sample", F.lit("s"))
    r = X.mann_whitney_exact(u, "arm", "value", "t", "c", "greater", ["sample"]).first()
    assert r.u1 == 9.0
    assert r.p == pytest.approx(7 / 35)


def test_linear_trend_perfect_line_and_noise(spark):
    rows = [(i, 10.0 + 3.0 * i + (0.5 if i % 2 else -0.5)) for i in range(12)]
    s = spark.createDataFrame(rows, "m int, y double")
    r = linear_trend(s, "m", "y").first()
    xs = list(range(12))
    ys = [y for _, y in rows]
    mx, my = sum(xs) / 12, sum(ys) / 12
    sxx = sum((x - mx) ** 2 for x in xs)
    slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sxx
    syy = sum((y - my) ** 2 for y in ys)
    se = math.sqrt((syy - slope**2 * sxx) / (10 * sxx))
    assert r.slope == pytest.approx(slope)
    assert r.se == pytest.approx(se)
    assert r.trend == "growth" and r.p < 1e-6


def test_bootstrap_is_repeatable_and_brackets_observed(spark):
    import random

    rnd = random.Random(7)
    rows = [("test", f"t{i}", rnd.expovariate(1 / 100)) for i in range(200)]
    rows += [("control", f"c{i}", rnd.expovariate(1 / 120)) for i in range(200)]
    units = spark.createDataFrame(rows, "ab_group string, user_id string, value double")
    a = X.bootstrap_percentile_diff(units, "ab_group", "value", "test", "control", replicates=200)
    b = X.bootstrap_percentile_diff(units.repartition(5), "ab_group", "value", "test", "control",
                                    replicates=200)
    ra, rb = sorted(a.collect()), sorted(b.collect())
    assert ra == rb
    for r in ra:
        assert r.replicates == 200
        assert r.ci_lower < r.observed_diff < r.ci_upper


@pytest.mark.parametrize("test_payers", [1, 40])
def test_bootstrap_interval_lies_in_the_bands_of_a_full_bootstrap(spark, test_payers):
    import numpy as np

    rng = np.random.default_rng(11)
    # Made-up deposits with ties and a few large ones.
    values = {"test": np.round(rng.exponential(90, test_payers), 2), "control": np.r_[np.round(rng.exponential(70, 30)), 5, 5, 5, 4000]}
    units = spark.createDataFrame([(arm, float(v)) for arm, vs in values.items() for v in vs], "ab_group string, value double")
    # With this many replicates chance alone does not take an endpoint out of its band.
    rows = X.bootstrap_percentile_diff(units, "ab_group", "value", "test", "control", replicates=10_000).collect()
    assert sorted(r.q for r in rows) == [25, 50, 75]
    full = {arm: rng.choice(v, (100_000, len(v))) for arm, v in values.items()}
    for r in rows:
        assert r.replicates == 10_000
        assert r.control_value == pytest.approx(np.percentile(values["control"], r.q))
        assert r.test_value == pytest.approx(np.percentile(values["test"], r.q))
        diffs = np.percentile(full["test"], r.q, axis=1) - np.percentile(full["control"], r.q, axis=1)
        band = np.percentile(diffs, [1, 4, 96, 99])
        assert band[0] - 1e-9 <= r.ci_lower <= band[1] + 1e-9
        assert band[2] - 1e-9 <= r.ci_upper <= band[3] + 1e-9


def test_bootstrap_without_payers_in_an_arm(spark):
    units = spark.createDataFrame([("test", 3.0)], "ab_group string, value double")
    for r in X.bootstrap_percentile_diff(units, "ab_group", "value", "test", "control").collect():
        assert (r.test_value, r.control_value, r.ci_lower, r.replicates) == (3.0, None, None, 0)


def test_equal_deposits_have_no_day_by_day_p_value(spark):
    # Made-up deposits: every user pays 0.1 and then 0.2, which doubles can't add exactly.
    rows = [(arm, f"{arm}{i}", f"2025-06-0{day} 10:00:00", day / 10) for arm in ("test", "control") for i in range(7) for day in (1, 2)]
    events = spark.createDataFrame(rows, "arm string, user string, at string, amount double").withColumn("at", F.to_timestamp_ntz("at"))
    days = X.cumulative_welch(events, "user", "arm", "at", F.col("amount"), "test", "control").collect()
    assert [(r.n1, r.n2, r.t, r.p) for r in days] == [(7, 7, None, None)] * 2
    assert sorted(r.mean1 for r in days) == pytest.approx([0.1, 0.3])
