"""Exact quantiles from grouped aggregates equal a sort of every value."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.distribution import exact_quantiles, value_range

PROBS = [0.0, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 1.0]
NAMES = [f"p{i}" for i in range(len(PROBS))]
# Values around powers of two, signs, zero, a subnormal and huge magnitudes.
EDGES = [8.0, 8.0 - 1e-15, 7.999999999, 8.000000001, 4.0, 2.0, 1.0, 0.5, -0.5, -8.0, -7.9999999,
         1e300, -1e-300, 0.0, 3e-320, 1.0, 1.0]


def _rows():
    rnd = random.Random(7)
    rows = [("ints", float(rnd.randint(-50, 50))) for _ in range(400)]
    rows += [("tiny", rnd.random() * 1e-3) for _ in range(37)]
    rows += [("one", 5.0), ("empty", None)]
    rows += [("edges", x) for x in EDGES]
    rows += [("heavy", 0.0)] * 300 + [("heavy", float(i)) for i in range(1, 21)]
    rows += [(None, 1.0), (None, 2.0), (None, 7.0), (None, None)]
    return rows


def _values(rows, g):
    return sorted(x for k, x in rows if k == g and x is not None)


@pytest.fixture(scope="module")
def frame(spark):
    rows = _rows()
    return rows, spark.createDataFrame(rows, "g string, x double")


def test_linear_matches_sorting(frame):
    rows, df = frame
    got = {r.g: r for r in exact_quantiles(df, ["g"], "x", PROBS, NAMES).collect()}
    assert "empty" not in got
    for g in ["ints", "tiny", "one", "edges", "heavy", None]:
        xs = _values(rows, g)
        assert got[g].n == len(xs)
        for name, p in zip(NAMES, PROBS):
            want = float(np.quantile(xs, p))
            assert got[g][name] == pytest.approx(want, rel=1e-12, abs=1e-300)


def test_discrete_is_smallest_value_reaching_the_share(frame):
    rows, df = frame
    got = {r.g: r for r in exact_quantiles(df, ["g"], "x", PROBS, NAMES, discrete=True).collect()}
    for g in ["ints", "tiny", "one", "edges", "heavy", None]:
        xs = _values(rows, g)
        for name, p in zip(NAMES, PROBS):
            assert got[g][name] == xs[max(math.ceil(p * len(xs)) - 1, 0)]


def test_every_rank_of_close_values(frame):
    rows, df = frame
    xs = _values(rows, "edges")
    ps = [(i + 0.5) / len(xs) for i in range(len(xs))]
    names = [f"q{i}" for i in range(len(ps))]
    r = exact_quantiles(df.where(F.col("g") == "edges"), [], "x", ps, names, discrete=True).first()
    assert [r[c] for c in names] == xs


def test_weights_count_as_repeats(spark):
    rows = [(1.0, 3), (2.0, 1), (10.0, 2), (4.0, 0)]
    df = spark.createDataFrame(rows, "x double, w long")
    r = exact_quantiles(df, [], "x", [0.5], ["m"], weight="w").first()
    expanded = [1.0, 1.0, 1.0, 2.0, 10.0, 10.0]
    assert r.n == 6
    assert r.m == pytest.approx(float(np.quantile(expanded, 0.5)))


def test_value_range_never_decreases(spark):
    xs = sorted(set(EDGES + [-1e300, -3.5, -2.0, -1.0, 1e-10, 3.0, 1024.0, 1023.999]))
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    keys = [r.k for r in df.select(value_range(F.col("x")).alias("k"), "x").orderBy("x").collect()]
    assert keys == sorted(keys)
