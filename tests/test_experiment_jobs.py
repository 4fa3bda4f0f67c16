"""Experiment jobs on the test tables against moments from DuckDB and p-values computed here."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from tessera.plans import marketplace, purchase_experiment, trading
from tests.compare import duck_rows


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularized incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        for num in (m * (b - m) * x / ((a + m2 - 1) * (a + m2)), -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1))):
            d = 1.0 + num * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = 1.0 + num / c
            c = c if abs(c) > tiny else tiny
            h *= d * c
        if abs(d * c - 1.0) < 1e-15:
            break
    return h


def _betainc(a: float, b: float, x: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1.0 - x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1.0 - x) / b


def t_two_sided(t: float, df: float) -> float:
    return _betainc(df / 2.0, 0.5, df / (df + t * t))


def t_upper(t: float, df: float) -> float:
    half = 0.5 * t_two_sided(t, df)
    return half if t > 0 else 1.0 - half


def normal_upper(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def test_t_tail_known_value():
    assert t_two_sided(1.897367, 5.882353) == pytest.approx(0.107531, abs=1e-6)


def _welch(n1, n2, m1, m2, v1, v2):
    a, b = v1 / n1, v2 / n2
    t = (m1 - m2) / math.sqrt(a + b)
    df = (a + b) ** 2 / (a * a / (n1 - 1) + b * b / (n2 - 1))
    return t, df


PER_USER_SQL = """
WITH u AS (SELECT ab_group, user_id,
  sum(CASE WHEN event_name IN ('first_deposit', 'second_deposit') THEN coalesce(amount, 0) ELSE 0 END) AS v
  FROM trade_abt GROUP BY 1, 2)
SELECT count(*) FILTER (WHERE ab_group = 'test'), count(*) FILTER (WHERE ab_group = 'control'),
  avg(v) FILTER (WHERE ab_group = 'test'), avg(v) FILTER (WHERE ab_group = 'control'),
  var_samp(v) FILTER (WHERE ab_group = 'test'), var_samp(v) FILTER (WHERE ab_group = 'control')
FROM u
"""

PER_PAYER_SQL = """
WITH u AS (SELECT ab_group, user_id, sum(coalesce(amount, 0)) AS v,
  bool_or(event_name IN ('first_deposit', 'second_deposit')) AS payer
  FROM trade_abt GROUP BY 1, 2)
SELECT count(*) FILTER (WHERE ab_group = 'test'), count(*) FILTER (WHERE ab_group = 'control'),
  avg(v) FILTER (WHERE ab_group = 'test'), avg(v) FILTER (WHERE ab_group = 'control'),
  var_samp(v) FILTER (WHERE ab_group = 'test'), var_samp(v) FILTER (WHERE ab_group = 'control')
FROM u WHERE payer
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("kind", ["per_user", "per_payer"])
def test_deposit_welch(spark, data_dir, folder, kind):
    root = f"{data_dir}/{folder}"
    job = trading.deposit_per_user_welch if kind == "per_user" else trading.deposit_per_payer_welch
    sql = PER_USER_SQL if kind == "per_user" else PER_PAYER_SQL
    r = job(spark, root).first()
    n1, n2, m1, m2, v1, v2 = _abt_rows(root, sql)[0]
    assert (r.n1, r.n2) == (n1, n2)
    assert r.mean1 == pytest.approx(m1, rel=1e-9) and r.mean2 == pytest.approx(m2, rel=1e-9)
    t, df = _welch(n1, n2, m1, m2, v1, v2)
    assert r.t == pytest.approx(t, rel=1e-9) and r.df == pytest.approx(df, rel=1e-9)
    p = t_two_sided(t, df) if kind == "per_user" else t_upper(t, df)
    assert r.p == pytest.approx(p, rel=1e-6, abs=1e-12)
    assert r.significant == (p < 0.05)


def _abt_rows(root, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW trade_abt AS SELECT * FROM read_parquet('{os.path.join(root, 'trade_abt')}.parquet')")
    return con.sql(sql).fetchall()


RISK_SQL = """
WITH d AS (SELECT ab_group, user_id, min(event_ts) AS d FROM trade_abt WHERE event_name = 'first_deposit'
  GROUP BY 1, 2),
p AS (SELECT h.ab_group, h.user_id, h.event_ts, h.risk_level FROM trade_abt h
  JOIN d ON d.ab_group = h.ab_group AND d.user_id = h.user_id
  WHERE h.event_name = 'asset_purchase' AND h.event_ts > d.d AND h.risk_level IS NOT NULL),
f AS (SELECT DISTINCT ab_group, user_id, risk_level
  FROM (SELECT *, min(event_ts) OVER (PARTITION BY ab_group, user_id) AS m FROM p) WHERE event_ts = m),
c AS (SELECT DISTINCT ab_group, user_id FROM trade_abt WHERE event_name = 'second_deposit')
SELECT f.risk_level, f.ab_group, count(*) AS n, count(c.user_id) AS x
FROM f LEFT JOIN c ON c.ab_group = f.ab_group AND c.user_id = f.user_id GROUP BY 1, 2
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_risk_segment_ztests(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {r.risk_level: r for r in trading.risk_segment_ztests(spark, root).collect()}
    counts = {}
    for level, arm, n, x in _abt_rows(root, RISK_SQL):
        counts.setdefault(level, {})[arm] = (n, x)
    assert set(got) == set(counts)
    for level, arms in counts.items():
        n1, x1 = arms.get("test", (0, 0))
        n2, x2 = arms.get("control", (0, 0))
        r = got[level]
        assert (r.n1, r.x1, r.n2, r.x2) == (n1, x1, n2, x2)
        pooled = (x1 + x2) / (n1 + n2)
        if n1 == 0 or n2 == 0 or pooled in (0.0, 1.0):
            assert r.z is None and r.p is None
            continue
        z = (x1 / n1 - x2 / n2) / math.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n2))
        assert r.z == pytest.approx(z, rel=1e-9)
        assert r.p == pytest.approx(normal_upper(z), rel=1e-6, abs=1e-15)
        assert r.significant == (normal_upper(z) < 0.05)


POPULATION_ARMS_SQL = f"""
WITH pop AS ({purchase_experiment.EXPERIMENT_POPULATION_SQL})
SELECT ab_group, count(*) AS users, count(*) FILTER (WHERE orders > 0) AS buyers FROM pop GROUP BY 1
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_first_purchase_conversion_and_split(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    arms = {g: (n, x) for g, n, x in duck_rows(root, POPULATION_ARMS_SQL, ["ab_group", "users", "buyers"])}
    n1, x1 = arms["treatment"]
    n2, x2 = arms["control"]
    pooled = (x1 + x2) / (n1 + n2)
    z = (x1 / n1 - x2 / n2) / math.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n2))
    rows = {r.ab_group: r for r in purchase_experiment.first_purchase_conversion(spark, root).collect()}
    assert set(rows) == {"treatment", "control"}
    for g, (n, x) in arms.items():
        r = rows[g]
        assert (r.users, r.buyers) == (n, x)
        assert r.conversion == pytest.approx(x / n, rel=1e-12)
        assert r.z == pytest.approx(z, rel=1e-9)
        assert r.p_value == pytest.approx(normal_upper(z), rel=1e-6, abs=1e-15)
    s = purchase_experiment.sample_ratio_test(spark, root).first()
    assert (s.control_users, s.treatment_users) == (n2, n1)
    e = (n1 + n2) / 2
    chi2 = ((n1 - e) ** 2 + (n2 - e) ** 2) / e
    assert s.chi2 == pytest.approx(chi2, rel=1e-12)
    assert s.p == pytest.approx(math.erfc(math.sqrt(chi2 / 2)), rel=1e-6, abs=1e-15)
    assert s.mismatch == (math.erfc(math.sqrt(chi2 / 2)) < 0.01)


MAU_SQL = """
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, count(DISTINCT user_id) AS mau FROM shop_events
WHERE event_date >= TIMESTAMP '2024-01-01' AND event_date < TIMESTAMP '2025-01-01' GROUP BY 1
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mau_trend_least_squares(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    ys = [float(m) for _, m in sorted(duck_rows(root, MAU_SQL, ["month", "mau"]))]
    n = len(ys)
    xs = list(range(n))
    mx, my = sum(xs) / n, sum(ys) / n
    sxx = sum((x - mx) ** 2 for x in xs)
    syy = sum((y - my) ** 2 for y in ys)
    sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    slope = sxy / sxx
    r = marketplace.mau_trend(spark, root).first()
    assert r.n == n
    assert r.slope == pytest.approx(slope, rel=1e-9, abs=1e-9)
    assert r.intercept == pytest.approx(my - slope * mx, rel=1e-9, abs=1e-9)
    assert r.r2 == pytest.approx(sxy * sxy / (sxx * syy), rel=1e-9)
    se = math.sqrt(max(syy - slope * slope * sxx, 0.0) / ((n - 2) * sxx))
    assert r.se == pytest.approx(se, rel=1e-6, abs=1e-9)
    if se > 0:
        t = slope / se
        p = t_two_sided(t, n - 2)
        assert r.t == pytest.approx(t, rel=1e-6)
        assert r.p == pytest.approx(p, rel=1e-6, abs=1e-12)
        want = "growth" if p < 0.05 and slope > 0 else "decline" if p < 0.05 and slope < 0 else "no trend"
        assert r.trend == want


REVENUE_SQL = f"""
SELECT ab_group, revenue FROM ({purchase_experiment.EXPERIMENT_POPULATION_SQL})
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revenue_mann_whitney_by_pairs(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = duck_rows(root, REVENUE_SQL, ["ab_group", "revenue"])
    t = [float(v) for g, v in rows if g == "treatment"]
    c = [float(v) for g, v in rows if g == "control"]
    u1 = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in t for b in c)
    n1, n2 = len(t), len(c)
    big = n1 + n2
    groups: dict = {}
    for v in t + c:
        groups[v] = groups.get(v, 0) + 1
    ties = sum(k ** 3 - k for k in groups.values())
    sd = math.sqrt(n1 * n2 / 12.0 * (big + 1 - ties / (big * (big - 1))))
    z = (u1 - n1 * n2 / 2.0 - 0.5) / sd
    r = purchase_experiment.revenue_mann_whitney(spark, root).first()
    assert (r.n1, r.n2) == (n1, n2)
    assert r.u1 == pytest.approx(u1)
    assert r.z == pytest.approx(z, rel=1e-9)
    assert r.p == pytest.approx(normal_upper(z), rel=1e-6, abs=1e-15)
    assert r.significant == (normal_upper(z) < 0.05)


CUMULATIVE_ROWS_SQL = """
SELECT ab_group, user_id, event_ts,
  CASE WHEN event_name IN ('first_deposit', 'second_deposit') THEN coalesce(amount, 0) ELSE 0 END AS dep
FROM trade_abt WHERE event_ts >= TIMESTAMP '2025-06-02 00:00:00'
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cumulative_deposit_ttest_day_by_day(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = _abt_rows(root, CUMULATIVE_ROWS_SQL)
    got = {r.day: r for r in trading.cumulative_deposit_ttest(spark, root).collect()}
    days = sorted({ts.date() for _, _, ts, _ in rows})
    assert sorted(got) == days
    for day in days:
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        units: dict = {}
        for g, u, ts, dep in rows:
            if ts < end:
                units[(g, u)] = units.get((g, u), 0.0) + float(dep)
        arms = {g: [v for (gg, _), v in units.items() if gg == g] for g in ("test", "control")}
        r = got[day]
        assert (r.test_users, r.control_users) == (len(arms["test"]), len(arms["control"]))
        for g, mean in (("test", r.test_mean), ("control", r.control_mean)):
            if arms[g]:
                assert mean == pytest.approx(sum(arms[g]) / len(arms[g]), rel=1e-9)
        a, b = arms["test"], arms["control"]
        if len(a) < 2 or len(b) < 2:
            assert r.p is None
            continue
        ma, mb = sum(a) / len(a), sum(b) / len(b)
        va = sum((x - ma) ** 2 for x in a) / (len(a) - 1)
        vb = sum((x - mb) ** 2 for x in b) / (len(b) - 1)
        if va / len(a) + vb / len(b) == 0:
            assert r.p is None
            continue
        tt, df = _welch(len(a), len(b), ma, mb, va, vb)
        assert r.p == pytest.approx(t_two_sided(tt, df), rel=1e-6, abs=1e-12)


EXACT_SAMPLES_SQL = f"""
WITH pop AS ({purchase_experiment.EXPERIMENT_POPULATION_SQL})
SELECT 'arppu' AS sample, ab_group, revenue AS x FROM pop WHERE orders > 0
UNION ALL
SELECT 'aov', p.ab_group, o.total_price FROM pop p
JOIN (SELECT DISTINCT ON (order_id) * FROM shop_orders) o ON o.user_id = p.user_id
"""


def _split_counts(n1: int, n2: int) -> dict:
    """Number of ways to pick n1 of the ranks 1..n1+n2, by U = rank sum - n1(n1+1)/2."""
    ways = [dict() for _ in range(n1 + 1)]
    ways[0][0] = 1
    for rank in range(1, n1 + n2 + 1):
        for k in range(min(rank, n1), 0, -1):
            for s, c in ways[k - 1].items():
                ways[k][s + rank] = ways[k].get(s + rank, 0) + c
    base = n1 * (n1 + 1) // 2
    return {s - base: c for s, c in ways[n1].items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exact_rank_sum_by_enumeration(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    samples: dict = {}
    for name, g, x in duck_rows(root, EXACT_SAMPLES_SQL, ["sample", "ab_group", "x"]):
        samples.setdefault(name, {}).setdefault(g, []).append(float(x))
    got = {r.sample: r for r in purchase_experiment.revenue_mann_whitney_exact(spark, root).collect()}
    for sample, source, alternative in [("arppu", "arppu", "greater"), ("aov", "aov", "greater"),
                                        ("total_revenue", "arppu", "less")]:
        t = samples.get(source, {}).get("treatment", [])
        c = samples.get(source, {}).get("control", [])
        r = got[sample]
        assert (r.n1, r.n2, r.alternative) == (len(t), len(c), alternative)
        if not t or not c:
            assert r.p is None
            continue
        u1 = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in t for b in c)
        assert r.u1 == pytest.approx(u1)
        counts = _split_counts(len(t), len(c))
        total = sum(counts.values())
        if alternative == "greater":
            p = sum(v for u, v in counts.items() if u >= u1 - 1e-9) / total
        else:
            p = sum(v for u, v in counts.items() if u <= u1 + 1e-9) / total
        assert r.p == pytest.approx(p, rel=1e-9, abs=1e-12)
        assert r.significant == (p < 0.05)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_purchase_scorecard_repeats_its_parts(spark, data_dir, scratch, folder):
    root = f"{data_dir}/{folder}"
    card = {r.metric: r for r in purchase_experiment.purchase_experiment_scorecard(spark, root).collect()}
    conv = {r.ab_group: r for r in purchase_experiment.first_purchase_conversion(spark, root).collect()}
    units = {(r.metric, r.ab_group): r.value for r in purchase_experiment.experiment_unit_metrics(spark, root).collect()}
    normal = purchase_experiment.revenue_mann_whitney(spark, root).first()
    exact = {r.sample: r for r in purchase_experiment.revenue_mann_whitney_exact(spark, root).collect()}
    fp = card["first_purchase"]
    assert (fp.control, fp.treatment) == (conv["control"].conversion, conv["treatment"].conversion)
    assert (fp.test, fp.alternative, fp.statistic, fp.p_value) == ("z", "greater", conv["control"].z,
                                                                   conv["control"].p_value)
    arpu = card["arpu"]
    assert (arpu.control, arpu.treatment) == (units[("arpu", "control")], units[("arpu", "treatment")])
    assert (arpu.test, arpu.statistic, arpu.p_value) == ("mw_normal", normal.u1, normal.p)
    for metric in ("arppu", "aov", "total_revenue"):
        r = card[metric]
        assert (r.control, r.treatment) == (units[(metric, "control")], units[(metric, "treatment")])
        assert (r.test, r.alternative, r.statistic, r.p_value) == (
            "mw_exact", exact[metric].alternative, exact[metric].u1, exact[metric].p)
    for r in card.values():
        assert r.abs_lift == pytest.approx(r.treatment - r.control)
        if r.control:
            assert r.rel_lift == pytest.approx((r.treatment - r.control) / r.control)
        assert r.significant == (r.p_value is not None and r.p_value < 0.05)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_deposit_scorecard_repeats_its_parts(spark, data_dir, scratch, folder):
    root = f"{data_dir}/{folder}"
    card = {r.metric: r for r in trading.deposit_experiment_scorecard(spark, root).collect()}
    for metric, job, alternative in [("deposit_per_user", trading.deposit_per_user_welch, "two-sided"),
                                     ("deposit_per_payer", trading.deposit_per_payer_welch, "greater")]:
        w = job(spark, root).first()
        r = card[metric]
        assert (r.control, r.test, r.test_name, r.alternative) == (w.mean2, w.mean1, "welch", alternative)
        assert (r.statistic, r.p_value) == (w.t, w.p)
    steps = {(r.transition, r.ab_group): r for r in trading.deposit_step_conversion(spark, root).collect()}
    for metric, alternative in [("registration_to_first_deposit", "less"), ("first_to_second_deposit", "greater")]:
        t, c = steps[(metric, "test")], steps[(metric, "control")]
        r = card[metric]
        assert (r.control, r.test, r.test_name, r.alternative) == (c.conversion, t.conversion, "z", alternative)
        pooled = (t.to_users + c.to_users) / (t.from_users + c.from_users)
        z = (t.to_users / t.from_users - c.to_users / c.from_users) / math.sqrt(
            pooled * (1 - pooled) * (1 / t.from_users + 1 / c.from_users))
        assert r.statistic == pytest.approx(z, rel=1e-9)
        p = normal_upper(z) if alternative == "greater" else 1.0 - normal_upper(z)
        assert r.p_value == pytest.approx(p, rel=1e-6, abs=1e-15)
    for r in card.values():
        assert r.abs_lift == pytest.approx(r.test - r.control)
        assert r.significant == (r.p_value is not None and r.p_value < 0.05)
