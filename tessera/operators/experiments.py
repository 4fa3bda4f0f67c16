"""A/B-test operators: population, split checks and significance tests as Spark jobs.

Per-unit values are built with one grouped shuffle on the unit; each test then
reduces them to per-arm moments, counts or per-value rank counts, and finally
to one summary row whose p-value is computed on the JVM. Arms are a grouping
key, never separate scans. Arm 1 is always the treatment, arm 2 the control.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import safe_div
from tessera.functions.stats import chi2_sf, normal_sf, tail
from tessera.operators.activity import distinct_orders
from tessera.operators.distribution import exact_quantiles, value_range, values_at_ranks

MONEY = "decimal(18,4)"
"""Amounts that are summed exactly."""


def population(users: DataFrame, assignment: DataFrame, orders: DataFrame, start: str, end: str,
               user: str = "user_id", arm: str = "ab_group") -> DataFrame:
    """Single-arm, known users registered in [start, end], with the totals of their distinct orders (any date).

    Orders are reduced to enrolled users before anything is shuffled by order or summed.
    """
    single = (
        assignment.select(user, arm).distinct()
        .groupBy(user)
        .agg(F.count(F.lit(1)).alias("arms"), F.min(arm).alias(arm))
        .where(F.col("arms") == 1)
        .drop("arms")
    )
    reg = F.col("registration_date")
    enrolled = single.join(users.select(user, "registration_date"), user, "inner").where(
        (reg >= F.lit(start).cast("timestamp_ntz")) & (reg <= F.lit(end).cast("timestamp_ntz"))
    )
    theirs = orders.select(user, "order_id", "order_date", "total_price").join(enrolled.select(user), user, "left_semi")
    per_user = distinct_orders(theirs).groupBy(user).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("total_price").cast("decimal(20,2)")).cast("double").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
    )
    return enrolled.join(per_user, user, "left").select(
        user,
        arm,
        "registration_date",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
        "first_order_date",
    )


def arm_contamination(df: DataFrame, experiment: str, user: str = "user_id", arm: str = "ab_group") -> DataFrame:
    """Distinct users and those seen under more than one arm."""
    per_user = df.groupBy(user).agg(F.count_distinct(arm).alias("arms"))
    return per_user.agg(
        F.count(F.lit(1)).cast("bigint").alias("users"),
        F.count_if(F.col("arms") > 1).cast("bigint").alias("multi_arm_users"),
    ).select(
        F.lit(experiment).alias("experiment"), "users", "multi_arm_users",
        safe_div(F.col("multi_arm_users") * 100.0, F.col("users")).alias("multi_arm_pct"),
    )


def arm_balance(df: DataFrame, dims: Sequence[str], user: str = "user_id", arm: str = "ab_group") -> DataFrame:
    """Distinct users per arm overall and per value of each ``dims`` column, with arm shares."""
    parts = [df.select(F.lit("all").alias("dimension"), F.lit("all").alias("value"), arm, user)]
    for d in dims:
        parts.append(df.select(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"), arm, user))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    counts = long.groupBy("dimension", "value", arm).agg(F.count_distinct(user).cast("bigint").alias("users"))
    total = F.sum("users").over(Window.partitionBy("dimension", "value"))
    return counts.select("dimension", "value", arm, "users",
                         safe_div(F.col("users") * 100.0, total).alias("share_pct"))


def sample_ratio_test(units: DataFrame, arm: str, control: str, treatment: str,
                      alpha: float = 0.01) -> DataFrame:
    """Chi-square test of the two arms' unit counts against an even split."""
    s = units.agg(
        F.count_if(F.col(arm) == control).cast("bigint").alias("control_users"),
        F.count_if(F.col(arm) == treatment).cast("bigint").alias("treatment_users"),
    )
    n = F.col("control_users") + F.col("treatment_users")
    e = n / 2.0
    chi2 = safe_div((F.col("control_users") - e) ** 2 + (F.col("treatment_users") - e) ** 2, e)
    return s.withColumn("chi2", chi2).select(
        "control_users", "treatment_users", "chi2", F.lit(1).alias("df"),
        chi2_sf(F.col("chi2"), F.lit(1.0)).alias("p"),
    ).withColumn("mismatch", F.col("p") < alpha)


def ztest_columns(n1: Column, x1: Column, n2: Column, x2: Column, alternative: str):
    """Pooled two-proportion z statistic and p-value (no continuity correction)."""
    p = (x1 + x2) / (n1 + n2)
    se = F.sqrt(p * (1 - p) * (1.0 / n1 + 1.0 / n2))
    ok = (n1 > 0) & (n2 > 0) & (p > 0) & (p < 1)
    z = F.when(ok, (x1 / n1 - x2 / n2) / se)
    return z, tail(z, alternative, "normal")


def proportion_ztest(units: DataFrame, arm: str, success: str, treatment: str, control: str,
                     alternative: str, by: Sequence[str] = ()) -> DataFrame:
    """Per segment: units and successes per arm, conversions, z and p (treatment vs control)."""
    a = F.col(arm)
    s = units.groupBy(*by).agg(
        F.count_if(a == treatment).cast("bigint").alias("n1"),
        F.count_if((a == treatment) & F.col(success)).cast("bigint").alias("x1"),
        F.count_if(a == control).cast("bigint").alias("n2"),
        F.count_if((a == control) & F.col(success)).cast("bigint").alias("x2"),
    )
    z, p = ztest_columns(F.col("n1"), F.col("x1"), F.col("n2"), F.col("x2"), alternative)
    return s.select(
        *by, "n1", "x1", "n2", "x2",
        safe_div(F.col("x1"), F.col("n1")).alias("conv1"),
        safe_div(F.col("x2"), F.col("n2")).alias("conv2"),
        z.alias("z"), p.alias("p"),
    )


def welch_ttest(units: DataFrame, arm: str, value: str, treatment: str, control: str,
                alternative: str = "two-sided", by: Sequence[str] = ()) -> DataFrame:
    """Unequal-variance t-test of ``value`` per unit; NULL statistics when undefined."""
    a = F.col(arm)
    v = F.col(value).cast("double")
    s = units.groupBy(*by).agg(
        F.count_if(a == treatment).cast("bigint").alias("n1"),
        F.count_if(a == control).cast("bigint").alias("n2"),
        F.avg(F.when(a == treatment, v)).alias("mean1"),
        F.avg(F.when(a == control, v)).alias("mean2"),
        F.var_samp(F.when(a == treatment, v)).alias("var1"),
        F.var_samp(F.when(a == control, v)).alias("var2"),
    )
    return welch_from_moments(s, by, alternative)


def welch_from_moments(s: DataFrame, by: Sequence[str], alternative: str) -> DataFrame:
    """Welch statistic, degrees of freedom and p-value from per-arm n, mean and variance."""
    ok = (F.col("n1") >= 2) & (F.col("n2") >= 2)
    a = F.col("var1") / F.col("n1")
    b = F.col("var2") / F.col("n2")
    ok = ok & ((a + b) > 0)
    t = F.when(ok, (F.col("mean1") - F.col("mean2")) / F.sqrt(a + b))
    dof = F.when(ok, (a + b) ** 2 / (a * a / (F.col("n1") - 1) + b * b / (F.col("n2") - 1)))
    out = s.withColumn("t", t).withColumn("df", dof)
    return out.select(
        *by, "n1", "n2", "mean1", "mean2", "t", "df",
        tail(F.col("t"), alternative, "t", F.col("df")).alias("p"),
    )


def rank_counts(units: DataFrame, arm: str, value: str, treatment: str, control: str,
                by: Sequence[str] = ()) -> DataFrame:
    """Per distinct value: treatment count ``a``, control count ``b`` and controls below it.

    The prefix sum runs in two levels so no task sees every distinct value:
    values fall in ordered value ranges (``value_range``, a per-row
    expression), range totals are summed over the few range rows of each
    segment, and each range computes its own running sum.
    """
    by = list(by)
    a = F.col(arm)
    counts = units.groupBy(*by, F.col(value).cast("double").alias("v")).agg(
        F.count_if(a == treatment).alias("a"), F.count_if(a == control).alias("b")
    )
    bucketed = counts.withColumn("bucket", value_range(F.col("v")))
    within = Window.partitionBy(*by, "bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    running = bucketed.withColumn("b_run", F.coalesce(F.sum("b").over(within), F.lit(0)))
    per_bucket = running.groupBy(*by, "bucket").agg(F.sum("b").alias("bb"))
    offsets = per_bucket.select(
        *by, "bucket",
        (F.sum("bb").over(Window.partitionBy(*by).orderBy("bucket")) - F.col("bb")).alias("b_before"),
    )
    return running.join(offsets, [*by, "bucket"], "inner").select(
        *by, "v", "a", "b", (F.col("b_before") + F.col("b_run")).alias("b_below"),
    )


def u_statistic(units: DataFrame, arm: str, value: str, treatment: str, control: str,
                by: Sequence[str] = ()) -> DataFrame:
    """Per segment: n1, n2, U1 (ties count half) and the tie term sum(t^3 - t)."""
    rc = rank_counts(units, arm, value, treatment, control, by)
    t = (F.col("a") + F.col("b")).cast("double")
    return rc.groupBy(*by).agg(
        F.sum("a").cast("bigint").alias("n1"),
        F.sum("b").cast("bigint").alias("n2"),
        F.sum(F.col("a") * (F.col("b_below") + F.col("b") / 2.0)).cast("double").alias("u1"),
        F.sum(t * t * t - t).alias("ties"),
    )


def mann_whitney(units: DataFrame, arm: str, value: str, treatment: str, control: str,
                 alternative: str = "greater", by: Sequence[str] = ()) -> DataFrame:
    """Rank-sum test, normal approximation with tie and continuity corrections."""
    s = u_statistic(units, arm, value, treatment, control, by)
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    nn = n1 + n2
    mu = n1 * n2 / 2.0
    sd = F.sqrt(n1 * n2 / 12.0 * (nn + 1 - F.col("ties") / (nn * (nn - 1))))
    u2 = n1 * n2 - F.col("u1")
    if alternative == "greater":
        u, factor = F.col("u1"), 1.0
    elif alternative == "less":
        u, factor = u2, 1.0
    else:
        u, factor = F.greatest(F.col("u1"), u2), 2.0
    ok = (F.col("n1") > 0) & (F.col("n2") > 0) & (sd > 0)
    z = F.when(ok, (u - mu - 0.5) / sd)
    p = F.when(z.isNotNull(), F.least(F.lit(1.0), normal_sf(z) * factor))
    zsign = -1.0 if alternative == "less" else 1.0
    return s.select(*by, "n1", "n2", "u1", (z * zsign).alias("z"), p.alias("p"))


def _next_prime(n: int) -> int:
    """The smallest prime above ``n``."""
    n += 1
    while n < 2 or any(n % d == 0 for d in range(2, math.isqrt(n) + 1)):
        n += 1
    return n


def _share_at_least(m: int, n: int, u: float) -> float:
    """P(U >= u) over all splits of m + n distinct ranks, m <= n.

    U's characteristic function is a product of m sine ratios; its values at the L-th roots of
    unity, L a prime above m * n + 1, give every probability, and their sum from u on has a closed
    form. For large samples only the first terms differ from zero in double precision; for
    small ones, whose terms rise again further on, every term is added.
    """
    low, total = max(0, math.ceil(u - 1e-9)), m * n
    count = total - low + 1
    if count <= 0 or low == 0:
        return float(low == 0)
    size = _next_prime(total + 1)
    later_peak = sum(math.log(i / (n + i)) for i in range(1, m + 1, 2))
    share, j, block = count / size, 1, 256
    while j <= (size - 1) // 2:
        angle = np.pi * np.arange(j, min(j + block, (size - 1) // 2 + 1), dtype=np.float64) / size
        value = np.ones_like(angle)
        for i in range(1, m + 1, 4096):
            k = np.arange(i, min(i + 4096, m + 1), dtype=np.float64)[:, None]
            value *= (k * np.sin((n + k) * angle) / ((n + k) * np.sin(k * angle))).prod(axis=0)
        share += 2.0 / size * float((value * np.cos(low * angle) * np.sin(count * angle) / np.sin(angle)).sum())
        if later_peak < -46 and np.abs(value).max() < 1e-20:
            break
        j += block
        block = min(2 * block, 1 << 16) if m <= 64 else block
    return min(1.0, max(0.0, share))


def exact_u_tail(n1: int, n2: int, u1: float, alternative: str) -> float:
    """Exact P(U >= u1) ('greater'), P(U <= u1) ('less') or twice the smaller ('two-sided'), for untied samples of any size."""
    m, n = sorted((int(n1), int(n2)))
    if alternative == "greater":
        return _share_at_least(m, n, u1)
    if alternative == "less":
        return _share_at_least(m, n, m * n - u1)
    return min(1.0, 2.0 * min(_share_at_least(m, n, u1), _share_at_least(m, n, m * n - u1)))


def mann_whitney_exact(units: DataFrame, arm: str, value: str, treatment: str, control: str,
                       alternative: str | Mapping[str, str], by: Sequence[str]) -> DataFrame:
    """Rank-sum test with the exact null distribution of U (ties ignored in the distribution).

    ``alternative`` is one value or a mapping from the first ``by`` column's
    value to its alternative. U1 comes from the distributed rank counts; the exact tail is evaluated by a
    grouped pandas function on the one summary row per segment, and is NULL if an arm is empty.
    """
    by = list(by)
    s = u_statistic(units, arm, value, treatment, control, by)
    schema = ", ".join([f"`{b}` string" for b in by] + ["n1 bigint", "n2 bigint", "u1 double", "p double"])

    def exact(pdf: pd.DataFrame) -> pd.DataFrame:
        ps = []
        for r in pdf.to_dict("records"):
            n1, n2, u1 = int(r["n1"]), int(r["n2"]), r["u1"]
            alt = alternative if isinstance(alternative, str) else alternative[r[by[0]]]
            if n1 == 0 or n2 == 0:
                ps.append(None)
            else:
                ps.append(exact_u_tail(n1, n2, float(u1), alt))
        out = pdf[[*by, "n1", "n2", "u1"]].copy()
        out["p"] = ps
        return out

    return s.groupBy(*by).applyInPandas(exact, schema)


def resampled_ranks(n: int, q: float, replicates: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """0-based ranks, in a sorted sample of ``n``, of the two values that quantile ``q`` of each resample lies between.

    A resample draws n values with replacement. Its k-th smallest is the value at rank ceil(n * U), where
    U, the k-th smallest of n uniform numbers, follows Beta(k, n - k + 1); the one after it is
    the smallest of the n - k numbers left above U.
    """
    k = math.floor(q * (n - 1)) + 1
    first = rng.beta(k, n - k + 1, replicates)
    second = first if k == n else first - (1 - first) * np.expm1(np.log1p(-rng.random(replicates)) / (n - k))
    low, high = (np.clip(np.ceil(n * u).astype(np.int64) - 1, 0, n - 1) for u in (first, second))
    return low, high


def bootstrap_percentile_diff(units: DataFrame, arm: str, value: str, treatment: str, control: str,
                              qs: Sequence[float] = (0.25, 0.5, 0.75), replicates: int = 1000, seed: int = 341,
                              level: float = 0.95) -> DataFrame:
    """Observed percentile differences (treatment - control) with percentile-bootstrap intervals.

    Each replicate resamples both arms with replacement at their own size. Only the ranks that decide a percentile are drawn
    (``resampled_ranks``) and looked up in the sorted sample, so the work beyond sorting
    does not grow with units x replicates. Reruns with the same seed repeat exactly. If
    an arm has no units, its values, the differences and the interval are NULL and ``replicates`` is 0.
    """
    arms = units.where(F.col(arm).isin(treatment, control)).select(F.col(arm).alias("arm"), F.col(value).cast("double").alias("v"))
    names = [f"q{i}" for i in range(len(qs))]
    observed = exact_quantiles(arms, ["arm"], "v", qs, names)

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, n in zip(frame["arm"], frame["n"]):
                rng = np.random.default_rng([seed, int(name == treatment)])
                for i, q in enumerate(qs):
                    for upper, ranks in enumerate(resampled_ranks(int(n), q, replicates, rng)):
                        yield pd.DataFrame({"arm": name, "i": i, "r": np.arange(replicates), "upper": bool(upper),
                                            "part": q * (n - 1) % 1, "rank": ranks})

    ranks = observed.select("arm", "n").mapInPandas(draw, "arm string, i int, r int, upper boolean, part double, rank long")
    found = values_at_ranks(arms, "arm", "v", ranks)

    def percentile(name: str) -> Column:
        low, high = (F.max(F.when((F.col("arm") == name) & (F.col("upper") == upper), F.col("value"))) for upper in (False, True))
        return low + F.max(F.when(F.col("arm") == name, F.col("part"))) * (high - low)

    diffs = found.groupBy("i", "r").agg((percentile(treatment) - percentile(control)).alias("d"))
    tails = F.array(F.lit((1 - level) / 2), F.lit((1 + level) / 2))
    ci = diffs.groupBy("i").agg(F.percentile("d", tails).alias("ci"), F.count("d").cast("int").alias("replicates"))
    by_arm = [F.max(F.when(F.col("arm") == name, F.array(*names))).alias(c) for name, c in ((control, "c"), (treatment, "t"))]
    asked = units.sparkSession.range(1).select(F.posexplode(F.array(*[F.lit(int(round(q * 100))) for q in qs])).alias("i", "q"))
    c, t = F.col("c")[F.col("i")], F.col("t")[F.col("i")]
    return asked.crossJoin(observed.agg(*by_arm)).join(ci, "i", "left").select(
        "q", c.alias("control_value"), t.alias("test_value"), (t - c).alias("observed_diff"),
        F.col("ci")[0].alias("ci_lower"), F.col("ci")[1].alias("ci_upper"),
        F.coalesce("replicates", F.lit(0)).alias("replicates"),
    )


def cumulative_welch(rows: DataFrame, unit: str, arm: str, ts: str, amount: Column,
                     treatment: str, control: str) -> DataFrame:
    """Day by day: per-arm units and mean value so far, and the two-sided Welch p-value.

    Rows are reduced to (arm, unit, day) with the day's amount ``x``; a per-unit
    running total ``c`` gives each day's change to the arm's sum (x), sum of
    squares (x(2c - x)) and unit count (1 on the unit's first day). Running
    sums of those changes over a day x arm grid give the moments without
    rescanning history. Amounts are summed as decimals with four places, so
    equal units have a variance of exactly 0 and no test result.
    """
    daily = rows.groupBy(arm, unit, F.to_date(F.col(ts)).alias("day")).agg(
        F.coalesce(F.sum(amount.cast(MONEY)), F.lit(0)).cast(MONEY).alias("x")
    )
    wu = Window.partitionBy(arm, unit).orderBy("day")
    daily = daily.withColumn("c", F.sum("x").over(wu.rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY)).withColumn(
        "first", F.row_number().over(wu) == 1
    )
    deltas = daily.groupBy(arm, "day").agg(
        F.count_if(F.col("first")).alias("dn"),
        F.sum("x").alias("ds"),
        F.sum((F.col("c") * 2 - F.col("x")).cast(MONEY) * F.col("x")).alias("dq"),
    )
    days = daily.select("day").distinct()
    arms = daily.select(arm).distinct()
    grid = days.crossJoin(arms).join(deltas, [arm, "day"], "left").fillna(0, ["dn", "ds", "dq"])
    wr = Window.partitionBy(arm).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    run = grid.select(
        arm, "day",
        F.sum("dn").over(wr).alias("n"), F.sum("ds").over(wr).alias("s"), F.sum("dq").over(wr).alias("q"),
    )
    a = F.col(arm)
    per_day = run.groupBy("day").agg(
        F.max(F.when(a == treatment, F.col("n"))).alias("n1"),
        F.max(F.when(a == control, F.col("n"))).alias("n2"),
        F.max(F.when(a == treatment, F.col("s"))).alias("s1"),
        F.max(F.when(a == control, F.col("s"))).alias("s2"),
        F.max(F.when(a == treatment, F.col("q"))).alias("q1"),
        F.max(F.when(a == control, F.col("q"))).alias("q2"),
    ).fillna(0, ["n1", "n2", "s1", "s2", "q1", "q2"])

    def var(s, q, n):
        return F.when(n >= 2, (q * n - s * s).cast("double") / n / (n - 1))

    m = per_day.select(
        "day",
        F.col("n1").cast("bigint").alias("n1"), F.col("n2").cast("bigint").alias("n2"),
        safe_div(F.col("s1").cast("double"), F.col("n1")).alias("mean1"),
        safe_div(F.col("s2").cast("double"), F.col("n2")).alias("mean2"),
        var(F.col("s1"), F.col("q1"), F.col("n1")).alias("var1"),
        var(F.col("s2"), F.col("q2"), F.col("n2")).alias("var2"),
    )
    return welch_from_moments(m, ["day"], "two-sided")


def sequential_test(units: DataFrame, arm: str, day: str, value: str, treatment: str, control: str, width: float = 100.0) -> DataFrame:
    """Per day: units and mean value of both arms so far, and a p-value that stays valid when read every day.

    A mixture sequential probability ratio test: differences are weighed by a normal distribution of variance ``width``, and the p-value
    is the smallest one so far. ``units`` has one row a unit, with the day from which its value is final.
    """
    x, running = F.col(value).cast(MONEY), Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    arms = {"control": F.col(arm) == control, "test": F.col(arm) == treatment}
    sums = {f"{s}_{name}": F.coalesce(F.sum(F.when(which, v)), F.lit(0)) for name, which in arms.items() for s, v in (("n", F.lit(1)), ("s", x), ("q", x * x))}
    days = units.where(F.col(arm).isin(control, treatment)).groupBy(F.col(day).alias("day")).agg(*[v.alias(k) for k, v in sums.items()])
    so_far = days.select("day", *[F.sum(k).over(running).alias(k) for k in sums])
    mean = {k: safe_div(F.col(f"s_{k}"), F.col(f"n_{k}")) for k in arms}
    spread = lambda k: (F.col(f"q_{k}") * F.col(f"n_{k}") - F.col(f"s_{k}") * F.col(f"s_{k}")).cast("double")
    part = lambda k: F.when(F.col(f"n_{k}") >= 2, spread(k) / F.col(f"n_{k}") / F.col(f"n_{k}") / (F.col(f"n_{k}") - 1))
    rows = so_far.select("day", *[F.col(f"n_{k}").cast("bigint").alias(f"{k}_users") for k in arms], *[m.alias(f"{k}_mean") for k, m in mean.items()],
                         (mean["test"] - mean["control"]).alias("diff"), (part("control") + part("test")).alias("v"))
    v, diff = F.col("v"), F.col("diff")
    ratio = F.when(v > 0, F.sqrt((v + width) / v) * F.exp(-width / 2 * diff * diff / (v * (v + width))))
    p = F.least(F.lit(1.0), F.coalesce(F.min(ratio).over(running), F.lit(1.0)))
    return rows.withColumn("p_value", p).withColumn("significant", F.col("p_value") < 0.05).drop("v")


def metric_moments(rows: DataFrame, metric: str, arm: str, value: str, experiment: str, arms: Mapping[str, str], shares: Sequence[str] = ()) -> DataFrame:
    """(experiment, metric, arm, n, value, variance) per metric and arm; the metrics in ``shares`` are of 0 and 1 and have the variance p * (1 - p)."""
    name = F.create_map(*[F.lit(x) for pair in arms.items() for x in pair])[F.col(arm)]
    v = F.col(value)
    spread = F.when(F.col(metric).isin(list(shares)), F.var_pop(v)).otherwise(F.var_samp(v))
    sums = rows.groupBy(F.col(metric).alias("metric"), name.alias("arm")).agg(F.count(v).alias("n"), F.avg(v).alias("value"), spread.alias("variance"))
    return sums.select(F.lit(experiment).alias("experiment"), "metric", "arm", "n", "value", "variance")


def detectable_effects(parts: DataFrame, metrics: Sequence[tuple[str, str, bool]]) -> DataFrame:
    """Smallest effect that each metric could show with 5% significance and 80% power, next to the effect seen.

    ``parts`` come from ``metric_moments`` with arms control and treated; ``metrics`` lists (experiment, metric, two-sided?), each of
    which gets a row.
    """
    wanted = parts.sparkSession.createDataFrame([(e, m, 1.959964 if two else 1.644854) for e, m, two in metrics], "experiment string, metric string, z double")
    of = lambda arm, c: F.max(F.when(F.col("arm") == arm, F.col(c)))
    wide = parts.groupBy("experiment", "metric").agg(of("control", "n").alias("n_control"), of("treated", "n").alias("n_treated"), of("control", "value").alias("control"), of("treated", "value").alias("treated"), of("control", "variance").alias("v"))
    rows = wanted.join(wide, ["experiment", "metric"], "left").fillna(0, ["n_control", "n_treated"])
    n1, n2, v = F.col("n_control"), F.col("n_treated"), F.col("v")
    rows = rows.withColumn("effect", F.col("treated") - F.col("control")).withColumn("mde", F.when((n1 > 0) & (n2 > 0) & (v > 0), (F.col("z") + 0.841621) * F.sqrt(v * (1 / n1 + 1 / n2))))
    return rows.select("experiment", "metric", "n_control", "n_treated", "control", "effect", "mde", safe_div(F.col("mde"), F.col("control")).alias("relative_mde"), (F.abs("effect") >= F.col("mde")).alias("detectable"))


def lift_columns(control: Column, treatment: Column):
    """Absolute lift (treatment - control) and relative lift as a fraction of control."""
    abs_lift = treatment - control
    return abs_lift, F.try_divide(abs_lift, F.when(control != 0, control))
