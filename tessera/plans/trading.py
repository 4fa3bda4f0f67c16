"""Trading-app jobs: acquisition, onboarding funnel, deposits and the onboarding experiment.

The experiment unit is (ab_group, user_id): a user logged under both arms
counts in each. Per-unit flags and totals come from one grouped pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import pct, safe_div
from tessera.operators import distribution as D
from tessera.operators import experiments as X
from tessera.operators import funnels as FN
from tessera.operators.activity import rolling_mean
from tessera.sources import read_table
from tessera.sources.store import write_table

STEPS = [
    "install / open_web",
    "introduction",
    "registration",
    "main_page",
    "onboarding_complete",
    "first_deposit",
    "asset_purchase",
    "second_deposit",
]
DEPOSITS = ["first_deposit", "second_deposit"]
CONTROL, TEST = "control", "test"
EXPERIMENT_START = "2025-06-02 00:00:00"
ALPHA = 0.05


def _is_deposit():
    return F.col("event_name").isin(DEPOSITS)


def trade_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Onboarding funnel from install to second deposit over the history."""
    h = read_table(spark, root, "trade_history")
    return FN.funnel(FN.step_users(h, STEPS, "user_id", "event_name"), STEPS)


def trade_funnel_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Onboarding funnel per experiment arm."""
    abt = read_table(spark, root, "trade_abt")
    pairs = FN.step_users(abt, STEPS, "user_id", "event_name", ["ab_group"])
    return FN.funnel(pairs, STEPS, ["ab_group"], abt.select("ab_group").distinct())


def trade_new_users_daily(spark: SparkSession, root: str) -> DataFrame:
    """New users per first day, overall and per country and platform, with a 7-row mean."""
    h = read_table(spark, root, "trade_history").select("user_id", "first_dt", "country_code", "platform")
    long = h.select(
        "user_id", "first_dt",
        F.explode(F.array(
            F.lit("all"),
            F.concat(F.lit("country="), F.col("country_code")),
            F.concat(F.lit("platform="), F.col("platform")),
        )).alias("segment"),
    )
    daily = long.groupBy("first_dt", "segment").agg(F.count_distinct("user_id").cast("bigint").alias("new_users"))
    return rolling_mean(daily, "first_dt", "new_users", 7, by=["segment"], name="new_users_7")


def new_users_before_after(spark: SparkSession, root: str, cutoff: str = "2025-04-27") -> DataFrame:
    """Daily new users before a date and from it on: number of days, mean, spread and quartiles."""
    h = read_table(spark, root, "trade_history")
    daily = h.groupBy("first_dt").agg(F.count_distinct("user_id").alias("new_users"))
    period = F.when(F.col("first_dt") < F.lit(cutoff).cast("date"), "before").otherwise("after")
    n = F.col("new_users")
    quartile = [F.round(F.percentile(n, F.lit(q)), 4).alias(f"p{int(q * 100)}") for q in (0.25, 0.5, 0.75)]
    spread = F.round(F.when(F.count(n) > 1, F.stddev_samp(n)), 4).alias("sd")
    stats = daily.groupBy(period.alias("period")).agg(
        F.count(n).alias("days"), F.round(F.avg(n), 4).alias("mean"), spread, F.min(n).alias("min"), *quartile, F.max(n).alias("max"))
    both = spark.range(1).select(F.explode(F.array(F.lit("before"), F.lit("after"))).alias("period"))
    return both.join(stats, "period", "left").fillna(0, ["days"])


def _risk_units(events: DataFrame, unit: list[str]) -> DataFrame:
    """(unit..., risk_level, converted) for the first asset bought after the first deposit."""
    per_user = events.groupBy(*unit).agg(
        F.min(F.when(F.col("event_name") == "first_deposit", F.col("event_ts"))).alias("d"),
        F.bool_or(F.col("event_name") == "second_deposit").alias("converted"),
    )
    buys = events.where((F.col("event_name") == "asset_purchase") & F.col("risk_level").isNotNull()).select(
        *unit, "event_ts", "risk_level")
    after = buys.join(per_user.where(F.col("d").isNotNull()), unit, "inner").where(F.col("event_ts") > F.col("d"))
    first = after.groupBy(*unit).agg(F.min("event_ts").alias("t0"))
    chosen = after.join(first, unit, "inner").where(F.col("event_ts") == F.col("t0"))
    return chosen.select(*unit, "risk_level", "converted").distinct()


def risk_second_deposit_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Second-deposit conversion by risk level of the first purchase after the first deposit."""
    units = _risk_units(read_table(spark, root, "trade_history"), ["user_id"])
    agg = units.groupBy("risk_level").agg(
        F.count(F.lit(1)).cast("bigint").alias("users"),
        F.count_if(F.col("converted")).cast("bigint").alias("converters"),
    )
    return agg.withColumn("conversion_pct", pct(F.col("converters"), F.col("users"), 2))


def deposit_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Total deposits over all users and over payers, overall and per country."""
    h = read_table(spark, root, "trade_history")
    per_user = h.groupBy("country_code", "user_id").agg(
        F.sum(F.when(_is_deposit(), F.coalesce(F.col("amount"), F.lit(0.0)))).alias("dep"),
        F.bool_or(_is_deposit()).alias("payer"),
    )
    long = per_user.select(
        F.explode(F.array(F.lit("all"), F.col("country_code"))).alias("segment"), "user_id", "dep", "payer")
    agg = long.groupBy("segment").agg(
        F.count_distinct("user_id").cast("bigint").alias("users"),
        F.count_distinct(F.when(F.col("payer"), F.col("user_id"))).cast("bigint").alias("payers"),
        F.coalesce(F.sum("dep"), F.lit(0.0)).alias("deposits"),
    )
    return agg.select("segment", "users", "payers", "deposits",
                      safe_div(F.col("deposits"), F.col("users")).alias("deposit_per_user"),
                      safe_div(F.col("deposits"), F.col("payers")).alias("deposit_per_payer"))


def trade_arm_balance(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per arm overall, by country and by platform, with shares."""
    return X.arm_balance(read_table(spark, root, "trade_abt"), ["country_code", "platform"])


def experiment_units(abt: DataFrame) -> DataFrame:
    """One row per (ab_group, user_id) with step flags and deposit totals."""
    dep = F.when(_is_deposit(), F.coalesce(F.col("amount"), F.lit(0.0))).otherwise(0.0)
    ev = F.col("event_name")
    return abt.groupBy("ab_group", "user_id").agg(
        F.bool_or(ev == "registration").alias("has_registration"),
        F.bool_or(ev == "first_deposit").alias("has_first_deposit"),
        F.bool_or(ev == "second_deposit").alias("has_second_deposit"),
        F.bool_or(_is_deposit()).alias("payer"),
        F.sum(dep).alias("deposit"),
        F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("amount_total"),
    )


TRANSITIONS = [
    ("registration_to_first_deposit", "has_registration", "has_first_deposit"),
    ("first_to_second_deposit", "has_first_deposit", "has_second_deposit"),
]


def _step_conversion(units: DataFrame) -> DataFrame:
    parts = []
    for name, a, b in TRANSITIONS:
        parts.append(units.groupBy("ab_group").agg(
            F.count_if(F.col(a)).cast("bigint").alias("from_users"),
            F.count_if(F.col(a) & F.col(b)).cast("bigint").alias("to_users"),
        ).select(F.lit(name).alias("transition"), "ab_group", "from_users", "to_users"))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("conversion", safe_div(F.col("to_users"), F.col("from_users")))


def deposit_step_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per-arm conversion registration -> first deposit and first -> second deposit."""
    return _step_conversion(experiment_units(read_table(spark, root, "trade_abt")))


def _signif(df: DataFrame) -> DataFrame:
    return df.withColumn("significant", F.col("p") < ALPHA)


def deposit_per_user_welch(spark: SparkSession, root: str) -> DataFrame:
    """Welch t-test of deposits per user (zeros included), two-sided."""
    u = experiment_units(read_table(spark, root, "trade_abt"))
    return _signif(X.welch_ttest(u, "ab_group", "deposit", TEST, CONTROL, "two-sided"))


def deposit_per_payer_welch(spark: SparkSession, root: str) -> DataFrame:
    """One-sided Welch t-test of total amount per paying user, test greater."""
    u = experiment_units(read_table(spark, root, "trade_abt")).where(F.col("payer"))
    return _signif(X.welch_ttest(u, "ab_group", "amount_total", TEST, CONTROL, "greater"))


def _risk_ztests(abt: DataFrame) -> DataFrame:
    units = _risk_units(abt, ["ab_group", "user_id"])
    return X.proportion_ztest(units, "ab_group", "converted", TEST, CONTROL, "greater", ["risk_level"])


def risk_segment_ztests(spark: SparkSession, root: str) -> DataFrame:
    """Per risk level, one-sided z-test of second-deposit conversion (no multiplicity correction)."""
    return _signif(_risk_ztests(read_table(spark, root, "trade_abt")))


def cumulative_deposit_ttest(spark: SparkSession, root: str) -> DataFrame:
    """Day-by-day cumulative deposit per user per arm with the Welch p-value so far."""
    abt = read_table(spark, root, "trade_abt").where(
        F.col("event_ts") >= F.lit(EXPERIMENT_START).cast("timestamp_ntz"))
    amount = F.when(_is_deposit(), F.coalesce(F.col("amount"), F.lit(0.0))).otherwise(0.0)
    r = X.cumulative_welch(abt, "user_id", "ab_group", "event_ts", amount, TEST, CONTROL)
    return r.select("day", F.col("n2").alias("control_users"), F.col("n1").alias("test_users"),
                    F.col("mean2").alias("control_mean"), F.col("mean1").alias("test_mean"), "p")


def deposit_percentile_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    """Percentile differences of deposits per payer with 95% bootstrap intervals."""
    abt = read_table(spark, root, "trade_abt")
    pos = abt.where(_is_deposit() & (F.col("amount") > 0))
    units = pos.groupBy("ab_group", "user_id").agg(F.sum("amount").alias("value"))
    return X.bootstrap_percentile_diff(units, "ab_group", "value", TEST, CONTROL)


def histogram_auto(spark: SparkSession, root: str) -> DataFrame:
    """Freedman-Diaconis histogram of deposit amounts."""
    h = read_table(spark, root, "trade_history").where(_is_deposit())
    return D.histogram_auto(h, "amount", "values")


def quantile_fence_filter(spark: SparkSession, root: str) -> DataFrame:
    """History rows without extreme deposit amounts (widened 5-95 percentile fence)."""
    return D.quantile_fence_filter(read_table(spark, root, "trade_history"), "amount")


def scorecard_frame(abt: DataFrame) -> DataFrame:
    """Four-metric onboarding verdict (lazy)."""
    units = experiment_units(abt)
    w_user = X.welch_ttest(units, "ab_group", "deposit", TEST, CONTROL, "two-sided").select(
        F.lit("deposit_per_user").alias("metric"), F.col("mean2").alias("control"), F.col("mean1").alias("test"),
        F.lit("welch").alias("test_name"), F.lit("two-sided").alias("alternative"),
        F.col("t").alias("statistic"), F.col("p").alias("p_value"))
    w_payer = X.welch_ttest(units.where(F.col("payer")), "ab_group", "amount_total", TEST, CONTROL, "greater").select(
        F.lit("deposit_per_payer").alias("metric"), F.col("mean2").alias("control"), F.col("mean1").alias("test"),
        F.lit("welch").alias("test_name"), F.lit("greater").alias("alternative"),
        F.col("t").alias("statistic"), F.col("p").alias("p_value"))
    conv = _step_conversion(units)
    wide = conv.groupBy("transition").agg(
        *[F.max(F.when(F.col("ab_group") == g, F.col(c))).alias(f"{c}_{g}")
          for g in (TEST, CONTROL) for c in ("from_users", "to_users")])
    alt = F.when(F.col("transition") == "registration_to_first_deposit", "less").otherwise("greater")
    z_less, p_less = X.ztest_columns(F.col("from_users_test"), F.col("to_users_test"),
                                     F.col("from_users_control"), F.col("to_users_control"), "less")
    _, p_greater = X.ztest_columns(F.col("from_users_test"), F.col("to_users_test"),
                                   F.col("from_users_control"), F.col("to_users_control"), "greater")
    z = wide.select(
        F.col("transition").alias("metric"),
        safe_div(F.col("to_users_control"), F.col("from_users_control")).alias("control"),
        safe_div(F.col("to_users_test"), F.col("from_users_test")).alias("test"),
        F.lit("z").alias("test_name"), alt.alias("alternative"), z_less.alias("statistic"),
        F.when(alt == "less", p_less).otherwise(p_greater).alias("p_value"))
    allm = w_user.unionByName(z).unionByName(w_payer)
    abs_lift, rel_lift = X.lift_columns(F.col("control"), F.col("test"))
    return allm.select("metric", "control", "test", abs_lift.alias("abs_lift"), rel_lift.alias("rel_lift"),
                       "test_name", "alternative", "statistic", "p_value",
                       (F.col("p_value") < ALPHA).alias("significant"))


def effect_parts(spark: SparkSession, root: str) -> DataFrame:
    """(experiment, metric, arm, n, value, variance) of the units behind each metric of the onboarding experiment."""
    value = lambda name, who, v: F.struct(F.lit(name).alias("metric"), F.when(who, v.cast("double")).alias("value"))
    metrics = [value("deposit_per_user", F.lit(True), F.col("deposit")), value("deposit_per_payer", F.col("payer"), F.col("amount_total"))]
    metrics += [value(name, F.col(a), F.col(b)) for name, a, b in TRANSITIONS]
    rows = experiment_units(read_table(spark, root, "trade_abt")).select("ab_group", F.inline(F.array(*metrics)))
    return X.metric_moments(rows, "metric", "ab_group", "value", "onboarding", {CONTROL: "control", TEST: "treated"}, [t[0] for t in TRANSITIONS])


def deposit_sequential_test(spark: SparkSession, root: str) -> DataFrame:
    """The onboarding experiment read every day: deposits of each user's first week, without false alarms from repeated looks."""
    unit, week = ["ab_group", "user_id"], F.expr("INTERVAL 7 DAYS")
    abt = read_table(spark, root, "trade_abt").where(F.col("ab_group").isin(TEST, CONTROL))
    units = abt.groupBy(*unit).agg((F.min("first_ts") + week).alias("final"))
    paid = abt.where(F.col("event_name").isin(DEPOSITS)).groupBy(*unit, "event_ts").agg(F.sum(F.col("amount").cast(X.MONEY)).alias("amount"))
    amount = F.coalesce(F.sum(F.when(F.col("event_ts") < F.col("final"), F.col("amount"))), F.lit(0))
    values = units.join(paid, unit, "left").groupBy(*unit, F.to_date("final").alias("day")).agg(amount.alias("value"))
    return X.sequential_test(values, "ab_group", "day", "value", TEST, CONTROL)


def deposit_experiment_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Check arm balance and contamination, then write and return the onboarding verdict."""
    abt = read_table(spark, root, "trade_abt")
    write_table(X.arm_balance(abt, ["country_code", "platform"]), spark, "onboarding_experiment", "arm_balance")
    write_table(X.arm_contamination(abt, "onboarding"), spark, "onboarding_experiment", "contamination")
    return write_table(scorecard_frame(abt), spark, "onboarding_experiment", "scorecard")


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

TRADE_FUNNEL_SQL = """
WITH steps AS (
  SELECT * FROM (VALUES (1, 'install / open_web'), (2, 'introduction'), (3, 'registration'), (4, 'main_page'),
    (5, 'onboarding_complete'), (6, 'first_deposit'), (7, 'asset_purchase'), (8, 'second_deposit')) AS s(step_no, step)
), c AS (
  SELECT s.step_no, s.step, count(DISTINCT h.user_id) AS users
  FROM steps s LEFT JOIN trade_history h ON h.event_name = s.step GROUP BY 1, 2
)
SELECT CAST(step_no AS INTEGER) AS step_no, step, users,
  round_even(100.0 * users / nullif(first_value(users) OVER (ORDER BY step_no), 0), 1) AS pct_of_first,
  round_even(100.0 * users / nullif(lag(users) OVER (ORDER BY step_no), 0), 1) AS pct_of_previous
FROM c
"""

DEPOSIT_PER_USER_SQL = """
WITH d AS (SELECT *, event_name IN ('first_deposit', 'second_deposit') AS dep FROM trade_history),
s AS (SELECT 'all' AS segment, * FROM d UNION ALL SELECT country_code, * FROM d)
SELECT segment, count(DISTINCT user_id) AS users, count(DISTINCT CASE WHEN dep THEN user_id END) AS payers,
  coalesce(sum(CASE WHEN dep THEN coalesce(amount, 0) END), 0) AS deposits,
  coalesce(sum(CASE WHEN dep THEN coalesce(amount, 0) END), 0) / count(DISTINCT user_id) AS deposit_per_user,
  coalesce(sum(CASE WHEN dep THEN coalesce(amount, 0) END), 0)
    / nullif(count(DISTINCT CASE WHEN dep THEN user_id END), 0) AS deposit_per_payer
FROM s GROUP BY 1
"""

DEPOSIT_STEP_CONVERSION_SQL = """
WITH u AS (SELECT ab_group, user_id, bool_or(event_name = 'registration') AS r,
  bool_or(event_name = 'first_deposit') AS f, bool_or(event_name = 'second_deposit') AS s
  FROM trade_abt GROUP BY 1, 2)
SELECT 'registration_to_first_deposit' AS transition, ab_group, count(*) FILTER (WHERE r) AS from_users,
  count(*) FILTER (WHERE r AND f) AS to_users,
  (count(*) FILTER (WHERE r AND f)) / nullif(count(*) FILTER (WHERE r), 0) AS conversion FROM u GROUP BY 2
UNION ALL
SELECT 'first_to_second_deposit', ab_group, count(*) FILTER (WHERE f), count(*) FILTER (WHERE f AND s),
  (count(*) FILTER (WHERE f AND s)) / nullif(count(*) FILTER (WHERE f), 0) FROM u GROUP BY 2
"""


TRADE_FUNNEL_BY_GROUP_SQL = """
WITH steps AS (
  SELECT * FROM (VALUES (1, 'install / open_web'), (2, 'introduction'), (3, 'registration'), (4, 'main_page'),
    (5, 'onboarding_complete'), (6, 'first_deposit'), (7, 'asset_purchase'), (8, 'second_deposit')) AS s(step_no, step)
), g AS (SELECT DISTINCT ab_group FROM trade_abt),
c AS (
  SELECT g.ab_group, s.step_no, s.step, count(DISTINCT a.user_id) AS users
  FROM g CROSS JOIN steps s LEFT JOIN trade_abt a ON a.event_name = s.step AND a.ab_group = g.ab_group
  GROUP BY 1, 2, 3
)
SELECT ab_group, CAST(step_no AS INTEGER) AS step_no, step, users,
  round_even(100.0 * users / nullif(first_value(users) OVER (PARTITION BY ab_group ORDER BY step_no), 0), 1)
    AS pct_of_first,
  round_even(100.0 * users / nullif(lag(users) OVER (PARTITION BY ab_group ORDER BY step_no), 0), 1)
    AS pct_of_previous
FROM c
"""

TRADE_ARM_BALANCE_SQL = """
WITH s AS (
  SELECT 'all' AS dimension, 'all' AS value, ab_group, user_id FROM trade_abt
  UNION ALL SELECT 'country_code', country_code, ab_group, user_id FROM trade_abt
  UNION ALL SELECT 'platform', platform, ab_group, user_id FROM trade_abt
), c AS (SELECT dimension, value, ab_group, count(DISTINCT user_id) AS users FROM s GROUP BY 1, 2, 3)
SELECT dimension, value, ab_group, users, 100.0 * users / sum(users) OVER (PARTITION BY dimension, value) AS share_pct
FROM c
"""

RISK_SECOND_DEPOSIT_CONVERSION_SQL = """
WITH d AS (SELECT user_id, min(event_ts) AS d FROM trade_history WHERE event_name = 'first_deposit' GROUP BY 1),
p AS (
  SELECT h.user_id, h.event_ts, h.risk_level FROM trade_history h JOIN d ON d.user_id = h.user_id
  WHERE h.event_name = 'asset_purchase' AND h.event_ts > d.d AND h.risk_level IS NOT NULL
), f AS (
  SELECT DISTINCT user_id, risk_level
  FROM (SELECT *, min(event_ts) OVER (PARTITION BY user_id) AS first_ts FROM p) WHERE event_ts = first_ts
), conv AS (SELECT DISTINCT user_id FROM trade_history WHERE event_name = 'second_deposit')
SELECT f.risk_level, count(DISTINCT f.user_id) AS users, count(DISTINCT conv.user_id) AS converters,
  round_even(100.0 * count(DISTINCT conv.user_id) / count(DISTINCT f.user_id), 2) AS conversion_pct
FROM f LEFT JOIN conv ON conv.user_id = f.user_id GROUP BY 1
"""

TRADE_NEW_USERS_DAILY_SQL = """
WITH s AS (
  SELECT first_dt, 'all' AS segment, user_id FROM trade_history
  UNION ALL SELECT first_dt, 'country=' || country_code, user_id FROM trade_history
  UNION ALL SELECT first_dt, 'platform=' || platform, user_id FROM trade_history
), c AS (SELECT first_dt, segment, count(DISTINCT user_id) AS new_users FROM s GROUP BY 1, 2)
SELECT first_dt, segment, new_users,
  avg(new_users) OVER (PARTITION BY segment ORDER BY first_dt ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS new_users_7
FROM c
"""

HISTOGRAM_AUTO_SQL = """
WITH v AS (SELECT amount AS x FROM trade_history
  WHERE event_name IN ('first_deposit', 'second_deposit') AND amount IS NOT NULL),
s0 AS (SELECT min(x) AS lo0, max(x) AS hi0, count(*) AS n,
  2 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / cbrt(count(*)) AS w FROM v),
s AS (SELECT greatest(1, CAST(CASE WHEN w > 0 THEN ceil((hi0 - lo0) / w) ELSE floor(sqrt(n)) END AS INTEGER)) AS nb,
  CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM s0 WHERE n > 0),
g AS (SELECT unnest(generate_series(1, nb)) AS bin, nb, lo, hi FROM s),
c AS (SELECT least(greatest(CAST(floor((x - lo) / ((hi - lo) / nb)) AS INTEGER) + 1, 1), nb) AS bin, count(*) AS n
  FROM v, s GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * ((hi - lo) / nb) AS lower,
  CASE WHEN g.bin = nb THEN hi ELSE lo + g.bin * ((hi - lo) / nb) END AS upper, coalesce(c.n, 0) AS "values"
FROM g LEFT JOIN c ON c.bin = g.bin
"""

QUANTILE_FENCE_FILTER_SQL = """
WITH q AS (SELECT quantile_cont(amount, 0.05) AS a, quantile_cont(amount, 0.95) AS b FROM trade_history),
l AS (SELECT greatest(0, a - 1.5 * (b - a)) AS lo, b + 1.5 * (b - a) AS hi FROM q)
SELECT h.* FROM trade_history h, l WHERE h.amount IS NULL OR (h.amount >= l.lo AND h.amount <= l.hi)
"""

DEPOSIT_SEQUENTIAL_TEST_SQL = """
WITH u AS (SELECT ab_group, user_id, min(first_ts) + INTERVAL 7 DAY AS final FROM trade_abt WHERE ab_group IN ('control', 'test') GROUP BY ALL),
x AS (SELECT u.ab_group, CAST(final AS DATE) AS day, coalesce(sum(t.amount) FILTER (event_ts < final AND NOT isnan(t.amount)), 0) AS v
  FROM u LEFT JOIN trade_abt t ON t.ab_group = u.ab_group AND t.user_id = u.user_id AND event_name IN ('first_deposit', 'second_deposit')
  GROUP BY u.ab_group, u.user_id, final),
d AS (SELECT DISTINCT day FROM x),
m AS (SELECT d.day, count(v) FILTER (ab_group = 'control') AS control_users, count(v) FILTER (ab_group = 'test') AS test_users,
    avg(v) FILTER (ab_group = 'control') AS control_mean, avg(v) FILTER (ab_group = 'test') AS test_mean,
    var_samp(v) FILTER (ab_group = 'control') AS vc, var_samp(v) FILTER (ab_group = 'test') AS vt
  FROM d JOIN x ON x.day <= d.day GROUP BY d.day),
q AS (SELECT *, test_mean - control_mean AS diff, vc / control_users + vt / test_users AS v FROM m),
r AS (SELECT *, CASE WHEN v > 0 THEN sqrt((v + 100) / v) * exp(-50 * diff * diff / (v * (v + 100))) END AS ratio FROM q),
p AS (SELECT *, least(1.0, coalesce(min(ratio) OVER (ORDER BY day), 1.0)) AS p_value FROM r)
SELECT day, control_users, test_users, control_mean, test_mean, diff, p_value, p_value < 0.05 AS significant FROM p
"""
