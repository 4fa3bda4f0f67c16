"""First-purchase-bonus experiment on the marketplace.

Enrolled users are single-arm, known users who registered in the experiment
window; outcomes are all their orders. Every test runs on per-unit frames
built from the enrolled population with one shuffle on the user id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import ts_between
from tessera.functions.numeric import safe_div
from tessera.operators import distribution as D
from tessera.operators import experiments as X
from tessera.operators.activity import distinct_orders
from tessera.sources import read_table
from tessera.sources.store import write_table

START, END = "2025-01-06 00:00:00", "2025-01-26 23:59:59"
CONTROL, TREATMENT = "control", "treatment"
ALPHA = 0.05


def population_frame(spark: SparkSession, root: str) -> DataFrame:
    """Enrolled users with their order totals (lazy)."""
    return X.population(
        read_table(spark, root, "shop_users"),
        read_table(spark, root, "ab_assignment"),
        read_table(spark, root, "shop_orders"),
        START,
        END,
    )


def experiment_population(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the enrolled population table."""
    return write_table(population_frame(spark, root), spark, "purchase_experiment", "population")


def _enrolled_orders(spark: SparkSession, root: str, pop: DataFrame) -> DataFrame:
    o = read_table(spark, root, "shop_orders").select("user_id", "order_id", "total_price")
    return distinct_orders(o.join(pop.select("user_id", "ab_group"), "user_id", "inner"))


def _samples(spark: SparkSession, root: str, pop: DataFrame) -> DataFrame:
    """Write and return the samples (sample, ab_group, value): revenue per user, per buyer and per order.

    ``pop`` is the written population, so the raw tables are read once for it and the orders once more here.
    """
    arpu = pop.select(F.lit("arpu").alias("sample"), "ab_group", F.col("revenue").alias("value"))
    arppu = pop.where(F.col("orders") > 0).select(
        F.lit("arppu").alias("sample"), "ab_group", F.col("revenue").alias("value"))
    aov = _enrolled_orders(spark, root, pop).select(
        F.lit("aov").alias("sample"), "ab_group", F.col("total_price").alias("value"))
    return write_table(arpu.unionByName(arppu).unionByName(aov), spark, "purchase_experiment", "samples")


def arm_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Users seen under more than one arm, for both experiments."""
    a = X.arm_contamination(read_table(spark, root, "ab_assignment"), "first_purchase_bonus")
    b = X.arm_contamination(read_table(spark, root, "trade_abt"), "onboarding")
    return a.unionByName(b)


def sample_ratio_test(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square check of the enrolled users' split between arms."""
    return X.sample_ratio_test(population_frame(spark, root), "ab_group", CONTROL, TREATMENT)


def _conversion(pop: DataFrame) -> DataFrame:
    units = pop.withColumn("buyer", F.col("orders") > 0)
    test = X.proportion_ztest(units, "ab_group", "buyer", TREATMENT, CONTROL, "greater")
    per_arm = units.groupBy("ab_group").agg(
        F.count(F.lit(1)).cast("bigint").alias("users"),
        F.count_if(F.col("buyer")).cast("bigint").alias("buyers"),
    )
    return per_arm.crossJoin(test.select("z", F.col("p").alias("p_value"))).select(
        "ab_group", "users", "buyers", safe_div(F.col("buyers"), F.col("users")).alias("conversion"),
        "z", "p_value", (F.col("p_value") < ALPHA).alias("significant"),
    )


def first_purchase_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Share of enrolled users with an order per arm, with a one-sided z-test."""
    return _conversion(population_frame(spark, root))


def _unit_metrics(spark: SparkSession, root: str, pop: DataFrame) -> DataFrame:
    per_arm = pop.groupBy("ab_group").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("orders") > 0).alias("buyers"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )
    long = per_arm.select(
        "ab_group",
        F.inline(F.array(
            F.struct(F.lit("arpu").alias("metric"), F.col("users").alias("units"),
                     safe_div(F.col("revenue"), F.col("users")).alias("value")),
            F.struct(F.lit("arppu").alias("metric"), F.col("buyers").alias("units"),
                     safe_div(F.col("revenue"), F.col("buyers")).alias("value")),
            F.struct(F.lit("aov").alias("metric"), F.col("orders").alias("units"),
                     safe_div(F.col("revenue"), F.col("orders")).alias("value")),
            F.struct(F.lit("total_revenue").alias("metric"), F.col("users").alias("units"),
                     F.col("revenue").cast("double").alias("value")),
        )),
    )
    arm_rows = long.select("metric", "ab_group", F.col("units").cast("bigint"), "value",
                           F.lit(None).cast("double").alias("rel_lift"))
    wide = long.groupBy("metric").agg(
        F.max(F.when(F.col("ab_group") == CONTROL, F.col("value"))).alias("c"),
        F.max(F.when(F.col("ab_group") == TREATMENT, F.col("value"))).alias("t"),
    )
    abs_lift, rel_lift = X.lift_columns(F.col("c"), F.col("t"))
    lift_rows = wide.select("metric", F.lit("lift").alias("ab_group"), F.lit(None).cast("bigint").alias("units"),
                            abs_lift.alias("value"), rel_lift.alias("rel_lift"))
    return arm_rows.unionByName(lift_rows)


def experiment_unit_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per user, buyer and order and total revenue per arm, with lifts."""
    return _unit_metrics(spark, root, population_frame(spark, root))


def revenue_mann_whitney(spark: SparkSession, root: str) -> DataFrame:
    """Rank-sum test of revenue per enrolled user (treatment greater)."""
    pop = population_frame(spark, root)
    r = X.mann_whitney(pop, "ab_group", "revenue", TREATMENT, CONTROL, "greater")
    return r.withColumn("significant", F.col("p") < ALPHA)


EXACT_ALTERNATIVES = {"arppu": "greater", "aov": "greater", "total_revenue": "less"}


def _exact_tests(spark: SparkSession, root: str, pop: DataFrame) -> DataFrame:
    s = _samples(spark, root, pop)
    exact_in = s.where(F.col("sample") != "arpu").unionByName(
        s.where(F.col("sample") == "arppu").withColumn("sample", F.lit("total_revenue"))
    )
    r = X.mann_whitney_exact(exact_in, "ab_group", "value", TREATMENT, CONTROL, EXACT_ALTERNATIVES, ["sample"])
    tests = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("sample"), F.lit(v).alias("alternative")) for k, v in EXACT_ALTERNATIVES.items()])))
    return tests.join(r, "sample", "left").fillna(0, ["n1", "n2", "u1"]).select(
        "sample", "alternative", "n1", "n2", "u1", "p", (F.col("p") < ALPHA).alias("significant"))


def revenue_mann_whitney_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact rank-sum tests for revenue per buyer and order value; a sample without buyers keeps its row."""
    return _exact_tests(spark, root, experiment_population(spark, root))


def experiment_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers per arm for revenue per user, per buyer and per order."""
    s = _samples(spark, root, experiment_population(spark, root))
    return D.box_stats(s, ["sample", "ab_group"], "value", extra=False)


def shop_arm_balance(spark: SparkSession, root: str) -> DataFrame:
    """Enrolled users per arm overall and by country and device, with arm shares."""
    pop = population_frame(spark, root).select("user_id", "ab_group")
    u = read_table(spark, root, "shop_users").select("user_id", "country", "device")
    return X.arm_balance(pop.join(u, "user_id", "inner"), ["country", "device"])


def session_value_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of experiment-window sessions per value of each session attribute."""
    from tessera.operators.profiling import category_domain

    s = read_table(spark, root, "shop_sessions").where(ts_between(F.col("session_start"), START, END))
    attrs = ["device", "os", "browser", "country", "utm_source", "user_segment", "entry_path"]
    d = category_domain(s, "shop_sessions", attrs)
    total = s.agg(F.count(F.lit(1)).alias("n"))
    return d.crossJoin(total).select(
        F.col("column_name").alias("attribute"), "value", F.col("rows").alias("sessions"),
        F.bround(safe_div(F.col("rows") * 100.0, F.col("n")), 2).alias("pct"),
    )


def scorecard_frame(spark: SparkSession, root: str, pop: DataFrame) -> DataFrame:
    """Five-metric verdict with arm values, lifts and tests (lazy)."""
    conv = _conversion(pop)
    fp = conv.agg(
        F.max(F.when(F.col("ab_group") == CONTROL, F.col("conversion"))).alias("control"),
        F.max(F.when(F.col("ab_group") == TREATMENT, F.col("conversion"))).alias("treatment"),
        F.first("z").alias("statistic"), F.first("p_value").alias("p_value"),
    ).select(F.lit("first_purchase").alias("metric"), "control", "treatment",
             F.lit("z").alias("test"), F.lit("greater").alias("alternative"), "statistic", "p_value")
    metrics = _unit_metrics(spark, root, pop).where(F.col("ab_group") != "lift").groupBy("metric").agg(
        F.max(F.when(F.col("ab_group") == CONTROL, F.col("value"))).alias("control"),
        F.max(F.when(F.col("ab_group") == TREATMENT, F.col("value"))).alias("treatment"),
    )
    mw = X.mann_whitney(pop, "ab_group", "revenue", TREATMENT, CONTROL, "greater").select(
        F.lit("arpu").alias("metric"), F.lit("mw_normal").alias("test"), F.lit("greater").alias("alternative"),
        F.col("u1").alias("statistic"), F.col("p").alias("p_value"))
    ex = _exact_tests(spark, root, pop).select(
        F.col("sample").alias("metric"), F.lit("mw_exact").alias("test"), "alternative",
        F.col("u1").alias("statistic"), F.col("p").alias("p_value"))
    rank = mw.unionByName(ex).join(metrics, "metric", "left")
    allm = fp.unionByName(rank.select(*fp.columns))
    abs_lift, rel_lift = X.lift_columns(F.col("control"), F.col("treatment"))
    return allm.select(
        "metric", "control", "treatment", abs_lift.alias("abs_lift"), rel_lift.alias("rel_lift"),
        "test", "alternative", F.col("statistic").cast("double"), "p_value",
        (F.col("p_value") < ALPHA).alias("significant"),
    )


def purchase_experiment_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Check contamination and sample ratio, then write and return the verdict table.

    The checks are written next to the scorecard so a reader sees whether the
    split was sound before trusting the verdict.
    """
    pop = experiment_population(spark, root)
    checks = arm_contamination(spark, root).where(F.col("experiment") == "first_purchase_bonus").crossJoin(
        X.sample_ratio_test(pop, "ab_group", CONTROL, TREATMENT))
    write_table(checks, spark, "purchase_experiment", "checks")
    return write_table(scorecard_frame(spark, root, pop), spark, "purchase_experiment", "scorecard")


def effect_parts(spark: SparkSession, root: str) -> DataFrame:
    """(experiment, metric, arm, n, value, variance) of the units behind each metric of the purchase experiment."""
    pop = experiment_population(spark, root)
    rows = _samples(spark, root, pop).unionByName(pop.select(F.lit("first_purchase").alias("sample"), "ab_group", (F.col("orders") > 0).cast("double").alias("value")))
    return X.metric_moments(rows, "sample", "ab_group", "value", "purchase", {CONTROL: "control", TREATMENT: "treated"}, ["first_purchase"])


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

EXPERIMENT_POPULATION_SQL = """
WITH a AS (SELECT user_id, min(ab_group) AS ab_group FROM (SELECT DISTINCT user_id, ab_group FROM ab_assignment)
  GROUP BY 1 HAVING count(*) = 1),
o AS (SELECT user_id, count(*) AS orders, sum(total_price) AS revenue, min(order_date) AS first_order_date
  FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders) GROUP BY 1)
SELECT a.user_id, a.ab_group, u.registration_date, coalesce(o.orders, 0) AS orders,
  coalesce(o.revenue, 0) AS revenue, o.first_order_date
FROM a JOIN shop_users u ON u.user_id = a.user_id LEFT JOIN o ON o.user_id = a.user_id
WHERE u.registration_date BETWEEN TIMESTAMP '2025-01-06 00:00:00' AND TIMESTAMP '2025-01-26 23:59:59'
"""

ARM_CONTAMINATION_SQL = """
SELECT 'first_purchase_bonus' AS experiment, count(*) AS users, count(*) FILTER (WHERE k > 1) AS multi_arm_users,
  100.0 * count(*) FILTER (WHERE k > 1) / count(*) AS multi_arm_pct
FROM (SELECT user_id, count(DISTINCT ab_group) AS k FROM ab_assignment GROUP BY 1)
UNION ALL
SELECT 'onboarding', count(*), count(*) FILTER (WHERE k > 1), 100.0 * count(*) FILTER (WHERE k > 1) / count(*)
FROM (SELECT user_id, count(DISTINCT ab_group) AS k FROM trade_abt GROUP BY 1)
"""

SESSION_VALUE_SHARE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS attribute, CAST({c} AS VARCHAR) AS value, count(*) AS sessions,
  round_even(100.0 * count(*) / (SELECT count(*) FROM shop_sessions WHERE session_start
    BETWEEN TIMESTAMP '2025-01-06 00:00:00' AND TIMESTAMP '2025-01-26 23:59:59'), 2) AS pct
FROM shop_sessions WHERE session_start BETWEEN TIMESTAMP '2025-01-06 00:00:00' AND TIMESTAMP '2025-01-26 23:59:59'
GROUP BY 2"""
    for c in ["device", "os", "browser", "country", "utm_source", "user_segment", "entry_path"]
)

SHOP_ARM_BALANCE_SQL = f"""
WITH pop AS ({EXPERIMENT_POPULATION_SQL}),
p AS (SELECT pop.user_id, pop.ab_group, u.country, u.device FROM pop JOIN shop_users u ON u.user_id = pop.user_id),
s AS (
  SELECT 'all' AS dimension, 'all' AS value, ab_group, user_id FROM p
  UNION ALL SELECT 'country', country, ab_group, user_id FROM p
  UNION ALL SELECT 'device', device, ab_group, user_id FROM p
), c AS (SELECT dimension, value, ab_group, count(DISTINCT user_id) AS users FROM s GROUP BY 1, 2, 3)
SELECT dimension, value, ab_group, users, 100.0 * users / sum(users) OVER (PARTITION BY dimension, value) AS share_pct
FROM c
"""

EXPERIMENT_UNIT_METRICS_SQL = f"""
WITH pop AS ({EXPERIMENT_POPULATION_SQL}),
arm AS (SELECT ab_group, count(*) AS users, count(*) FILTER (WHERE orders > 0) AS buyers, sum(orders) AS orders,
  sum(revenue) AS revenue FROM pop GROUP BY 1),
m AS (
  SELECT 'arpu' AS metric, ab_group, users AS units, revenue / nullif(users, 0) AS value FROM arm
  UNION ALL SELECT 'arppu', ab_group, buyers, revenue / nullif(buyers, 0) FROM arm
  UNION ALL SELECT 'aov', ab_group, orders, revenue / nullif(orders, 0) FROM arm
  UNION ALL SELECT 'total_revenue', ab_group, users, revenue FROM arm
)
SELECT metric, ab_group, units, value, CAST(NULL AS DOUBLE) AS rel_lift FROM m
UNION ALL
SELECT t.metric, 'lift', NULL, t.value - c.value, (t.value - c.value) / nullif(c.value, 0)
FROM m t JOIN m c ON c.metric = t.metric AND t.ab_group = 'treatment' AND c.ab_group = 'control'
"""

EXPERIMENT_BOX_STATS_SQL = f"""
WITH pop AS ({EXPERIMENT_POPULATION_SQL}),
v AS (
  SELECT 'arpu' AS sample, ab_group, revenue AS x FROM pop
  UNION ALL SELECT 'arppu', ab_group, revenue FROM pop WHERE orders > 0
  UNION ALL SELECT 'aov', p.ab_group, o.total_price
  FROM pop p JOIN (SELECT DISTINCT ON (order_id) * FROM shop_orders) o ON o.user_id = p.user_id
),
q AS (SELECT sample, ab_group, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
  quantile_cont(x, 0.75) AS q3 FROM v GROUP BY 1, 2)
SELECT q.sample, q.ab_group, q.n, q.q1, q.median, q.q3,
  min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN v ON v.sample = q.sample AND v.ab_group = q.ab_group GROUP BY ALL
"""
