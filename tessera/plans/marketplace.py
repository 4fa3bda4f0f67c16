"""Marketplace jobs: revenue and activity KPIs, cohorts and funnels for 2024."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import in_year, month_start
from tessera.functions.numeric import safe_div
from tessera.operators import activity as A
from tessera.operators import cohorts as C
from tessera.operators import funnels as FN
from tessera.sources import read_table
from tessera.sources.store import write_table

YEAR = 2024
PURCHASE_STEPS = [
    "page_view",
    "product_view",
    "product_click",
    "add_to_cart",
    "checkout_start",
    "checkout_complete",
    "order_paid",
]


def _orders(spark: SparkSession, root: str, year: int | None = YEAR) -> DataFrame:
    o = read_table(spark, root, "shop_orders")
    if year is not None:
        o = o.where(in_year(F.col("order_date"), year))
    return A.distinct_orders(o)


def _events(spark: SparkSession, root: str, year: int | None = YEAR) -> DataFrame:
    e = read_table(spark, root, "shop_events")
    return e.where(in_year(F.col("event_date"), year)) if year is not None else e


def revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Gross revenue and 5% commission per month of 2024 and for the year."""
    return A.revenue_by_month(_orders(spark, root))


def orders_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders and buyers per month of 2024 and for the year."""
    o = read_table(spark, root, "shop_orders").where(in_year(F.col("order_date"), YEAR))
    return A.orders_by_month(o)


def average_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Average order value per month of 2024 and for the year."""
    return A.average_order_value(_orders(spark, root))


def shop_new_users_by_channel_month(spark: SparkSession, root: str) -> DataFrame:
    """New users per registration month, overall and per acquisition channel."""
    u = read_table(spark, root, "shop_users").where(in_year(F.col("registration_date"), YEAR))
    return A.new_users(u, "registration_date", "month", by="acq_channel")


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """DAU for 2024 with a trailing seven-row mean."""
    return A.daily_active_users(_events(spark, root))


def weekly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """WAU per Monday-started week of 2024."""
    return A.active_users(_events(spark, root), "week", name="wau")


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """MAU per month of 2024."""
    return A.active_users(_events(spark, root), "month", name="mau")


def stickiness(spark: SparkSession, root: str) -> DataFrame:
    """Mean DAU over MAU per month of 2024, also on the month's first day."""
    return A.stickiness(_events(spark, root))


def arpu_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Gross revenue per monthly active user for months with both orders and events."""
    rev = A.revenue_by_month(_orders(spark, root)).where(F.col("month").isNotNull())
    mau = A.active_users(_events(spark, root), "month", name="mau")
    return rev.join(mau, "month", "inner").select(
        "month", "revenue", "mau", safe_div(F.col("revenue"), F.col("mau")).alias("arpu")
    )


def mau_trend(spark: SparkSession, root: str) -> DataFrame:
    """Linear trend of 2024 MAU with its significance."""
    return A.linear_trend(A.active_users(_events(spark, root), "month", name="mau"), "month", "mau")


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Daily and monthly active users from HyperLogLog++ sketches."""
    return A.approx_active_users(_events(spark, root))


def shop_monthly_kpis_frame(spark: SparkSession, root: str) -> DataFrame:
    """Monthly scorecard for 2024 (lazy)."""
    o = _orders(spark, root).groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    ev = A.stickiness(_events(spark, root)).select("month", "mau", "stickiness")
    u = (
        read_table(spark, root, "shop_users")
        .where(in_year(F.col("registration_date"), YEAR))
        .groupBy(month_start(F.col("registration_date")).alias("month"))
        .agg(F.count_distinct("user_id").alias("new_users"))
    )
    j = o.join(ev, "month", "full").join(u, "month", "full")
    revenue = F.coalesce(F.col("revenue"), F.lit(0.0))
    orders = F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    mau = F.coalesce(F.col("mau"), F.lit(0)).cast("bigint")
    return j.select(
        "month",
        revenue.alias("revenue"),
        (revenue * A.TAKE_RATE).alias("commission"),
        orders.alias("orders"),
        safe_div(revenue, orders).alias("aov"),
        F.coalesce(F.col("new_users"), F.lit(0)).cast("bigint").alias("new_users"),
        mau.alias("mau"),
        F.col("stickiness"),
        safe_div(revenue, mau).alias("arpu"),
    )


def shop_monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the monthly marketplace scorecard for 2024."""
    return write_table(shop_monthly_kpis_frame(spark, root), spark, "marketplace", "monthly_kpis")


def event_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cohorts by first activity month in 2024 events."""
    return C.cohort_retention(_events(spark, root), "event_date")


def order_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly buyer cohorts by first order month in 2024."""
    o = read_table(spark, root, "shop_orders").where(in_year(F.col("order_date"), YEAR))
    return C.cohort_retention(o, "order_date")


def weekly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly retention of users registered in 2024, by registration week and weeks since.

    Activity is every event of the user from the registration week on, including
    events after 2024, so late cohorts are followed as far as the log reaches.
    """
    u = read_table(spark, root, "shop_users").where(in_year(F.col("registration_date"), YEAR))
    return C.registration_cohort_retention(u, read_table(spark, root, "shop_events"), "event_date")


def retention_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Cohort by month-offset retention table from 2024 events."""
    return C.retention_matrix(C.cohort_retention(_events(spark, root), "event_date"), 11, 0.0)


def _purchase_pairs(events: DataFrame, orders: DataFrame, by: list[str]) -> DataFrame:
    ev = FN.step_users(events, PURCHASE_STEPS[:-1], "user_id", "event_type", by)
    paid = orders.select(*by, F.col("user_id").alias("user"), F.lit("order_paid").alias("step")).distinct()
    return ev.unionByName(paid)


def shop_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Purchase funnel for 2024 from events and paid orders."""
    pairs = _purchase_pairs(_events(spark, root), read_table(spark, root, "shop_orders").where(
        in_year(F.col("order_date"), YEAR)), [])
    return FN.funnel(pairs, PURCHASE_STEPS)


SESSION_STEPS = ["page_view", "product_view", "product_click", "add_to_cart", "checkout_start", "checkout_complete"]


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Purchase funnel within single visits of 2024: sessions that go through the steps in order."""
    counts = FN.ordered_steps(_events(spark, root), "session_id", "event_type", "event_index", SESSION_STEPS)
    return FN.funnel_from_counts(counts, SESSION_STEPS).withColumnRenamed("users", "sessions")


def funnel_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Purchase funnel for 2024 per acquisition channel of the user."""
    users = read_table(spark, root, "shop_users").select("user_id", "acq_channel").distinct()
    o = read_table(spark, root, "shop_orders").where(in_year(F.col("order_date"), YEAR))
    # A user has at most one row per step, so the join sees no very active user's events.
    pairs = _purchase_pairs(_events(spark, root), o, []).join(users.withColumnRenamed("user_id", "user"), "user")
    channels = users.select("acq_channel").distinct()
    return FN.funnel(pairs, PURCHASE_STEPS, ["acq_channel"], channels)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

_ORDERS_2024 = """(SELECT DISTINCT ON (order_id) * FROM shop_orders
  WHERE order_date >= TIMESTAMP '2024-01-01' AND order_date < TIMESTAMP '2025-01-01')"""
_EVENTS_2024 = """(SELECT * FROM shop_events
  WHERE event_date >= TIMESTAMP '2024-01-01' AND event_date < TIMESTAMP '2025-01-01')"""

REVENUE_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(total_price) AS revenue,
  0.05 * sum(total_price) AS commission
FROM {_ORDERS_2024} GROUP BY ROLLUP (1)
"""

ORDERS_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(DISTINCT order_id) AS orders,
  count(DISTINCT user_id) AS buyers
FROM {_ORDERS_2024} GROUP BY ROLLUP (1)
"""

AVERAGE_ORDER_VALUE_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(total_price) AS revenue,
  count(*) AS orders, sum(total_price) / count(*) AS aov
FROM {_ORDERS_2024} GROUP BY ROLLUP (1)
"""

MONTHLY_ACTIVE_USERS_SQL = f"""
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, count(DISTINCT user_id) AS mau
FROM {_EVENTS_2024} GROUP BY 1
"""

WEEKLY_ACTIVE_USERS_SQL = f"""
SELECT CAST(date_trunc('week', event_date) AS DATE) AS week, count(DISTINCT user_id) AS wau
FROM {_EVENTS_2024} GROUP BY 1
"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH d AS (SELECT CAST(event_date AS DATE) AS day, count(DISTINCT user_id) AS dau FROM {_EVENTS_2024} GROUP BY 1)
SELECT day, dau, avg(dau) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS dau_7 FROM d
"""

STICKINESS_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, CAST(event_date AS DATE) AS day FROM {_EVENTS_2024}),
m AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) * 1.0 / count(DISTINCT day) AS mean_dau,
    count(DISTINCT user_id) AS mau,
    count(*) FILTER (WHERE day = CAST(date_trunc('month', day) AS DATE)) AS first_day_dau
  FROM p GROUP BY 1
)
SELECT month, mean_dau, mau, 100.0 * mean_dau / mau AS stickiness, first_day_dau,
  100.0 * first_day_dau / mau AS first_day_stickiness FROM m
"""

SHOP_FUNNEL_SQL = f"""
WITH steps AS (
  SELECT * FROM (VALUES (1, 'page_view'), (2, 'product_view'), (3, 'product_click'), (4, 'add_to_cart'),
    (5, 'checkout_start'), (6, 'checkout_complete'), (7, 'order_paid')) AS s(step_no, step)
), pairs AS (
  SELECT DISTINCT user_id, event_type AS step FROM {_EVENTS_2024}
  UNION SELECT DISTINCT user_id, 'order_paid' FROM shop_orders
    WHERE order_date >= TIMESTAMP '2024-01-01' AND order_date < TIMESTAMP '2025-01-01'
), c AS (
  SELECT s.step_no, s.step, count(p.user_id) AS users FROM steps s LEFT JOIN pairs p ON p.step = s.step
  GROUP BY 1, 2
)
SELECT CAST(step_no AS INTEGER) AS step_no, step, users,
  round_even(100.0 * users / nullif(first_value(users) OVER (ORDER BY step_no), 0), 1) AS pct_of_first,
  round_even(100.0 * users / nullif(lag(users) OVER (ORDER BY step_no), 0), 1) AS pct_of_previous
FROM c
"""

EVENT_COHORT_RETENTION_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, CAST(date_trunc('month', event_date) AS DATE) AS m FROM {_EVENTS_2024}),
c AS (SELECT user_id, m, min(m) OVER (PARTITION BY user_id) AS cohort_month FROM p),
g AS (
  SELECT cohort_month,
    CAST(12 * (year(m) - year(cohort_month)) + month(m) - month(cohort_month) AS INTEGER) AS "offset",
    count(*) AS users
  FROM c GROUP BY 1, 2
)
SELECT cohort_month, "offset", users,
  max(CASE WHEN "offset" = 0 THEN users END) OVER (PARTITION BY cohort_month) AS cohort_size,
  users * 1.0 / max(CASE WHEN "offset" = 0 THEN users END) OVER (PARTITION BY cohort_month) AS retention
FROM g
"""

ARPU_BY_MONTH_SQL = f"""
WITH r AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(total_price) AS revenue
  FROM {_ORDERS_2024} GROUP BY 1),
a AS (SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, count(DISTINCT user_id) AS mau
  FROM {_EVENTS_2024} GROUP BY 1)
SELECT r.month, r.revenue, a.mau, r.revenue / a.mau AS arpu FROM r JOIN a USING (month)
"""

ORDER_COHORT_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT user_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM shop_orders
  WHERE order_date >= TIMESTAMP '2024-01-01' AND order_date < TIMESTAMP '2025-01-01'),
c AS (SELECT user_id, m, min(m) OVER (PARTITION BY user_id) AS cohort_month FROM p),
g AS (
  SELECT cohort_month,
    CAST(12 * (year(m) - year(cohort_month)) + month(m) - month(cohort_month) AS INTEGER) AS "offset",
    count(*) AS users
  FROM c GROUP BY 1, 2
)
SELECT cohort_month, "offset", users,
  max(CASE WHEN "offset" = 0 THEN users END) OVER (PARTITION BY cohort_month) AS cohort_size,
  users * 1.0 / max(CASE WHEN "offset" = 0 THEN users END) OVER (PARTITION BY cohort_month) AS retention
FROM g
"""

WEEKLY_COHORT_RETENTION_SQL = """
WITH u AS (
  SELECT user_id, min(cohort_week) AS cohort_week FROM shop_users
  WHERE registration_date >= TIMESTAMP '2024-01-01' AND registration_date < TIMESTAMP '2025-01-01'
    AND user_id IS NOT NULL AND cohort_week IS NOT NULL
  GROUP BY user_id
),
p AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS w FROM shop_events
  WHERE user_id IS NOT NULL AND event_date IS NOT NULL
),
g AS (
  SELECT u.cohort_week, CAST((p.w - u.cohort_week) // 7 AS INTEGER) AS "offset", count(*) AS users
  FROM p JOIN u USING (user_id) WHERE p.w >= u.cohort_week GROUP BY 1, 2
),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM u GROUP BY 1)
SELECT g.cohort_week, g."offset", g.users, s.cohort_size, g.users * 1.0 / s.cohort_size AS retention
FROM g JOIN s USING (cohort_week)
"""

RETENTION_MATRIX_SQL = f"""
WITH r AS ({EVENT_COHORT_RETENTION_SQL})
SELECT cohort_month, max(cohort_size) AS cohort_size,
""" + ",\n".join(
    f"""  coalesce(max(CASE WHEN "offset" = {i} THEN retention END), 0.0) AS m{i}""" for i in range(12)
) + "\nFROM r GROUP BY cohort_month\n"

_PURCHASE_STEPS_SQL = """SELECT * FROM (VALUES (1, 'page_view'), (2, 'product_view'), (3, 'product_click'),
    (4, 'add_to_cart'), (5, 'checkout_start'), (6, 'checkout_complete'), (7, 'order_paid')) AS s(step_no, step)"""

FUNNEL_BY_CHANNEL_SQL = f"""
WITH steps AS ({_PURCHASE_STEPS_SQL}),
ch AS (SELECT DISTINCT acq_channel FROM shop_users),
pairs AS (
  SELECT DISTINCT u.acq_channel, e.user_id, e.event_type AS step
  FROM {_EVENTS_2024} e JOIN shop_users u ON u.user_id = e.user_id
  UNION
  SELECT DISTINCT u.acq_channel, o.user_id, 'order_paid'
  FROM shop_orders o JOIN shop_users u ON u.user_id = o.user_id
  WHERE o.order_date >= TIMESTAMP '2024-01-01' AND o.order_date < TIMESTAMP '2025-01-01'
), c AS (
  SELECT ch.acq_channel, s.step_no, s.step, count(p.user_id) AS users
  FROM ch CROSS JOIN steps s LEFT JOIN pairs p ON p.step = s.step AND p.acq_channel = ch.acq_channel
  GROUP BY 1, 2, 3
)
SELECT acq_channel, CAST(step_no AS INTEGER) AS step_no, step, users,
  round_even(100.0 * users / nullif(first_value(users) OVER (PARTITION BY acq_channel ORDER BY step_no), 0), 1)
    AS pct_of_first,
  round_even(100.0 * users / nullif(lag(users) OVER (PARTITION BY acq_channel ORDER BY step_no), 0), 1)
    AS pct_of_previous
FROM c
"""

SHOP_NEW_USERS_BY_CHANNEL_MONTH_SQL = """
SELECT CAST(date_trunc('month', registration_date) AS DATE) AS month, acq_channel,
  count(DISTINCT user_id) AS new_users
FROM shop_users
WHERE registration_date >= TIMESTAMP '2024-01-01' AND registration_date < TIMESTAMP '2025-01-01'
GROUP BY GROUPING SETS ((1, 2), (1))
"""

SHOP_MONTHLY_KPIS_SQL = f"""
WITH o AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(total_price) AS revenue,
  count(*) AS orders FROM {_ORDERS_2024} GROUP BY 1),
d AS (SELECT DISTINCT user_id, CAST(event_date AS DATE) AS day FROM {_EVENTS_2024}),
ev AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(DISTINCT user_id) AS mau,
  count(*) AS user_days, count(DISTINCT day) AS days FROM d GROUP BY 1),
u AS (SELECT CAST(date_trunc('month', registration_date) AS DATE) AS month, count(DISTINCT user_id) AS new_users
  FROM shop_users
  WHERE registration_date >= TIMESTAMP '2024-01-01' AND registration_date < TIMESTAMP '2025-01-01' GROUP BY 1),
m AS (SELECT month FROM o UNION SELECT month FROM ev UNION SELECT month FROM u)
SELECT m.month, coalesce(o.revenue, 0.0) AS revenue, 0.05 * coalesce(o.revenue, 0.0) AS commission,
  coalesce(o.orders, 0) AS orders, coalesce(o.revenue, 0.0) / nullif(coalesce(o.orders, 0), 0) AS aov,
  coalesce(u.new_users, 0) AS new_users, coalesce(ev.mau, 0) AS mau,
  100.0 * (ev.user_days * 1.0 / ev.days) / nullif(ev.mau, 0) AS stickiness,
  coalesce(o.revenue, 0.0) / nullif(coalesce(ev.mau, 0), 0) AS arpu
FROM m LEFT JOIN o ON o.month = m.month LEFT JOIN ev ON ev.month = m.month LEFT JOIN u ON u.month = m.month
"""
