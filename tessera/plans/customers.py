"""Jobs that join several sources: one profile per marketplace user, and what both experiments could have shown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import experiments as X
from tessera.operators.activity import distinct_orders
from tessera.plans import purchase_experiment, trading
from tessera.sources import read_table
from tessera.sources.store import write_table

EFFECTS = [
    ("purchase", "first_purchase", False), ("purchase", "arpu", False), ("purchase", "arppu", False), ("purchase", "aov", False),
    ("onboarding", "deposit_per_user", True), ("onboarding", "registration_to_first_deposit", False),
    ("onboarding", "first_to_second_deposit", False), ("onboarding", "deposit_per_payer", False),
]
"""Experiment and metric, and whether its test is two-sided."""


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Write and return one profile per registered user: visits, active days, orders, favourite category and an open cart.

    Each source is reduced to (user, day) or (user, category) before it is summed up by user, so very active users are combined early.
    """
    users = read_table(spark, root, "shop_users").select("user_id", "acq_channel", "registration_date")
    sessions = read_table(spark, root, "shop_sessions").groupBy("user_id").agg(F.count("*").alias("sessions"))
    cart = F.max(F.when(F.col("event_type") == "add_to_cart", F.col("event_date")))
    days = read_table(spark, root, "shop_events").groupBy("user_id", F.to_date("event_date").alias("day")).agg(F.max("event_date").alias("last_event"), cart.alias("last_cart"))
    active = days.groupBy("user_id").agg(F.count("*").alias("active_days"), F.max("last_event").alias("last_event"), F.max("last_cart").alias("last_cart"))
    bought = distinct_orders(read_table(spark, root, "shop_orders")).groupBy("user_id", "category_name").agg(
        F.count("*").alias("n"), F.sum(F.col("total_price").cast("decimal(20,2)")).alias("paid"), F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    orders = bought.groupBy("user_id").agg(
        F.sum("n").alias("orders"), F.sum("paid").cast("double").alias("revenue"), F.min("first").alias("first_order"), F.max("last").alias("last_order"),
        F.min(F.struct(-F.col("n"), "category_name"))["category_name"].alias("top_category"))
    rows = users.join(sessions, "user_id", "left").join(active, "user_id", "left").join(orders, "user_id", "left")
    cart_open = F.col("last_cart").isNotNull() & (F.col("last_order").isNull() | (F.col("last_order") < F.col("last_cart")))
    profile = rows.fillna(0, ["sessions", "active_days", "orders", "revenue"]).select(
        *users.columns, "sessions", "active_days", "last_event", "orders", "revenue", "first_order", "last_order", "top_category", cart_open.alias("cart_open"))
    return write_table(profile, spark, "customer_profile", "profiles")


def experiment_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Smallest effect that each metric of both experiments could detect, next to the effect seen."""
    parts = purchase_experiment.effect_parts(spark, root).unionByName(trading.effect_parts(spark, root))
    return X.detectable_effects(parts, EFFECTS)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

CUSTOMER_PROFILE_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders),
top AS (SELECT DISTINCT ON (user_id) user_id, category_name FROM (SELECT user_id, category_name, count(*) AS n FROM o GROUP BY ALL) ORDER BY user_id, n DESC, category_name)
SELECT u.user_id, u.acq_channel, u.registration_date,
  (SELECT count(*) FROM shop_sessions s WHERE s.user_id = u.user_id) AS sessions,
  (SELECT count(DISTINCT CAST(event_date AS DATE)) FROM shop_events e WHERE e.user_id = u.user_id) AS active_days,
  (SELECT max(event_date) FROM shop_events e WHERE e.user_id = u.user_id) AS last_event,
  (SELECT count(*) FROM o WHERE o.user_id = u.user_id) AS orders,
  coalesce((SELECT sum(total_price) FROM o WHERE o.user_id = u.user_id), 0) AS revenue,
  (SELECT min(order_date) FROM o WHERE o.user_id = u.user_id) AS first_order,
  (SELECT max(order_date) FROM o WHERE o.user_id = u.user_id) AS last_order,
  top.category_name AS top_category,
  coalesce((SELECT max(event_date) FROM shop_events e WHERE e.user_id = u.user_id AND event_type = 'add_to_cart')
    > coalesce((SELECT max(order_date) FROM o WHERE o.user_id = u.user_id), TIMESTAMP '1900-01-01'), false) AS cart_open
FROM shop_users u LEFT JOIN top ON top.user_id = u.user_id
"""

EXPERIMENT_SENSITIVITY_SQL = f"""
WITH pop AS ({purchase_experiment.EXPERIMENT_POPULATION_SQL}),
o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders),
t AS (SELECT ab_group, user_id, bool_or(event_name = 'registration') AS r, bool_or(event_name = 'first_deposit') AS f, bool_or(event_name = 'second_deposit') AS s,
    coalesce(sum(amount) FILTER (event_name IN ('first_deposit', 'second_deposit') AND NOT isnan(amount)), 0) AS dep, coalesce(sum(amount) FILTER (NOT isnan(amount)), 0) AS paid
  FROM trade_abt GROUP BY ALL),
x AS (
  SELECT 'purchase' AS experiment, 'first_purchase' AS metric, ab_group, CAST(orders > 0 AS DOUBLE) AS v FROM pop
  UNION ALL SELECT 'purchase', 'arpu', ab_group, revenue FROM pop
  UNION ALL SELECT 'purchase', 'arppu', ab_group, revenue FROM pop WHERE orders > 0
  UNION ALL SELECT 'purchase', 'aov', ab_group, total_price FROM o JOIN pop USING (user_id)
  UNION ALL SELECT 'onboarding', 'deposit_per_user', ab_group, dep FROM t
  UNION ALL SELECT 'onboarding', 'deposit_per_payer', ab_group, paid FROM t WHERE f OR s
  UNION ALL SELECT 'onboarding', 'registration_to_first_deposit', ab_group, CAST(f AS DOUBLE) FROM t WHERE r
  UNION ALL SELECT 'onboarding', 'first_to_second_deposit', ab_group, CAST(s AS DOUBLE) FROM t WHERE f),
m AS (SELECT experiment, metric, count(*) FILTER (ab_group = 'control') AS n_control, count(*) FILTER (ab_group <> 'control') AS n_treated,
    avg(v) FILTER (ab_group = 'control') AS control, avg(v) FILTER (ab_group <> 'control') AS treated,
    CASE WHEN metric IN ('first_purchase', 'registration_to_first_deposit', 'first_to_second_deposit') THEN var_pop(v) FILTER (ab_group = 'control')
      ELSE var_samp(v) FILTER (ab_group = 'control') END AS var
  FROM x GROUP BY experiment, metric),
e AS (SELECT *, treated - control AS effect, CASE WHEN n_control > 0 AND n_treated > 0 AND var > 0 THEN
    (CASE WHEN metric = 'deposit_per_user' THEN 1.959964 ELSE 1.644854 END + 0.841621) * sqrt(var * (1 / n_control + 1 / n_treated)) END AS mde FROM m)
SELECT experiment, metric, n_control, n_treated, control, effect, mde, mde / nullif(control, 0) AS relative_mde, abs(effect) >= mde AS detectable FROM e
"""
