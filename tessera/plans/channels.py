"""Acquisition-channel jobs: unit economics, spend and segment drill-down."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import in_year, month_start
from tessera.functions.numeric import safe_div
from tessera.operators import economics as E
from tessera.operators.activity import distinct_orders
from tessera.operators.breaks import level_changes
from tessera.sources import read_table
from tessera.sources.store import write_table

YEAR = 2024


def _users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_users").select(
        "user_id", "acq_channel", "registration_date", "device", "os"
    )


def channel_orders(spark: SparkSession, root: str, year: int | None = YEAR) -> DataFrame:
    """Distinct orders (optionally of one year) of known users, with the user's channel."""
    o = read_table(spark, root, "shop_orders")
    if year is not None:
        o = o.where(in_year(F.col("order_date"), year))
    u = _users(spark, root).select("user_id", "acq_channel")
    return distinct_orders(o).join(u, "user_id", "inner")


def _signups(spark: SparkSession, root: str) -> DataFrame:
    u = read_table(spark, root, "shop_users").where(in_year(F.col("registration_date"), YEAR))
    return u.groupBy(
        F.col("acq_channel"), month_start(F.col("registration_date")).alias("month")
    ).agg(F.count_distinct("user_id").alias("new_users"))


def _costs(spark: SparkSession, root: str) -> DataFrame:
    c = read_table(spark, root, "campaign_costs")
    return c.where(
        (F.col("spend_month") >= F.lit(f"{YEAR}-01-01").cast("date"))
        & (F.col("spend_month") < F.lit(f"{YEAR + 1}-01-01").cast("date"))
    )


def _monthly(spark: SparkSession, root: str) -> DataFrame:
    return E.channel_month(channel_orders(spark, root))


def channel_arpu(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly revenue per buyer per channel, 2024."""
    return E.channel_arpu(_monthly(spark, root))


def channel_aov(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly order value per channel, 2024."""
    return E.channel_aov(_monthly(spark, root))


def channel_aov_half_years(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly order value per channel in each half of 2024."""
    return E.aov_half_years(_monthly(spark, root), YEAR)


def customer_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """Mean buyer lifetime in 30-day months per channel, 2024 orders."""
    return E.customer_lifetime(channel_orders(spark, root))


def _ltv(spark: SparkSession, root: str) -> DataFrame:
    orders = channel_orders(spark, root)
    return E.lifetime_value(E.channel_arpu(E.channel_month(orders)), E.customer_lifetime(orders))


def channel_ltv(spark: SparkSession, root: str) -> DataFrame:
    """Gross and net lifetime value per channel."""
    return _ltv(spark, root).select("acq_channel", "arpu", "lifetime", "ltv", "net_ltv")


def _cac(spark: SparkSession, root: str) -> DataFrame:
    return E.acquisition_cost(_costs(spark, root), _signups(spark, root))


def channel_cac(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly acquisition cost per channel over 2024 budget months with sign-ups."""
    return _cac(spark, root)


def channel_roi(spark: SparkSession, root: str) -> DataFrame:
    """ROI per channel from net LTV and CAC."""
    return E.roi(_ltv(spark, root), _cac(spark, root))


def channel_payback(spark: SparkSession, root: str, basis: str = "gross") -> DataFrame:
    """Payback months per channel: CAC over monthly revenue per buyer."""
    return E.payback(_ltv(spark, root), _cac(spark, root), basis)


def spend_without_signups(spark: SparkSession, root: str) -> DataFrame:
    """2024 budget and sign-ups per channel."""
    u = read_table(spark, root, "shop_users").where(in_year(F.col("registration_date"), YEAR))
    return E.spend_without_signups(_costs(spark, root), u)


def revenue_per_buyer(spark: SparkSession, root: str) -> DataFrame:
    """Mean all-time revenue per buyer per channel."""
    return E.revenue_per_buyer(channel_orders(spark, root, year=None))


def channel_unit_economics_frame(spark: SparkSession, root: str) -> DataFrame:
    """All unit-economics measures per channel with 2024 orders (lazy)."""
    orders = channel_orders(spark, root)
    monthly = E.channel_month(orders)
    ltv = E.lifetime_value(E.channel_arpu(monthly), E.customer_lifetime(orders))
    cac = _cac(spark, root).select("acq_channel", "cac")
    aov = E.channel_aov(monthly).select("acq_channel", "aov")
    j = ltv.join(aov, "acq_channel", "left").join(cac, "acq_channel", "left")
    return j.select(
        "acq_channel", "arpu", "aov", "lifetime", "ltv", "net_ltv", "cac",
        safe_div((F.col("net_ltv") - F.col("cac")) * 100.0, F.col("cac")).alias("roi"),
        safe_div(F.col("cac"), F.col("arpu")).alias("payback_months"),
    )


def channel_unit_economics(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the channel economics table."""
    return write_table(channel_unit_economics_frame(spark, root), spark, "channels", "unit_economics")


def channel_device_mode(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent device and OS per channel, counted over distinct events."""
    ev = read_table(spark, root, "shop_events").select("event_id", "user_id", "device", "os")
    ev = ev.dropDuplicates(["event_id"]).join(_users(spark, root).select("user_id", "acq_channel"), "user_id", "inner")
    total = ev.groupBy("acq_channel").agg(F.count(F.lit(1)).cast("bigint").alias("events"))
    dev = E.group_mode(ev, "acq_channel", "device", "top_device")
    os_ = E.group_mode(ev, "acq_channel", "os", "top_os")
    return total.join(dev, "acq_channel").join(os_, "acq_channel").select(
        "acq_channel", "events", "top_device", "top_device_events", "top_os", "top_os_events"
    )


def channel_drilldown(spark: SparkSession, root: str, channel: str = "short_video") -> DataFrame:
    """One channel against the rest: users, buyers, revenue, checkout conversion, typical device."""
    grp = F.when(F.col("acq_channel") == channel, "channel").otherwise("rest")
    users = (
        read_table(spark, root, "shop_users")
        .where(in_year(F.col("registration_date"), YEAR))
        .select("user_id", grp.alias("group_name"))
    )
    ev = (
        read_table(spark, root, "shop_events")
        .where(in_year(F.col("event_date"), YEAR))
        .select("event_id", "user_id", "event_type", "device", "os")
        .dropDuplicates(["event_id"])
        .join(users, "user_id", "inner")
    )
    orders = distinct_orders(
        read_table(spark, root, "shop_orders").where(in_year(F.col("order_date"), YEAR))
    ).join(users, "user_id", "inner")
    per_user_ev = ev.groupBy("group_name", "user_id").agg(
        F.bool_or(F.col("event_type") == "checkout_complete").alias("checkout")
    )
    per_user_ord = orders.groupBy("user_id").agg(E.money_sum("total_price").alias("revenue"))
    per_user = (
        users.join(per_user_ev.drop("group_name").withColumn("active", F.lit(True)), "user_id", "left")
        .join(per_user_ord, "user_id", "left")
    )
    summary = per_user.groupBy("group_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("users"),
        F.count_if(F.col("active")).cast("bigint").alias("active_users"),
        F.count_if(F.col("revenue").isNotNull()).cast("bigint").alias("buyers"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.count_if(F.col("checkout")).alias("checkout_users"),
    )
    dev = E.group_mode(ev, "group_name", "device", "top_device")
    os_ = E.group_mode(ev, "group_name", "os", "top_os")
    return summary.join(dev, "group_name", "left").join(os_, "group_name", "left").select(
        "group_name", "users", "active_users", "buyers", "revenue",
        safe_div(F.col("revenue"), F.col("buyers")).alias("arppu"),
        safe_div(F.col("buyers"), F.col("checkout_users")).alias("checkout_to_paid"),
        "top_device", "top_os",
    )


def revenue_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Revenue change between the halves of 2024 by channel, buyer segment, region, device and category."""
    buyer = ["acq_channel", "buyer_segment", "region", "device"]
    orders = distinct_orders(read_table(spark, root, "shop_orders").where(in_year(F.col("order_date"), YEAR)))
    late = F.month("order_date") > 6
    sales = orders.groupBy("user_id", "category_name").agg(
        F.sum(F.when(late, 0.0).otherwise(F.col("total_price"))).alias("revenue_h1"),
        F.sum(F.when(late, F.col("total_price")).otherwise(0.0)).alias("revenue_h2"),
        F.count_if(~late).alias("orders_h1"), F.count_if(late).alias("orders_h2"),
    )
    users = read_table(spark, root, "shop_users").select("user_id", *buyer)
    return E.change_drivers(sales.join(users, "user_id", "left"), [*buyer, "category_name"])


def cohort_payback(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's monthly spend of 2024 and the revenue of the users it brought, up to December."""
    users = read_table(spark, root, "shop_users").where(in_year(F.col("registration_date"), YEAR))
    orders = read_table(spark, root, "shop_orders").where(F.col("order_date") < F.lit(f"{YEAR + 1}-01-01").cast("timestamp_ntz"))
    return E.cohort_payback(_costs(spark, root), users, distinct_orders(orders), f"{YEAR}-12-01", E.TAKE_RATE)


def revenue_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Levels of daily revenue in 2024 per channel, and of all orders together (NULL channel)."""
    orders = distinct_orders(read_table(spark, root, "shop_orders").where(in_year(F.col("order_date"), YEAR)))
    users = _users(spark, root).select("user_id", "acq_channel", F.lit(True).alias("known"))
    cents = F.sum(F.round(F.col("total_price") * 100).cast("long"))
    daily = orders.join(users, "user_id", "left").groupBy("acq_channel", "known", F.to_date("order_date").alias("day")).agg(cents.alias("cents"))
    series = users.select("acq_channel").distinct().join(daily.where("known"), "acq_channel", "left").select("acq_channel", "day", "cents")
    total = daily.groupBy("day").agg(F.sum("cents").alias("cents")).select(F.lit(None).cast("string").alias("acq_channel"), "day", "cents")
    return level_changes(series.unionByName(total), "acq_channel", f"{YEAR}-01-01", f"{YEAR}-12-31")


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

CHANNEL_DRILLDOWN_SQL = """
WITH u AS (
  SELECT user_id, CASE WHEN acq_channel = 'short_video' THEN 'channel' ELSE 'rest' END AS group_name
  FROM shop_users WHERE registration_date >= TIMESTAMP '2024-01-01' AND registration_date < TIMESTAMP '2025-01-01'
),
e AS (
  SELECT DISTINCT ON (event_id) event_id, user_id, event_type, device, os FROM shop_events
  WHERE event_date >= TIMESTAMP '2024-01-01' AND event_date < TIMESTAMP '2025-01-01'
),
eu AS (SELECT e.*, u.group_name FROM e JOIN u USING (user_id)),
o AS (
  SELECT DISTINCT ON (order_id) * FROM shop_orders
  WHERE order_date >= TIMESTAMP '2024-01-01' AND order_date < TIMESTAMP '2025-01-01'
),
ou AS (SELECT o.user_id, sum(CAST(o.total_price AS DECIMAL(20, 2))) AS revenue FROM o JOIN u USING (user_id) GROUP BY 1),
pe AS (SELECT user_id, bool_or(event_type = 'checkout_complete') AS checkout FROM eu GROUP BY 1),
s AS (
  SELECT u.group_name, count(*) AS users, count(pe.user_id) AS active_users, count(ou.user_id) AS buyers,
    coalesce(CAST(sum(ou.revenue) AS DOUBLE), 0.0) AS revenue, count(*) FILTER (WHERE pe.checkout) AS checkout_users
  FROM u LEFT JOIN pe USING (user_id) LEFT JOIN ou USING (user_id) GROUP BY 1
),
d AS (SELECT group_name, device, row_number() OVER (PARTITION BY group_name ORDER BY count(*) DESC, device) AS rn
  FROM eu GROUP BY 1, 2),
os_ AS (SELECT group_name, os, row_number() OVER (PARTITION BY group_name ORDER BY count(*) DESC, os) AS rn
  FROM eu GROUP BY 1, 2)
SELECT s.group_name, s.users, s.active_users, s.buyers, s.revenue,
  s.revenue / nullif(s.buyers, 0) AS arppu,
  s.buyers / nullif(s.checkout_users, 0) AS checkout_to_paid,
  d.device AS top_device, os_.os AS top_os
FROM s LEFT JOIN d ON d.group_name = s.group_name AND d.rn = 1
  LEFT JOIN os_ ON os_.group_name = s.group_name AND os_.rn = 1
"""


_CHANNEL_ORDERS = """(SELECT o.*, u.acq_channel FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders
  WHERE order_date >= TIMESTAMP '2024-01-01' AND order_date < TIMESTAMP '2025-01-01') o
  JOIN shop_users u ON u.user_id = o.user_id)"""

CHANNEL_ARPU_SQL = f"""
WITH m AS (SELECT acq_channel, date_trunc('month', order_date) AS month,
  sum(total_price) / count(DISTINCT user_id) AS v FROM {_CHANNEL_ORDERS} GROUP BY 1, 2)
SELECT acq_channel, count(*) AS months, avg(v) AS arpu FROM m GROUP BY 1
"""

CHANNEL_AOV_SQL = f"""
WITH m AS (SELECT acq_channel, date_trunc('month', order_date) AS month,
  sum(total_price) / count(DISTINCT order_id) AS v FROM {_CHANNEL_ORDERS} GROUP BY 1, 2)
SELECT acq_channel, count(*) AS months, avg(v) AS aov FROM m GROUP BY 1
"""

CUSTOMER_LIFETIME_SQL = f"""
WITH b AS (SELECT acq_channel, user_id, min(order_date) AS f, max(order_date) AS l FROM {_CHANNEL_ORDERS} GROUP BY 1, 2)
SELECT acq_channel, count(*) AS buyers,
  avg(round_even(floor(epoch(l - f) / 86400) / 30.0, 1)) AS lifetime FROM b GROUP BY 1
"""

CHANNEL_CAC_SQL = """
WITH s AS (SELECT acq_channel, CAST(date_trunc('month', registration_date) AS DATE) AS month,
  count(DISTINCT user_id) AS n FROM shop_users
  WHERE registration_date >= TIMESTAMP '2024-01-01' AND registration_date < TIMESTAMP '2025-01-01' GROUP BY 1, 2),
c AS (SELECT * FROM campaign_costs WHERE spend_month >= DATE '2024-01-01' AND spend_month < DATE '2025-01-01')
SELECT c.acq_channel, count(*) AS months_with_budget, count(s.n) AS months_with_signups,
  avg(c.budget / s.n) AS cac, sum(c.budget) AS total_budget
FROM c LEFT JOIN s ON s.acq_channel = c.acq_channel AND s.month = c.spend_month GROUP BY 1
"""

SPEND_WITHOUT_SIGNUPS_SQL = """
WITH b AS (SELECT acq_channel, sum(budget) AS budget FROM campaign_costs
  WHERE spend_month >= DATE '2024-01-01' AND spend_month < DATE '2025-01-01' GROUP BY 1),
s AS (SELECT acq_channel, count(DISTINCT user_id) AS signups FROM shop_users
  WHERE registration_date >= TIMESTAMP '2024-01-01' AND registration_date < TIMESTAMP '2025-01-01' GROUP BY 1)
SELECT coalesce(b.acq_channel, s.acq_channel) AS acq_channel, coalesce(b.budget, 0) AS budget,
  coalesce(s.signups, 0) AS signups, coalesce(b.budget, 0) > 0 AND coalesce(s.signups, 0) = 0 AS no_signups,
  coalesce(b.budget, 0) / nullif(s.signups, 0) AS cost_per_signup
FROM b FULL JOIN s ON b.acq_channel = s.acq_channel
"""

REVENUE_PER_BUYER_SQL = """
WITH b AS (SELECT u.acq_channel, o.user_id, sum(o.total_price) AS r
  FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders) o JOIN shop_users u ON u.user_id = o.user_id GROUP BY 1, 2)
SELECT acq_channel, count(*) AS buyers, avg(r) AS revenue_per_buyer FROM b GROUP BY 1
"""

# LTV rounds half to even on the decimal value, hence the cast to DECIMAL before rounding.
CHANNEL_LTV_SQL = f"""
WITH a AS ({CHANNEL_ARPU_SQL}), l AS ({CUSTOMER_LIFETIME_SQL}),
j AS (SELECT a.acq_channel, a.arpu, l.lifetime,
  CAST(round_even(CAST(a.arpu * l.lifetime AS DECIMAL(38, 10)), 2) AS DOUBLE) AS ltv
  FROM a JOIN l ON l.acq_channel = a.acq_channel)
SELECT acq_channel, arpu, lifetime, ltv,
  CAST(round_even(CAST(0.05 * ltv AS DECIMAL(38, 10)), 2) AS DOUBLE) AS net_ltv
FROM j
"""

CHANNEL_ROI_SQL = f"""
WITH v AS ({CHANNEL_LTV_SQL}), c AS ({CHANNEL_CAC_SQL})
SELECT v.acq_channel, v.net_ltv, c.cac, 100.0 * (v.net_ltv - c.cac) / nullif(c.cac, 0) AS roi
FROM v LEFT JOIN c ON c.acq_channel = v.acq_channel
"""

CHANNEL_PAYBACK_SQL = f"""
WITH v AS ({CHANNEL_LTV_SQL}), c AS ({CHANNEL_CAC_SQL})
SELECT v.acq_channel, c.cac, v.arpu, c.cac / nullif(v.arpu, 0) AS payback_months
FROM v LEFT JOIN c ON c.acq_channel = v.acq_channel
"""

CHANNEL_AOV_HALF_YEARS_SQL = f"""
WITH m AS (SELECT acq_channel, month(order_date) AS m,
  sum(total_price) / count(DISTINCT order_id) AS v FROM {_CHANNEL_ORDERS} GROUP BY 1, 2),
h AS (SELECT acq_channel, avg(v) FILTER (WHERE m <= 6) AS aov_h1, avg(v) FILTER (WHERE m > 6) AS aov_h2
  FROM m GROUP BY 1)
SELECT acq_channel, aov_h1, aov_h2, aov_h2 - aov_h1 AS change,
  100.0 * (aov_h2 - aov_h1) / nullif(aov_h1, 0) AS change_pct
FROM h
"""

CHANNEL_UNIT_ECONOMICS_SQL = f"""
WITH v AS ({CHANNEL_LTV_SQL}), c AS ({CHANNEL_CAC_SQL}), a AS ({CHANNEL_AOV_SQL})
SELECT v.acq_channel, v.arpu, a.aov, v.lifetime, v.ltv, v.net_ltv, c.cac,
  100.0 * (v.net_ltv - c.cac) / nullif(c.cac, 0) AS roi, c.cac / nullif(v.arpu, 0) AS payback_months
FROM v LEFT JOIN a ON a.acq_channel = v.acq_channel LEFT JOIN c ON c.acq_channel = v.acq_channel
"""

CHANNEL_DEVICE_MODE_SQL = """
WITH e AS (SELECT DISTINCT ON (e.event_id) e.*, u.acq_channel
  FROM shop_events e JOIN shop_users u ON u.user_id = e.user_id),
d AS (SELECT acq_channel, device, count(*) AS n,
  row_number() OVER (PARTITION BY acq_channel ORDER BY count(*) DESC, device) AS rn FROM e GROUP BY 1, 2),
o AS (SELECT acq_channel, os, count(*) AS n,
  row_number() OVER (PARTITION BY acq_channel ORDER BY count(*) DESC, os) AS rn FROM e GROUP BY 1, 2),
t AS (SELECT acq_channel, count(*) AS events FROM e GROUP BY 1)
SELECT t.acq_channel, t.events, d.device AS top_device, d.n AS top_device_events, o.os AS top_os,
  o.n AS top_os_events
FROM t JOIN d ON d.acq_channel = t.acq_channel AND d.rn = 1 JOIN o ON o.acq_channel = t.acq_channel AND o.rn = 1
"""

REVENUE_CHANGE_DRIVERS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders WHERE year(order_date) = 2024),
j AS (SELECT o.total_price AS p, month(order_date) <= 6 AS early, u.acq_channel, u.buyer_segment, u.region, u.device, o.category_name
  FROM o LEFT JOIN shop_users u USING (user_id)),
v AS (
  SELECT 'acq_channel' AS dimension, trim(acq_channel) AS value, p, early FROM j
  UNION ALL SELECT 'buyer_segment', trim(buyer_segment), p, early FROM j
  UNION ALL SELECT 'region', trim(region), p, early FROM j
  UNION ALL SELECT 'device', trim(device), p, early FROM j
  UNION ALL SELECT 'category_name', trim(category_name), p, early FROM j
), g AS (
  SELECT dimension, value, coalesce(sum(p) FILTER (early), 0) AS revenue_h1, coalesce(sum(p) FILTER (NOT early), 0) AS revenue_h2,
    count(*) FILTER (early) AS orders_h1, count(*) FILTER (NOT early) AS orders_h2
  FROM v GROUP BY ALL
), c AS (SELECT *, revenue_h2 - revenue_h1 AS change, orders_h1 = 0 OR orders_h2 = 0 AS one_sided FROM g)
SELECT *, change / nullif((SELECT sum(CASE WHEN early THEN -p ELSE p END) FROM j), 0) AS share_of_change,
  CASE WHEN one_sided THEN change ELSE (orders_h2 - orders_h1) * (revenue_h1 / orders_h1 + revenue_h2 / orders_h2) / 2 END AS volume_effect,
  CASE WHEN one_sided THEN 0 ELSE (revenue_h2 / orders_h2 - revenue_h1 / orders_h1) * (orders_h1 + orders_h2) / 2 END AS value_effect
FROM c
"""

COHORT_PAYBACK_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders),
u AS (SELECT DISTINCT user_id, acq_channel, date_trunc('month', registration_date)::DATE AS month FROM shop_users),
g AS (
  SELECT DISTINCT acq_channel, spend_month, budget, unnest(range(0, 13 - month(spend_month)))::INT AS months_since
  FROM campaign_costs WHERE year(spend_month) = 2024
), r AS (
  SELECT g.*, (SELECT count(DISTINCT user_id) FROM u WHERE u.acq_channel = g.acq_channel AND u.month = date_trunc('month', g.spend_month)) AS signups,
    coalesce(s.revenue, 0) AS revenue
  FROM g LEFT JOIN (
    SELECT g.acq_channel, g.spend_month, g.months_since, sum(o.total_price) AS revenue
    FROM g JOIN u ON u.acq_channel = g.acq_channel AND u.month = date_trunc('month', g.spend_month)
    JOIN o ON o.user_id = u.user_id AND o.order_date < date_trunc('month', g.spend_month) + to_months(g.months_since + 1)
    GROUP BY ALL
  ) s USING (acq_channel, spend_month, months_since)
)
SELECT *, 100 * (0.05 * revenue - budget) / nullif(budget, 0) AS roi, revenue >= budget AS paid_back FROM r
"""
