"""Marketplace jobs on visits: attribution of orders, shared paths and the contribution of traffic sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import propensity as P
from tessera.operators import visits as V
from tessera.operators.activity import distinct_orders
from tessera.sources import read_table
from tessera.sources.store import write_table

LEAST_SHARE = 0.01
"""Share of all sessions that has to follow a path."""

LEARNED_MONTHS = ["2024-07-01", "2024-08-01", "2024-09-01", "2024-10-01", "2024-11-01", "2024-12-01"]
SCORED_MONTH, NEXT_MONTH = "2025-01-01", "2025-02-01"


def session_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per traffic source and campaign of the latest visit before each order.

    Writes the credited orders, one row an order, as ``session_attribution/credited_orders``.
    """
    sessions = read_table(spark, root, "shop_sessions")
    credited = V.credited_orders(distinct_orders(read_table(spark, root, "shop_orders")), sessions)
    return V.attribution(write_table(credited, spark, "session_attribution", "credited_orders"), sessions)


def frequent_visit_paths(spark: SparkSession, root: str) -> DataFrame:
    """Paths that at least one session in a hundred follows, and how often each leads to a completed checkout."""
    return V.frequent_paths(read_table(spark, root, "shop_events"), LEAST_SHARE, "checkout_complete", "frequent_visit_paths")


def source_contribution(spark: SparkSession, root: str) -> DataFrame:
    """What each traffic source contributes to orders when all visits before an order count."""
    return V.source_contribution(distinct_orders(read_table(spark, root, "shop_orders")), read_table(spark, root, "shop_sessions"))


def purchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each user is to order in January 2025, learned from the second half of 2024.

    Writes the ranking quality in that month, next to that of the number of earlier orders, as
    ``purchase_propensity/ranking_quality``.
    """
    users, orders = read_table(spark, root, "shop_users"), read_table(spark, root, "shop_orders")
    months = write_table(P.monthly_activity(read_table(spark, root, "shop_events"), orders, SCORED_MONTH), spark, "purchase_propensity", "months")
    scores = write_table(P.order_scores(users, months, LEARNED_MONTHS, SCORED_MONTH), spark, "purchase_propensity", "scores")
    day = F.col("order_date")
    buyers = orders.where((day >= F.lit(SCORED_MONTH).cast("timestamp_ntz")) & (day < F.lit(NEXT_MONTH).cast("timestamp_ntz")))
    counts = scores.select("user_id").join(months.groupBy("user_id").agg(F.sum("orders").alias("score")), "user_id", "left").fillna(0)
    quality = [P.ranking_quality(s, buyers).withColumn("ranked_by", F.lit(name)) for name, s in (("score", scores), ("earlier_orders", counts))]
    write_table(quality[0].unionByName(quality[1]), spark, "purchase_propensity", "ranking_quality")
    return scores


def products_viewed_together(spark: SparkSession, root: str) -> DataFrame:
    """Ten products that the same users view, for every product."""
    views = read_table(spark, root, "shop_events").where((F.col("event_type") == "product_view") & F.col("product_name").isNotNull())
    return V.viewed_together(views.select("user_id", "product_name").distinct(), 10)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

SESSION_ATTRIBUTION_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders),
latest AS (SELECT DISTINCT ON (user_id, session_start) * FROM shop_sessions ORDER BY user_id, session_start, session_id DESC),
credited AS (SELECT o.*, s.session_id, s.utm_source, s.utm_campaign_id
  FROM o ASOF LEFT JOIN latest s ON o.user_id = s.user_id AND o.order_date >= s.session_start),
visits AS (SELECT utm_source, utm_campaign_id, count(*) AS sessions FROM shop_sessions GROUP BY ALL),
sold AS (SELECT utm_source, utm_campaign_id, count(*) AS orders, count(DISTINCT user_id) AS buyers, sum(total_price) AS revenue
  FROM credited WHERE session_id IS NOT NULL GROUP BY ALL)
SELECT true AS attributed, v.utm_source, v.utm_campaign_id, sessions, coalesce(orders, 0) AS orders, coalesce(buyers, 0) AS buyers,
  coalesce(revenue, 0) AS revenue, coalesce(revenue, 0) / sessions AS revenue_per_session
FROM visits v LEFT JOIN sold s ON v.utm_source IS NOT DISTINCT FROM s.utm_source AND v.utm_campaign_id IS NOT DISTINCT FROM s.utm_campaign_id
UNION ALL
SELECT false, NULL, NULL, 0, count(*), count(DISTINCT user_id), sum(total_price), NULL FROM credited WHERE session_id IS NULL HAVING count(*) > 0
"""

REBUILT_VISITS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM shop_events),
gaps AS (SELECT *, event_date - lag(event_date) OVER (PARTITION BY user_id ORDER BY event_date) < INTERVAL 30 MINUTE AS same FROM e),
numbered AS (SELECT *, sum(CASE WHEN same THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY event_date ROWS UNBOUNDED PRECEDING) AS visit FROM gaps)
SELECT user_id, min(event_date) AS visit_start, max(event_date) AS visit_end, count(*) AS events,
  max(coalesce(list_position(['page_view', 'product_view', 'product_click', 'add_to_cart', 'checkout_start', 'checkout_complete'], event_type), 0)) AS furthest_step
FROM numbered GROUP BY user_id, visit
"""

PRODUCTS_VIEWED_TOGETHER_SQL = """
WITH v AS (SELECT DISTINCT user_id, product_name FROM shop_events WHERE event_type = 'product_view' AND product_name IS NOT NULL),
w AS (SELECT *, 1.0::DOUBLE / count(*) OVER (PARTITION BY user_id) AS w FROM v),
one AS (SELECT product_name, sum(w) AS w FROM w GROUP BY 1),
two AS (SELECT a.product_name AS a, b.product_name AS b, sum(a.w) AS w, count(*) AS n
  FROM w a JOIN w b ON a.user_id = b.user_id AND a.product_name <> b.product_name GROUP BY ALL HAVING count(*) >= 2),
near AS (SELECT a, b, round(two.w / sqrt(x.w * y.w), 6) AS similarity, n FROM two JOIN one x ON x.product_name = a JOIN one y ON y.product_name = b),
placed AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS position FROM near)
SELECT a AS product_name, position, b AS other_product, similarity, n AS common_users FROM placed WHERE position <= 10
"""
