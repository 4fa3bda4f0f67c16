"""Data-quality jobs over the raw tables: profiles, NULLs, repeats, keys, domains, coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import distribution as D
from tessera.operators import profiling as P
from tessera.operators.activity import distinct_orders
from tessera.sources import read_table

SHOP = ["shop_users", "shop_sessions", "shop_events", "shop_orders", "campaign_costs", "ab_assignment"]
TRADE = ["trade_history", "trade_abt"]
KEYS = {
    "shop_users": "user_id",
    "shop_sessions": "session_id",
    "shop_events": "event_id",
    "shop_orders": "order_id",
    "ab_assignment": "user_id",
    "flats": "id",
    "advertisement": "id",
}
CATEGORICAL = {
    "shop_users": ["gender", "region", "acq_channel", "buyer_segment"],
    "shop_events": ["event_type", "os", "device"],
    "shop_sessions": ["browser", "utm_source", "user_segment"],
    "trade_history": ["country_code", "platform", "event_name", "asset", "risk_level"],
    "trade_abt": ["country_code", "platform", "event_name", "asset", "risk_level", "ab_group"],
}
CUTOFF = "2025-01-01 00:00:00"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-column profile of the marketplace and trading tables."""
    return P.profile_tables({t: read_table(spark, root, t) for t in SHOP + TRADE})


def null_share(spark: SparkSession, root: str) -> DataFrame:
    """NULL share of every column of the main raw tables."""
    names = ["shop_users", "shop_sessions", "shop_events", "shop_orders", *TRADE, "flats", "advertisement"]
    return _union([P.null_share(read_table(spark, root, t), t) for t in names])


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows per raw table."""
    names = ["shop_users", "shop_sessions", "shop_events", "shop_orders", "ab_assignment", *TRADE]
    return _union([P.duplicate_rows(read_table(spark, root, t), t) for t in names])


def key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Whether each table's key identifies its rows."""
    return _union([P.key_uniqueness(read_table(spark, root, t), t, k) for t, k in KEYS.items()])


def category_domain(spark: SparkSession, root: str) -> DataFrame:
    """Values and row counts of the categorical columns, with cardinalities."""
    return _union([P.category_domain(read_table(spark, root, t), t, c) for t, c in CATEGORICAL.items()])


def time_coverage(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """Range of every date and time column, and values at or after ``cutoff``."""
    names = ["shop_users", "shop_sessions", "shop_events", "shop_orders", *TRADE, "advertisement"]
    return _union([P.time_coverage(read_table(spark, root, t), t, cutoff) for t in names])


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of the numeric measures, overall and per segment."""
    parts = [
        P.numeric_long(read_table(spark, root, "shop_users"), "shop_users", ["age"]),
        P.numeric_long(read_table(spark, root, "shop_orders"), "shop_orders", ["quantity", "unit_price", "total_price"]),
        P.numeric_long(read_table(spark, root, "shop_sessions"), "shop_sessions", ["scroll_depth"]),
        P.numeric_long(read_table(spark, root, "trade_history"), "trade_history", ["amount"], ["event_name"]),
        P.numeric_long(read_table(spark, root, "trade_abt"), "trade_abt", ["amount"], ["event_name", "ab_group"]),
    ]
    # One summary job over all measures: a single pass of grouped aggregates.
    return P.describe_long(_union(parts))


def time_order_violations(spark: SparkSession, root: str) -> DataFrame:
    """Events dated before the user's first appearance or registration."""
    parts = [
        P.time_order_violations(read_table(spark, root, t), t, "user_id", "first_ts", "event_ts") for t in TRADE
    ]
    parts.append(P.time_order_violations_vs(
        read_table(spark, root, "shop_events").select("user_id", "event_date"),
        read_table(spark, root, "shop_users"),
        "shop_events", "user_id", "event_date", "registration_date",
    ))
    return _union(parts)


def completeness_by_event_type(spark: SparkSession, root: str) -> DataFrame:
    """How fully product_name is filled per event type."""
    return P.completeness_by_group(read_table(spark, root, "shop_events"), "event_type", "product_name")


def id_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of all intersections and differences of user ids in users, events and orders."""
    return P.key_overlap(
        {
            "users": read_table(spark, root, "shop_users"),
            "events": read_table(spark, root, "shop_events"),
            "orders": read_table(spark, root, "shop_orders"),
        },
        "user_id",
    )


def first_order_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each user's earliest order (ties by order id) and order count; NULLs without orders."""
    users = read_table(spark, root, "shop_users").select("user_id")
    o = distinct_orders(read_table(spark, root, "shop_orders"))
    per_user = o.groupBy("user_id").agg(
        F.min(F.struct("order_date", "order_id", "total_price")).alias("first"),
        F.count(F.lit(1)).alias("orders"),
    )
    return users.join(per_user, "user_id", "left").select(
        "user_id",
        F.col("first.order_id").alias("order_id"),
        F.col("first.order_date").alias("order_date"),
        F.col("first.total_price").alias("total_price"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
    )


def histogram_fixed(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of distinct orders' values."""
    return D.histogram_fixed(distinct_orders(read_table(spark, root, "shop_orders")), "total_price", bins, "orders")


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of order value per category."""
    return D.box_stats(distinct_orders(read_table(spark, root, "shop_orders")), ["category_name"], "total_price")


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based quantiles of order value per category."""
    o = distinct_orders(read_table(spark, root, "shop_orders"))
    return D.approx_quantiles(o, ["category_name"], "total_price", [0.25, 0.5, 0.75, 0.9, 0.99])


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

COMPLETENESS_BY_EVENT_TYPE_SQL = """
SELECT event_type, count(*) AS rows, count(product_name) AS filled,
  round_even(100.0 * count(product_name) / count(*), 2) AS filled_pct
FROM shop_events GROUP BY 1
"""

DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"
    for t in ["shop_users", "shop_sessions", "shop_events", "shop_orders", "ab_assignment", *TRADE]
)

ID_OVERLAP_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM shop_users WHERE user_id IS NOT NULL),
e AS (SELECT DISTINCT user_id FROM shop_events WHERE user_id IS NOT NULL),
o AS (SELECT DISTINCT user_id FROM shop_orders WHERE user_id IS NOT NULL),
a AS (SELECT user_id FROM u UNION SELECT user_id FROM e UNION SELECT user_id FROM o)
SELECT a.user_id IN (SELECT user_id FROM u) AS in_users, a.user_id IN (SELECT user_id FROM e) AS in_events,
  a.user_id IN (SELECT user_id FROM o) AS in_orders, count(*) AS users
FROM a GROUP BY 1, 2, 3
"""

FIRST_ORDER_PER_USER_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_date, order_id) AS rn,
  count(*) OVER (PARTITION BY user_id) AS n FROM o)
SELECT u.user_id, r.order_id, r.order_date, r.total_price, coalesce(r.n, 0) AS orders
FROM shop_users u LEFT JOIN r ON r.user_id = u.user_id AND r.rn = 1
"""

HISTOGRAM_FIXED_SQL = """
WITH v AS (SELECT DISTINCT ON (order_id) total_price AS x FROM shop_orders),
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v WHERE x IS NOT NULL),
b AS (SELECT range + 1 AS bin FROM range(50)),
c AS (SELECT least(greatest(CAST(floor((x - lo) / ((hi - lo) / 50)) AS INTEGER) + 1, 1), 50) AS bin,
  count(*) AS n FROM v, s WHERE x IS NOT NULL GROUP BY 1)
SELECT CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * (hi - lo) / 50 AS lower,
  CASE WHEN b.bin = 50 THEN hi ELSE lo + b.bin * (hi - lo) / 50 END AS upper, coalesce(c.n, 0) AS orders
FROM b CROSS JOIN s LEFT JOIN c ON c.bin = b.bin
"""

KEY_UNIQUENESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column, (SELECT count(*) FROM {t}) AS rows,
  (SELECT count(*) FROM {t} WHERE {k} IS NULL) AS null_keys,
  (SELECT count(DISTINCT {k}) FROM {t}) AS distinct_keys,
  (SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
  (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) WHERE {k} IS NOT NULL
     GROUP BY 1 HAVING count(*) > 1)) AS conflicting_keys,
  (SELECT count(DISTINCT {k}) FROM {t}) = (SELECT count(*) FROM {t}) AS is_unique"""
    for t, k in KEYS.items()
)

NULL_SHARE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, column_name, (SELECT count(*) FROM {t}) AS rows, nulls,
  round_even(100.0 * nulls / nullif((SELECT count(*) FROM {t}), 0), 2) AS null_pct
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {t}) ON COLUMNS(*) INTO NAME column_name VALUE nulls)"""
    for t in ["shop_users", "shop_sessions", "shop_events", "shop_orders", *TRADE, "flats", "advertisement"]
)

# The date and timestamp columns of each table, listed by hand for the reference SQL.
_TIME_COLUMNS = {
    "shop_users": ["registration_date", "cohort_week", "cohort_month"],
    "shop_sessions": ["session_start", "session_week", "session_month"],
    "shop_events": ["event_date", "event_week", "event_month"],
    "shop_orders": ["order_date", "order_week", "order_month"],
    "trade_history": ["first_ts", "first_dt", "event_ts"],
    "trade_abt": ["first_ts", "first_dt", "event_ts"],
    "advertisement": ["first_day_exposition"],
}

TIME_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(min({c}) AS TIMESTAMP) AS earliest,
  CAST(max({c}) AS TIMESTAMP) AS latest, count(*) - count({c}) AS nulls,
  count(*) FILTER (WHERE CAST({c} AS TIMESTAMP) >= TIMESTAMP '{CUTOFF}') AS rows_at_or_after_cutoff
FROM {t}"""
    for t, cols in _TIME_COLUMNS.items()
    for c in cols
)

CATEGORY_DOMAIN_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS rows,
  (SELECT count(DISTINCT {c}) FROM {t}) AS cardinality
FROM {t} GROUP BY {c}"""
    for t, cols in CATEGORICAL.items()
    for c in cols
)

TIME_ORDER_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [
        f"""SELECT '{t}' AS table_name, count(*) AS rows, count(*) FILTER (WHERE event_ts < first_ts) AS violations,
  count(DISTINCT CASE WHEN event_ts < first_ts THEN user_id END) AS users_affected, 0 AS unmatched_rows
FROM {t}"""
        for t in TRADE
    ]
    + [
        """SELECT 'shop_events' AS table_name, count(*) AS rows,
  count(*) FILTER (WHERE e.event_date < u.registration_date) AS violations,
  count(DISTINCT CASE WHEN e.event_date < u.registration_date THEN e.user_id END) AS users_affected,
  count(*) FILTER (WHERE u.user_id IS NULL) AS unmatched_rows
FROM shop_events e LEFT JOIN shop_users u ON u.user_id = e.user_id"""
    ]
)

_BOX_FROM_VALUES = """
q AS (SELECT {g}, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
  quantile_cont(x, 0.75) AS q3, min(x) AS mn, max(x) AS mx FROM v GROUP BY {g})
SELECT {g}, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
  min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers,
  q.mn AS min, q.mx AS max
FROM q JOIN v USING ({g}) GROUP BY ALL
"""

BOX_STATS_SQL = """
WITH v AS (SELECT category_name, total_price AS x FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders)
  WHERE total_price IS NOT NULL),
""" + _BOX_FROM_VALUES.format(g="category_name")

DESCRIBE_NUMERIC_SQL = """
WITH m AS (
  SELECT 'shop_users' AS t, 'age' AS c, CAST(NULL AS VARCHAR) AS seg, CAST(age AS DOUBLE) AS x FROM shop_users
  UNION ALL SELECT 'shop_orders', 'quantity', NULL, quantity FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'unit_price', NULL, unit_price FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'total_price', NULL, total_price FROM shop_orders
  UNION ALL SELECT 'shop_sessions', 'scroll_depth', NULL, scroll_depth FROM shop_sessions
  UNION ALL SELECT 'trade_history', 'amount', NULL, amount FROM trade_history
  UNION ALL SELECT 'trade_history', 'amount', 'event_name=' || event_name, amount FROM trade_history
  UNION ALL SELECT 'trade_abt', 'amount', NULL, amount FROM trade_abt
  UNION ALL SELECT 'trade_abt', 'amount', 'event_name=' || event_name, amount FROM trade_abt
  UNION ALL SELECT 'trade_abt', 'amount', 'ab_group=' || ab_group, amount FROM trade_abt
)
SELECT t AS table_name, c AS column_name, seg AS segment, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS sd,
  min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
  max(x) AS max
FROM m WHERE x IS NOT NULL GROUP BY 1, 2, 3
"""
