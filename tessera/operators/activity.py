"""Revenue, order and activity metrics over calendar periods.

Distinct counts are computed as grouped aggregates: Spark first groups by
(period, user) with a map-side partial aggregate, so a single very active user
collapses to one row per partition before the shuffle. Rolling means and
trend fits run on the aggregated series (one row per period), never on raw
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import month_start, week_start
from tessera.functions.numeric import safe_div
from tessera.functions.stats import t_two_sided

TAKE_RATE = 0.05


def period_col(ts: str, grain: str):
    if grain == "day":
        return F.to_date(F.col(ts))
    if grain == "week":
        return week_start(F.col(ts))
    if grain == "month":
        return month_start(F.col(ts))
    raise ValueError(f"unknown grain {grain!r}")


def distinct_orders(orders: DataFrame, order_id: str = "order_id") -> DataFrame:
    """One row per order id (repeated deliveries of an order are identical copies)."""
    return orders.dropDuplicates([order_id])


def revenue_by_month(orders: DataFrame, ts: str = "order_date", amount: str = "total_price",
                     take_rate: float = TAKE_RATE) -> DataFrame:
    """Gross revenue and commission per month plus a whole-period row (month NULL)."""
    return (
        orders.select(period_col(ts, "month").alias("month"), F.col(amount).alias("a"))
        .rollup("month")
        .agg(F.sum("a").alias("revenue"))
        .select("month", "revenue", (F.col("revenue") * take_rate).alias("commission"))
    )


def orders_by_month(orders: DataFrame, ts: str = "order_date", order_id: str = "order_id",
                    user: str = "user_id") -> DataFrame:
    """Distinct orders and buyers per month plus a whole-period row (month NULL)."""
    return (
        orders.select(period_col(ts, "month").alias("month"), order_id, user)
        .rollup("month")
        .agg(
            F.count_distinct(order_id).cast("bigint").alias("orders"),
            F.count_distinct(user).cast("bigint").alias("buyers"),
        )
    )


def average_order_value(orders: DataFrame, ts: str = "order_date", amount: str = "total_price",
                        order_id: str = "order_id") -> DataFrame:
    """Revenue, distinct orders and their ratio per month plus a whole-period row.

    ``orders`` must already hold one row per order (see ``distinct_orders``).
    """
    return (
        orders.select(period_col(ts, "month").alias("month"), F.col(amount).alias("a"), order_id)
        .rollup("month")
        .agg(F.sum("a").alias("revenue"), F.count(order_id).cast("bigint").alias("orders"))
        .select("month", "revenue", "orders", safe_div(F.col("revenue"), F.col("orders")).alias("aov"))
    )


def active_users(events: DataFrame, grain: str, ts: str = "event_date", user: str = "user_id",
                 name: str = "users") -> DataFrame:
    """Distinct users per day, week or month."""
    col = {"day": "day", "week": "week", "month": "month"}[grain]
    return events.groupBy(period_col(ts, grain).alias(col)).agg(
        F.count_distinct(user).cast("bigint").alias(name)
    )


def rolling_mean(series: DataFrame, order: str, value: str, n: int = 7,
                 by: Sequence[str] = (), name: str | None = None) -> DataFrame:
    """Mean of ``value`` over the current and up to ``n-1`` previous rows in ``order``."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(-(n - 1), 0)
    return series.withColumn(name or f"{value}_{n}", F.avg(value).over(w))


def daily_active_users(events: DataFrame, ts: str = "event_date", user: str = "user_id") -> DataFrame:
    """DAU per day with events, and its trailing seven-row mean."""
    dau = active_users(events, "day", ts, user, "dau")
    return rolling_mean(dau, "day", "dau", 7, name="dau_7")


def stickiness(events: DataFrame, ts: str = "event_date", user: str = "user_id") -> DataFrame:
    """Per month: mean DAU over MAU in percent, and the same for the month's first day."""
    user_days = events.select(F.col(user).alias("u"), F.to_date(F.col(ts)).alias("day")).distinct()
    m = user_days.withColumn("month", F.trunc("day", "month"))
    agg = m.groupBy("month").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("day").alias("days"),
        F.count_distinct("u").cast("bigint").alias("mau"),
        F.count_if(F.col("day") == F.col("month")).cast("bigint").alias("first_day_dau"),
    )
    mean_dau = F.col("pairs") / F.col("days")
    return agg.select(
        "month",
        mean_dau.alias("mean_dau"),
        "mau",
        safe_div(mean_dau * 100.0, F.col("mau")).alias("stickiness"),
        "first_day_dau",
        safe_div(F.col("first_day_dau") * 100.0, F.col("mau")).alias("first_day_stickiness"),
    )


def linear_trend(series: DataFrame, order: str, value: str, alpha: float = 0.05) -> DataFrame:
    """Least-squares line of ``value`` on its row index 0..n-1, with fit and a verdict."""
    # The series is already aggregated (one row per period), so the global window is small.
    indexed = series.select(
        (F.row_number().over(Window.orderBy(order)) - 1).cast("double").alias("x"),
        F.col(value).cast("double").alias("y"),
    )
    fit = indexed.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
    )
    resid = F.greatest(F.lit(0.0), F.col("syy") - F.col("slope") ** 2 * F.col("sxx"))
    se = F.when(F.col("n") >= 3, F.sqrt(resid / ((F.col("n") - 2) * F.col("sxx"))))
    out = fit.withColumn("se", se).withColumn(
        "t", F.when(F.col("se") > 0, F.col("slope") / F.col("se"))
    ).withColumn("p", t_two_sided(F.col("t"), F.col("n") - 2))
    trend = (
        F.when((F.col("p") < alpha) & (F.col("slope") > 0), "growth")
        .when((F.col("p") < alpha) & (F.col("slope") < 0), "decline")
        .otherwise("no trend")
    )
    return out.select("n", "slope", "intercept", "r2", "se", "t", "p", trend.alias("trend"))


def new_users(users: DataFrame, ts: str, grain: str = "month", by: str | None = None,
              user: str = "user_id") -> DataFrame:
    """Distinct new users per period, overall (``by`` NULL) and per value of ``by``."""
    p = period_col(ts, grain).alias(grain)
    if by is None:
        return users.groupBy(p).agg(F.count_distinct(user).cast("bigint").alias("new_users"))
    return (
        users.select(p, F.col(by), F.col(user))
        .groupBy(F.col(grain), F.col(by))
        .agg(F.count_distinct(user).cast("bigint").alias("new_users"))
        .unionByName(
            users.groupBy(p).agg(
                F.lit(None).cast("string").alias(by),
                F.count_distinct(user).cast("bigint").alias("new_users"),
            )
        )
    )


def approx_active_users(events: DataFrame, ts: str = "event_date", user: str = "user_id",
                        lg_k: int = 14) -> DataFrame:
    """Daily and monthly active users from mergeable HyperLogLog sketches.

    One scan builds a sketch per day (``2^lg_k`` buckets, about 0.8% relative
    error at the default); each month's count comes from the union of its day
    sketches, so the events are never read twice or grouped by month.
    """
    per_day = events.groupBy(F.to_date(F.col(ts)).alias("period")).agg(
        F.hll_sketch_agg(F.col(user), lg_k).alias("sketch")
    )
    per_month = per_day.groupBy(month_start(F.col("period")).alias("period")).agg(
        F.hll_union_agg(F.col("sketch")).alias("sketch")
    )
    estimate = F.hll_sketch_estimate(F.col("sketch")).cast("bigint").alias("users_approx")
    return per_day.select(F.lit("day").alias("grain"), "period", estimate).unionByName(
        per_month.select(F.lit("month").alias("grain"), "period", estimate)
    )
