"""Unit economics per acquisition channel: ARPU, AOV, lifetime, LTV, CAC, ROI, payback.

Inputs are orders already carrying the buyer's ``acq_channel`` (one row per
order). Per-buyer and per-(channel, month) aggregates are grouped shuffles on
those keys; everything after them works on a handful of rows per channel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import month_offset, month_start, whole_days
from tessera.functions.numeric import safe_div

TAKE_RATE = 0.05


def money_sum(col: str):
    """Sum of a cents amount in decimal, so the result does not depend on row order."""
    return F.sum(F.col(col).cast("decimal(20,2)")).cast("double")


def channel_month(orders: DataFrame, ts: str = "order_date") -> DataFrame:
    """Revenue, buyers and orders per (channel, month)."""
    return orders.groupBy("acq_channel", month_start(F.col(ts)).alias("month")).agg(
        money_sum("total_price").alias("revenue"),
        F.count_distinct("user_id").alias("buyers"),
        F.count(F.lit(1)).alias("orders"),
    )


def channel_arpu(monthly: DataFrame) -> DataFrame:
    """Plain mean over months of revenue per buyer."""
    return monthly.groupBy("acq_channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("months"),
        F.avg(safe_div(F.col("revenue"), F.col("buyers"))).alias("arpu"),
    )


def channel_aov(monthly: DataFrame) -> DataFrame:
    """Plain mean over months of revenue per order."""
    return monthly.groupBy("acq_channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("months"),
        F.avg(safe_div(F.col("revenue"), F.col("orders"))).alias("aov"),
    )


def aov_half_years(monthly: DataFrame, year: int) -> DataFrame:
    """Mean monthly AOV in the first and second half of ``year`` and the change."""
    aov = safe_div(F.col("revenue"), F.col("orders"))
    m = F.month("month")
    in_year = F.year("month") == year
    out = monthly.groupBy("acq_channel").agg(
        F.avg(F.when(in_year & (m <= 6), aov)).alias("aov_h1"),
        F.avg(F.when(in_year & (m > 6), aov)).alias("aov_h2"),
    )
    change = F.col("aov_h2") - F.col("aov_h1")
    return out.select(
        "acq_channel", "aov_h1", "aov_h2", change.alias("change"),
        safe_div(change * 100.0, F.col("aov_h1")).alias("change_pct"),
    )


def customer_lifetime(orders: DataFrame, ts: str = "order_date") -> DataFrame:
    """Mean buyer lifetime in 30-day months per channel (one-time buyers count 0)."""
    per_buyer = orders.groupBy("acq_channel", "user_id").agg(
        F.min(ts).alias("first"), F.max(ts).alias("last")
    )
    life = F.bround(whole_days(F.col("first"), F.col("last")) / 30.0, 1)
    return per_buyer.groupBy("acq_channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("buyers"), F.avg(life).alias("lifetime")
    )


def lifetime_value(arpu: DataFrame, lifetime: DataFrame, take_rate: float = TAKE_RATE) -> DataFrame:
    """LTV = ARPU x lifetime (2 decimals, halves to even) and the net LTV at the take rate."""
    ltv = F.bround((F.col("arpu") * F.col("lifetime")).cast("decimal(38,10)"), 2)
    return (
        arpu.select("acq_channel", "arpu")
        .join(lifetime.select("acq_channel", "lifetime"), "acq_channel", "inner")
        .withColumn("ltv", ltv.cast("double"))
        .withColumn(
            "net_ltv", F.bround((F.col("ltv") * take_rate).cast("decimal(38,10)"), 2).cast("double")
        )
    )


def acquisition_cost(costs: DataFrame, signups: DataFrame) -> DataFrame:
    """Mean over budget months of budget / that month's sign-ups (months without sign-ups skipped).

    ``signups`` holds (acq_channel, month, new_users); ``costs`` holds
    (acq_channel, spend_month, budget).
    """
    j = costs.join(
        signups,
        (costs["acq_channel"] == signups["acq_channel"]) & (costs["spend_month"] == signups["month"]),
        "left",
    ).select(costs["acq_channel"], "budget", "new_users")
    cac = safe_div(F.col("budget"), F.col("new_users"))
    return j.groupBy("acq_channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("months_with_budget"),
        F.count_if(F.col("new_users") > 0).cast("bigint").alias("months_with_signups"),
        F.avg(cac).alias("cac"),
        F.sum("budget").alias("total_budget"),
    )


def roi(ltv: DataFrame, cac: DataFrame) -> DataFrame:
    """ROI in percent from net LTV and CAC."""
    return ltv.join(cac.select("acq_channel", "cac"), "acq_channel", "left").select(
        "acq_channel", "net_ltv", "cac",
        safe_div((F.col("net_ltv") - F.col("cac")) * 100.0, F.col("cac")).alias("roi"),
    )


def payback(ltv: DataFrame, cac: DataFrame, basis: str = "gross", take_rate: float = TAKE_RATE) -> DataFrame:
    """Months to pay back CAC from monthly revenue per buyer, gross or at the take rate."""
    if basis not in ("gross", "net"):
        raise ValueError("basis must be 'gross' or 'net'")
    per_month = F.col("arpu") if basis == "gross" else F.col("arpu") * take_rate
    return ltv.join(cac.select("acq_channel", "cac"), "acq_channel", "left").select(
        "acq_channel", "cac", "arpu", safe_div(F.col("cac"), per_month).alias("payback_months")
    )


def spend_without_signups(costs: DataFrame, signups: DataFrame) -> DataFrame:
    """Budget and sign-ups per channel, flagging channels that spend but bring nobody."""
    b = costs.groupBy("acq_channel").agg(F.sum("budget").alias("budget"))
    s = signups.groupBy("acq_channel").agg(F.count_distinct("user_id").alias("signups"))
    j = b.join(s, "acq_channel", "full")
    budget = F.coalesce(F.col("budget"), F.lit(0.0))
    signups_c = F.coalesce(F.col("signups"), F.lit(0)).cast("bigint")
    return j.select(
        "acq_channel",
        budget.alias("budget"),
        signups_c.alias("signups"),
        ((budget > 0) & (signups_c == 0)).alias("no_signups"),
        safe_div(budget, signups_c).alias("cost_per_signup"),
    )


def revenue_per_buyer(orders: DataFrame) -> DataFrame:
    """Mean total revenue per buyer by channel."""
    per_buyer = orders.groupBy("acq_channel", "user_id").agg(money_sum("total_price").alias("rev"))
    return per_buyer.groupBy("acq_channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("buyers"), F.avg("rev").alias("revenue_per_buyer")
    )


def group_mode(df: DataFrame, by: str, col: str, name: str) -> DataFrame:
    """Most frequent value of ``col`` per ``by`` with its row count; ties go to the smallest value."""
    counts = df.groupBy(by, col).agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(by).agg(F.min(F.struct((-F.col("n")).alias("k"), F.col(col).alias("v"))).alias("b"))
    return best.select(by, F.col("b.v").alias(name), (-F.col("b.k")).cast("bigint").alias(f"{name}_events"))


def change_drivers(sales: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """What each value of each dimension adds to the revenue change between two periods.

    ``sales`` has revenue_h1, revenue_h2, orders_h1, orders_h2 and the dimensions. The change of a value is split into
    the part from more or fewer orders and the part from larger or smaller ones; with no orders in one
    of the periods, all of it is the first.
    """
    sums = ["revenue_h1", "revenue_h2", "orders_h1", "orders_h2"]
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.trim(d).alias("value")) for d in dimensions])
    by_value = sales.select(F.inline(pairs), *sums).groupBy("dimension", "value").agg(*[F.sum(c).alias(c) for c in sums])
    r1, r2, n1, n2 = map(F.col, sums)
    mean1, mean2 = F.try_divide(r1, n1), F.try_divide(r2, n2)
    change, one_sided = F.col("change"), (n1 == 0) | (n2 == 0)
    total = F.sum("change").over(Window.partitionBy("dimension"))
    return by_value.withColumn("change", r2 - r1).select(
        "dimension", "value", *sums, "change", F.try_divide(change, total).alias("share_of_change"),
        F.when(one_sided, change).otherwise((n2 - n1) * (mean1 + mean2) / 2).alias("volume_effect"),
        F.when(one_sided, 0.0).otherwise((mean2 - mean1) * (n1 + n2) / 2).alias("value_effect"),
    )


def cohort_payback(costs: DataFrame, users: DataFrame, orders: DataFrame, last_month: str, take_rate: float) -> DataFrame:
    """Revenue of the users that each month's spend brought, month by month up to ``last_month``.

    ``costs`` has one row per channel and month; ``orders`` one row per order. Orders are summed per user and
    month before they meet the users, so very active buyers add no more rows than others. Orders
    from before the registration month count from the first month on.
    """
    joined = users.select("user_id", "acq_channel", month_start(F.col("registration_date")).alias("month")).distinct()
    signups = joined.groupBy("acq_channel", "month").agg(F.count_distinct("user_id").alias("signups"))
    sales = orders.groupBy("user_id", month_start(F.col("order_date")).alias("sold")).agg(F.sum("total_price").alias("amount"))
    since = F.greatest(month_offset(F.col("month"), F.col("sold")), F.lit(0))
    earned = sales.join(joined, "user_id").groupBy("acq_channel", "month", since.alias("months_since")).agg(F.sum("amount").alias("amount"))
    spent = costs.dropDuplicates(["acq_channel", "spend_month"]).withColumn("month", month_start(F.col("spend_month")))
    months = F.sequence(F.lit(0), month_offset(F.col("month"), F.lit(last_month).cast("date")))
    grid = spent.join(signups, ["acq_channel", "month"], "left").withColumn("months_since", F.explode(months))
    so_far = Window.partitionBy("acq_channel", "spend_month").orderBy("months_since")
    rows = grid.join(earned, ["acq_channel", "month", "months_since"], "left")
    rows = rows.withColumn("revenue", F.coalesce(F.sum("amount").over(so_far), F.lit(0.0)))
    budget, revenue = F.col("budget"), F.col("revenue")
    return rows.select(
        "acq_channel", "spend_month", "months_since", "budget", F.coalesce("signups", F.lit(0)).cast("bigint").alias("signups"), "revenue",
        F.try_divide(100 * (take_rate * revenue - budget), budget).alias("roi"), (revenue >= budget).alias("paid_back"),
    )
