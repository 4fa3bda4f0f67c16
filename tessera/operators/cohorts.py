"""Cohort retention: monthly by first activity, weekly by registration week.

Activity is first reduced to distinct (user, period) pairs, so the per-user
steps that follow see at most one row per period, however many events a heavy
user produces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import month_offset, month_start, week_start


def cohort_retention(activity: DataFrame, ts: str, user: str = "user_id") -> DataFrame:
    """Users active at each month offset from their first active month, over cohort size."""
    pairs = activity.select(F.col(user).alias("u"), month_start(F.col(ts)).alias("m")).distinct()
    with_cohort = pairs.withColumn("cohort_month", F.min("m").over(Window.partitionBy("u")))
    counts = with_cohort.groupBy(
        "cohort_month", month_offset(F.col("cohort_month"), F.col("m")).cast("int").alias("offset")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("users"))
    size = F.max(F.when(F.col("offset") == 0, F.col("users"))).over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month",
        "offset",
        "users",
        size.cast("bigint").alias("cohort_size"),
        (F.col("users") / size).alias("retention"),
    )


def registration_cohort_retention(
    users: DataFrame,
    activity: DataFrame,
    ts: str,
    cohort: str = "cohort_week",
    user: str = "user_id",
) -> DataFrame:
    """Users active in each week since their registration week, over all users registered that week.

    ``users`` carries each user's cohort week (a Monday); a user listed more than
    once takes the earliest one, and users without a week are left out. Activity
    weeks are the Mondays of ``ts``; activity before the cohort week (offsets
    below zero) is not counted. The cohort size counts every registered user of
    the week, active or not, so ``retention`` at offset 0 can be below 1.

    Each table is read once. Activity collapses map-side to distinct (user,
    week) pairs, which are gathered per user into the set of active weeks (at
    most one entry per week of the log, however active the user is). Each
    registered user then yields one marker row (offset -1, for the cohort size)
    plus one row per active week on or after the cohort week; a grouped count
    gives users per (cohort week, offset), and the size is attached with a
    window over each cohort's few offset rows.
    """
    cohorts = (
        users.where(F.col(user).isNotNull() & F.col(cohort).isNotNull())
        .groupBy(F.col(user).alias("u"))
        .agg(F.min(F.col(cohort).cast("date")).alias("cohort_week"))
    )
    weeks = (
        activity.where(F.col(user).isNotNull() & F.col(ts).isNotNull())
        .select(F.col(user).alias("u"), week_start(F.col(ts)).alias("w"))
        .distinct()
        .groupBy("u")
        .agg(F.collect_list("w").alias("ws"))
    )
    c = F.col("cohort_week")
    offsets = F.transform(
        F.filter(F.coalesce(F.col("ws"), F.array().cast("array<date>")), lambda w: w >= c),
        lambda w: F.floor(F.date_diff(w, c) / 7).cast("int"),
    )
    counts = (
        cohorts.join(weeks, "u", "left")
        .select("cohort_week", F.explode(F.concat(F.array(F.lit(-1)), offsets)).alias("offset"))
        .groupBy("cohort_week", "offset")
        .agg(F.count(F.lit(1)).cast("bigint").alias("users"))
    )
    size = F.max(F.when(F.col("offset") == -1, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return (
        counts.select("cohort_week", "offset", "users", size.alias("cohort_size"))
        .where(F.col("offset") >= 0)
        .select(
            "cohort_week",
            "offset",
            "users",
            "cohort_size",
            (F.col("users") / F.col("cohort_size")).alias("retention"),
        )
    )


def retention_matrix(retention: DataFrame, max_offset: int = 11, fill: float | None = 0.0) -> DataFrame:
    """One row per cohort, one column ``m0..m{max_offset}`` per offset; gaps get ``fill``."""
    offsets = list(range(max_offset + 1))
    wide = (
        retention.where(F.col("offset") <= max_offset)
        .groupBy("cohort_month", "cohort_size")
        .pivot("offset", offsets)
        .agg(F.first("retention"))
    )
    cols = []
    for o in offsets:
        c = F.col(str(o)).cast("double")
        cols.append((F.coalesce(c, F.lit(fill)) if fill is not None else c).alias(f"m{o}"))
    return wide.select("cohort_month", "cohort_size", *cols)
