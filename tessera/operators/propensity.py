"""How likely each user is to order in the coming month, learned from earlier months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import month_offset, month_start
from tessera.operators.activity import distinct_orders
from tessera.operators.experiments import u_statistic

RECENT = 3
"""Months that count as recent."""
FEATURES = ["orders", "recent_orders", "months_since_order", "events", "recent_events", "recent_carts", "months_since_event", "months_registered"]


def monthly_activity(events: DataFrame, orders: DataFrame, until: str) -> DataFrame:
    """Events, filled carts and orders per (user, month) before ``until``; repeated ids count once."""
    before = lambda c: F.col(c) < F.lit(until).cast("timestamp_ntz")
    cart = F.count_if(F.col("event_type").isin("add_to_cart", "checkout_start", "checkout_complete"))
    seen = events.where(before("event_date")).select("event_id", "user_id", "event_date", "event_type").dropDuplicates(["event_id"])
    seen = seen.groupBy("user_id", month_start(F.col("event_date")).alias("month")).agg(F.count("*").alias("events"), cart.alias("carts"))
    bought = distinct_orders(orders.where(before("order_date"))).groupBy("user_id", month_start(F.col("order_date")).alias("month")).agg(F.count("*").alias("orders"))
    return seen.join(bought, ["user_id", "month"], "full").fillna(0)


def features(users: DataFrame, months: DataFrame, cutoffs: Sequence[str]) -> DataFrame:
    """What was known of each user registered before each of the ``cutoffs`` (first days of months), and whether they ordered in that month."""
    cutoff = F.explode(F.array(*[F.lit(c).cast("date") for c in cutoffs])).alias("cutoff")
    known = users.select("user_id", "registration_date", cutoff).where(F.to_date("registration_date") < F.col("cutoff"))
    age = month_offset(F.col("month"), F.col("cutoff"))
    dated = months.select("*", cutoff).where(F.col("month") <= F.col("cutoff")).withColumn("age", age)
    past, recent = F.col("age") > 0, F.col("age").between(1, RECENT)
    total = lambda c, where: F.log1p(F.coalesce(F.sum(F.when(where, F.col(c))), F.lit(0)))
    sums = dated.groupBy("user_id", "cutoff").agg(
        total("orders", past).alias("orders"), total("orders", recent).alias("recent_orders"), total("events", past).alias("events"),
        total("events", recent).alias("recent_events"), total("carts", recent).alias("recent_carts"),
        F.min(F.when(past & (F.col("orders") > 0), F.col("age"))).alias("months_since_order"),
        F.min(F.when(past & (F.col("events") > 0), F.col("age"))).alias("months_since_event"),
        F.max((F.col("age") == 0) & (F.col("orders") > 0)).alias("ordered"),
    )
    never = F.lit(24)
    since = {c: F.log1p(F.coalesce(F.col(c), never)) for c in ("months_since_order", "months_since_event")}
    registered = F.log1p(month_offset(month_start(F.col("registration_date")), F.col("cutoff")))
    rows = known.join(sums, ["user_id", "cutoff"], "left").withColumns({**since, "months_registered": registered})
    return rows.fillna(0, FEATURES).withColumn("label", F.coalesce(F.col("ordered").cast("double"), F.lit(0.0))).select("user_id", "cutoff", "label", *[F.col(c).cast("double") for c in FEATURES])


def order_scores(users: DataFrame, months: DataFrame, learned: Sequence[str], cutoff: str) -> DataFrame:
    """(user_id, score): chance of an order in the month from ``cutoff``, for users registered before.

    A logistic regression learns from the months that begin on the ``learned`` days, each seen from its first day. If they have no orders, or nothing
    else, every user gets their share of orders.
    """
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features")
    past = rows.transform(features(users, months, learned)).select("features", "label").cache()
    try:
        share = past.agg(F.avg("label")).first()[0] or 0.0
        current = rows.transform(features(users, months, [cutoff]))
        if share in (0.0, 1.0):
            return current.select("user_id", F.lit(share).alias("score"))
        model = LogisticRegression(regParam=1e-4, maxIter=50).fit(past)
    finally:
        past.unpersist()
    return model.transform(current).select("user_id", vector_to_array("probability")[1].alias("score"))


def ranking_quality(scores: DataFrame, buyers: DataFrame) -> DataFrame:
    """Share of (buyer, other user) pairs in which the buyer has the higher score, ties counting half."""
    marked = scores.join(buyers.select("user_id", F.lit("buyer").alias("kind")).distinct(), "user_id", "left").fillna("other", ["kind"])
    u = u_statistic(marked, "kind", "score", "buyer", "other")
    return u.select(F.col("n1").alias("buyers"), F.col("n2").alias("others"), F.try_divide("u1", F.col("n1").cast("double") * F.col("n2")).alias("quality"))
