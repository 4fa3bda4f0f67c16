"""What users did before: the latest visit behind an order, visits rebuilt from events, shared paths, and what sources contribute."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.distribution import join_null_safe
from tessera.operators.economics import money_sum
from tessera.sources.store import write_table

GAP = "29 minutes 59.999999 seconds"
"""Longest pause inside a visit: half an hour after an event, a new visit begins."""

SLICE = 500
"""Products of one user that a task pairs with the others."""


def latest_mark(rows: DataFrame, key: str, at: str, order: Column, mark: str, current: bool) -> DataFrame:
    """``rows`` with column ``latest``: the greatest ``mark`` of the same key up to each row, in ascending ``order``.

    Marks start with what orders them, and ``at`` is a time that rises with ``order``. With ``current``, marks of the row itself and of rows of
    equal order count as well. Each day of a key is read on its own, and days pass on only their last mark, so that a
    key with a large share of all rows is dealt over many tasks.
    """
    day = F.to_date(at)
    inside = Window.partitionBy(key, "_day").orderBy(order)
    inside = inside.rangeBetween(Window.unboundedPreceding, 0) if current else inside.rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    dated = rows.withColumn("_day", day)
    days = dated.groupBy(key, "_day").agg(F.max(mark).alias("_last")).select(key, "_day", F.max("_last").over(before).alias("_earlier"))
    found = dated.withColumn("_inside", F.max(mark).over(inside)).join(days, [key, "_day"], "left")
    return found.select(*rows.columns, F.coalesce("_inside", "_earlier").alias("latest"))


def credited_orders(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Distinct orders with their user's latest session that began at or before the order, the greatest id of equal starts."""
    visit = F.struct(F.col("session_start").alias("start"), "session_id", "utm_source", "utm_campaign_id")
    bought = F.struct("order_id", "order_date", "total_price")
    rows = sessions.select("user_id", F.col("session_start").alias("at"), visit.alias("visit"), F.lit(None).cast("struct<order_id:bigint,order_date:timestamp_ntz,total_price:double>").alias("bought"))
    rows = rows.unionByName(orders.select("user_id", F.col("order_date").alias("at"), bought.alias("bought")), allowMissingColumns=True)
    found = latest_mark(rows, "user_id", "at", F.col("at"), "visit", current=True).where(F.col("bought").isNotNull())
    session = F.col("latest")
    return found.select("bought.order_id", "user_id", "bought.order_date", "bought.total_price", session["session_id"].alias("session_id"),
                        session["utm_source"].alias("utm_source"), session["utm_campaign_id"].alias("utm_campaign_id"))


def attribution(credited: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sessions, orders, buyers and revenue per traffic source and campaign, and one row for orders that no session precedes."""
    keys = ["utm_source", "utm_campaign_id"]
    sums = [F.count("*").alias("orders"), F.count_distinct("user_id").alias("buyers"), money_sum("total_price").alias("revenue")]
    sold = credited.where(F.col("session_id").isNotNull()).groupBy(*keys).agg(*sums)
    visits = join_null_safe(sessions.groupBy(*keys).agg(F.count("*").alias("sessions")), sold, keys, how="left")
    none = credited.where(F.col("session_id").isNull()).agg(*sums).where("orders > 0")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    revenue = F.coalesce(F.col("revenue").cast("double"), F.lit(0.0))
    known = visits.select(F.lit(True).alias("attributed"), *keys, count("sessions"), count("orders"), count("buyers"), revenue.alias("revenue"), (revenue / F.col("sessions")).alias("revenue_per_session"))
    rest = none.select(F.lit(False).alias("attributed"), F.lit(0).cast("bigint").alias("sessions"), count("orders"), count("buyers"), revenue.alias("revenue"))
    return known.unionByName(rest, allowMissingColumns=True)


def visits_from_events(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Visits of each user: runs of events less than half an hour apart, with the furthest of ``steps`` that they reach.

    ``events`` (event_id, user_id, event_date, event_type) may be a table or a stream; repeated event ids count once.
    """
    number = F.coalesce(*[F.when(F.col("event_type") == s, i) for i, s in reversed(list(enumerate(steps, 1)))], F.lit(0))
    once = events.select("event_id", "user_id", "event_date", number.alias("step")).dropDuplicates(["event_id"])
    visit = once.groupBy("user_id", F.session_window("event_date", GAP).alias("visit"))
    found = visit.agg(F.min("event_date").alias("visit_start"), F.max("event_date").alias("visit_end"), F.count("*").alias("events"), F.max("step").alias("furthest_step"))
    return found.drop("visit")


def frequent_paths(events: DataFrame, least_share: float, goal: str, job: str) -> DataFrame:
    """Every path of two or more event types that at least ``least_share`` of all sessions follow, with gaps allowed.

    Pattern growth as in PrefixSpan: what follows the earliest match of a path is kept and searched for the next type.
    First only the sessions of each longer path are counted. A type that makes a path too rare makes all its longer paths too rare
    as well, so it is dropped from what follows; sessions that look alike from there on are merged, and the tables shrink from step
    to step. Each step's tables are written under ``job``. ``checkouts`` counts the sessions that follow the path and reach ``goal`` after it.
    """
    spark = events.sparkSession
    # The first grouping brings a session's events together, less repeated ones; the other two find them in one place.
    marks = events.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(F.collect_set(F.struct("event_index", "event_type")).alias("marks"))
    marks = marks.select("session_id", F.inline("marks")).groupBy("session_id", "event_index").agg(F.sort_array(F.collect_set("event_type")).alias("types"))
    ordered = marks.groupBy("session_id").agg(F.sort_array(F.collect_list(F.struct("event_index", "types")))["types"].alias("rest"))
    rows = ordered.groupBy("rest").agg(F.count("*").alias("n")).select(F.array().cast("array<string>").alias("path"), "rest", "n")
    rows = write_table(rows, spark, job, "step_0")
    sessions = rows.agg(F.sum("n")).first()[0] or 0
    least = ceil(Fraction(str(least_share)) * sessions)
    every, step = None, 0
    while True:
        step += 1
        types = F.explode(F.array_distinct(F.flatten("rest"))).alias("type")
        counts = write_table(rows.select("path", "n", types).groupBy("path", "type").agg(F.sum("n").alias("sessions")), spark, job, f"counts_{step}")
        every = counts if every is None else every.unionByName(counts)
        frequent = counts.where(F.col("sessions") >= least)
        if frequent.isEmpty():
            break
        rows = write_table(_longer_paths(rows, frequent, goal), spark, job, f"step_{step}")
    reached = every.where(F.col("type") == goal).select("path", F.col("sessions").alias("checkouts"))
    checkouts = F.coalesce("checkouts", F.lit(0)).cast("bigint")
    paths = every.where((F.size("path") > 0) & (F.col("sessions") >= least)).select(F.concat("path", F.array("type")).alias("path"), "sessions").join(reached, "path", "left")
    return paths.select(
        F.array_join("path", " > ").alias("path"), F.size("path").alias("steps"), "sessions", (F.col("sessions") / F.lit(sessions)).alias("share"),
        checkouts.alias("checkouts"), (checkouts / F.col("sessions")).alias("checkout_rate"),
    )


def _longer_paths(rows: DataFrame, frequent: DataFrame, goal: str) -> DataFrame:
    """``rows`` (path, rest, n) one type further: what follows each of the ``frequent`` (path, type), less the types that are too rare after the path."""
    after = frequent.groupBy("path").agg(F.collect_set("type").alias("types"))
    kept = F.transform("rest", lambda s: F.array_intersect(s, F.array_append("types", F.lit(goal))))
    left = rows.join(after, "path").select("path", "n", "types", F.filter(kept, lambda s: F.size(s) > 0).alias("rest"))
    grown = left.select("path", "n", "rest", F.explode(F.array_intersect("types", F.flatten("rest"))).alias("type"))
    place = F.array_position(F.transform("rest", lambda s: F.array_contains(s, F.col("type"))), True).cast("int")
    longer = grown.select(F.concat("path", F.array("type")).alias("path"), F.slice("rest", place + 1, F.size("rest")).alias("rest"), "n")
    return longer.groupBy("path", "rest").agg(F.sum("n").alias("n"))


def source_steps(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """(origin, target, steps): how often users go from one source to another, to an order or to nothing more.

    Users start afresh after each order. Origins and targets are structs of a kind (start, source, order or none) and a source.
    """
    point = lambda kind, source=None: F.struct(F.lit(kind).alias("kind"), F.lit(None).cast("string").alias("source") if source is None else F.col(source).alias("source"))
    row = lambda at, is_order, key, what: ["user_id", F.col(at).alias("at"), F.struct(F.col(at).alias("at"), F.lit(is_order).alias("is_order"), F.col(key).alias("id"), what.alias("what")).alias("mark")]
    rows = sessions.select(*row("session_start", 0, "session_id", point("source", "utm_source"))).unionByName(orders.select(*row("order_date", 1, "order_id", point("order"))))
    order = F.struct("mark.at", "mark.is_order", "mark.id")
    before = F.col("latest")
    follows = before.isNotNull() & (before["is_order"] == 0)
    moves = latest_mark(rows, "user_id", "at", order, "mark", current=False).where(follows | (F.col("mark.is_order") == 0))
    moves = moves.select(F.when(follows, before["what"]).otherwise(point("start")).alias("origin"), F.col("mark.what").alias("target"))
    last = rows.groupBy("user_id").agg(F.max("mark").alias("mark")).where("mark.is_order = 0").select(F.col("mark.what").alias("origin"), point("none").alias("target"))
    return moves.unionByName(last).groupBy("origin", "target").agg(F.count("*").alias("steps"))


def removal_effects(steps: Sequence[tuple[tuple, tuple, int]]) -> dict[str | None, float] | None:
    """For each source, the share of orders lost if visits from it led nowhere; None if no walk ends in an order.

    In a chain, that share is the chance to pass the source at all times the chance of an order from there,
    over the chance of an order from the start.
    """
    origins = sorted({a for a, _, _ in steps}, key=str)
    at = {state: i for i, state in enumerate(origins)}
    moves, wins = np.zeros((len(at), len(at))), np.zeros(len(at))
    for a, b, n in steps:
        if b in at:
            moves[at[a], at[b]] += n
        elif b[0] == "order":
            wins[at[a]] += n
    totals = np.zeros(len(at))
    for a, _, n in steps:
        totals[at[a]] += n
    start = at.get(("start", None))
    if start is None or wins.sum() == 0:
        return None
    visits = np.linalg.inv(np.eye(len(at)) - moves / totals[:, None])
    chance = visits @ (wins / totals)
    return {source: float(visits[start, i] / visits[i, i] * chance[i] / chance[start]) for (kind, source), i in at.items() if kind == "source"}


def source_contribution(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Orders and revenue shared out among traffic sources by what would be lost without each of them."""
    steps = [(tuple(r.origin), tuple(r.target), r.steps) for r in source_steps(orders, sessions).collect()]
    effects = removal_effects(steps)
    first = sessions.groupBy("user_id").agg(F.min("session_start").alias("first"))
    reached = orders.join(first, "user_id").where(F.col("first") <= F.col("order_date"))
    number, revenue = reached.agg(F.count("*"), money_sum("total_price").cast("double")).first()
    total = sum(effects.values()) if effects else 0
    rows = [(s, e, e / total, e / total * number, e / total * (revenue or 0.0)) for s, e in (effects or {}).items()]
    shares = orders.sparkSession.createDataFrame(rows, "utm_source string, removal_effect double, share double, orders double, revenue double")
    visits = join_null_safe(sessions.groupBy("utm_source").agg(F.count("*").alias("sessions")), shares, ["utm_source"], how="left")
    return visits.select("utm_source", "sessions", "removal_effect", "share", F.coalesce("orders", F.lit(0.0)).alias("orders"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def viewed_together(views: DataFrame, top: int) -> DataFrame:
    """The ``top`` other products most viewed by the same users as each product, by cosine similarity.

    ``views`` has distinct (user_id, product_name). A user with n products weighs 1 / n. Products of very active users are dealt over slices that are joined
    with all of the user's products, so that no task pairs up all of them.
    """
    size = F.count("*").over(Window.partitionBy("user_id"))
    known = views.select("user_id", "product_name", size.alias("n")).withColumn("slices", 1 + F.floor(F.col("n") / SLICE))
    left = known.select("user_id", F.col("product_name").alias("a"), "n", F.pmod(F.xxhash64("product_name"), "slices").alias("slice"))
    right = known.select("user_id", F.col("product_name").alias("b"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)).alias("slice"))
    weight = F.sum(1 / F.col("n"))
    pairs = left.join(right, ["user_id", "slice"]).where("a < b").groupBy("a", "b").agg(weight.alias("w"), F.count("*").alias("common_users")).where("common_users >= 2")
    weights = known.groupBy("product_name").agg(weight.alias("w"))
    near = pairs.join(weights.select(F.col("product_name").alias("a"), F.col("w").alias("wa")), "a").join(weights.select(F.col("product_name").alias("b"), F.col("w").alias("wb")), "b")
    near = near.select("a", "b", F.round(F.col("w") / F.sqrt(F.col("wa") * F.col("wb")), 6).alias("similarity"), "common_users")
    both = near.union(near.select("b", "a", "similarity", "common_users"))
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("similarity"), "b"))
    return both.withColumn("position", place).where(F.col("position") <= top).select(F.col("a").alias("product_name"), "position", F.col("b").alias("other_product"), "similarity", "common_users")
