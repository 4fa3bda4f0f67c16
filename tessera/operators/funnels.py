"""Step funnels: distinct users per step with conversion from the first and previous step.

Steps are counted independently of event order. All steps are counted in one
grouped pass (not one scan per step), then aligned to the ordered step list so
an unseen step reports 0. The conversion windows run over the aggregated
(segment, step) rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import pct


def step_table(spark: SparkSession, steps: Sequence[str]) -> DataFrame:
    """Ordered step list as rows (step_no from 1, step)."""
    return spark.range(1).select(
        F.posexplode(F.array(*[F.lit(s) for s in steps])).alias("pos", "step")
    ).select((F.col("pos") + 1).cast("int").alias("step_no"), "step")


def step_users(events: DataFrame, steps: Sequence[str], user: str, event: str,
               by: Sequence[str] = ()) -> DataFrame:
    """Distinct (segment..., user, step) pairs for events whose name is one of ``steps``."""
    return (
        events.where(F.col(event).isin(list(steps)))
        .select(*by, F.col(user).alias("user"), F.col(event).alias("step"))
        .distinct()
    )


def funnel(pairs: DataFrame, steps: Sequence[str], by: Sequence[str] = (),
           segments: DataFrame | None = None) -> DataFrame:
    """Users per step and conversions from distinct (segment..., user, step) ``pairs``.

    ``segments`` lists the segment values that get all steps (default: those in
    ``pairs``); it is a small distinct frame crossed with the step list.
    """
    by = list(by)
    counts = pairs.groupBy(*by, "step").agg(F.count(F.lit(1)).cast("bigint").alias("users"))
    if by and segments is None:
        segments = pairs.select(*by).distinct()
    return funnel_from_counts(counts, steps, by, segments)


def funnel_from_counts(counts: DataFrame, steps: Sequence[str], by: Sequence[str] = (),
                       segments: DataFrame | None = None) -> DataFrame:
    """Funnel rows from per-(segment..., step) distinct-user ``counts``."""
    by = list(by)
    grid = step_table(counts.sparkSession, steps)
    if by:
        seg = segments if segments is not None else counts.select(*by).distinct()
        grid = seg.crossJoin(F.broadcast(grid))
    j = grid.join(counts, [*by, "step"], "left").withColumn(
        "users", F.coalesce(F.col("users"), F.lit(0)).cast("bigint")
    )
    w = Window.partitionBy(*by).orderBy("step_no")
    first = F.first("users").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    prev = F.lag("users").over(w)
    return j.select(
        *by,
        "step_no",
        "step",
        "users",
        pct(F.col("users"), first, 1).alias("pct_of_first"),
        pct(F.col("users"), prev, 1).alias("pct_of_previous"),
    )


def ordered_steps(events: DataFrame, session: str, event: str, position: str, steps: Sequence[str]) -> DataFrame:
    """(step, users): sessions that go through the steps up to each one at rising positions.

    A session's events are reduced to distinct (position, step) pairs and read once in order: the next
    step counts at its earliest position after the step before.
    """
    number = F.create_map(*[x for i, name in enumerate(steps, 1) for x in (F.lit(name), F.lit(i))])
    known = events.where(F.col(event).isin(list(steps)) & F.col(session).isNotNull() & F.col(position).isNotNull())
    marks = known.select(session, F.struct(F.col(position).cast("long").alias("at"), number[F.col(event)].alias("step")).alias("mark"))
    path = marks.groupBy(session).agg(F.array_sort(F.collect_set("mark")).alias("path"))
    start = F.struct(F.lit(None).cast("long").alias("at"), F.lit(0).alias("step"))
    follows = lambda done, x: (x["step"] == done["step"] + 1) & (done["at"].isNull() | (x["at"] > done["at"]))
    reached = F.aggregate("path", start, lambda done, x: F.when(follows(done, x), x).otherwise(done))["step"]
    counts = path.select(F.explode(F.sequence(F.lit(0), reached)).alias("n")).where("n > 0").groupBy("n").agg(F.count(F.lit(1)).alias("users"))
    return counts.select(F.element_at(F.array(*map(F.lit, steps)), F.col("n")).alias("step"), "users")
