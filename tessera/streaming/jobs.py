"""Streaming jobs: deduplicated event table, live DAU, monthly revenue, funnel and deposit monitor.

All jobs read appended Parquet files as a stream, keep no watermark (late rows
are never dropped, so deduplication keys stay in the RocksDB state store), and
checkpoint progress so a stopped job resumes without losing or repeating rows.
``availableNow`` drains what has arrived and stops; on a cluster the same
queries can run with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import month_start
from tessera.operators import experiments as X
from tessera.operators import funnels as FN
from tessera.operators.visits import visits_from_events
from tessera.plans.marketplace import PURCHASE_STEPS
from tessera.plans.trading import CONTROL, DEPOSITS, STEPS, TEST
from tessera.sources.tables import table_path
from tessera.streaming.common import job_folder, read_stream, run_complete

VISIT_STEPS = PURCHASE_STEPS[:-1]
"""Steps that show in events; payment shows in orders only."""


def event_table(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Append each event id once to the event table; returns the table."""
    events = read_stream(spark, source, "shop_events")
    path = f"{folder}/events"
    q = (
        events.dropDuplicates(["event_id"])
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", f"{folder}/_checkpoints/events")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(events.schema).parquet(path)


def stream_event_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated event table kept from the event stream."""
    source = table_path(root, "shop_events")
    return event_table(spark, source, job_folder(spark, "event_ingest", source))


def daily_active_users(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Per day: distinct users and distinct events, updated as late rows arrive."""
    ev = read_stream(spark, source, "shop_events").select(
        "event_id", "user_id", F.to_date("event_date").alias("day"))
    e = run_complete(ev.dropDuplicates(["event_id"]).groupBy("day").agg(F.count(F.lit(1)).alias("events")),
                     folder, "events_per_day")
    d = run_complete(ev.dropDuplicates(["day", "user_id"]).groupBy("day").agg(F.count(F.lit(1)).alias("dau")),
                     folder, "dau_per_day")
    return d.join(e, "day", "full").select(
        "day", F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"),
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))


def stream_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Daily active users maintained from the event stream."""
    source = table_path(root, "shop_events")
    return daily_active_users(spark, source, job_folder(spark, "daily_active_users", source))


def monthly_revenue(spark: SparkSession, source: str, folder: str, take_rate: float = 0.05) -> DataFrame:
    """Per month: distinct orders, revenue over distinct orders, commission and buyers."""
    o = read_stream(spark, source, "shop_orders").select(
        "order_id", "user_id", "total_price", month_start(F.col("order_date")).alias("month"))
    a = run_complete(
        o.dropDuplicates(["order_id"]).groupBy("month").agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.col("total_price").cast("decimal(20,2)")).alias("revenue")),
        folder, "orders_per_month")
    b = run_complete(o.dropDuplicates(["month", "user_id"]).groupBy("month").agg(F.count(F.lit(1)).alias("buyers")),
                     folder, "buyers_per_month")
    rev = F.col("revenue").cast("double")
    return a.join(b, "month", "full").select(
        "month", F.col("orders").cast("bigint"), rev.alias("revenue"), (rev * take_rate).alias("commission"),
        F.col("buyers").cast("bigint"))


def stream_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue and orders maintained from the order stream."""
    source = table_path(root, "shop_orders")
    return monthly_revenue(spark, source, job_folder(spark, "monthly_revenue", source))


def trade_funnel(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Onboarding funnel per arm from distinct (arm, user, step) kept across batches."""
    abt = read_stream(spark, source, "trade_abt")
    step = F.when(F.col("event_name").isin(STEPS), F.col("event_name")).otherwise(F.lit(""))
    pairs = abt.select("ab_group", "user_id", step.alias("step")).dropDuplicates(["ab_group", "user_id", "step"])
    counts = run_complete(pairs.groupBy("ab_group", "step").agg(F.count(F.lit(1)).alias("users")), folder, "step_users")
    return FN.funnel_from_counts(counts.where(F.col("step") != ""), STEPS, ["ab_group"],
                                 counts.select("ab_group").distinct())


def stream_trade_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Onboarding funnel per arm maintained from the experiment event stream."""
    source = table_path(root, "trade_abt")
    return trade_funnel(spark, source, job_folder(spark, "trade_funnel", source))


def rebuilt_visits_of(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Visits rebuilt from an event stream; a late event can lengthen a visit or join two."""
    events = read_stream(spark, source, "shop_events")
    return run_complete(visits_from_events(events, VISIT_STEPS), folder, "visits")


def rebuilt_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits rebuilt from the event stream without session ids, and how far each got."""
    source = table_path(root, "shop_events")
    return rebuilt_visits_of(spark, source, job_folder(spark, "rebuilt_visits", source))


def deposit_monitor(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Events seen, per-arm deposit moments over users, and the current Welch test.

    Every batch writes its deposits and events per (arm, user) to a folder of its own, which a replayed
    batch rewrites. A user's total is the sum over the folders, and the test runs on those totals.
    """
    abt = read_stream(spark, source, "trade_abt").select("ab_group", "user_id", "event_name", "amount")
    totals = f"{folder}/user_deposits"

    def sink(batch: DataFrame, batch_id: int) -> None:
        deposit = F.when(F.col("event_name").isin(DEPOSITS), F.col("amount")).cast(X.MONEY)
        per_user = batch.groupBy("ab_group", "user_id").agg(F.sum(deposit).alias("deposit"), F.count("*").alias("events"))
        per_user.write.mode("overwrite").parquet(f"{totals}/batch={batch_id}")

    q = (abt.writeStream.option("checkpointLocation", f"{folder}/_checkpoints/user_deposits")
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()
    parts = spark.read.schema("ab_group string, user_id string, deposit decimal(28,4), events long, batch long").parquet(totals)
    users = parts.groupBy("ab_group", "user_id").agg(
        F.coalesce(F.sum("deposit"), F.lit(0)).cast("double").alias("deposit"), F.sum("events").alias("events"))
    test = X.welch_ttest(users, "ab_group", "deposit", TEST, CONTROL, "two-sided")
    seen = users.agg(F.coalesce(F.sum("events"), F.lit(0)).alias("events_seen"))
    return seen.crossJoin(test).withColumn("significant", F.col("p") < 0.05)


def stream_deposit_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Live per-arm deposit statistics with the current Welch p-value."""
    source = table_path(root, "trade_abt")
    return deposit_monitor(spark, source, job_folder(spark, "deposit_monitor", source))
