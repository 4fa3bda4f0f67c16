"""Ingest jobs: read raw files with declared schemas, validate, quarantine and write clean tables.

Each job writes ``clean/<table>`` and ``quarantine/<table>`` under its output
folder, replacing the previous run, and returns one row of counts per table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ingest import classify, write_classified
from tessera.sources import read_table

SHOP_RULES = {
    "shop_users": (["user_id"], "registration_date"),
    "shop_sessions": (["session_id"], "session_start"),
    "shop_events": (["event_id"], "event_date"),
    "shop_orders": (["order_id"], "order_date"),
    "campaign_costs": (["acq_channel", "spend_month"], None),
    "ab_assignment": (["user_id", "ab_group"], None),
}


def _run_all(tasks):
    """Run independent per-table writes as concurrent Spark jobs and union their counts.

    The tables share no data, so their jobs can share the cluster at once
    instead of each small table leaving most cores idle.
    """
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        results = list(pool.map(lambda t: t(), tasks))
    return reduce(DataFrame.unionByName, results)


def _null_any(cols):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def shop_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Marketplace tables: drop exact repeats, quarantine missing keys/times and conflicting ids."""
    def task(table, key, ts):
        rules = [("missing_key", _null_any(key))]
        if ts:
            rules.append(("missing_time", F.col(ts).isNull()))
        # ab_assignment's key is the whole row, so its copies never conflict.
        conflict_key = key if table != "ab_assignment" else ()
        c = classify(read_table(spark, root, table), rules, conflict_key)
        return lambda: write_classified(spark, "shop_ingest", table, c)

    return _run_all([task(t, k, ts) for t, (k, ts) in SHOP_RULES.items()])


def trade_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Trading tables: drop exact repeats, quarantine malformed rows with the first failed rule."""
    tasks = []
    for table in ("trade_history", "trade_abt"):
        df = read_table(spark, root, table)
        rules = [
            ("missing_required", _null_any(["user_id", "event_name", "event_ts", "first_ts"])),
            ("event_before_first_seen", F.col("event_ts") < F.col("first_ts")),
            ("amount_on_non_deposit",
             F.col("amount").isNotNull() & ~F.col("event_name").isin("first_deposit", "second_deposit")),
        ]
        if table == "trade_abt":
            rules.append(("missing_ab_group", F.col("ab_group").isNull()))
        c = classify(df, rules)
        tasks.append(lambda table=table, c=c: write_classified(spark, "trade_ingest", table, c))
    return _run_all(tasks)


def listings_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Listing tables: quarantine NULL or repeated keys and broken references."""
    flats = read_table(spark, root, "flats")
    ads = read_table(spark, root, "advertisement")
    cities = read_table(spark, root, "cities")
    types = read_table(spark, root, "flat_types")
    city_keys = cities.select(F.col("city_id").alias("__city"), F.lit(True).alias("__city_ok")).where(
        F.col("__city").isNotNull()).distinct()
    type_keys = types.select(F.col("type_id").alias("__type"), F.lit(True).alias("__type_ok")).where(
        F.col("__type").isNotNull()).distinct()
    flat_keys = flats.select(F.col("id").alias("__flat"), F.lit(True).alias("__flat_ok")).where(
        F.col("__flat").isNotNull()).distinct()
    f = flats.join(city_keys, flats["city_id"] == city_keys["__city"], "left") \
        .join(type_keys, flats["type_id"] == type_keys["__type"], "left")
    a = ads.join(flat_keys, ads["id"] == flat_keys["__flat"], "left")
    specs = {
        "flats": (f, ["id"], [("unknown_city", F.col("__city_ok").isNull()),
                              ("unknown_type", F.col("__type_ok").isNull())], flats.columns),
        "advertisement": (a, ["id"], [("unknown_flat", F.col("__flat_ok").isNull())], ads.columns),
        "cities": (cities, ["city_id"], [], cities.columns),
        "flat_types": (types, ["type_id"], [], types.columns),
    }
    tasks = []
    for table, (df, key, refs, cols) in specs.items():
        flagged = df.withColumn("__ref_rule", _first(refs)).select(*cols, "__ref_rule")
        c = classify(flagged, [("missing_key", _null_any(key)),
                               ("reference", F.col("__ref_rule").isNotNull())],
                     key, dedupe=False, conflict_rule="repeated_key")
        c = c.withColumn("rule", F.when(F.col("rule") == "reference", F.col("__ref_rule")).otherwise(F.col("rule")))
        tasks.append(lambda table=table, c=c: write_classified(
            spark, "listings_ingest", table, c.drop("__ref_rule")).select(
            "table_name", "rows_read", "rows_written", "rows_quarantined"))
    return _run_all(tasks)


def _first(rules):
    from tessera.operators.ingest import first_failed_rule

    return first_failed_rule(rules)


# Reference SQL (DuckDB dialect) over the raw tables: the counts each ingest job reports.

SHOP_INGEST_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, r.n AS rows_read, r.n - d.n AS duplicates_dropped, q.n AS rows_quarantined,
  d.n - q.n AS rows_written
FROM (SELECT count(*) AS n FROM {t}) r, (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM {t})) d,
  (SELECT count(*) AS n FROM (SELECT *, count(*) OVER (PARTITION BY {", ".join(key)}) AS k
     FROM (SELECT DISTINCT * FROM {t}))
   WHERE {" OR ".join(f"{c} IS NULL" for c in key + ([ts] if ts else []))} OR k > 1) q"""
    for t, (key, ts) in SHOP_RULES.items()
)

TRADE_INGEST_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, r.n AS rows_read, r.n - d.n AS duplicates_dropped, q.n AS rows_quarantined,
  d.n - q.n AS rows_written
FROM (SELECT count(*) AS n FROM {t}) r, (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM {t})) d,
  (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM {t})
   WHERE user_id IS NULL OR event_name IS NULL OR event_ts IS NULL OR first_ts IS NULL OR event_ts < first_ts
     OR (amount IS NOT NULL AND event_name NOT IN ('first_deposit', 'second_deposit')){extra}) q"""
    for t, extra in [("trade_history", ""), ("trade_abt", " OR ab_group IS NULL")]
)

_LISTING_CHECKS = {
    "flats": ("id", "NOT coalesce(city_id IN (SELECT city_id FROM cities WHERE city_id IS NOT NULL), false) "
                    "OR NOT coalesce(type_id IN (SELECT type_id FROM flat_types WHERE type_id IS NOT NULL), false)"),
    "advertisement": ("id", "NOT coalesce(id IN (SELECT id FROM flats WHERE id IS NOT NULL), false)"),
    "cities": ("city_id", "false"),
    "flat_types": ("type_id", "false"),
}

LISTINGS_INGEST_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows_read,
  count(*) FILTER (WHERE NOT ({k} IS NULL OR n > 1 OR {ref})) AS rows_written,
  count(*) FILTER (WHERE {k} IS NULL OR n > 1 OR {ref}) AS rows_quarantined
FROM (SELECT *, count(*) OVER (PARTITION BY {k}) AS n FROM {t})"""
    for t, (k, ref) in _LISTING_CHECKS.items()
)
