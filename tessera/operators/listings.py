"""Property-listing operators: outlier filter, enrichment and listing reports.

The outlier limits are one global aggregate over all flats (a single row that
is broadcast to the filter). The fact join is flats to ads on their shared id;
the locality and type lookups are dimension joins that Spark broadcasts when
their measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import round_half_up
from tessera.operators.distribution import exact_quantiles

MAIN_CITY = "Marengrad"
SURROUNDING_REGION = "Oblast"


def outlier_limits(flats: DataFrame, accuracy: int | None = None) -> DataFrame:
    """One row of limits: p99 of area, rooms, balconies and ceiling, and p1 of ceiling.

    Exact discrete percentiles by default; with ``accuracy`` the limits come
    from a mergeable quantile sketch with rank error at most 1/accuracy.
    """
    if accuracy is not None:
        def p(c, q):
            return F.percentile_approx(F.col(c), F.lit(q), F.lit(accuracy)).cast("double")

        return flats.agg(
            p("total_area", 0.99).alias("lim_area"),
            p("rooms", 0.99).alias("lim_rooms"),
            p("balcony", 0.99).alias("lim_balcony"),
            p("ceiling_height", 0.99).alias("lim_ceiling_hi"),
            p("ceiling_height", 0.01).alias("lim_ceiling_lo"),
        )
    cols = ["total_area", "rooms", "balcony", "ceiling_height"]
    long = _stack(flats, cols)
    q = exact_quantiles(long, ["__name"], "__x", [0.01, 0.99], ["p1", "p99"], discrete=True)

    def pick(c, p):
        return F.max(F.when(F.col("__name") == c, F.col(p)))

    # An aggregate without keys always yields one row, NULL limits for an empty table.
    return q.agg(
        pick("total_area", "p99").alias("lim_area"),
        pick("rooms", "p99").alias("lim_rooms"),
        pick("balcony", "p99").alias("lim_balcony"),
        pick("ceiling_height", "p99").alias("lim_ceiling_hi"),
        pick("ceiling_height", "p1").alias("lim_ceiling_lo"),
    )


def _stack(df: DataFrame, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """Long form (keep..., __name, __x) of numeric columns, one row per value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("__name"), F.col(c).cast("double").alias("__x")) for c in cols])
    return df.select(*(keep or []), F.inline(pairs))


def outlier_filter(flats: DataFrame, accuracy: int | None = None) -> DataFrame:
    """Flats strictly inside the limits computed over all flats; NULL passes except area."""
    lim = outlier_limits(flats, accuracy)
    c = F.col
    keep = (
        (c("total_area") < c("lim_area"))
        & (c("rooms").isNull() | (c("rooms") < c("lim_rooms")))
        & (c("balcony").isNull() | (c("balcony") < c("lim_balcony")))
        & (
            c("ceiling_height").isNull()
            | ((c("ceiling_height") > c("lim_ceiling_lo")) & (c("ceiling_height") < c("lim_ceiling_hi")))
        )
    )
    return flats.crossJoin(F.broadcast(lim)).where(keep).select(*flats.columns)


def duration_bucket(days: str = "days_exposition"):
    d = F.col(days)
    return (
        F.when(d <= 30, "1_month")
        .when(d <= 90, "2_quarter")
        .when(d <= 180, "3_half_year")
        .when(d > 180, "4_over_half_year")
        .otherwise("other")
    )


def removal_date() -> Column:
    """The day an ad was taken down; NULL while it is open."""
    d = F.col("days_exposition")
    return F.when(d.isNotNull(), F.date_add("first_day_exposition", F.rint(d).cast("int")))


def with_ads(clean_flats: DataFrame, ads: DataFrame, types: DataFrame) -> DataFrame:
    """Flats with their ad, locality type and removal date."""
    return clean_flats.join(ads, "id").join(types, "type_id").withColumn("removal_date", removal_date())


def enrich(clean_flats: DataFrame, ads: DataFrame, cities: DataFrame, types: DataFrame) -> DataFrame:
    """Curated listing rows: flat, ad, locality, type, region, bucket, removal date, price per m2."""
    j = (
        clean_flats.join(ads, "id", "inner")
        .join(cities, "city_id", "inner")
        .join(types, "type_id", "inner")
    )
    return j.select(
        "id",
        "city",
        "type",
        F.when(F.col("city") == MAIN_CITY, MAIN_CITY).otherwise(SURROUNDING_REGION).alias("region"),
        "total_area",
        "rooms",
        "balcony",
        "ceiling_height",
        "floor",
        "is_apartment",
        "parks_around3000",
        "first_day_exposition",
        "days_exposition",
        removal_date().alias("removal_date"),
        "last_price",
        (F.col("last_price") / F.col("total_area")).alias("price_per_m2"),
        duration_bucket().alias("bucket"),
    )


def duration_segments(listings: DataFrame) -> DataFrame:
    """Closed town listings per (region, duration bucket) with shares, means and medians."""
    town = listings.where((F.col("type") == "town") & (F.col("bucket") != "other"))
    agg = town.groupBy("region", "bucket").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("days_exposition").alias("min_days"),
        F.max("days_exposition").alias("max_days"),
        F.sum("is_apartment").alias("apartments"),
        F.avg("price_per_m2").alias("avg_price_per_m2"),
        F.avg("total_area").alias("avg_total_area"),
        F.avg("ceiling_height").alias("avg_ceiling_height"),
    )
    medians = exact_quantiles(
        _stack(town, ["rooms", "balcony", "floor", "parks_around3000"], ["region", "bucket"]),
        ["region", "bucket", "__name"], "__x", [0.5], ["m"], discrete=True,
    ).groupBy("region", "bucket").agg(
        *[F.max(F.when(F.col("__name") == c, F.col("m"))).cast("int").alias(f"median_{n}") for c, n in
          [("rooms", "rooms"), ("balcony", "balcony"), ("floor", "floor"), ("parks_around3000", "parks")]]
    )
    agg = agg.join(medians, ["region", "bucket"], "left")
    region_total = F.sum("listings").over(Window.partitionBy("region"))
    return agg.select(
        "region",
        "bucket",
        F.col("listings").cast("bigint"),
        region_total.cast("bigint").alias("region_listings"),
        round_half_up(F.col("listings") * 100.0 / region_total, 2).alias("listings_share"),
        "min_days",
        "max_days",
        F.col("apartments").cast("bigint"),
        round_half_up(F.col("apartments") * 100.0 / region_total, 2).alias("apartment_share"),
        round_half_up(F.col("avg_price_per_m2"), 2).alias("avg_price_per_m2"),
        round_half_up(F.col("avg_total_area"), 2).alias("avg_total_area"),
        round_half_up(F.col("avg_ceiling_height"), 2).alias("avg_ceiling_height"),
        "median_rooms",
        "median_balcony",
        "median_floor",
        "median_parks",
    ).orderBy(F.col("region").desc(), F.col("bucket").asc())


def _monthly_side(df: DataFrame, date_col: str, prefix: str, years: tuple[int, int]) -> DataFrame:
    d = F.col(date_col)
    lo, hi = years
    side = df.where(
        (d >= F.lit(f"{lo}-01-01").cast("date")) & (d < F.lit(f"{hi + 1}-01-01").cast("date"))
    ).groupBy(F.month(d).alias("month")).agg(
        F.count(F.lit(1)).alias(prefix),
        round_half_up(F.avg(F.col("last_price") / F.col("total_area")), 2).alias(f"{prefix}_price_per_m2"),
        round_half_up(F.avg("total_area"), 2).alias(f"{prefix}_area"),
    )
    # At most twelve aggregated rows are ranked, so an unpartitioned window is fine.
    return side.withColumn(f"{prefix}_rank", F.rank().over(Window.orderBy(F.col(prefix).desc())))


def seasonality(listings: DataFrame, years: tuple[int, int] = (2015, 2018)) -> DataFrame:
    """Town listings per month of year, by publication and by removal date, with month ranks."""
    town = listings.where(F.col("type") == "town")
    pub = _monthly_side(town, "first_day_exposition", "published", years)
    rem = _monthly_side(town.where(F.col("removal_date").isNotNull()), "removal_date", "removed", years)
    j = pub.join(rem, "month", "full")
    return j.select(
        F.col("month").cast("int"),
        F.col("published").cast("bigint"),
        "published_price_per_m2",
        "published_area",
        F.col("published_rank").cast("int"),
        F.col("removed").cast("bigint"),
        "removed_price_per_m2",
        "removed_area",
        F.col("removed_rank").cast("int"),
    )


def top_localities(listings: DataFrame, k: int = 16, exclude: str = MAIN_CITY) -> DataFrame:
    """The ``k`` (locality, type) groups outside ``exclude`` with most listings."""
    df = listings.where(F.col("city") != exclude)
    closed = F.col("days_exposition").isNotNull()
    agg = df.groupBy("city", "type").agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if(closed).cast("bigint").alias("closed"),
        round_half_up(F.avg("price_per_m2"), 2).alias("avg_price_per_m2"),
        round_half_up(F.avg("total_area"), 2).alias("avg_total_area"),
        round_half_up(F.avg("days_exposition"), 2).alias("avg_days"),
    )
    return (
        agg.select(
            "city",
            "type",
            "total",
            "closed",
            F.floor(F.col("closed") * 100 / F.col("total")).cast("int").alias("closed_pct"),
            "avg_price_per_m2",
            "avg_total_area",
            "avg_days",
        )
        .orderBy(F.col("total").desc(), "city", "type")
        .limit(k)
    )


def time_on_market(listings: DataFrame, until: str, shares_at: tuple[int, ...] = (30, 90, 180)) -> DataFrame:
    """Kaplan-Meier estimate of how long town ads stay open, per region and number of rooms.

    An ad still open on ``until`` counts as watched up to that day, so long-lived ads are not left out
    of the estimate. Ads are first counted per day of age; the running product works on those counts.
    """
    closed = F.col("days_exposition").isNotNull()
    age = F.coalesce("days_exposition", F.date_diff(F.lit(until).cast("date"), "first_day_exposition").cast("double"))
    ages = (
        listings.where(F.col("type") == "town")
        .select("region", "rooms", age.alias("age"), closed.cast("int").alias("closed"))
        .where(F.col("age") >= 0)
        .groupBy("region", "rooms", "age")
        .agg(F.count(F.lit(1)).alias("ads"), F.sum("closed").alias("closed"))
    )
    group = Window.partitionBy("region", "rooms")
    at_risk = F.sum("ads").over(group.orderBy(F.desc("age")))
    left = ages.withColumn("stays", 1 - F.col("closed") / at_risk)
    left = left.withColumn("open_share", F.product("stays").over(group.orderBy("age")))
    total, ended = F.sum("ads"), F.sum("closed")
    half_gone = (F.col("closed") > 0) & (F.col("open_share") <= 0.5 + 1e-12)
    return left.groupBy("region", "rooms").agg(
        total.alias("listings"), ended.alias("closed"), (total - ended).alias("open"),
        F.min(F.when(half_gone, F.col("age"))).alias("median_days"),
        *[F.coalesce(F.min(F.when(F.col("age") <= t, F.col("open_share"))), F.lit(1.0)).alias(f"still_open_{t}") for t in shares_at],
    )
