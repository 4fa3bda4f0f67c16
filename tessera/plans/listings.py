"""Property-listing jobs over flats, advertisement, cities and flat_types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import listings as L
from tessera.operators.regression import least_squares
from tessera.sources import read_table
from tessera.sources.store import write_table


def _clean_flats(spark: SparkSession, root: str, accuracy: int | None = None) -> DataFrame:
    return L.outlier_filter(read_table(spark, root, "flats"), accuracy)


def listings_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Curated listings (lazy): outlier-free flats with ad, locality, type and derived fields."""
    return L.enrich(
        _clean_flats(spark, root),
        read_table(spark, root, "advertisement"),
        read_table(spark, root, "cities"),
        read_table(spark, root, "flat_types"),
    )


def listing_outlier_filter(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the outlier-free flats table (exact percentile limits)."""
    return write_table(_clean_flats(spark, root), spark, "listings", "clean_flats")


def listing_outlier_filter_approx(spark: SparkSession, root: str) -> DataFrame:
    """Outlier-free flats with sketch-based limits, for flat tables too large for exact ranks."""
    return _clean_flats(spark, root, accuracy=10000)


def listing_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the curated listing table."""
    return write_table(listings_enriched(spark, root), spark, "listings", "listings")


def listing_duration_segments(spark: SparkSession, root: str) -> DataFrame:
    """Closed town listings per region and duration bucket."""
    return L.duration_segments(listings_enriched(spark, root))


def listing_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Town listings per month of year by publication and by removal, 2015-2018, whether or not their city is listed."""
    return L.seasonality(L.with_ads(
        _clean_flats(spark, root), read_table(spark, root, "advertisement"), read_table(spark, root, "flat_types")))


def top_localities(spark: SparkSession, root: str) -> DataFrame:
    """The 16 largest (locality, type) groups outside the main city."""
    return L.top_localities(listings_enriched(spark, root))


LAST_DAY = "2019-04-30"
"""The day up to which open ads were watched."""


def listing_time_on_market(spark: SparkSession, root: str) -> DataFrame:
    """How long town listings stay open per region and number of rooms, ads still open included."""
    return L.time_on_market(listings_enriched(spark, root), LAST_DAY)


TRAITS = ["total_area", "rooms", "balcony", "ceiling_height", "floor", "is_apartment", "parks_around3000"]
GAPS = ["rooms", "balcony", "ceiling_height", "parks_around3000"]
"""Traits that are often missing, which may itself tell something."""


def listing_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What each trait of a town flat adds to the logarithms of its price per square metre and of its time on the market, per region."""
    town = listings_enriched(spark, root).where(F.col("type") == "town")
    price, days = F.ln("price_per_m2"), F.ln("days_exposition")
    traits = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in TRAITS]
    gaps = [F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in GAPS]
    outcomes = F.array(F.struct(F.lit("price").alias("outcome"), price.alias("y"), F.lit(0.0).alias("ln_price_per_m2")), F.struct(F.lit("duration").alias("outcome"), days.alias("y"), price.alias("ln_price_per_m2")))
    rows = town.select("region", *traits, *gaps, F.inline(outcomes))
    finite = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    inputs = [*TRAITS, *[f"{c}_missing" for c in GAPS], "ln_price_per_m2"]
    found = least_squares(rows.where(finite("y") & finite("ln_price_per_m2")), ["outcome", "region"], "y", inputs)
    return found.where((F.col("outcome") == "duration") | (F.col("input") != "ln_price_per_m2")).withColumnRenamed("n", "listings")


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests as an
# independent statement of what the listing reports return.

_LIMIT = """(SELECT min(v) FROM (SELECT {c} AS v, row_number() OVER (ORDER BY {c}) AS rn,
  count(*) OVER () AS n FROM flats WHERE {c} IS NOT NULL) WHERE rn >= ceil({p} * n))"""

CLEAN_LISTINGS_SQL = f"""
WITH lim AS (
  SELECT {_LIMIT.format(c="total_area", p=0.99)} AS a, {_LIMIT.format(c="rooms", p=0.99)} AS r,
         {_LIMIT.format(c="balcony", p=0.99)} AS b, {_LIMIT.format(c="ceiling_height", p=0.99)} AS h,
         {_LIMIT.format(c="ceiling_height", p=0.01)} AS l
), clean AS (
  SELECT f.* FROM flats f, lim
  WHERE f.total_area < lim.a AND (f.rooms < lim.r OR f.rooms IS NULL)
    AND (f.balcony < lim.b OR f.balcony IS NULL)
    AND ((f.ceiling_height > lim.l AND f.ceiling_height < lim.h) OR f.ceiling_height IS NULL)
)
SELECT c.id, ci.city, t.type,
  CASE WHEN ci.city = 'Marengrad' THEN 'Marengrad' ELSE 'Oblast' END AS region,
  c.total_area, c.rooms, c.balcony, c.ceiling_height, c.floor, c.is_apartment, c.parks_around3000,
  a.first_day_exposition, a.days_exposition,
  CASE WHEN a.days_exposition IS NOT NULL
       THEN CAST(a.first_day_exposition + CAST(round_even(a.days_exposition, 0) AS INTEGER) AS DATE) END
    AS removal_date,
  a.last_price, a.last_price / c.total_area AS price_per_m2,
  CASE WHEN a.days_exposition <= 30 THEN '1_month' WHEN a.days_exposition <= 90 THEN '2_quarter'
       WHEN a.days_exposition <= 180 THEN '3_half_year' WHEN a.days_exposition > 180 THEN '4_over_half_year'
       ELSE 'other' END AS bucket
FROM clean c JOIN advertisement a ON a.id = c.id JOIN cities ci ON ci.city_id = c.city_id
JOIN flat_types t ON t.type_id = c.type_id
"""

LISTING_DURATION_SEGMENTS_SQL = f"""
WITH l AS ({CLEAN_LISTINGS_SQL}), s AS (
  SELECT region, bucket, count(*) AS listings, min(days_exposition) AS min_days,
    max(days_exposition) AS max_days, sum(is_apartment) AS apartments,
    avg(price_per_m2) AS p, avg(total_area) AS ar, avg(ceiling_height) AS ce,
    quantile_disc(rooms, 0.5) AS median_rooms, quantile_disc(balcony, 0.5) AS median_balcony,
    quantile_disc(floor, 0.5) AS median_floor, quantile_disc(parks_around3000, 0.5) AS median_parks
  FROM l WHERE type = 'town' AND bucket <> 'other' GROUP BY region, bucket
)
SELECT region, bucket, listings, sum(listings) OVER (PARTITION BY region) AS region_listings,
  round(100.0 * listings / sum(listings) OVER (PARTITION BY region), 2) AS listings_share,
  min_days, max_days, apartments,
  round(100.0 * apartments / sum(listings) OVER (PARTITION BY region), 2) AS apartment_share,
  round(p, 2) AS avg_price_per_m2, round(ar, 2) AS avg_total_area, round(ce, 2) AS avg_ceiling_height,
  median_rooms, median_balcony, median_floor, median_parks
FROM s ORDER BY region DESC, bucket
"""

TOP_LOCALITIES_SQL = f"""
WITH l AS ({CLEAN_LISTINGS_SQL})
SELECT city, type, count(*) AS total, count(days_exposition) AS closed,
  CAST(floor(100.0 * count(days_exposition) / count(*)) AS INTEGER) AS closed_pct,
  round(avg(price_per_m2), 2) AS avg_price_per_m2, round(avg(total_area), 2) AS avg_total_area,
  round(avg(days_exposition), 2) AS avg_days
FROM l WHERE city <> 'Marengrad' GROUP BY city, type ORDER BY total DESC, city, type LIMIT 16
"""

LISTING_SEASONALITY_SQL = f"""
WITH l AS ({CLEAN_LISTINGS_SQL.replace("JOIN cities", "LEFT JOIN cities")}), t AS (SELECT * FROM l WHERE type = 'town'),
p AS (
  SELECT month(first_day_exposition) AS month, count(*) AS published,
    round(avg(last_price / total_area), 2) AS published_price_per_m2, round(avg(total_area), 2) AS published_area,
    CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS published_rank
  FROM t WHERE year(first_day_exposition) BETWEEN 2015 AND 2018 GROUP BY 1
), r AS (
  SELECT month(removal_date) AS month, count(*) AS removed,
    round(avg(last_price / total_area), 2) AS removed_price_per_m2, round(avg(total_area), 2) AS removed_area,
    CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS removed_rank
  FROM t WHERE removal_date IS NOT NULL AND year(removal_date) BETWEEN 2015 AND 2018 GROUP BY 1
)
SELECT CAST(coalesce(p.month, r.month) AS INTEGER) AS month, p.published, p.published_price_per_m2, p.published_area,
  p.published_rank, r.removed, r.removed_price_per_m2, r.removed_area, r.removed_rank
FROM p FULL JOIN r ON p.month = r.month
"""

OUTLIER_FREE_FLATS_SQL = f"""
WITH lim AS (
  SELECT {_LIMIT.format(c="total_area", p=0.99)} AS a, {_LIMIT.format(c="rooms", p=0.99)} AS r,
         {_LIMIT.format(c="balcony", p=0.99)} AS b, {_LIMIT.format(c="ceiling_height", p=0.99)} AS h,
         {_LIMIT.format(c="ceiling_height", p=0.01)} AS l
)
SELECT f.* FROM flats f, lim
WHERE f.total_area < lim.a AND (f.rooms < lim.r OR f.rooms IS NULL)
  AND (f.balcony < lim.b OR f.balcony IS NULL)
  AND ((f.ceiling_height > lim.l AND f.ceiling_height < lim.h) OR f.ceiling_height IS NULL)
"""

LISTING_TIME_ON_MARKET_SQL = f"""
WITH l AS ({CLEAN_LISTINGS_SQL}), t AS (
  SELECT region, rooms, days_exposition IS NOT NULL AS closed,
    coalesce(days_exposition, date_diff('day', first_day_exposition, DATE '{LAST_DAY}')) AS age
  FROM l WHERE type = 'town'
), a AS (SELECT * FROM t WHERE age >= 0), s AS (
  SELECT c.region, c.rooms, c.age, 1 - c.gone * 1.0::DOUBLE / count(*) AS stays
  FROM (SELECT region, rooms, age, count(*) AS gone FROM a WHERE closed GROUP BY ALL) c
  JOIN a ON a.region = c.region AND a.rooms IS NOT DISTINCT FROM c.rooms AND a.age >= c.age
  GROUP BY c.region, c.rooms, c.age, c.gone
), k AS (
  SELECT x.region, x.rooms, x.age, product(y.stays) AS share
  FROM s x JOIN s y ON y.region = x.region AND y.rooms IS NOT DISTINCT FROM x.rooms AND y.age <= x.age
  GROUP BY x.region, x.rooms, x.age
), g AS (SELECT region, rooms, count(*) AS listings, count_if(closed) AS closed FROM a GROUP BY ALL)
SELECT g.region, g.rooms, g.listings, g.closed, g.listings - g.closed AS open,
  min(k.age) FILTER (k.share <= 0.5 + 1e-12) AS median_days,
  coalesce(min(k.share) FILTER (k.age <= 30), 1) AS still_open_30,
  coalesce(min(k.share) FILTER (k.age <= 90), 1) AS still_open_90,
  coalesce(min(k.share) FILTER (k.age <= 180), 1) AS still_open_180
FROM g LEFT JOIN k ON k.region = g.region AND k.rooms IS NOT DISTINCT FROM g.rooms
GROUP BY g.region, g.rooms, g.listings, g.closed
"""
