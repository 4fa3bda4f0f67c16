"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema (instead of inferring one) keeps column types
stable across files and lets Spark prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_DDL = {
    # Marketplace
    "shop_users": "user_id bigint, registration_date timestamp_ntz, age int, gender string, "
    "region string, acq_channel string, buyer_segment string, cohort_week date, "
    "cohort_month date, os string, device string, country string, campaign_id bigint, "
    "user_segment string",
    "shop_sessions": "session_id bigint, user_id bigint, session_start timestamp_ntz, os string, "
    "device string, region string, browser string, country string, entry_path string, "
    "path_start string, utm_source string, screen_size string, scroll_depth double, "
    "user_segment string, utm_campaign_id bigint, session_week date, session_month date",
    "shop_events": "event_id bigint, user_id bigint, event_date timestamp_ntz, event_type string, "
    "os string, device string, product_name string, event_week date, event_month date, "
    "session_id bigint, event_index int",
    "shop_orders": "order_id bigint, user_id bigint, order_date timestamp_ntz, product_name string, "
    "quantity int, unit_price double, total_price double, category_name string, "
    "order_week date, order_month date",
    "campaign_costs": "acq_channel string, spend_month date, budget double",
    "ab_assignment": "user_id bigint, ab_group string",
    # Trading app
    "trade_history": "user_id string, country_code string, platform string, first_ts timestamp_ntz, "
    "first_dt date, event_ts timestamp_ntz, event_name string, amount double, asset string, "
    "risk_level string",
    "trade_abt": "user_id string, country_code string, platform string, first_ts timestamp_ntz, "
    "first_dt date, event_ts timestamp_ntz, event_name string, amount double, asset string, "
    "risk_level string, ab_test string, ab_group string",
    # Property listings
    "flats": "id bigint, city_id string, type_id string, total_area double, rooms int, "
    "balcony int, ceiling_height double, floor int, is_apartment int, parks_around3000 int",
    "advertisement": "id bigint, first_day_exposition date, days_exposition double, "
    "last_price double",
    "cities": "city_id string, city string",
    "flat_types": "type_id string, type string",
}

SCHEMAS: dict[str, str] = dict(_DDL)
"""Declared schema of each raw table, as a DDL string Spark parses."""


SOURCE_FORMAT_KEY = "tessera.source.format"
"""Session setting naming how raw tables are stored: ``parquet`` (default), ``csv`` or ``table``."""


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``root`` (one file or folder per table).

    For ``table`` the root is a catalog database and the result is ``root.name``.
    """
    if fmt == "table":
        return f"{root}.{name}" if root else name
    return os.path.join(root, f"{name}.{fmt}")


def read_table(spark: SparkSession, root: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema.

    ``fmt`` (or the session setting ``tessera.source.format``) picks the storage:
    Parquet files, CSV files with a header row (text parsed into the declared
    types; timestamps in ISO form with a space or ``T``, any fraction, or a
    bare date), or a table registered in the session catalog, cast to the
    declared types. All three give the same columns and types, so every job
    runs unchanged on any of them.

    Double columns get NaN turned into NULL, so aggregates treat a missing
    measure the same way whichever tool wrote the file.
    """
    fmt = (fmt or spark.conf.get(SOURCE_FORMAT_KEY, "parquet") or "parquet").lower()
    schema = SCHEMAS[name]
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(table_path(root, name))
    elif fmt == "csv":
        df = (
            spark.read.schema(schema)
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .csv(table_path(root, name, "csv"))
        )
    elif fmt == "table":
        raw = spark.table(table_path(root, name, "table"))
        fields = DataType.fromDDL(schema).fields
        df = raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
    else:
        raise ValueError(f"unknown source format {fmt!r}; expected parquet, csv or table")
    doubles = [f.name for f in df.schema.fields if f.dataType.typeName() == "double"]
    if doubles:
        df = df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in doubles})
    return df
