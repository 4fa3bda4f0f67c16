"""Raw tables read the same from Parquet, CSV files and catalog tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import marketplace
from tessera.sources import SCHEMAS, SOURCE_FORMAT_KEY, read_table, table_path

TABLES = ["shop_users", "shop_events", "shop_orders", "campaign_costs", "trade_abt", "flats", "advertisement"]


def _rows(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module")
def csv_root(spark, data_dir, tmp_path_factory):
    """The odd tables (NULLs, repeated rows and keys) written out as CSV files with a header row."""
    root = str(tmp_path_factory.mktemp("csv"))
    for t in SCHEMAS:
        read_table(spark, f"{data_dir}/odd", t).write.options(
            header=True,
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        ).csv(table_path(root, t, "csv"))
    return root


@pytest.mark.parametrize("table", TABLES)
def test_csv_round_trip(spark, data_dir, csv_root, table):
    parquet = read_table(spark, f"{data_dir}/odd", table)
    csv = read_table(spark, csv_root, table, fmt="csv")
    assert csv.schema == parquet.schema
    assert _rows(csv) == _rows(parquet)


def test_catalog_table_is_cast_to_declared_types(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/shop_orders.parquet")
    # Store every column as text, as a loosely typed upstream table might.
    raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns]).createOrReplaceTempView("shop_orders")
    try:
        from_catalog = read_table(spark, "", "shop_orders", fmt="table")
        parquet = read_table(spark, f"{data_dir}/odd", "shop_orders")
        assert from_catalog.schema == parquet.schema
        assert _rows(from_catalog) == _rows(parquet)
    finally:
        spark.catalog.dropTempView("shop_orders")


def test_jobs_follow_the_session_source_format(spark, data_dir, csv_root):
    expected = _rows(marketplace.weekly_cohort_retention(spark, f"{data_dir}/odd"))
    spark.conf.set(SOURCE_FORMAT_KEY, "csv")
    try:
        got = _rows(marketplace.weekly_cohort_retention(spark, csv_root))
    finally:
        spark.conf.unset(SOURCE_FORMAT_KEY)
    assert got == expected


def test_unknown_format_is_rejected(spark):
    with pytest.raises(ValueError):
        read_table(spark, "/nowhere", "flats", fmt="orc")
