"""The table profile agrees with DuckDB on counts, distinct values, means and numeric ranges."""

from __future__ import annotations

import json
import math
import os
import subprocess
import sys

import duckdb
import pytest

from tessera.plans import quality


def _duck_profile(folder: str, table: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW t AS SELECT * FROM read_parquet('{os.path.join(folder, table)}.parquet')")
    cols = [(r[0], r[1]) for r in con.execute("DESCRIBE t").fetchall()]
    out = {}
    for name, typ in cols:
        numeric = any(k in typ for k in ("INT", "DOUBLE", "FLOAT", "DECIMAL"))
        # NaN is read as a missing value, so it is neither counted nor averaged.
        v = f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END" if typ in ("DOUBLE", "FLOAT") else name
        row = con.execute(
            f"SELECT count(*), count(*) - count({v}), count(DISTINCT {v}), "
            f"{f'avg({v}), min({v}), max({v})' if numeric else 'NULL, NULL, NULL'} FROM t"
        ).fetchone()
        out[name] = (row, numeric)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_matches_duckdb(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {(r.table_name, r.column_name): r for r in quality.table_profile(spark, root).collect()}
    for table in quality.SHOP + quality.TRADE:
        for col, ((rows, nulls, distinct, mean, lo, hi), numeric) in _duck_profile(root, table).items():
            r = got[(table, col)]
            assert (r.rows, r.nulls, r.distinct_values) == (rows, nulls, distinct), (table, col)
            assert r.null_pct == (round(100.0 * nulls / rows, 2) if rows else None), (table, col)
            if numeric:
                assert (r.mean is None) == (mean is None), (table, col)
                if mean is not None:
                    assert math.isclose(r.mean, float(mean), rel_tol=1e-9, abs_tol=1e-9), (table, col)
                    assert float(r.min_value) == float(lo) and float(r.max_value) == float(hi), (table, col)
            else:
                assert r.mean is None, (table, col)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_ranges_match_direct_aggregates(spark, data_dir, folder):
    from pyspark.sql import functions as F

    from tessera.sources import read_table

    root = f"{data_dir}/{folder}"
    got = {(r.table_name, r.column_name): r for r in quality.table_profile(spark, root).collect()}
    for table in quality.SHOP + quality.TRADE:
        df = read_table(spark, root, table)
        aggs = []
        for c in df.columns:
            aggs += [F.min(c).cast("string"), F.max(c).cast("string")]
        direct = df.agg(*aggs).first()
        for i, c in enumerate(df.columns):
            r = got[(table, c)]
            assert (r.min_value, r.max_value) == (direct[2 * i], direct[2 * i + 1]), (table, c)
            assert r.spark_type == df.schema[c].dataType.simpleString()


def test_profile_of_unusual_types_and_empty_tables(spark):
    import datetime as dt
    from decimal import Decimal

    # Made-up rows covering every kind of column, including negative and fractional values.
    rows = [
        (True, -3, dt.date(1969, 12, 31), dt.datetime(1969, 12, 31, 23, 59, 59, 500000), -0.5, "b", Decimal("10.50")),
        (False, 7, dt.date(2024, 2, 29), dt.datetime(2024, 1, 1, 0, 0, 0, 1), 2.25, "a ", Decimal("9.25")),
        (True, 7, None, dt.datetime(2024, 1, 1, 0, 0, 0, 1), None, "B", None),
    ]
    schema = "b boolean, i int, d date, t timestamp_ntz, x double, s string, m decimal(10,2)"
    df = spark.createDataFrame(rows, schema)
    empty = spark.createDataFrame([], schema)
    from tessera.operators.profiling import profile_tables

    got = {(r.table_name, r.column_name): r for r in profile_tables({"t": df, "e": empty}).collect()}
    from pyspark.sql import functions as F

    for c in df.columns:
        lo, hi = df.agg(F.min(c).cast("string"), F.max(c).cast("string")).first()
        r = got[("t", c)]
        assert (r.rows, r.min_value, r.max_value) == (3, lo, hi), c
        assert r.distinct_values == df.where(F.col(c).isNotNull()).select(c).distinct().count(), c
        e = got[("e", c)]
        assert (e.rows, e.nulls, e.distinct_values, e.min_value, e.max_value, e.mean) == (0, 0, 0, None, None, None)
    assert got[("t", "i")].mean == pytest.approx(11 / 3)
    assert got[("t", "m")].mean == pytest.approx((10.5 + 9.25) / 2)
    assert got[("t", "b")].mean is None and got[("t", "s")].mean is None


_PROFILE_WIDE_AND_NARROW = """
import sys
from pyspark.sql import functions as F
from tessera.operators.profiling import profile_tables
from tessera.session import build_session

folder = sys.argv[1]
spark = build_session("local[4]", "profile-memory", **{
    "spark.eventLog.enabled": "true", "spark.eventLog.dir": f"file://{folder}/events",
    "spark.eventLog.compress": "false", "spark.eventLog.rolling.enabled": "false",
    "spark.buffer.pageSize": "1m", "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.driver.host": "127.0.0.1",
    "spark.ui.showConsoleProgress": "false",
})
for columns in (1, 16):
    # Made-up numbers, every one of them different.
    ids = spark.range(0, 100_000, 1, 1)
    ids.select(*[(F.col("id") * 7919 + i).alias(f"c{i}") for i in range(columns)]).write.parquet(f"{folder}/{columns}")
    spark.sparkContext.setJobDescription(f"profile {columns}")
    rows = profile_tables({"t": spark.read.parquet(f"{folder}/{columns}")}).collect()
    assert [r.distinct_values for r in rows] == [100_000] * columns
    spark.sparkContext.setJobDescription(None)
spark.stop()
"""


def test_profile_of_many_columns_takes_no_more_memory_per_task(tmp_path):
    (tmp_path / "events").mkdir()
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": os.pathsep.join([repo, os.environ.get("PYTHONPATH", "")])}
    subprocess.run([sys.executable, "-c", _PROFILE_WIDE_AND_NARROW, str(tmp_path)], env=env, check=True, timeout=300)
    (log,) = [p for p in (tmp_path / "events").iterdir() if not p.name.startswith(".")]
    of_stage, peak = {}, {"profile 1": 0, "profile 16": 0}
    for event in map(json.loads, log.read_text().splitlines()):
        if event["Event"] == "SparkListenerStageSubmitted":
            of_stage[event["Stage Info"]["Stage ID"]] = event["Properties"].get("spark.job.description")
        elif event["Event"] == "SparkListenerTaskEnd" and (name := of_stage[event["Stage ID"]]) in peak:
            peak[name] = max(peak[name], event["Task Metrics"]["Peak Execution Memory"])
    assert 0 < peak["profile 16"] <= 1.5 * peak["profile 1"], peak
