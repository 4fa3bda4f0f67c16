"""Data-quality and profiling operators.

Every operator is one or two passes over the table: per-value counts come from
(column, value) rows that Spark pre-aggregates map-side before the shuffle,
and NULL counts, ranges and numeric moments from single wide aggregates.
Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tessera.functions.numeric import pct
from tessera.operators.distribution import exact_quantiles, join_null_safe

_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def _stack_as_strings(df: DataFrame, cols: list[str], name: str = "column_name") -> DataFrame:
    """Unpivot ``cols`` into rows (``name``, value) with the value cast to string."""
    return df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias("value"))
                    for c in cols
                ]
            )
        )
    )


def _plain(f: StructField) -> Column:
    """The column as the profile compares it: whole numbers as bigint, floating ones as double with one zero."""
    c = F.col(f.name)
    if isinstance(f.dataType, IntegralType):
        return c.cast("bigint")
    if isinstance(f.dataType, (FloatType, DoubleType)):
        return F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double"))
    return c


def _column_stats(df: DataFrame, table_name: str) -> DataFrame:
    """Type, rows, NULLs, range and mean of every column, from one aggregate without groups."""
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        v = _plain(f)
        aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
        if isinstance(f.dataType, NumericType):
            aggs.append(F.avg(v).alias(f"avg{i}"))
    return df.agg(F.count(F.lit(1)).alias("__rows"), *aggs).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(table_name).alias("table_name"),
                        F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("spark_type"),
                        F.col("__rows").alias("rows"),
                        (F.col("__rows") - F.col(f"n{i}")).alias("nulls"),
                        F.col(f"lo{i}").cast("string").alias("min_value"),
                        F.col(f"hi{i}").cast("string").alias("max_value"),
                        (F.col(f"avg{i}") if isinstance(f.dataType, NumericType) else F.lit(None))
                        .cast("double")
                        .alias("mean"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        )
    )


def _distinct_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Number of distinct non-NULL values of every column (no row for columns of empty tables).

    Every column is read by tasks of its own, so a task remembers the values of
    one column in one part of a file, however many columns the table has.
    Columns of one type share a shuffle; in it a column goes by its number.
    """
    names: list[tuple[str, str]] = []
    by_type: dict[str, list[DataFrame]] = {}
    for t, df in tables.items():
        for f in df.schema.fields:
            values = df.select(F.lit(len(names)).alias("number"), _plain(f).alias("value"))
            by_type.setdefault(values.schema["value"].dataType.json(), []).append(values)
            names.append((t, f.name))
    counts = [
        reduce(DataFrame.union, columns).distinct().groupBy("number").agg(F.count("value").alias("distinct_values"))
        for columns in by_type.values()
    ]
    named = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name")) for t, c in names])
    return (
        reduce(DataFrame.union, counts)
        .select(named[F.col("number")].alias("name"), "distinct_values")
        .select("name.*", "distinct_values")
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, column): type, rows, nulls, null share, distinct values, min, max, mean.

    Min and max follow the column's own type order and are reported as strings;
    the mean is given for numeric columns only.

    All but the distinct values comes from one aggregate per table that keeps a
    few values per column. The distinct values are counted column by column
    (``_distinct_values``), which Parquet reads without the other columns. An
    empty table still gets a row per column.
    """
    stats = reduce(DataFrame.unionByName, [_column_stats(df, t) for t, df in tables.items()])
    return stats.join(F.broadcast(_distinct_values(tables)), ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        "spark_type",
        "rows",
        "nulls",
        pct(F.col("nulls"), F.col("rows"), 2, half_even=False).alias("null_pct"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
        "min_value",
        "max_value",
        "mean",
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Profile of one table's columns (see ``profile_tables``)."""
    return profile_tables({table_name: df})


def null_share(df: DataFrame, table_name: str) -> DataFrame:
    """NULL count and share (percent, 2 decimals, halves to even) of every column."""
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    return wide.select(
        F.lit(table_name).alias("table_name"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
                    for i, c in enumerate(cols)
                ]
            )
        ),
        F.col("__rows").alias("rows"),
    ).select(
        "table_name",
        "column_name",
        F.col("rows").cast("bigint"),
        F.col("nulls").cast("bigint"),
        pct(F.col("nulls"), F.col("rows"), 2).alias("null_pct"),
    )


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows and copies beyond the first; NULL equals NULL."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
    )


def key_uniqueness(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Whether ``key`` identifies the rows: NULL, distinct, repeated and conflicting keys.

    Conflicting keys are keys whose rows differ in another column; they are found
    by counting distinct whole rows per key, so identical copies do not conflict.
    """
    k = F.col(key)
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = (
        per_row.where(k.isNotNull())
        .groupBy(key)
        .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
    )
    key_stats = per_key.agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("copies") > 1).alias("repeated_keys"),
        F.count_if(F.col("versions") > 1).alias("conflicting_keys"),
    )
    row_stats = df.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(k.isNull()).alias("null_keys")
    )
    return row_stats.crossJoin(key_stats).select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.col("rows").cast("bigint"),
        F.col("null_keys").cast("bigint"),
        F.col("distinct_keys").cast("bigint"),
        F.col("repeated_keys").cast("bigint"),
        F.col("conflicting_keys").cast("bigint"),
        (F.col("distinct_keys") == F.col("rows")).alias("is_unique"),
    )


def category_domain(df: DataFrame, table_name: str, cols: Iterable[str]) -> DataFrame:
    """Row count of every value (NULL included) of ``cols``, with each column's cardinality."""
    counts = (
        _stack_as_strings(df, list(cols))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )
    # Cardinality is a grouped count joined back (one row per column), so a column
    # with very many values is never gathered into one window partition.
    cardinality = counts.groupBy("column_name").agg(F.count("value").cast("bigint").alias("cardinality"))
    return counts.join(F.broadcast(cardinality), "column_name", "inner").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "value",
        "rows",
        "cardinality",
    )


def time_coverage(df: DataFrame, table_name: str, cutoff: str) -> DataFrame:
    """Earliest and latest value, NULLs and values at or after ``cutoff`` for every time column."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, _TIME_TYPES)]
    cut = F.lit(cutoff).cast("timestamp_ntz")
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("timestamp_ntz")
        aggs += [
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
            F.count_if(v.isNull()).alias(f"n{i}"),
            F.count_if(v >= cut).alias(f"c{i}"),
        ]
    return df.agg(*aggs).select(
        F.lit(table_name).alias("table_name"),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"lo{i}").alias("earliest"),
                        F.col(f"hi{i}").alias("latest"),
                        F.col(f"n{i}").cast("bigint").alias("nulls"),
                        F.col(f"c{i}").cast("bigint").alias("rows_at_or_after_cutoff"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        ),
    )


def numeric_long(df: DataFrame, table_name: str, cols: Iterable[str], by: Iterable[str] = ()) -> DataFrame:
    """Long rows (table_name, column_name, segment, v) of numeric measures, in one scan.

    Each value appears once with segment NULL (overall) and once per ``by``
    column with segment 'column=value'. NULL values are dropped.
    """
    cols, by = list(cols), list(by)
    segments = [F.lit(None).cast("string")] + [
        F.concat(F.lit(f"{seg}="), F.coalesce(F.col(seg).cast("string"), F.lit("NULL"))) for seg in by
    ]
    items = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            seg.alias("segment"),
            F.col(c).cast("double").alias("v"),
        )
        for seg in segments
        for c in cols
    ]
    return df.select(F.inline(F.array(*items))).where(F.col("v").isNotNull())


def describe_long(long: DataFrame) -> DataFrame:
    """n, mean, sample sd, min, interpolated quartiles and max per (table, column, segment)."""
    keys = ["table_name", "column_name", "segment"]
    moments = long.groupBy(*keys).agg(
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("sd"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quartiles = exact_quantiles(long, keys, "v", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    return join_null_safe(quartiles, moments, keys).select(
        *keys,
        "n",
        "mean",
        F.when(F.col("n") >= 2, F.col("sd")).alias("sd"),
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def describe_numeric(
    df: DataFrame, table_name: str, cols: Iterable[str], by: Iterable[str] = ()
) -> DataFrame:
    """n, mean, sample sd, min, interpolated quartiles and max of each measure.

    One overall row per measure (segment NULL) and one per value of each ``by``
    column (segment 'column=value'). Segments without values are omitted.
    """
    return describe_long(numeric_long(df, table_name, cols, by))


def completeness_by_group(df: DataFrame, by: str, col: str) -> DataFrame:
    """Rows, filled (non-NULL) rows and filled share of ``col`` per value of ``by``."""
    return (
        df.groupBy(by)
        .agg(F.count(F.lit(1)).alias("rows"), F.count(col).alias("filled"))
        .select(
            by,
            F.col("rows").cast("bigint"),
            F.col("filled").cast("bigint"),
            pct(F.col("filled"), F.col("rows"), 2).alias("filled_pct"),
        )
    )


def time_order_violations(
    df: DataFrame, table_name: str, user: str, earlier: str, later: str
) -> DataFrame:
    """Rows whose ``later`` time precedes ``earlier`` on the same row, and users affected."""
    bad = F.col(later) < F.col(earlier)
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(bad).cast("bigint").alias("violations"),
        F.count_distinct(F.when(bad, F.col(user))).cast("bigint").alias("users_affected"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "rows",
        "violations",
        "users_affected",
        F.lit(0).cast("bigint").alias("unmatched_rows"),
    )


def time_order_violations_vs(
    facts: DataFrame,
    anchors: DataFrame,
    table_name: str,
    user: str,
    ts: str,
    anchor_ts: str,
) -> DataFrame:
    """Facts dated before their user's anchor time in another table.

    Facts of users missing from ``anchors`` count as unmatched and never violate.
    ``anchors`` must hold one row per user (a dimension), so the join does not
    multiply facts; Spark picks broadcast or sort-merge by its measured size.
    """
    a = anchors.select(F.col(user).alias("__u"), F.col(anchor_ts).alias("__a"))
    j = facts.join(a, facts[user] == a["__u"], "left")
    bad = F.col(ts) < F.col("__a")
    return j.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(bad).cast("bigint").alias("violations"),
        F.count_distinct(F.when(bad, facts[user])).cast("bigint").alias("users_affected"),
        F.count_if(F.col("__u").isNull()).cast("bigint").alias("unmatched_rows"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "violations", "users_affected", "unmatched_rows")


def key_overlap(sets: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Size of every membership pattern of the distinct keys across ``sets``.

    Each input is reduced to distinct keys tagged with its bit, the tags are
    unioned and OR-ed per key, and keys are counted per bitmask: one shuffle on
    the key for all intersections and differences at once.
    """
    names = list(sets)
    tagged = None
    for i, name in enumerate(names):
        part = (
            sets[name]
            .select(F.col(key).alias("k"))
            .where(F.col("k").isNotNull())
            .distinct()
            .withColumn("bit", F.lit(1 << i))
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    masks = tagged.groupBy("k").agg(F.bit_or("bit").alias("mask"))
    counts = masks.groupBy("mask").agg(F.count(F.lit(1)).cast("bigint").alias("users"))
    return counts.select(
        *[((F.col("mask").bitwiseAND(F.lit(1 << i))) != 0).alias(f"in_{n}") for i, n in enumerate(names)],
        "users",
    )
