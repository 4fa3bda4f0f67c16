"""Histograms, box-plot numbers, percentiles and percentile-based filters.

Global statistics (min, max, quartiles, limits) are computed once into a
one-row frame and attached to the data with a cross join against that single
row, which Spark broadcasts; its size does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], small_right: bool = False, how: str = "inner") -> DataFrame:
    """Inner or left join on ``keys`` where NULL keys match each other (a NULL segment is a segment)."""
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"__r_{k}")
    if small_right:
        r = F.broadcast(r)
    cond = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def value_range(v: Column, bits: int = 16) -> Column:
    """A bigint that never decreases as ``v`` grows: its binade and ``bits`` leading mantissa bits.

    Every power-of-two interval [2^e, 2^(e+1)) is cut into 2^bits equal ranges,
    mirrored for negative values, 0 for zero. The exponent from log2 is
    corrected once each way, and dividing by 2^e is exact, so the mapping is
    exactly monotone. With 16 bits a range spans 1/65536 of its binade, so even
    a group of finely spread values holding a third of all rows leaves each
    range's sort small, while a group still has at most 65536 ranges per binade.
    """
    a = F.abs(v)
    e0 = F.floor(F.log2(a))
    e1 = F.when(a / F.pow(F.lit(2.0), e0) >= 2.0, e0 + 1).otherwise(e0)
    e = F.when(a / F.pow(F.lit(2.0), e1) < 1.0, e1 - 1).otherwise(e1)
    mant = F.floor((a / F.pow(F.lit(2.0), e) - 1.0) * float(1 << bits))
    key = (e + 1100) * (1 << bits) + mant + 1
    return F.when(v == 0, F.lit(0)).when(v > 0, key).otherwise(-key).cast("bigint")


def _counted_values(df: DataFrame, by: Sequence[str], col: str, weight: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Distinct values of each group with running counts inside their value range, and the ranks before each range."""
    # Groups travel as one struct key: never NULL itself, and equal when all fields
    # are equal or NULL alike, so a NULL segment is a group like any other.
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    counts = (
        df.select(F.struct(*by).alias("__g"), F.col(col).cast("double").alias("__v"), w.alias("__w"))
        .where(F.col("__v").isNotNull() & ~F.isnan("__v") & (F.col("__w") > 0))
        .withColumn("__k", value_range(F.col("__v")))
        .groupBy("__g", "__k", "__v")
        .agg(F.sum("__w").alias("__c"))
    )
    # Running count inside each value range; ranges are small, so no task sees a whole group.
    within = counts.withColumn("__run", F.sum("__c").over(Window.partitionBy("__g", "__k").orderBy("__v")))
    totals = within.groupBy("__g", "__k").agg(F.sum("__c").alias("__kc"))
    offsets = totals.select(
        "__g",
        "__k",
        (F.sum("__kc").over(Window.partitionBy("__g").orderBy("__k")) - F.col("__kc")).alias("__off"),
        F.sum("__kc").over(Window.partitionBy("__g")).alias("__n"),
    )
    return within, offsets


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    col: str,
    probs: Sequence[float],
    names: Sequence[str],
    discrete: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Exact quantiles of ``col`` per group, without gathering a group in one task.

    Returns ``by`` columns, ``n`` (non-NULL values, weighted when ``weight`` is
    given) and one double column per name. ``discrete`` picks the smallest
    value whose cumulative share is at least p (0-based rank ceil(p*n) - 1);
    otherwise values at ranks floor(h) and floor(h) + 1 are interpolated
    linearly with h = p*(n-1).

    The work is a chain of grouped aggregates, so no group has to fit in one
    task however large or skewed it is:

    1. repeated values collapse map-side to (group, value, count) rows;
    2. each distinct value falls in an ordered value range (``value_range``,
       a pure per-row expression with no data-dependent bounds);
    3. range totals give each range's rank offset, and a running count inside
       each range gives every distinct value its span of ranks;
    4. one more grouped aggregate picks the values whose span holds the
       wanted ranks.
    """
    by = list(by)
    if not by:
        one = exact_quantiles(df.withColumn("__all", F.lit(0)), ["__all"], col, probs, names, discrete, weight)
        return one.drop("__all")
    within, offsets = _counted_values(df, by, col, weight)
    ranked = within.join(offsets, ["__g", "__k"], "inner").select(
        "__g",
        "__v",
        "__n",
        (F.col("__off") + F.col("__run") - F.col("__c")).alias("__lo"),
        (F.col("__off") + F.col("__run") - 1).alias("__hi"),
    )
    n = F.col("__n")
    targets = []
    for i, p in enumerate(probs):
        if discrete:
            targets.append((f"__a{i}", F.greatest(F.ceil(F.lit(float(p)) * n) - 1, F.lit(0))))
        else:
            h = F.lit(float(p)) * (n - 1)
            targets.append((f"__a{i}", F.floor(h)))
            targets.append((f"__b{i}", F.least(F.floor(h) + 1, n - 1)))
    picked = ranked.groupBy("__g").agg(
        F.max("__n").alias("n"),
        *[
            F.max(F.when((F.col("__lo") <= k) & (k <= F.col("__hi")), F.col("__v"))).alias(name)
            for name, k in targets
        ],
    )
    out = []
    for i, (p, name) in enumerate(zip(probs, names)):
        a = F.col(f"__a{i}")
        if discrete:
            out.append(a.alias(name))
        else:
            h = F.lit(float(p)) * (F.col("n") - 1)
            out.append((a + (h - F.floor(h)) * (F.col(f"__b{i}") - a)).alias(name))
    return picked.select(*[F.col("__g")[c].alias(c) for c in by], F.col("n").cast("bigint").alias("n"), *out)


def values_at_ranks(df: DataFrame, group: str, col: str, ranks: DataFrame) -> DataFrame:
    """``ranks`` with ``value``: the value of ``col`` at each row's 0-based ``rank`` in its ``group``.

    A rank is first placed in the value range that holds it and then compared with the values of
    that range alone, so nothing scans or sorts a whole group.
    """
    within, offsets = _counted_values(df, [group], col)
    wanted = ranks.select(F.struct(group).alias("__g"), F.col("rank").alias("__at"), F.struct(*ranks.columns).alias("__row"))
    starts = offsets.select("__g", F.col("__off").alias("__at"), F.struct("__k", "__off").alias("__start"))
    both = starts.unionByName(wanted, allowMissingColumns=True)
    # At equal ranks the start of a range comes before the ranks wanted from it.
    so_far = Window.partitionBy("__g").orderBy("__at", F.col("__start").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = both.withColumn("__in", F.last("__start", ignorenulls=True).over(so_far)).where(F.col("__row").isNotNull())
    placed = placed.select("__g", F.col("__in.__k").alias("__k"), (F.col("__at") - F.col("__in.__off")).alias("__place"), "__row")
    held = (F.col("__place") < F.col("__run")) & (F.col("__place") >= F.col("__run") - F.col("__c"))
    return within.join(placed, ["__g", "__k"]).where(held).select("__row.*", F.col("__v").alias("value"))


def histogram_fixed(
    df: DataFrame, col: str, bins: int = 50, count_name: str = "orders"
) -> DataFrame:
    """Equal-width histogram of ``col`` over [min, max] with ``bins`` bins.

    Bin b covers [lo + (b-1)w, lo + bw); the last bin also holds the maximum. A
    constant column is widened by 0.5 each way. Every bin is reported, empty
    ones with 0.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = values.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"), F.count("v").alias("n"))
    return _histogram(values, stats, F.lit(bins), count_name)


def histogram_auto(df: DataFrame, col: str, count_name: str = "values") -> DataFrame:
    """Histogram whose bin count follows the Freedman-Diaconis rule.

    w = 2*IQR/cbrt(n) with interpolated quartiles; bins = ceil(range/w), or
    floor(sqrt(n)) when w = 0, and at least 1.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = values.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0")).crossJoin(
        exact_quantiles(values, [], "v", [0.25, 0.75], ["q1", "q3"])
    )
    w = F.lit(2.0) * (F.col("q3") - F.col("q1")) / F.cbrt(F.col("n").cast("double"))
    fd = F.when(
        w > 0, F.ceil((F.col("hi0") - F.col("lo0")) / w)
    ).otherwise(F.floor(F.sqrt(F.col("n").cast("double"))))
    stats = stats.withColumn("nbins", F.greatest(F.lit(1), fd.cast("int")))
    return _histogram(values, stats, F.col("nbins"), count_name)


def _histogram(values: DataFrame, stats: DataFrame, bins: Column, count_name: str) -> DataFrame:
    stats = (
        stats.withColumn("nb", bins.cast("int"))
        .withColumn("lo", F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")))
        .withColumn("hi", F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")))
        .withColumn("w", (F.col("hi") - F.col("lo")) / F.col("nb"))
        .select("nb", "lo", "hi", "w")
    )
    binned = (
        values.crossJoin(F.broadcast(stats))
        .select(
            F.least(
                F.greatest(F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(1)),
                F.col("nb"),
            ).alias("bin")
        )
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    grid = stats.where(F.col("w").isNotNull()).select(
        F.explode(F.sequence(F.lit(1), F.col("nb"))).alias("bin"), "lo", "w", "nb", "hi"
    )
    return (
        grid.join(binned, "bin", "left")
        .select(
            F.col("bin").cast("int"),
            (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
            F.when(F.col("bin") == F.col("nb"), F.col("hi"))
            .otherwise(F.col("lo") + F.col("bin") * F.col("w"))
            .alias("upper"),
            F.coalesce(F.col("cnt"), F.lit(0)).cast("bigint").alias(count_name),
        )
    )


def box_stats(df: DataFrame, by: Sequence[str], col: str, extra: bool = True) -> DataFrame:
    """Box-plot numbers per group: n, interpolated quartiles, whiskers, outlier count.

    Whiskers are the furthest observed values inside [q1 - 1.5 IQR, q3 + 1.5 IQR].
    Values are counted once, and all numbers come from the distinct ones; a NULL group is a group like any other.
    """
    by = list(by)
    values = df.select(*by, F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    counted = values.groupBy(*by, "v").agg(F.count("*").alias("w"))
    quart = exact_quantiles(counted, by, "v", [0.25, 0.5, 0.75], ["q1", "median", "q3"], weight="w")
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = quart.select(
        *by,
        (F.col("q1") - 1.5 * F.col("iqr")).alias("lf"),
        (F.col("q3") + 1.5 * F.col("iqr")).alias("uf"),
    )
    inside = (F.col("v") >= F.col("lf")) & (F.col("v") <= F.col("uf"))
    whisk = (
        join_null_safe(counted, fences, by)
        .groupBy(*by)
        .agg(
            F.min(F.when(inside, F.col("v"))).alias("lower_whisker"),
            F.max(F.when(inside, F.col("v"))).alias("upper_whisker"),
            F.coalesce(F.sum(F.when(~inside, F.col("w"))), F.lit(0)).cast("bigint").alias("outliers"),
            F.min("v").alias("min"),
            F.max("v").alias("max"),
        )
    )
    cols = [*by, "n", "q1", "median", "q3"]
    if extra:
        cols.append("iqr")
    cols += ["lower_whisker", "upper_whisker", "outliers"]
    if extra:
        cols += ["min", "max"]
    return join_null_safe(quart, whisk, by).select(*cols)


def quantile_fence_filter(
    df: DataFrame, col: str, lo: float = 0.05, hi: float = 0.95, k: float = 1.5
) -> DataFrame:
    """Keep rows whose ``col`` is NULL or inside [max(0, q_lo - k*w), q_hi + k*w].

    ``q`` are interpolated percentiles over all non-NULL values; w = q_hi - q_lo.
    """
    q = exact_quantiles(df, [], col, [lo, hi], ["__qlo", "__qhi"])
    width = F.col("__qhi") - F.col("__qlo")
    # An aggregate without keys always yields one row, NULL limits when no value exists.
    limits = q.agg(
        F.max(F.greatest(F.lit(0.0), F.col("__qlo") - k * width)).alias("__lo"),
        F.max(F.col("__qhi") + k * width).alias("__hi"),
    )
    v = F.col(col)
    return (
        df.crossJoin(F.broadcast(limits))
        .where(v.isNull() | ((v >= F.col("__lo")) & (v <= F.col("__hi"))))
        .drop("__lo", "__hi")
    )


def approx_quantiles(
    df: DataFrame, by: Iterable[str], col: str, qs: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """Exact count and approximate quantiles per group (Greenwald-Khanna sketch).

    The relative rank error is at most 1/``accuracy``; the sketch is merged
    map-side, so memory per group stays bounded however large the group is.
    """
    by = list(by)
    arr = F.percentile_approx(F.col(col), list(qs), accuracy)
    out = df.groupBy(*by).agg(F.count(col).cast("bigint").alias("n"), arr.alias("q"))
    return out.select(
        *by, "n", *[F.col("q")[i].alias(f"q{round(q * 100)}") for i, q in enumerate(qs)]
    )


def share_of_total(df: DataFrame, partition: Sequence[str], value: str, digits: int | None = None) -> Column:
    """``100 * value / sum(value)`` over ``partition`` (a window on aggregated rows)."""
    total = F.sum(value).over(Window.partitionBy(*partition))
    out = F.try_divide(F.col(value) * F.lit(100.0), total.cast("double"))
    return out if digits is None else F.bround(out, digits)
