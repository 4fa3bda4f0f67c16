"""Whitening of vectors: uncorrelated components of unit variance, from exact integer arithmetic.

Vectors are rounded to integers, so sums over any number of rows are exact and don't depend on their order. The
eigenvalues are the roots of the scatter matrix's characteristic polynomial, found modulo many primes and put together; the
eigenvectors solve the matrix less its eigenvalue to DIGITS digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from functools import reduce
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.vectors import matrix

SCALE, SHIFT = 1024, 100_000
"""A component c becomes the integer floor(SCALE * c) + SHIFT."""
EXTRA_BITS = 64
"""Binary places of the eigenvalues after the point."""
DIGITS = 60


def integer_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, x) of the rows (vec_id, embedding) whose vector is complete, finite and as long as most, in integers."""
    vector = F.col("embedding").cast("array<double>")
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    good = rows.select(F.col("vec_id").cast("long"), vector.alias("v")).where(F.forall("v", finite) & (F.size("v") > 0))
    length = good.agg(F.mode(F.size("v"), True)).first()[0]
    return good.where(F.size("v") == (length or 0)).select("vec_id", F.transform("v", lambda c: F.floor(c * SCALE) + SHIFT).alias("x"))


def scatter(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number n of the vectors x, their sums S, and n * sum(x x') - S S', as Python integers.

    Tasks send the sums of products of each pair of dimensions, which Spark adds up as decimals.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = matrix(batch["x"], len(batch))
            x = np.c_[np.ones(len(x), np.int64), x]
            if len(x):
                exact = int(np.abs(x).max()) ** 2 * len(x) < 2**53
                total = total + (x.T.astype(float) @ x.astype(float)).astype(np.int64).astype(object) if exact else total + x.T.astype(object) @ x.astype(object)
        if not isinstance(total, int):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(map(Decimal, total[i, j]), pa.decimal128(38, 0))], names=["i", "j", "value"])

    parts = vectors.select("x").mapInArrow(sums, "i int, j int, value decimal(38,0)")
    found = {(r.i, r.j): int(r.value) for r in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect()}
    if not found:
        return 0, np.zeros(0, object), np.zeros((0, 0), object)
    size = max(found)[0] + 1
    full = np.array([[found[min(i, j), max(i, j)] for j in range(size)] for i in range(size)], object)
    n, s = full[0, 0], full[0, 1:]
    return n, s, n * full[1:, 1:] - np.outer(s, s)


def polynomial_modulo(m: np.ndarray, p: int) -> list[int]:
    """Coefficients, lowest first, of the characteristic polynomial of ``m`` modulo the prime ``p`` below 2**31.

    The matrix is brought to Hessenberg form by similar steps, whose leading minors follow a recurrence.
    """
    h, d = (m % p).astype(np.int64), len(m)
    for k in range(1, d - 1):
        pivots = np.flatnonzero(h[k:, k - 1])
        if len(pivots) == 0:
            continue
        i = k + int(pivots[0])
        h[[k, i]] = h[[i, k]]
        h[:, [k, i]] = h[:, [i, k]]
        factor = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factor[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factor % p).sum(axis=1)) % p
    minors = np.zeros((d + 1, d + 1), np.int64)
    minors[0, 0] = 1
    for k in range(d):
        minors[k + 1, 1:] = minors[k, :-1]
        minors[k + 1] = (minors[k + 1] - h[k, k] * minors[k]) % p
        below = 1
        for i in range(k - 1, -1, -1):
            below = below * int(h[i + 1, i]) % p
            minors[k + 1] = (minors[k + 1] - int(h[i, k]) * below % p * minors[i]) % p
    return minors[d].tolist()


def primes_below(top: int, product: int) -> list[int]:
    """The largest primes below ``top``, as many as it takes for their product to exceed ``product``."""
    small = [q for q in range(2, isqrt(top) + 1) if all(q % r for r in range(2, isqrt(q) + 1))]
    found, reached = [], 1
    high = top
    while reached <= product:
        low = high - 2**14
        sieve = np.ones(2**14, bool)
        for q in small:
            sieve[-low % q :: q] = False
        for i in np.flatnonzero(sieve)[::-1]:
            if reached <= product:
                found.append(low + int(i))
                reached *= found[-1]
        high = low
    return found


def characteristic_polynomial(spark: SparkSession, m: np.ndarray) -> list[int]:
    """Integer coefficients, lowest first, of the characteristic polynomial of a matrix without negative eigenvalues.

    Tasks compute it modulo one prime each. The absolute values of its coefficients add up to the product
    of all 1 + eigenvalue, at most (1 + trace / d) ** d, which tells how many primes are needed.
    """
    d = len(m)
    primes = primes_below(2**31, 2 * (2 + int(np.trace(m)) // d) ** d)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(m, p) for p in batch["p"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["p"], pa.array(found, pa.list_(pa.int64()))], names=["p", "rest"])

    tasks = min(len(primes), 2 * spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks).mapInArrow(scan, "p long, rest array<long>").collect()
    whole = prod(primes)
    parts = [(r.rest, whole // r.p * pow(whole // r.p, -1, r.p)) for r in rows]
    found = [sum(rest[k] * part for rest, part in parts) % whole for k in range(d + 1)]
    return [c - whole if 2 * c > whole else c for c in found]


def roots_above(polynomial: list[int], a: int) -> int:
    """How many roots exceed ``a``, if all roots are real.

    After a shift by ``a`` these are the positive ones, and each makes one change of sign between the coefficients.
    """
    c = list(polynomial)
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += a * c[j + 1]
    signs = [x > 0 for x in c if x]
    return sum(x != y for x, y in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], count: int) -> list[Decimal]:
    """The largest ``count`` roots of a polynomial with real roots that aren't negative, repeated ones as often as they occur.

    Bisection counts the roots above a bound exactly and shares the counted bounds between roots. Where one root is
    left between two bounds, the polynomial's sign tells on which side of the middle it lies.
    """
    d = len(polynomial) - 1
    scaled = [c << (EXTRA_BITS * (d - k)) for k, c in enumerate(polynomial)]
    top = (-scaled[d - 1]) + 1
    above = {-1: d, top: 0}
    found = []
    for k in range(min(count, d)):
        low, high = max(a for a, n in above.items() if n > k), min(a for a, n in above.items() if n <= k)
        while high - low > max(1, high >> 2 * EXTRA_BITS):
            middle = (low + high) // 2
            if above[low] - above[high] == 1:
                value = reduce(lambda total, c: total * middle + c, reversed(scaled))
                above[middle] = above[high] if value == 0 or (value > 0) == (above[high] % 2 == 0) else above[low]
            else:
                above[middle] = roots_above(scaled, middle)
            low, high = (middle, high) if above[middle] > k else (low, middle)
        found.append(high)
    with localcontext() as context:
        context.prec = DIGITS
        return [Decimal(r) / 2**EXTRA_BITS for r in found]


def eigenvectors(m: np.ndarray, values: list[Decimal]) -> np.ndarray:
    """Unit eigenvectors, as columns, of a symmetric integer matrix for its largest eigenvalues.

    Each comes from solving the matrix less its eigenvalue twice, which leaves hardly anything but
    the null space; what lies along earlier vectors is taken away, so repeated eigenvalues get a basis.
    """
    d, found = len(m), []
    with localcontext() as context:
        context.prec = DIGITS
        number = np.vectorize(Decimal, otypes=[object])
        for k, value in enumerate(values):
            a = number(m)
            a[np.diag_indices(d)] -= value + (value + 1) * Decimal(10) ** (-DIGITS // 3)
            v = number(np.random.default_rng(k).integers(1, 1000, d).astype(object))
            for _ in range(2):
                v = _solve(a, v)
                for u in found * 2:
                    v = v - (u @ v) * u
                v = v / (v @ v).sqrt()
            found.append(v)
        return np.array(found, object).reshape(-1, d).astype(float).T


def _solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Gaussian elimination with row exchange."""
    a, d = np.c_[a, b], len(b)
    for k in range(d):
        i = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, i]] = a[[i, k]]
        a[k + 1 :, k:] -= np.outer(a[k + 1 :, k] / a[k, k], a[k, k:])
    x = a[:, d].copy()
    for k in range(d - 1, -1, -1):
        x[k] = (x[k] - a[k, k + 1 : d] @ x[k + 1 :]) / a[k, k]
    return x


def whiten(rows: DataFrame, components: int) -> DataFrame:
    """Each vector of ``rows`` (vec_id, embedding) on the ``components`` strongest directions, scaled to unit variance.

    Returns vec_id, component (from 1), n, deviation, whitened, explained and identity_error. ``n`` counts the
    vectors, ``deviation`` is the exact squared distance of the vector from the mean times n * n, ``explained`` the component's share of all
    variance, and ``identity_error`` how far the covariances of the results are from the identity. Left out are vectors
    that are NULL or empty, hold NULL or non-finite components, or have another length than most; zero vectors stay. Along a
    component without variance, whitened is NULL. Repeated rows count each time. No vectors give no rows.
    """
    spark, vectors = rows.sparkSession, integer_vectors(rows)
    n, total, m = scatter(vectors)
    if n == 0:
        names = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
        return spark.createDataFrame([], names)
    trace = int(np.trace(m))
    values = largest_roots(characteristic_polynomial(spark, m), components) if trace else [Decimal(0)] * min(components, len(m))
    varied = [v for v in values if v > 0]
    axes = eigenvectors(m, varied) / np.sqrt(np.array(varied, float))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"], len(batch))
            largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, total))
            y = x * n - total.astype(np.int64) if largest < 2**62 else x.astype(object) * n - total
            if int(np.abs(y).max(initial=0)) ** 2 * len(m) >= 2**63:
                deviation = pa.array([Decimal(int(v)) for v in (y.astype(object) ** 2).sum(axis=1)], pa.decimal128(38, 0))
            else:
                deviation = pa.array((y.astype(np.int64) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
            found = y.astype(float) @ axes
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(varied))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], deviation, pa.ListArray.from_arrays(offsets, found.reshape(-1))], names=["vec_id", "deviation", "w"])

    scored = vectors.mapInArrow(scan, "vec_id long, deviation decimal(38,0), w array<double>")
    pairs = [(i, j) for i in range(len(varied)) for j in range(i, len(varied))]
    spread = scored.agg(*[F.covar_pop(F.get("w", F.lit(i)), F.get("w", F.lit(j))) for i, j in pairs]).first() if varied else []
    error = max((abs(c - (i == j)) for c, (i, j) in zip(spread, pairs, strict=True)), default=None)
    shares = F.array(*[F.lit(float(v / trace) if trace else None).cast("double") for v in values])
    return scored.select("vec_id", "deviation", "w", F.posexplode(shares).alias("k", "explained")).select(
        "vec_id",
        (F.col("k") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.get("w", F.col("k")).alias("whitened"),
        "explained",
        F.lit(error).cast("double").alias("identity_error"),
    )
