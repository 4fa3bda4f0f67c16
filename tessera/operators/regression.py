"""Ordinary least squares per group, from means and covariances gathered in one pass."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEPENDENT = 1e-10
"""Share of an input's variance that earlier inputs must leave for it to be fitted."""


def fit_line(means: np.ndarray, covariances: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Coefficients and standard errors (intercept first, NaN where not fitted) and R squared; the outcome comes last in the moments."""
    x, y = covariances[:-1, :-1], covariances[:-1, -1]
    fitted: list[int] = []
    for j in range(len(x)):
        explained = x[j, fitted] @ np.linalg.solve(x[np.ix_(fitted, fitted)], x[fitted, j]) if fitted else 0.0
        if x[j, j] - explained > DEPENDENT * (x[j, j] + DEPENDENT * means[j] ** 2):
            fitted.append(j)
    inverse = np.linalg.inv(x[np.ix_(fitted, fitted)])
    slopes = inverse @ y[fitted]
    total = covariances[-1, -1]
    rest = max(total - slopes @ y[fitted], 0.0)
    coefficients, errors = np.full(len(x) + 1, np.nan), np.full(len(x) + 1, np.nan)
    at, middle = [0, *(j + 1 for j in fitted)], means[fitted]
    coefficients[at] = [means[-1] - slopes @ middle, *slopes]
    if n > len(at):
        errors[at] = np.sqrt(rest * n / (n - len(at)) * np.array([1 + middle @ inverse @ middle, *np.diag(inverse)]) / n)
    return coefficients, errors, 1 - rest / total if total > 0 else np.nan


def least_squares(rows: DataFrame, by: Sequence[str], outcome: str, inputs: Sequence[str]) -> DataFrame:
    """Coefficient and standard error of each input and the intercept, number of rows and R squared, per group.

    An input that is an exact linear combination of earlier ones has NULLs. ``rows`` have no NULL in outcome and inputs; the number of groups has to be small.
    """
    names = [*inputs, outcome]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    moments = rows.groupBy(*by).agg(
        F.count("*").alias("n"), F.array(*[F.avg(c) for c in names]).alias("means"), F.array(*[F.covar_pop(names[i], names[j]) for i, j in pairs]).alias("covariances")
    )
    found = []
    for r in moments.collect():
        covariances = np.zeros((len(names), len(names)))
        for (i, j), c in zip(pairs, r["covariances"], strict=True):
            covariances[i, j] = covariances[j, i] = c
        coefficients, errors, r2 = fit_line(np.array(r["means"]), covariances, r["n"])
        value = lambda x: None if np.isnan(x) else float(x)
        found += [(*[r[b] for b in by], name, value(c), value(e), r["n"], value(r2)) for name, c, e in zip(["intercept", *inputs], coefficients, errors, strict=True)]
    keys = ", ".join(f"{b} {rows.schema[b].dataType.simpleString()}" for b in by)
    return rows.sparkSession.createDataFrame(found, f"{keys}, input string, coefficient double, std_error double, n bigint, r2 double")
