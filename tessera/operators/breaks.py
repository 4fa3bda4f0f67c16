"""Days on which a daily series moved to a new level."""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 14
"""Days in the shortest run."""
TOLERANCE = 1e-9
"""Relative difference up to which two cuts of a series count as equally good."""


def level_runs(values: np.ndarray) -> list[int]:
    """Where the runs of a series of whole numbers begin.

    The sum of squared deviations from each run's mean, plus a price for each cut, is least. Of equally good cuts, the fewest are taken, then
    the earliest. Sums are exact, so a constant series has a cost of exactly 0.
    """
    n = len(values)
    if n < 2 * SHORTEST:
        return [0]
    x = np.array([int(v) for v in values], object)
    sums, squares = np.r_[0, np.cumsum(x)], np.r_[0, np.cumsum(x * x)]
    price = 3 * log(n) * float(np.sum(np.diff(x) ** 2)) / (2 * (n - 1))
    cost = np.full((n, n + 1), np.inf)
    for i in range(n - SHORTEST + 1):
        length = np.arange(SHORTEST, n - i + 1)
        spread = (squares[i + SHORTEST :] - squares[i]) * length - (sums[i + SHORTEST :] - sums[i]) ** 2
        cost[i, i + SHORTEST :] = (spread / length).astype(float)
    rest = [cost[:, n]]
    for _ in range(n // SHORTEST - 1):
        rest.append((cost[:, :n] + price + rest[-1]).min(axis=1))
    bound = min(r[0] for r in rest) * (1 + TOLERANCE)
    cuts = next(k for k, r in enumerate(rest) if r[0] <= bound)
    begins, spent = [0], 0.0
    for k in range(cuts, 0, -1):
        totals = spent + cost[begins[-1], :n] + price + rest[k - 1]
        at = int(np.argmax(totals <= max(bound, totals.min())))
        spent += cost[begins[-1], at] + price
        begins.append(at)
    return begins


def level_changes(daily: DataFrame, by: str, first_day: str, last_day: str) -> DataFrame:
    """Runs of days of equal level for each ``by`` of ``daily`` (by, day, cents): from_day, to_day, mean_revenue and change.

    Days without a row count as 0. ``change`` compares a run's mean with that of the run before.
    A series has one number a day, so each is cut in one task.
    """
    days = pd.date_range(first_day, last_day)

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        known = rows.dropna(subset=["day"])
        values = pd.Series(known["cents"].to_numpy(), pd.to_datetime(known["day"])).reindex(days, fill_value=0).to_numpy()
        begins = level_runs(values)
        ends = [*begins[1:], len(values)]
        means = np.array([sum(int(v) for v in values[a:b]) / (b - a) / 100 for a, b in zip(begins, ends, strict=True)])
        change = [None, *[b / a - 1 if a else None for a, b in zip(means, means[1:], strict=False)]]
        return pd.DataFrame({by: rows[by].iloc[0], "from_day": days[begins].date, "to_day": days[np.array(ends) - 1].date, "mean_revenue": means, "change": change})

    kind = daily.schema[by].dataType.simpleString()
    return daily.select(by, "day", F.col("cents").cast("long")).groupBy(by).applyInPandas(cut, f"{by} {kind}, from_day date, to_day date, mean_revenue double, change double")
