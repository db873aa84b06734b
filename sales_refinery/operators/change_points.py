"""Days on which a store's level of daily revenue shifts for good.

Spark sums each store's rows to days first, so the function that cuts a series sees one value per calendar
day at most, however many rows a store has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_DAYS = 14  # fewest values in a period
PERIODS = "store_id long, from_date date, to_date date, days long, level double, change double"

# Costs of a series with variance 1 that differ by less than this count as equal.
EQUAL_COST = 1e-9


def period_starts(values: np.ndarray, min_days: int = MIN_DAYS) -> list[int]:
    """Positions at which the cheapest periods of a series start, the first being 0.

    A division costs the squared deviations of all values from their period's mean, plus 2 * v * ln(n) for
    each cut, v being the variance and n the length of the series. At equal cost the fewest cuts win, then
    the earliest. The values are scaled to variance 1 first, so their unit moves no cut.
    """
    n = len(values)
    if n < 2 * min_days or values.min() == values.max():
        return [0]
    scaled = (values - values.mean()) / values.std()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (scaled, scaled**2))
    # Cheapest way to divide the values from each position on: its cost, its periods and where the second starts.
    cost, periods, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = -2 * np.log(n)  # the last period ends without a cut
    for start in range(n - min_days, -1, -1):
        ends = np.arange(start + min_days, n + 1)
        deviations = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = deviations + 2 * np.log(n) + cost[ends]
        equal = ends[total <= total.min() + EQUAL_COST]
        best = equal[np.argmin(periods[equal])]
        cost[start], periods[start], following[start] = total[best - start - min_days], periods[best] + 1, best
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def _store_periods(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("sale_date", ignore_index=True)
    starts = period_starts(days["revenue"].to_numpy())
    ends = [*starts[1:], len(days)]
    levels = pd.Series([days["revenue"][a:b].mean() for a, b in zip(starts, ends)])
    return pd.DataFrame(
        {
            "store_id": days["store_id"][0],
            "from_date": days["sale_date"][starts].to_numpy(),
            "to_date": days["sale_date"][[b - 1 for b in ends]].to_numpy(),
            "days": np.subtract(ends, starts),
            "level": levels,
            "change": levels.diff(),
        }
    )


def revenue_levels(brand_rows: DataFrame) -> DataFrame:
    """Periods of steady daily revenue per store id, with their mean and its change from the period before.

    Rows without a store id, date or item value are left out, as are days without rows. A store with fewer
    than 28 days has one period.
    """
    days = (
        brand_rows.dropna(subset=["store_id", "sale_date", "items_amount"])
        .groupBy("store_id", "sale_date")
        .agg(F.sum("items_amount").cast("double").alias("revenue"))
    )
    return days.groupBy("store_id").applyInPandas(_store_periods, PERIODS)
