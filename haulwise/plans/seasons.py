"""How far a day's volume usually lies from the trend, by state, weekday and month.

The densities of all days, of the weekday's, of the month's and of those that match
both are multiplied, so a season with few days leans on the wider groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.functions.time import iso_weekday

GRID_POINTS = 500
SMALLEST_DEVIATION = 1e-9  # below it a deviation is rounding noise
SAME_LOG = 1e-9  # log probabilities this close count as equal when the mode is chosen


def log_density(z: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """Log probability of each grid point under Gaussian kernels around ``z``; uniform without spread.

    Logarithms keep kernels that are too far away for a double.
    """
    if len(z) < 2 or z.min() == z.max():
        return np.full(len(grid), -np.log(len(grid)))
    width = z.std(ddof=1) * len(z) ** -0.2
    kernels = np.logaddexp.reduce(-0.5 * ((grid[:, None] - z) / width) ** 2, axis=1)
    return kernels - np.logaddexp.reduce(kernels)


def state_seasons(days: pd.DataFrame) -> pd.DataFrame:
    """All 84 seasons of one state from its days (state, weekday, month, y, z).

    No rows for fewer than three days or days with equal counts ``y``.
    """
    columns = ["state", "weekday", "month", "mean", "deviation", "mode"]
    if len(days) < 3 or days["y"].nunique() < 2:
        return pd.DataFrame([], columns=columns)
    z, weekdays, months = (days[c].to_numpy() for c in ("z", "weekday", "month"))
    grid = np.linspace(z.min(), z.max(), GRID_POINTS)
    everyday = log_density(z, grid)
    by_month = {m: log_density(z[months == m], grid) for m in range(1, 13)}
    found = []
    for weekday in range(1, 8):
        by_weekday = log_density(z[weekdays == weekday], grid)
        for month in range(1, 13):
            logs = everyday + by_weekday + by_month[month] + log_density(z[(weekdays == weekday) & (months == month)], grid)
            share = np.exp(logs - np.logaddexp.reduce(logs))
            mean = share @ grid
            deviation = np.sqrt(share @ (grid - mean) ** 2)
            mode = grid[np.argmax(logs >= logs.max() - SAME_LOG)]
            found.append((days["state"].iloc[0], weekday, month, mean, deviation if deviation >= SMALLEST_DEVIATION else 0.0, mode))
    return pd.DataFrame(found, columns=columns)


def build_seasonal_posterior(trend: DataFrame) -> DataFrame:
    """Seasons of every state; ``trend`` holds at most a year of days per state, so a state fits one task."""
    days = trend.filter("state is not null").select(
        "state", iso_weekday("date").cast("int").alias("weekday"), F.month("date").alias("month"), "y", "z")
    return days.groupBy("state").applyInPandas(
        state_seasons, "state string, weekday int, month int, mean double, deviation double, mode double")
