"""Days on which a state's daily revenue moved to a lasting new level."""

from __future__ import annotations

import datetime as dt
import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The functions of this module travel to the executors with their code, so that the library
# need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIRST_DAY, LAST_DAY = dt.date(2020, 1, 1), dt.date(2024, 12, 31)
MIN_DAYS = 28
CHANGES = "state string, change_date date, mean_before double, mean_after double"


def best_cuts(series: np.ndarray, min_length: int, penalty: float) -> tuple[int, ...]:
    """First positions of all runs after the first, for the cheapest cut of ``series`` into runs of ``min_length`` or more.

    The cost is the squared distance of each value from the mean of its run, plus ``penalty``
    for every run after the first. Of equally cheap cuts, fewer runs win, then earlier ones.
    """
    n = len(series)
    # Distances from the first value keep constant series free of rounding errors.
    shifted = series - series[0]
    sums, squares = np.append(0, shifted.cumsum()), np.append(0, (shifted**2).cumsum())
    cost = np.full(n + 1, np.inf)
    cost[0], cuts = -penalty, {0: ()}
    for end in range(min_length, n + 1):
        starts = np.arange(0, end - min_length + 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        totals = cost[starts] + np.maximum(spread, 0) + penalty
        cost[end] = totals.min()
        tied = np.flatnonzero(totals <= cost[end] + 1e-12 * max(squares[end], 1e-300))
        cuts[end] = min(
            ((*cuts[start], start) if start else () for start in tied.tolist() if start in cuts), key=lambda found: (len(found), found)
        )
    return cuts.get(n, ())


def revenue_change_points(sales: DataFrame, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY) -> DataFrame:
    """Where each state's daily net revenue changed its level, with the mean of the runs before and after.

    A state's days are cut into runs of 28 days or more that fit their means best. Each further
    run has to pay three times the day-to-day variance times the log of the number of days.
    Days without sales count as 0. A state is one series of a fixed number of days, so it
    fits a task whatever the number of its lines.
    """
    n_days = (last_day - first_day).days + 1
    daily = (
        sales.where(F.col("state").isNotNull() & F.col("order_date").between(first_day, last_day))
        .groupBy("state", F.datediff("order_date", F.lit(first_day)).alias("day"))
        .agg(F.coalesce(F.sum("net_revenue"), F.lit(0)).cast("double").alias("revenue"))
    )

    def changes(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(n_days)
        series[rows["day"]] = rows["revenue"]
        penalty = 3 * np.mean(np.diff(series) ** 2) / 2 * math.log(n_days)
        cuts = best_cuts(series, MIN_DAYS, penalty)
        means = [run.mean() for run in np.split(series, cuts)]
        days = pd.Series([first_day + dt.timedelta(days=cut) for cut in cuts], dtype=object)
        return pd.DataFrame({"state": key[0], "change_date": days, "mean_before": means[:-1], "mean_after": means[1:]})

    return daily.groupBy("state").applyInPandas(changes, CHANGES)
