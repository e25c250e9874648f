"""Days on which a region's daily views moved to another level."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

STRENGTH = 3.0
SEGMENT_SCHEMA = "region string, segment_start date, segment_end date, days long, mean_daily_views double"


def best_segments(x: np.ndarray, penalty: float) -> list[int]:
    """Where the segments of the cheapest split start.

    A segment costs the squared deviations from its mean plus the penalty.
    The best split up to a day follows from the best ones up to all earlier
    days.  Of equally cheap splits, one with the fewest segments is taken.
    """
    n = len(x)
    x = x - x.mean()
    sums, squares = np.concatenate([[0], x.cumsum()]), np.concatenate([[0], (x * x).cumsum()])
    cost, segments, start = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    rounding = 1e-9 * (squares[-1] + penalty)
    for end in range(1, n + 1):
        before = np.arange(end)
        deviations = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - before)
        total = cost[:end] + np.maximum(deviations, 0) + penalty
        cheap = np.flatnonzero(total <= total.min() + rounding)
        start[end] = cheap[segments[cheap].argmin()]
        cost[end], segments[end] = total[start[end]], segments[start[end]] + 1
    starts = []
    while n:
        n = int(start[n])
        starts.append(n)
    return starts[::-1]


def region_view_breaks(trending: DataFrame, strength: float = STRENGTH) -> DataFrame:
    """Segments of days with views on one level, from the trending mart's rows.

    The logarithm of daily views is split; a segment more must pay for itself
    by ``strength`` times the region's usual change from day to day, times the
    logarithm of its days.  A region has one row per day, so it fits a task.
    """

    def split(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("trending_date_parsed", ignore_index=True)
        x = np.log1p(days["total_views"].clip(lower=0).to_numpy(float))
        penalty = strength * math.log(len(x)) * float(np.mean(np.diff(x) ** 2)) if len(x) > 1 else 0.0
        starts = best_segments(x, penalty)
        parts = [days[at:end] for at, end in zip(starts, [*starts[1:], len(days)])]
        return pd.DataFrame({
            "region": days["region"][0],
            "segment_start": [part["trending_date_parsed"].iloc[0] for part in parts],
            "segment_end": [part["trending_date_parsed"].iloc[-1] for part in parts],
            "days": [len(part) for part in parts],
            "mean_daily_views": [part["total_views"].mean() for part in parts],
        })

    return trending.select("region", "trending_date_parsed", "total_views").groupBy("region").applyInPandas(split, SEGMENT_SCHEMA)
