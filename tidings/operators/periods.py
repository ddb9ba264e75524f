"""Split a daily series into periods of steady level.

The split with the least squared deviation from the period means is found
exactly, by dynamic programming over the days of one series. Spark first reduces
the rows to one per series and day, so a task holds a calendar of days, however
many rows a series has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIE = 1e-9  # costs this close count as equal
PERIODS = "first_day date, last_day date, articles long, mean_value double, shift double"


def period_ends(weights: np.ndarray, means: np.ndarray, penalty: float) -> list[int]:
    """The end (exclusive) of each period of the cheapest split.

    A split costs its squared deviations plus ``penalty`` for each period after
    the first. Of equal splits the one with the fewest periods wins, then the one
    whose first differing period ends earlier.
    """
    days = len(means)
    centred = means - np.average(means, weights=weights)
    count, total, square = (
        np.concatenate([[0.0], np.cumsum(weights * centred**power)]) for power in (0, 1, 2)
    )
    cost, periods, end = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days, int)
    later = np.full(days + 1, penalty)
    later[days] = 0.0
    for start in range(days - 1, -1, -1):
        stop = slice(start + 1, days + 1)
        deviation = square[stop] - square[start] - (total[stop] - total[start]) ** 2 / (count[stop] - count[start])
        costs = deviation + later[stop] + cost[stop]
        fewest = np.where(costs <= costs.min() + TIE, periods[stop], days)
        best = int(fewest.argmin())
        cost[start], periods[start], end[start] = costs[best], fewest[best] + 1, start + 1 + best
    ends = [int(end[0])]
    while ends[-1] < days:
        ends.append(int(end[ends[-1]]))
    return ends


def steady_periods(rows: DataFrame, series: str, day: Column, value: str, min_rows: int) -> DataFrame:
    """Per series with at least ``min_rows`` rows: its periods of steady ``value``.

    Each further period costs ``2 * variance * ln(rows)``, so that noise alone
    rarely starts one. Rows must have a series, a day and a value.
    """
    daily = rows.groupBy(series, day.alias("day")).agg(
        F.count(F.lit(1)).alias("articles"), F.avg(value).alias("mean"), F.var_pop(value).alias("variance")
    )

    def split(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        weights, means = days["articles"].to_numpy(float), days["mean"].to_numpy(float)
        if weights.sum() < min_rows:
            return pd.DataFrame(columns=[series, "first_day", "last_day", "articles", "mean_value", "shift"])
        spread = days["variance"].to_numpy(float) + (means - np.average(means, weights=weights)) ** 2
        ends = period_ends(weights, means, 2 * np.average(spread, weights=weights) * np.log(weights.sum()))
        starts = [0, *ends[:-1]]
        articles = np.add.reduceat(weights, starts)
        level = np.add.reduceat(weights * means, starts) / articles
        return pd.DataFrame(
            {
                series: days[series].iloc[0],
                "first_day": days["day"].iloc[starts].to_list(),
                "last_day": days["day"].iloc[[end - 1 for end in ends]].to_list(),
                "articles": articles.astype("int64"),
                "mean_value": level,
                "shift": [None, *np.diff(level)],
            }
        )

    return daily.groupBy(series).applyInPandas(split, f"{series} string, {PERIODS}")
