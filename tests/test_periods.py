"""Periods of steady sentiment: exact splits, planted shifts and false alarms."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tidings.operators.periods import period_ends, steady_periods
from tidings.plans import analytics, articles


def _cheapest(days: list[list[float]]) -> list[int]:
    """Try every split of the days; returns the period ends."""
    values = [v for day in days for v in day]
    penalty = 2 * np.var(values) * math.log(len(values))
    found = []
    for size in range(len(days)):
        for cuts in itertools.combinations(range(1, len(days)), size):
            ends = [*cuts, len(days)]
            periods = [[v for day in days[a:b] for v in day] for a, b in zip([0, *cuts], ends)]
            found.append((sum(np.var(p) * len(p) for p in periods) + size * penalty, size, ends))
    least = min(cost for cost, _, _ in found)
    return min((size, ends) for cost, size, ends in found if cost <= least + 1e-9)[1]


def test_periods_equal_trying_every_split(spark):
    rng = np.random.default_rng(5)
    start = dt.date(2024, 1, 1)
    series = {}
    for name in range(30):
        levels = np.repeat(rng.choice([-0.5, 0.0, 0.5], 3), [3, 3, 3])
        series[f"s{name}"] = [list(np.round(level + rng.normal(0, 0.1, rng.integers(1, 6)), 2)) for level in levels]
    series["flat"] = [[0.25]] * 9
    series["mirror"] = [[1.0] * 9, [0.0] * 9, [0.0] * 9, [1.0] * 9]
    rows = [
        (name, start + dt.timedelta(days=2 * i), float(v)) for name, days in series.items() for i, day in enumerate(days) for v in day
    ]
    table = spark.createDataFrame(rows, "source string, day date, value double")
    got = defaultdict(list)
    for r in steady_periods(table, "source", F.col("day"), "value", 1).orderBy("source", "first_day").collect():
        got[r.source].append(r)
    assert set(got) == set(series)
    for name, days in series.items():
        ends = _cheapest(days)
        assert [(r.last_day - start).days // 2 + 1 for r in got[name]] == ends
        assert sum(r.articles for r in got[name]) == sum(map(len, days))
        assert got[name][0].shift is None
        for before, after in itertools.pairwise(got[name]):
            assert abs(after.shift - (after.mean_value - before.mean_value)) < 1e-12
    assert steady_periods(table, "source", F.col("day"), "value", 10_000).count() == 0


def test_planted_shifts_are_found_and_steady_series_stay_whole():
    rng = np.random.default_rng(11)
    false_alarms, delays = 0, []
    for _ in range(300):
        weights = rng.integers(1, 8, 120).astype(float)
        noise = rng.normal(0, 0.3, 120) / np.sqrt(weights)
        penalty = 2 * 0.09 * math.log(weights.sum())
        false_alarms += len(period_ends(weights, noise, penalty)) > 1
        ends = period_ends(weights, noise + np.where(np.arange(120) >= 60, 0.3, 0.0), penalty)
        delays.append(min(abs(end - 60) for end in ends))
    assert false_alarms <= 0.05 * 300
    assert np.quantile(delays, 0.9) <= 4


def test_source_periods_cover_each_day_once(spark, sf01):
    rows = articles.article_sentiment(spark, sf01).where("ts is not null and source is not null")
    counts = {r.source: r["count"] for r in rows.groupBy("source").count().collect() if r["count"] >= 50}
    got = defaultdict(list)
    for r in analytics.source_tone_periods(spark, sf01).orderBy("source", "first_day").collect():
        got[r.source].append(r)
    assert {source: sum(r.articles for r in periods) for source, periods in got.items()} == counts
    for periods in got.values():
        assert all(a.last_day < b.first_day for a, b in itertools.pairwise(periods))
