"""Jobs without a SQL statement, checked against brute force on the same rows."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidings.plans import articles, features, ingest


@pytest.fixture(scope="module")
def data(sf01):
    return sf01


def _rank_ok(values, reported, q):
    values = sorted(values)
    n = len(values)
    ranks = [i for i, v in enumerate(values, start=1) if v == reported]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_ingest_lag_quantiles_within_rank_error(spark, data):
    rows = ingest._accepted_with_lag(spark, data).withColumn("day", F.to_date("timestamp")).collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.day, []).append(r.lag_s)
    for r in ingest.approx_ingest_lag_quantiles(spark, data).collect():
        assert r.messages == len(by_day[r.day])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(by_day[r.day], v, q)


def _two_theme_docs(spark, n=120, length=40, seed=3):
    """Made-up articles drawn from two disjoint vocabularies."""
    import random

    rng = random.Random(seed)
    themes = {0: [f"sea{i}" for i in range(15)], 1: [f"hill{i}" for i in range(15)]}
    rows = [(f"d{i:03d}", i % 2, [rng.choice(themes[i % 2]) for _ in range(length)]) for i in range(n)]
    return spark.createDataFrame(rows, "object_key string, theme int, words array<string>"), themes
