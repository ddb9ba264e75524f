"""Clusters against k-means in plain Python integers, and the bounds against all distances."""

from __future__ import annotations

import hashlib
from fractions import Fraction
from math import floor

import numpy as np
import pytest

from tidings.llm import jobs
from tidings.llm.clustering import Bounds, cluster_vectors, squared_distances


def plain_kmeans(rows, clusters, rounds):
    """``rows`` are (vec_id, whole-number components); returns labels, distances and centroids."""
    order = sorted(rows, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    label = lambda v: min(range(len(centroids)), key=lambda c: (distance(v, centroids[c]), c))
    for _ in range(rounds):
        members = {}
        for _, v in rows:
            members.setdefault(label(v), []).append(v)
        for c, own in members.items():
            centroids[c] = [floor(Fraction(sum(x), len(own))) for x in zip(*own)]
    return [(k, label(v), distance(v, centroids[label(v)])) for k, v in rows], centroids


def scaled(vector):
    return [floor(1024 * Fraction(x)) for x in vector]


@pytest.mark.parametrize("clusters, rounds", [(8, 10), (3, 4), (1, 2), (500, 2)])
def test_clusters_equal_plain_kmeans(spark, clusters, rounds):
    draw = np.random.default_rng(clusters)
    good = [(c + draw.normal(size=5) / 3).tolist() for c in draw.normal(size=(9, 5)) for _ in range(30)]
    good += [good[0]] * 12 + [[0.0] * 5, [-0.0] * 5, [0.00048828125] * 5]
    odd = [None, [], [1.0] * 4, [1.0] * 6, [float("nan")] * 5, [float("inf")] + [1.0] * 4, [None] + [1.0] * 4]
    rows = [(k if k != 7 else None, v) for k, v in enumerate(good)] + [(1, good[3]), (1, good[3])]
    data = [(k, v, 5) for k, v in rows + list(enumerate(odd, 1000))]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>, cluster int").repartition(5)
    labelled, centroids = cluster_vectors(vectors, 5, clusters, rounds)
    expected, ends = plain_kmeans([(k, scaled(v)) for k, v in rows], clusters, rounds)
    assert centroids == ends
    assert sorted(map(str, map(tuple, labelled.collect()))) == sorted(map(str, expected))


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    labelled, centroids = cluster_vectors(empty, 64)
    assert (labelled.columns, labelled.count(), centroids) == (["vec_id", "cluster", "distance"], 0, [])
    huge = spark.createDataFrame([(1, [1e300, 0.0])], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="no exact 64-bit distance"):
        cluster_vectors(huge, 2)


def test_bounds_never_hide_a_nearer_centroid_and_spare_distances():
    draw = np.random.default_rng(5)
    home = draw.integers(-2000, 2000, size=(12, 6))
    points = (home[:, None] + draw.integers(-150, 150, size=(12, 50, 6))).reshape(-1, 6)
    history = [home + draw.integers(-300, 300, size=home.shape)]
    state = tuple(np.full(len(points), v, dtype=t) for v, t in ((0, np.int32), (-1, np.int32), (0, float), (0, float)))
    measured = []
    for step in range(12):
        state, again = Bounds(history).update(points, state)
        assert (state[0] == squared_distances(points, history[-1]).argmin(axis=1)).all()
        measured.append(len(again))
        # The centroids circle around: their steps add up, their displacement doesn't.
        history.append(home + np.round(60 * np.array([np.cos(step), np.sin(step), 0, 0, 0, 0])).astype(int))
    assert measured[0] == len(points) and sum(measured[2:]) < len(points)


def test_report_on_a_folder_of_tables(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    vectors = [(r.vec_id, scaled(r.embedding)) for r in rows if r.embedding]
    expected, centroids = plain_kmeans(vectors, 8, 10)
    got = {r.vec_id: tuple(r)[1:] for r in jobs.cluster_embeddings(spark, sf001).collect()}
    total = sum(d for *_, d in expected)
    for vec_id, cluster, distance in expected:
        own = sum(d for _, c, d in expected if c == cluster)
        digest = hashlib.sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest()
        assert got[vec_id] == (cluster, distance, own, total, digest)
    assert len(got) == len(expected)
