"""K-means in exact integer arithmetic, with bounds that spare most distances.

Every vector keeps its distance to its own centroid and to the next nearest one, as
of the round in which they were last measured. The centroids of all rounds are kept,
too. Since that round a centroid has moved by the norm of its total displacement, which
is often far less than the sum of its steps. While the loosened bounds still tell the two
apart, the vector stays where it is; otherwise all its distances are measured again.

Bounds stay right however old they are, so a round usually only reads the vectors and
returns sums per centroid. The vectors are stored anew, with fresh bounds, when a round
had to measure more than ``RENEW_SHARE`` of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.operators.components import stored, work_tables

SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
RENEW_SHARE = 0.5
ROUNDING = 1e-9  # relative safety margin of the bounds, far above their rounding errors
STATE = "cluster int, measured int, own double, next double"


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` components, none of them null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & finite, F.lit(False))


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """``floor(SCALE * x)``; raises where exact distances would not fit 64 bits."""
    scaled = np.floor(vectors.astype(np.float64) * SCALE)
    limit = min(2**30, int((2**60 / max(1, vectors.shape[-1])) ** 0.5))
    if scaled.size and np.abs(scaled).max() > limit:
        raise ValueError(f"a vector component beyond {limit / SCALE:g} has no exact 64-bit distance")
    return scaled.astype(np.int64)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every centroid."""
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(axis=1)


class Bounds:
    """Which vectors may have a new nearest centroid, given the centroids of all rounds."""

    def __init__(self, history: list[np.ndarray]):
        self.now, self.centroids = len(history) - 1, history[-1]
        # How far each centroid has moved in all since each round.
        moved = np.array([np.linalg.norm((self.centroids - then).astype(np.float64), axis=1) for then in history])
        self.moved = moved
        self.farthest = moved.argmax(axis=1)
        self.most = moved.max(axis=1)
        self.second = np.sort(moved, axis=1)[:, -2] if moved.shape[1] > 1 else np.zeros(len(history))

    def update(self, points: np.ndarray, state: tuple[np.ndarray, ...]) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
        """The state of each vector in this round, and which ones were measured again."""
        cluster, measured, own, following = (s.copy() for s in state)
        known = measured >= 0
        others = np.where(self.farthest[measured] == cluster, self.second[measured], self.most[measured])
        upper = (own + self.moved[measured, cluster]) * (1 + ROUNDING)
        lower = following * (1 - ROUNDING) - others * (1 + ROUNDING)
        again = np.flatnonzero(~known | ~(upper < lower))
        distances = squared_distances(points[again], self.centroids)
        cluster[again] = distances.argmin(axis=1)  # the smaller number wins a tie
        measured[again] = self.now
        nearest = np.sqrt(np.partition(distances, min(1, distances.shape[1] - 1), axis=1)[:, :2].astype(np.float64))
        own[again] = nearest[:, 0]
        following[again] = nearest[:, 1] if nearest.shape[1] > 1 else np.inf
        return (cluster, measured, own, following), again


def _points(batch: pa.RecordBatch, size: int) -> np.ndarray:
    values = b"".join(batch.column("point").to_pylist())
    return np.frombuffer(values, dtype="<i4").reshape(-1, size).astype(np.int64)


def _state(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    return tuple(batch.column(c).to_numpy() for c in ("cluster", "measured", "own", "next"))


def _packed(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors as packed integers that no round has measured yet."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = whole_numbers(batch.column("embedding").flatten().to_numpy().reshape(-1, size))
            n, data = len(numbers), numbers.astype("<i4").tobytes()
            points = pa.array([data[4 * size * k : 4 * size * (k + 1)] for k in range(n)], type=pa.binary())
            nothing = [pa.array(np.full(n, v, dtype=t)) for v, t in ((0, np.int32), (-1, np.int32), (0, float), (0, float))]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), points, *nothing], ["vec_id", "point", "cluster", "measured", "own", "next"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(pack, f"vec_id {id_type}, point binary, {STATE}")


def _renewed(points: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """Every vector with the state of this round."""

    def renew(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Bounds(history)
        for batch in batches:
            state, _ = bounds.update(_points(batch, history[0].shape[1]), _state(batch))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("point"), *map(pa.array, state)], batch.schema.names)

    return points.mapInArrow(renew, points.schema)


def _sums(points: DataFrame, history: list[np.ndarray]) -> tuple[np.ndarray, list[int], int]:
    """Component sums and vectors of each cluster, and how many vectors were measured.

    Each task returns one row per cluster; only their totals reach the driver.
    """
    k, size = history[0].shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds, sums = Bounds(history), np.zeros((k, size + 2), dtype=np.int64)
        for batch in batches:
            vectors = _points(batch, size)
            state, again = bounds.update(vectors, _state(batch))
            order = np.argsort(state[0], kind="stable")
            present, first = np.unique(state[0][order], return_index=True)
            if len(order):
                sums[present, :size] += np.add.reduceat(vectors[order], first, axis=0)
            sums[:, size] += np.bincount(state[0], minlength=k)
            sums[0, size + 1] += len(again)
        clusters = np.repeat(np.arange(k, dtype=np.int32), size + 2)
        places = np.tile(np.arange(size + 2, dtype=np.int32), k)
        yield pa.RecordBatch.from_arrays([pa.array(clusters), pa.array(places), pa.array(sums.ravel())], ["cluster", "place", "value"])

    total = np.zeros((k, size + 2), dtype=object)
    parts = points.mapInArrow(add, "cluster int, place int, value long")
    for cluster, place, value in parts.groupBy("cluster", "place").agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect():
        total[cluster, place] = int(value)
    return total[:, :size], total[:, size].tolist(), total[0, size + 1]


def _labelled(points: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``vec_id``, ``cluster`` and exact squared ``distance`` of every vector."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Bounds(history)
        for batch in batches:
            vectors = _points(batch, history[0].shape[1])
            (cluster, *_), _ = bounds.update(vectors, _state(batch))
            distance = ((vectors - history[-1][cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])

    id_type = points.schema["vec_id"].dataType.simpleString()
    return points.mapInArrow(label, f"vec_id {id_type}, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame, size: int, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: str = "3"
) -> tuple[DataFrame, list[list[int]]]:
    """Cluster ``vectors(vec_id, embedding)`` by k-means.

    Returns ``(vec_id, cluster, distance)``, a stored table, and the centroids. Components
    count as ``floor(1024 * x)``. Vectors of another size than ``size``, null vectors and
    those with a null, NaN or infinite component are left out; other columns don't matter.
    Repeated rows all count. The first centroids are the vectors with the smallest SHA-256
    of ``seed:vec_id``, a null ``vec_id`` last; with fewer vectors than ``clusters`` there are
    fewer centroids. A centroid is the floor of its vectors' mean; one without vectors stays.
    Ties go to the centroid with the smaller number. Components too large for exact distances
    raise an error.
    """
    kept = vectors.select("vec_id", "embedding").where(usable(F.col("embedding"), size))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = kept.orderBy(order.asc_nulls_last(), "embedding").limit(clusters).select("embedding").collect()
    history = [whole_numbers(np.array([r.embedding for r in starts], dtype=np.float64).reshape(-1, size))]
    if not starts:
        return vectors.sparkSession.createDataFrame([], _labelled(_packed(kept, size), history).schema), []
    with ExitStack() as tables:

        def keep(table: DataFrame) -> DataFrame:
            """Store the vectors anew, then delete the table that they come from."""
            former = tables.pop_all()
            with former:
                return tables.enter_context(work_tables(vectors.sparkSession))(table, "vectors")

        points = keep(_renewed(_packed(kept, size), history))
        for _ in range(rounds):
            sums, counts, measured = _sums(points, history)
            if measured > RENEW_SHARE * sum(counts):
                points = keep(_renewed(points, history))
            means = [[s // n for s in row] if n else old for row, n, old in zip(sums.tolist(), counts, history[-1].tolist())]
            history.append(np.array(means, dtype=np.int64))
        labelled = stored(_labelled(points, history), "clusters")
    return labelled, history[-1].tolist()
