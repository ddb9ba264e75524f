"""Near-duplicate embeddings by spherical-cap filters.

Filter directions are the codewords of a random product code: a random rotation
cuts the space into halves, each half has many random unit vectors, and every
combination of one per half is a direction. A vector belongs to all directions
whose inner product with it exceeds a bound; because a product code's inner
products are sums over halves, those directions are listed without looking at the
others. Vectors that share a filter are compared roughly, and the groups that
result exactly, block against block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.components import local_components
from tidings.operators.components import connected_components, stored
from tidings.llm.grouping import by_group, in_blocks

SIMILARITY = 0.95
CODES = 9  # independent codes: a pair at 0.95 misses one with chance 0.28, all with 1 in 100,000
DIRECTIONS = 1024  # most unit vectors in each half of a code
FILTERS = 12  # of a vector in each code, on average
CAP = 0.5  # least cosine between a vector and its filters, up to 64 dimensions
SLACK = 0.02  # by which vectors rounded to bytes may seem less alike
SMALL_GROUP = 16


class ProductCode:
    """Random filter directions for vectors of one length."""

    def __init__(self, width: int, seed: int):
        draw = np.random.default_rng([seed, width])
        padded = width + width % 2
        self.rotation = np.linalg.qr(draw.normal(size=(padded, padded)))[0][:width]
        # In more dimensions random vectors are less alike, so caps grow; in fewer
        # dimensions fewer caps cover the sphere as densely.
        cap = min(CAP, 8 * CAP / np.sqrt(padded))
        random = draw.normal(size=200_000)
        inside = (random / np.sqrt(random**2 + draw.chisquare(padded - 1, size=200_000)) >= cap).mean()
        directions = int(min(DIRECTIONS, np.ceil(np.sqrt(FILTERS / max(inside, 1e-9)))))
        halves = draw.normal(size=(2, padded // 2, directions))
        self.halves = halves / np.linalg.norm(halves, axis=1, keepdims=True)
        self.bound = cap * np.sqrt(2)
        self.base = seed * DIRECTIONS**2

    def filters(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Numbers of all directions that exceed the bound, for each unit vector."""
        turned = vectors @ self.rotation
        middle = turned.shape[1] // 2
        first, second = turned[:, :middle] @ self.halves[0], turned[:, middle:] @ self.halves[1]
        least_first, least_second = self.bound - second.max(axis=1), self.bound - first.max(axis=1)
        found = []
        for a, b, low_a, low_b in zip(first, second, least_first, least_second):
            # Only halves that some partner lifts over the bound are combined.
            a_at, b_at = np.flatnonzero(a >= low_a), np.flatnonzero(b >= low_b)
            i, j = np.nonzero(a[a_at, None] + b[None, b_at] >= self.bound)
            found.append(self.base + a_at[i] * DIRECTIONS + b_at[j])
        return found


def _unit_vectors(column: pa.Array) -> list[np.ndarray | None]:
    """Vectors scaled to length 1 in double precision; None where that is impossible."""
    out: list[np.ndarray | None] = []
    for row in column.to_pylist():
        unit = None
        if row and None not in row:
            vector = np.array(row, dtype=np.float64)
            if np.isfinite(vector).all() and (top := np.abs(vector).max()) > 0:
                vector = vector / top  # keeps the squares in range
                unit = vector / np.linalg.norm(vector)
        out.append(unit)
    return out


def _filtered(vectors: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Unit vector, the same rounded to bytes, and filters of each vector."""
    codes: dict[int, list[ProductCode]] = {}
    for batch in vectors:
        units = _unit_vectors(batch)
        filters: list[np.ndarray | None] = [None] * len(units)
        for width in {len(u) for u in units if u is not None}:
            rows = [k for k, u in enumerate(units) if u is not None and len(u) == width]
            if width not in codes:
                codes[width] = [ProductCode(width, seed) for seed in range(CODES)]
            apart = width * CODES * DIRECTIONS**2  # vectors of different lengths never meet
            for lo in range(0, len(rows), 500):
                part = rows[lo : lo + 500]
                stacked = np.stack([units[k] for k in part])
                for k, *found in zip(part, *[code.filters(stacked) for code in codes[width]]):
                    filters[k] = np.concatenate(found) + apart
        rough = [None if u is None else np.rint(u * (127 / np.abs(u).max())).astype(np.int8).tobytes() for u in units]
        columns = [
            pa.array([None if u is None else u.tobytes() for u in units], type=pa.binary()),
            pa.array(rough, type=pa.binary()),
            pa.array(filters, type=pa.list_(pa.int64())),
        ]
        yield pa.StructArray.from_arrays(columns, names=["unit", "rough", "filters"])


def _met_in_filters(similarity: float):
    """Links between the vectors of each bucket that look alike after rounding."""

    def links(table: pa.Table) -> Iterator[pa.RecordBatch]:
        bucket, own = table["bucket"].to_numpy(), table["class_id"].to_numpy()
        raw = table["rough"].to_pylist()
        starts = np.append(0, np.flatnonzero(bucket[1:] != bucket[:-1]) + 1)
        sizes = np.diff(np.append(starts, len(bucket)))
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

        def vectors(rows) -> np.ndarray:
            values = np.frombuffer(b"".join(rows), dtype=np.int8).reshape(len(rows), -1).astype(np.float32)
            return values / np.linalg.norm(values, axis=1, keepdims=True)

        for lo, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
            unit = vectors(raw[lo : lo + size])
            i, j = np.nonzero(np.triu(unit @ unit.T >= similarity - SLACK, 1))
            a.append(lo + i)
            b.append(lo + j)
        # Small groups together: each row with the row one, two, ... places further.
        small = np.flatnonzero(np.repeat(sizes <= SMALL_GROUP, sizes))
        width = np.array([len(raw[k]) for k in small])
        for w in np.unique(width):
            rows = small[width == w]
            unit, group = vectors([raw[k] for k in rows]), bucket[rows]
            for step in range(1, SMALL_GROUP):
                at = np.flatnonzero(group[:-step] == group[step:])
                if not len(at):
                    break
                at = at[np.einsum("ij,ij->i", unit[at], unit[at + step]) >= similarity - SLACK]
                a.append(rows[at])
                b.append(rows[at + step])
        root = local_components(np.concatenate(a), np.concatenate(b), len(bucket))
        moved = np.flatnonzero(root != np.arange(len(bucket)))
        yield pa.RecordBatch.from_arrays([pa.array(own[moved]), pa.array(own[root[moved]])], ["a", "b"])

    return lambda batches: by_group(batches, ["bucket"], links)


def _links_in_groups(keys: list[str], similarity: float):
    """Exact comparison of all vectors in a group of one or two blocks."""

    def links(table: pa.Table) -> Iterator[pa.RecordBatch]:
        values = np.stack([table[k].to_numpy() for k in keys])
        starts = np.append(0, np.flatnonzero(np.any(values[:, 1:] != values[:, :-1], axis=0)) + 1)
        ids, copies, block = (table[k].to_numpy() for k in ("class_id", "copies", "block"))
        counts, roots = np.zeros(len(ids), dtype=np.int64), ids.copy()
        units = table["unit"].to_pylist()
        for lo, hi in zip(starts, np.append(starts[1:], len(ids))):
            if hi - lo < 2:
                continue
            vectors = np.frombuffer(b"".join(units[lo:hi]), dtype=np.float64).reshape(hi - lo, -1)
            alike = vectors @ vectors.T >= similarity
            np.fill_diagonal(alike, False)
            if block[lo:hi].min() != block[lo:hi].max():
                alike &= block[lo:hi, None] != block[None, lo:hi]  # pairs of one block have their own group
            counts[lo:hi] = alike @ copies[lo:hi]
            roots[lo:hi] = ids[lo:hi][local_components(*np.nonzero(alike), hi - lo)]
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts), pa.array(roots)], ["class_id", "links", "root"])

    return lambda batches: by_group(batches, keys, links)


def _candidates(single: DataFrame, similarity: float) -> DataFrame:
    """Links between vectors that share a filter and look alike."""
    hits = single.select("class_id", F.explode("filters").alias("filter"))
    shared = hits.groupBy("filter").agg(F.count("*").alias("rows")).where("rows > 1")
    dealt = in_blocks(hits.join(shared, "filter"), "filter", "rows", "class_id")
    dealt = dealt.select("class_id", F.xxhash64("filter", "low", "high").alias("bucket"))
    met = dealt.join(single.select("class_id", "rough"), "class_id")
    return met.repartition("bucket").sortWithinPartitions("bucket", "class_id").mapInArrow(_met_in_filters(similarity), "a long, b long")


def similar_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Link vectors with at least ``similarity`` as cosine in double precision.

    ``vectors`` needs ``vec_id`` and ``embedding``; further columns are ignored.
    Returns per row ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` reachable by links) and ``kept`` (true
    for that vector). Vectors that are null, empty, zero or hold a null or
    non-finite component link with nothing, nor do vectors of different lengths.
    Equal vectors are compared once and counted as often as they occur. Rows that
    repeat a ``vec_id`` count as separate vectors.
    """
    filtered = F.arrow_udf(_filtered, "struct<unit: binary, rough: binary, filters: array<long>>")
    doubles = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    found = doubles.select("vec_id", F.xxhash64("v").alias("class_id"), filtered("v").alias("f"))
    every = stored(found.select("vec_id", "class_id", "f.*"), "filtered-vectors")
    valid = every.where("unit is not null")
    classes = stored(valid.groupBy("class_id").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id")), "vector-classes")
    single = valid.join(classes, [valid.class_id == classes.class_id, valid.vec_id == classes.first_id]).select(
        classes.class_id, "copies", "unit", "rough", "filters"
    )
    single = stored(single.dropDuplicates(["class_id"]), "distinct-vectors")
    near = stored(connected_components(_candidates(single, similarity)), "near-vectors").withColumnRenamed("node", "class_id")
    sizes = near.groupBy("component").agg(F.count("*").alias("rows"))
    members = near.join(sizes, "component").join(single.select("class_id", "copies", "unit"), "class_id")
    keys = ["component", "low", "high"]
    dealt = in_blocks(members, "component", "rows", "class_id").select(*keys, "block", "class_id", "copies", "unit")
    ordered = dealt.repartition(*keys).sortWithinPartitions(*keys, "class_id")
    exact = stored(ordered.mapInArrow(_links_in_groups(keys, similarity), "class_id long, links long, root long"), "vector-links")
    groups = connected_components(exact.select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    links = exact.groupBy("class_id").agg(F.sum("links").alias("links"))
    known = classes.join(links, "class_id", "left").join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
    known = known.withColumn("component", F.coalesce("component", "class_id"))
    leaders = known.groupBy("component").agg(F.min("first_id").alias("leader"))
    known = known.join(leaders, "component").select("class_id", "copies", "links", "leader")
    own = F.when(F.col("unit").isNotNull(), F.col("class_id"))
    return every.select("vec_id", own.alias("class_id")).join(known, "class_id", "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("leader", "vec_id").alias("component_id"),
        F.coalesce(F.col("leader") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
