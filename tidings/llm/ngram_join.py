"""Near-duplicate documents: a Jaccard similarity join over word n-grams.

Candidates come from chosen paths: in every run a document's shingle set is put
into a bucket by a token sampled from it, so that two sets share the bucket with
the probability of their similarity. Buckets that stay large are split again by
the next sampled token, small ones are compared by brute force, and runs repeat
until a pair at the threshold is met with the target probability. Documents
linked by candidates are then compared exactly, block against block, so counts
and groups rest on true similarities only.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.components import local_components
from tidings.operators.components import connected_components, stored, work_tables
from tidings.llm.grouping import BLOCK_ROWS, by_group, in_blocks
from tidings.llm.text_blocks import mix64, text_blocks

WORDS = 5
SIMILARITY = 0.8
TARGET_RECALL = 0.999
LEVELS = 3  # sampled tokens that a path can have
SETS = "struct<set_id: long, n_shingles: int, sampled: array<int>, shingles: binary>"


def runs_needed(similarity: float, recall: float = TARGET_RECALL, levels: int = LEVELS) -> int:
    """Runs after which a pair at ``similarity`` met in a full path with chance ``recall``."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - min(similarity, 0.999999) ** levels)))


def _shingle_sets(texts: pa.Array, words: int, samples: int) -> pa.Array:
    """Distinct word n-grams of each text as 32-bit hashes, with sampled tokens.

    A text of fewer words is one shingle; one without words has no set (null).
    """
    seeds = mix64(np.arange(1, samples + 1, dtype=np.uint64)) | np.uint64(1)
    place = mix64(np.arange(101, 101 + words, dtype=np.uint64)) | np.uint64(1)
    ids, sizes, sampled, shingles, missing = [], [], [], [], []
    for block in text_blocks(texts):
        begin, end, first = block.words()
        word = block.hash(begin, end)
        count = np.diff(first)
        owner = np.repeat(np.arange(len(block)), count)
        at = np.flatnonzero(np.arange(len(word)) + words <= first[owner + 1]) if len(word) else np.zeros(0, np.int64)
        gram = np.zeros(len(at), dtype=np.uint64)
        for k in range(words):
            gram += word[at + k] * place[k]
        owner = owner[at]
        for n in range(1, words):
            short = np.flatnonzero(count == n)
            one = np.full(len(short), n, dtype=np.uint64)
            for k in range(n):
                one += word[first[short] + k] * place[k]
            gram, owner = np.append(gram, one), np.append(owner, short)
        token = np.unique((owner.astype(np.uint64) << np.uint64(32)) | (mix64(gram) >> np.uint64(32)))
        owner = (token >> np.uint64(32)).astype(np.int64)
        token &= np.uint64(0xFFFFFFFF)
        bounds = np.searchsorted(owner, np.arange(len(block) + 1))
        full = np.flatnonzero(np.diff(bounds))
        mixed = mix64(token + np.uint64(1))
        least = np.empty((len(full), samples), dtype=np.int32)
        if len(full):
            starts = bounds[full]
            for k, seed in enumerate(seeds):
                least[:, k] = np.minimum.reduceat((mixed * seed) >> np.uint64(32), starts).astype(np.uint32).view(np.int32)
            own = mix64(np.add.reduceat(mixed, starts) + mix64(np.diff(bounds)[full].astype(np.uint64)))
        else:
            own = np.zeros(0, dtype=np.uint64)
        raw = token.astype("<u4").tobytes()
        ids.append(own.view(np.int64))
        sizes.append(np.diff(bounds)[full].astype(np.int32))
        sampled.append(least.ravel())
        shingles += [raw[4 * bounds[k] : 4 * bounds[k + 1]] for k in full]
        missing.append(np.diff(bounds) == 0)
    if not missing:
        return pa.array([], type=_sets_type())
    # Rows without a set take a null; the others keep their order.
    empty = np.concatenate(missing)
    take = pa.array(np.where(empty, 0, np.cumsum(~empty) - 1), mask=empty)
    flat = pa.array(np.concatenate(sampled))
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, samples, dtype=np.int32)), flat)
    fields = [pa.array(np.concatenate(ids)), pa.array(np.concatenate(sizes)), lists, pa.array(shingles, type=pa.binary())]
    return pa.StructArray.from_arrays(fields, fields=list(_sets_type())).take(take)


def _sets_type() -> pa.StructType:
    return pa.struct(
        [("set_id", pa.int64()), ("n_shingles", pa.int32()), ("sampled", pa.list_(pa.int32())), ("shingles", pa.binary())]
    )


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _candidate_links(samples: int, least_equal: int):
    """Link the sets of each bucket whose sampled tokens agree often enough."""

    def links(table: pa.Table) -> Iterator[pa.RecordBatch]:
        bucket = table["bucket"].to_numpy()
        own = table["set_id"].to_numpy()
        sampled = _matrix(table["sampled"], samples)
        a, b = [], []
        rows = np.arange(len(bucket))
        step = 1
        while True:
            rows = rows[rows + step < len(bucket)]
            rows = rows[bucket[rows] == bucket[rows + step]]
            if not len(rows):
                break
            alike = np.concatenate(
                [(sampled[r] == sampled[r + step]).sum(axis=1) >= least_equal for r in np.array_split(rows, len(rows) // 50_000 + 1)]
            )
            a.append(rows[alike])
            b.append(rows[alike] + step)
            step += 1
        if a:
            root = local_components(np.concatenate(a), np.concatenate(b), len(bucket))
            moved = np.flatnonzero(root != np.arange(len(bucket)))
            yield pa.RecordBatch.from_arrays([pa.array(own[moved]), pa.array(own[root[moved]])], ["a", "b"])

    return lambda batches: by_group(batches, ["bucket"], links)


def _exact_links(similarity: float):
    """Exact similarities of all pairs of sets in a group of one or two blocks."""

    def one_group(ids, copies, block, shingles):
        n = len(ids)
        size = np.array([len(s) for s in shingles])
        token = np.concatenate(shingles)
        _, token = np.unique(token, return_inverse=True)
        row = np.repeat(np.arange(n), size)
        common = np.zeros((n, n), dtype=np.float32)
        width = max(1, (1 << 22) // n)  # columns of the incidence matrix at a time
        order = np.argsort(token, kind="stable")
        token, row = token[order], row[order]
        cuts = np.searchsorted(token, np.arange(0, token[-1] + 1 + width, width))
        for k, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
            holds = np.zeros((n, min(width, token[-1] + 1 - k * width)), dtype=np.float32)
            holds[row[lo:hi], token[lo:hi] - k * width] = 1
            common += holds @ holds.T
        alike = common >= similarity * (size[:, None] + size[None, :] - common) - 1e-3
        np.fill_diagonal(alike, False)
        if block[0] != block.max() or block[0] != block.min():
            alike &= block[:, None] != block[None, :]  # pairs of one block are counted in its own group
        a, b = np.nonzero(alike)
        return alike @ copies, local_components(a, b, n)

    def links(table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = np.stack([table[k].to_numpy() for k in ("component", "low", "high")])
        starts = np.append(0, np.flatnonzero(np.any(keys[:, 1:] != keys[:, :-1], axis=0)) + 1)
        ids, copies, block = (table[k].to_numpy() for k in ("set_id", "copies", "block"))
        counts, roots = np.zeros(len(ids), dtype=np.int64), ids.copy()
        shingles = table["shingles"]
        for lo, hi in zip(starts, np.append(starts[1:], len(ids))):
            if hi - lo > 1:
                sets = [np.frombuffer(s, dtype="<u4") for s in shingles.slice(lo, hi - lo).to_pylist()]
                counts[lo:hi], root = one_group(ids[lo:hi], copies[lo:hi], block[lo:hi], sets)
                roots[lo:hi] = ids[lo:hi][root]
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts), pa.array(roots)], ["set_id", "links", "root"])

    return lambda batches: by_group(batches, ["component", "low", "high"], links)


def _candidates(sets: DataFrame, similarity: float, runs: int, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Links between sets that met in a bucket and whose sampled tokens agree."""
    samples = runs * LEVELS
    tokens = F.transform(
        F.sequence(F.lit(0), F.lit(runs - 1)),
        lambda r: F.struct(r.alias("run"), F.slice("sampled", r * LEVELS + 1, LEVELS).alias("tokens")),
    )
    rows = sets.select("set_id", F.explode(tokens).alias("r")).select(
        "set_id", F.xxhash64(F.lit("root"), "r.run").alias("bucket"), "r.tokens"
    )
    small = None
    for level in range(LEVELS):
        rows = rows.withColumn("bucket", F.xxhash64("bucket", F.element_at("tokens", level + 1)))
        sizes = rows.groupBy("bucket").agg(F.count("*").alias("rows")).where("rows > 1")
        rows = keep(rows.join(sizes, "bucket"), f"paths-{level}")
        # The last level keeps its large buckets; they are dealt out in blocks.
        done = rows if level == LEVELS - 1 else rows.where(F.col("rows") <= BLOCK_ROWS)
        done = done.select("set_id", "bucket", "rows")
        small = done if small is None else small.union(done)
        rows = rows.where(F.col("rows") > BLOCK_ROWS).drop("rows")
    dealt = in_blocks(small, "bucket", "rows", "set_id")
    bucket = F.when(F.col("rows") > BLOCK_ROWS, F.xxhash64("bucket", "low", "high")).otherwise(F.col("bucket"))
    dealt = dealt.select("set_id", bucket.alias("bucket")).join(sets.select("set_id", "sampled"), "set_id")
    # Five standard deviations below the expected agreement of a pair at the threshold.
    least = math.floor(samples * similarity - 5 * math.sqrt(samples * similarity * (1 - similarity)))
    ordered = dealt.repartition("bucket").sortWithinPartitions("bucket", "set_id")
    return ordered.mapInArrow(_candidate_links(samples, max(1, least)), "a long, b long")


def similar_documents(
    docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS, recall: float = TARGET_RECALL
) -> DataFrame:
    """Group documents whose word n-gram sets have at least ``similarity``.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored. Returns
    one row per input row: ``doc_id``, ``text_hash`` (``xxhash64`` of the text),
    ``set_id`` (documents with the same shingles share it), ``n_links`` (other
    documents linked directly, copies included), ``component_id`` (smallest
    ``doc_id`` reachable by links) and ``kept`` (true for that document). Texts
    without words, null included, link with nothing. Rows that repeat a ``doc_id``
    count as separate documents; if they are in one group, ``kept`` is true for
    one text only. A null ``doc_id`` comes after all others.
    """
    with work_tables(docs.sparkSession) as keep:
        return stored(_grouped(docs, similarity, words, runs_needed(similarity, recall), keep), "near-duplicates")


def _grouped(
    docs: DataFrame, similarity: float, words: int, runs: int, keep: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:

    @F.arrow_udf(SETS)
    def shingled(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield _shingle_sets(batch, words, runs * LEVELS)

    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), shingled("text").alias("s"))
    every = keep(hashed.select("doc_id", "text_hash", "s.*"), "shingle-sets")
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    classes = keep(
        every.where("set_id is not null").groupBy("set_id").agg(F.count("*").alias("copies"), F.min(own).alias("first")),
        "shingle-classes",
    )
    one_each = [
        F.col("s.set_id") == F.col("c.set_id"),
        F.col("s.text_hash") == F.col("c.first.text_hash"),
        F.col("s.doc_id").eqNullSafe(F.col("c.first.doc_id")),
    ]
    sampled = every.alias("s").join(classes.alias("c"), one_each).select("s.set_id", "sampled").dropDuplicates(["set_id"])
    near = connected_components(_candidates(keep(sampled, "sampled-tokens"), similarity, runs, keep))

    sizes = near.groupBy("component").agg(F.count("*").alias("rows"))
    members = near.join(sizes, "component").withColumnRenamed("node", "set_id").join(classes, "set_id")
    full = every.alias("s").join(members.alias("c"), one_each).select("c.*", "shingles").dropDuplicates(["set_id"])
    dealt = in_blocks(full, "component", "rows", "set_id")
    ordered = dealt.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high", "set_id")
    exact = keep(
        ordered.select("component", "low", "high", "block", "set_id", "copies", "shingles").mapInArrow(
            _exact_links(similarity), "set_id long, links long, root long"
        ),
        "exact-links",
    )
    groups = connected_components(exact.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    links = exact.groupBy("set_id").agg(F.sum("links").alias("links"))
    known = classes.join(links, "set_id", "left").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    known = known.withColumn("component", F.coalesce("component", "set_id"))
    leaders = known.groupBy("component").agg(F.min("first").alias("leader"))
    known = known.join(leaders, "component").select("set_id", "copies", "links", "leader")
    return every.select("doc_id", "text_hash", "set_id").join(known, "set_id", "left").select(
        "doc_id",
        "text_hash",
        "set_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
        (F.col("leader").isNull() | (F.col("leader") == own)).alias("kept"),
    )
