"""Deal documents into shards of equal bytes with a k-d tree.

The tree splits the corpus again and again at the weighted median along the
dimension in which a node is widest, until each leaf holds the target bytes. So
a shard gathers documents that are alike in the given dimensions. Medians are
found on the cluster by radix selection: each step sums the bytes of 4,096 ranges
per node and descends into the range that holds the median. The driver sees one
row per node, never a document.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.operators.components import stored

DIGIT = 12  # bits per selection step
POSITION_BITS = 20  # resolution of a dimension within a node
TOLERANCE = 0.001  # of a shard's bytes: accuracy of each cut
LIGHT_GROUP = 0.01  # of a shard's bytes: a cut passes beside such a group without making up for it
MOVES = 3  # heavier groups that one cut moves aside whole


def text_dimensions(text: Column) -> list[Column]:
    """Length, script and word length of a text, each as one number."""
    size = F.octet_length(text)
    return [
        F.log2(size + F.lit(1.0)),
        F.try_divide(size, F.char_length(text)),
        F.try_divide(size, size - F.octet_length(F.replace(text, F.lit(" "), F.lit(""))) + 1) ** 0.5,
    ]


def _at(values, node: Column) -> Column:
    return F.element_at(F.lit(np.asarray(values)), node + 1)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once. The planner would otherwise
    copy a level's whole expression into each of its uses in the next level."""
    return F.element_at(F.transform(F.array(value), body), 1)


@dataclass
class Level:
    """One level of the tree: per node its dimension with range, and the cut."""

    dimension: np.ndarray
    low: np.ndarray
    width: np.ndarray
    cut: np.ndarray  # of the first key: position along the dimension, then text hash
    tie: np.ndarray  # of the second key: a hash of the document's id
    moved: list[np.ndarray] = field(default_factory=list)  # first keys of groups that go left whole, -1 for none

    def first_key(self, node: Column) -> Column:
        value = F.element_at("_x", _at(self.dimension, node).cast("int") + 1)
        share = (value - _at(self.low, node)) / _at(self.width, node)
        position = F.floor(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)) * (2**POSITION_BITS - 1))
        return F.shiftleft(position, 5 * DIGIT - POSITION_BITS) + F.shiftrightunsigned("_text_hash", 64 - 5 * DIGIT + POSITION_BITS)

    def child(self, node: Column) -> Column:
        def side(key: Column) -> Column:
            cut = _at(self.cut, node)
            right = (key > cut) | ((key == cut) & (F.col("_k2") >= _at(self.tie, node)))
            return right & self.stays(key, node)

        return node * 2 + _let(self.first_key(node), side).cast("int")

    def stays(self, key: Column, node: Column) -> Column:
        """Whether the cut decides the row's side: its group was not moved."""
        return reduce(lambda found, keys: found & (key != _at(keys, node)), self.moved, F.lit(True))

    def descend(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_node", _let(F.col("_node"), self.child))


def _keyed(docs: DataFrame, dimensions: list[Column]) -> DataFrame:
    """Add the columns that decide a row's way through the tree."""
    return docs.select(
        "*",
        F.lit(0).alias("_node"),
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("_size"),
        F.array(*[F.coalesce(F.nanvl(d.cast("double"), F.lit(0.0)), F.lit(0.0)) for d in dimensions]).alias("_x"),
        F.xxhash64("text").alias("_text_hash"),
        F.shiftrightunsigned(F.xxhash64(F.lit("tie"), "doc_id"), 64 - 5 * DIGIT).alias("_k2"),
    )


def _cut_level(rows: DataFrame, leaves: list[int], spread: np.ndarray, target: float) -> Level:
    """Find every node's widest dimension and its weighted median.

    Where the median falls into a larger group of equal texts, the whole group goes
    left and the median of the other rows is sought again, so that the bytes stay
    equal. A group that outweighs the left side is split by document ids, and so is
    one that the median meets after ``MOVES`` others.
    """
    n, dims = len(leaves), len(spread)
    ends = [f(F.element_at("_x", d + 1)) for d in range(dims) for f in (F.min, F.max)]
    size, low, high = np.zeros(n), np.zeros((n, dims)), np.zeros((n, dims))
    for node, total, *found in rows.groupBy("_node").agg(F.sum("_size"), *ends).toLocalIterator():
        size[node], low[node], high[node] = total, found[0::2], found[1::2]
    dimension = np.argmax((high - low) / np.where(spread > 0, spread, 1), axis=1)
    nodes = np.arange(n)
    width = (high - low)[nodes, dimension]
    level = Level(dimension, low[nodes, dimension], np.where(width > 0, width, 1.0), np.zeros(n, np.int64), np.zeros(n, np.int64))
    left = np.array([k - k // 2 for k in leaves])
    room = size * left / np.array(leaves)  # bytes that the left side still takes
    level.cut[np.array(leaves) == 1] = 1 << 61  # a finished leaf moves on whole
    keyed = rows.select("_node", "_size", level.first_key(F.col("_node")).alias("_k1"), "_k2")
    seeking, split = (np.array(leaves) > 1) & (size > 0), np.zeros(n, bool)
    inner = np.zeros(n)
    while seeking.any():
        others = keyed.where(level.stays(F.col("_k1"), F.col("_node")))
        met = _select(others, "_k1", seeking, room, level.cut, target)
        seeking, moved = np.zeros(n, bool), np.full(n, -1)
        for node, (key, held, need, documents) in met.items():
            if held <= LIGHT_GROUP * target or documents == 1:
                level.cut[node] = key + (need > held / 2)
            elif held <= room[node] and len(level.moved) < MOVES:
                moved[node] = key
                room[node] -= held
                seeking[node] = room[node] > TOLERANCE * target
            else:
                level.cut[node], inner[node], split[node] = key, need, True
        if (moved >= 0).any():
            level.moved.append(moved)
    if split.any():
        group = keyed.where(F.col("_k1") == _at(level.cut, F.col("_node")))
        for node, (key, held, need, _) in _select(group, "_k2", split, inner, level.tie, target).items():
            level.tie[node] = key + (need > held / 2)
    return level


def _select(rows: DataFrame, key: str, nodes: np.ndarray, need: np.ndarray, cut: np.ndarray, target: float) -> dict:
    """Set ``cut`` where the rows below it hold the needed bytes, for the given nodes.

    Nodes in which one key's rows are too heavy for that are returned instead: the
    key, its bytes, how many of them are needed, and its number of documents.
    """
    open_, need, prefix, met = nodes.copy(), need.copy(), np.zeros(len(nodes), dtype=np.int64), {}
    for step in range(5):
        if not open_.any():
            break
        inside = _at(open_, F.col("_node")) & (F.shiftright(key, 5 * DIGIT - DIGIT * step) == _at(prefix, F.col("_node")))
        digit = F.shiftright(key, 4 * DIGIT - DIGIT * step) % (1 << DIGIT)
        sums = rows.where(inside).groupBy("_node", digit.alias("digit")).agg(F.sum("_size").alias("size"), F.count("*").alias("documents"))
        running = F.sum("size").over(Window.partitionBy("_node").orderBy("digit"))
        holds_median = (F.col("upto") >= _at(need, F.col("_node"))) & (F.col("upto") - F.col("size") < _at(need, F.col("_node")))
        for node, found, held, documents, upto in sums.withColumn("upto", running).where(holds_median).collect():
            need[node] -= upto - held
            prefix[node] = (prefix[node] << DIGIT) + found
            if held <= TOLERANCE * target:
                cut[node] = (prefix[node] + (need[node] > held / 2)) << (4 * DIGIT - DIGIT * step)
                open_[node] = False
            elif step == 4:
                met[node] = (int(prefix[node]), held, need[node], documents)
    return met


def shard_documents(
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int = 1 << 30,
    dimensions: list[Column] | None = None,
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to ``docs``.

    Shards hold near equal bytes, counting a text's UTF-8 bytes and one more; a
    null text has none. Their number is given, or follows from ``target_bytes``.
    ``dimensions`` are numeric columns, by default taken from the text; null
    counts as 0. Documents with equal texts share a shard, unless equal bytes demand
    that a group of more than a hundredth of a shard is split; then ids decide. Existing columns ``shard``
    and ``slot`` are replaced. Repeated rows keep separate slots.
    """
    docs = docs.drop("shard", "slot")
    dimensions = text_dimensions(F.col("text")) if dimensions is None else dimensions
    rows = stored(_keyed(docs, dimensions).select("_node", "_size", "_x", "_text_hash", "_k2"), "shard-keys")
    ends = [f(F.element_at("_x", d + 1)) for d in range(len(dimensions)) for f in (F.min, F.max)]
    total, *found = rows.agg(F.sum("_size"), *ends).first()
    if shards is None:
        shards = max(1, math.ceil((total or 0) / target_bytes))
    spread = np.array([b - a for a, b in zip(found[0::2], found[1::2])]) if total else np.ones(len(dimensions))
    leaves, levels = [shards], []
    while total and max(leaves) > 1:
        level = _cut_level(rows, leaves, spread, total / shards)
        levels.append(level)
        rows = level.descend(rows)
        leaves = [k for n in leaves for k in (n - n // 2, n // 2)]
    number = np.cumsum([k > 0 for k in leaves]) - 1

    def placed(keyed: DataFrame) -> DataFrame:
        parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        part = F.pmod(F.xxhash64(F.lit("part"), "_k2", "_text_hash"), F.lit(parts)).cast("int")
        return keyed.withColumn("shard", _at(number, F.col("_node")).cast("int")).withColumn("_part", part)

    # A slot is the place within one of many parts plus the rows of the parts before it.
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("_part")) - F.col("rows")
    parts = placed(rows).groupBy("shard", "_part").agg(F.count("*").alias("rows"))
    offsets = parts.select("shard", "_part", before.alias("_before"))
    out = _keyed(docs, dimensions)
    for level in levels:
        out = level.descend(out)
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_k2", "_text_hash"))
    # One small row for each shard and part, whatever the number of documents.
    out = placed(out).withColumn("_place", place).join(F.broadcast(offsets), ["shard", "_part"])
    return out.select(*[F.col(f"`{c}`") for c in docs.columns], "shard", (F.col("_before") + F.col("_place") - 1).alias("slot"))
