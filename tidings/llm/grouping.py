"""Hand groups of any size to Python tasks without gathering a large one."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 256


def in_blocks(rows: DataFrame, group: str, size: str, member: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal groups into blocks and repeat each row for every pair of blocks that
    it is part of, so that no task holds more than two blocks of a group.

    Adds ``block`` and the pair ``low`` and ``high``; ``size`` holds the group's rows.
    """
    blocks = F.greatest(F.ceil(F.col(size) / block_rows), F.lit(1))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64(F.lit("block"), member), blocks))
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    pairs = {"low": F.least("block", "_other"), "high": F.greatest("block", "_other")}
    return dealt.withColumn("_other", other).withColumns(pairs).drop("_other")


def by_group(
    batches: Iterator[pa.RecordBatch], keys: list[str], work: Callable[[pa.Table], Iterator[pa.RecordBatch]]
) -> Iterator[pa.RecordBatch]:
    """Hand sorted batches to ``work`` as tables that never cut a group of ``keys``."""
    held: list[pa.RecordBatch] = []

    def last_start(batch: pa.RecordBatch) -> int:
        at = 0
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            at = max(at, int(np.flatnonzero(values != values[-1])[-1]) + 1 if np.any(values != values[-1]) else 0)
        return at

    def same(a: pa.RecordBatch, b: pa.RecordBatch) -> bool:
        return all(a.column(k)[-1] == b.column(k)[0] for k in keys)

    for batch in batches:
        if not batch.num_rows:
            continue
        at = last_start(batch)
        if at or (held and not same(held[-1], batch)):
            done = held + ([batch.slice(0, at)] if at else [])
            if done:
                yield from work(pa.Table.from_batches(done).combine_chunks())
            held = []
        held.append(batch.slice(at))
    if held:
        yield from work(pa.Table.from_batches(held).combine_chunks())
