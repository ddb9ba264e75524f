"""Remove long byte strings that occur more than once in a corpus.

Equal strings are brought together by content: each has an anchor, a short gram
in it that depends on its bytes alone. Neighbouring strings with one anchor form a
run. Runs that occur twice as a whole are repeats. Where only the anchor recurs,
runs are cut into pieces whose strings share all but a few bytes, and a suffix
array over the pieces with the same middle finds the strings that recur. Where very
many pieces share a middle, their strings are counted by those few bytes instead, so
that no task has to hold them all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.operators.components import stored, work_tables
from tidings.llm.grouping import by_group
from tidings.llm.suffix_order import suffix_array
from tidings.llm.text_blocks import TextBlock, mix64, text_blocks

LENGTH = 400  # bytes of a string that must not recur
GRAM = 32
PIECE = 16  # starts in a piece; its strings differ in at most 15 bytes
GROUP_PIECES = 1024  # pieces with the same middle that one suffix array takes
AS_IS = np.arange(256, dtype=np.uint8)


def anchored_runs(block: TextBlock, length: int) -> tuple[np.ndarray, ...]:
    """Cut the starts of all ``length``-byte strings into runs with one anchor.

    The anchor of a string is the 32-byte gram in it with the least hash, the last
    of equals. It depends on the string alone, so equal strings have equal anchors
    at equal distances, wherever they occur. Returns text, first start, last start
    and anchor position of each run.
    """
    nothing = np.zeros(0, dtype=np.int64)
    grams = length - GRAM + 1
    n = len(block.data) - GRAM + 1
    texts = np.flatnonzero(block.size >= length)
    if not len(texts):
        return nothing, nothing, nothing, nothing
    at = np.arange(n, dtype=np.int64)
    rank = (block.hash(at, at + GRAM) & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - at.astype(np.uint64))
    padded = np.full(-(-n // grams) * grams + grams, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = rank
    rows = padded.reshape(-1, grams)
    upto = np.minimum.accumulate(rows, axis=1).ravel()
    onward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = block.size[texts] - length + 1
    start = np.arange(count.sum()) + np.repeat(block.start[texts] - (np.cumsum(count) - count), count)
    least = np.minimum(onward[start], upto[start + grams - 1])
    anchor = (np.uint64(0xFFFFFFFF) - (least & np.uint64(0xFFFFFFFF))).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)]))
    last = np.append(new[1:], len(start)) - 1
    return np.searchsorted(block.end, start[new]), start[new], start[last], anchor[new]


def _runs(length: int):
    """One row per run: the text's row number, place, gram hash and hash of all its bytes."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row").to_numpy()
            for block in text_blocks(batch.column("text"), AS_IS):
                text, first, last, anchor = anchored_runs(block, length)
                gram = block.hash(anchor, anchor + GRAM)
                whole = mix64(block.hash(first, last + length) + (anchor - first).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row[block.first + text]),
                        pa.array((first - block.start[text]).astype(np.int32)),
                        pa.array((last - first + 1).astype(np.int32)),
                        pa.array((anchor - first).astype(np.int32)),
                        pa.array(gram.view(np.int64)),
                        pa.array(whole.view(np.int64)),
                    ],
                    names=["row", "first", "starts", "anchor", "gram", "whole"],
                )

    return runs


def _pieces(length: int):
    """Cut contested runs into pieces of at most ``PIECE`` starts.

    All strings of a piece share its middle. What remains to be compared is the
    few bytes before and after it.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, runs = batch.column("row").to_numpy(), batch.column("runs")
            offsets = runs.offsets.to_numpy()
            places = {k: runs.values.field(k).to_numpy() for k in ("first", "starts", "anchor")}
            for block in text_blocks(batch.column("text"), AS_IS):
                lo, hi = offsets[block.first], offsets[block.first + len(block)]
                text = np.repeat(np.arange(len(block)), np.diff(offsets[block.first : block.first + len(block) + 1]))
                far = places["anchor"][lo:hi].astype(np.int64)
                anchor = block.start[text] + places["first"][lo:hi] + far
                near = far - places["starts"][lo:hi] + 1
                count = far // PIECE - near // PIECE + 1
                run = np.repeat(np.arange(len(far)), count)
                step = (near // PIECE)[run] + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
                begin = anchor[run] - np.minimum(far[run], step * PIECE + PIECE - 1)
                last = anchor[run] - np.maximum(near[run], step * PIECE)
                middle = anchor[run] - step * PIECE
                after = middle + length - PIECE + 1
                data = block.data.tobytes()
                before_bytes = [data[a:b] for a, b in zip(begin.tolist(), middle.tolist())]
                after_bytes = [data[a:b] for a, b in zip(after.tolist(), (last + length).tolist())]
                key = mix64(block.hash(middle, after) + step.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(key.view(np.int64)),
                        pa.array(row[block.first + text[run]]),
                        pa.array((begin - block.start[text[run]]).astype(np.int32)),
                        pa.array((last - begin + 1).astype(np.int32)),
                        pa.array(before_bytes, type=pa.binary()),
                        pa.array(after_bytes, type=pa.binary()),
                    ],
                    names=["middle", "row", "first", "starts", "before", "after"],
                )

    return pieces


def repeated_starts(variants: list[tuple[bytes, bytes]], starts: list[int]) -> list[list[int]]:
    """Which strings of each piece also start in another one.

    The pieces share their middle, which becomes a single symbol. In the suffix
    array of all pieces, equal strings are neighbours.
    """
    symbols, owner = [], []
    for k, (before, after) in enumerate(variants):
        own = [*(b + 2 for b in before), 1, *(b + 2 for b in after), 300 + k]
        owner += [(k, u) for u in range(len(own))]
        symbols += own
    order = suffix_array(symbols)
    found: list[set[int]] = [set() for _ in variants]
    last_at, last = -1, None
    for at in order:
        piece, u = owner[at]
        if u >= starts[piece]:
            continue
        string = symbols[at : at + PIECE]
        if string == last:
            for p, v in ((piece, u), owner[last_at]):
                found[p].add(v)
        last_at, last = at, string
    return [sorted(f) for f in found]


def _resolve(length: int):
    """Spans of repeated strings in groups of pieces with the same middle."""

    def resolve(table: pa.Table) -> Iterator[pa.RecordBatch]:
        middle, row, first, starts = (table[k].to_numpy() for k in ("middle", "row", "first", "starts"))
        before, after = table["before"].to_pylist(), table["after"].to_pylist()
        cuts = np.append(0, np.flatnonzero(middle[1:] != middle[:-1]) + 1)
        rows, begins, ends = [], [], []
        for lo, hi in zip(cuts.tolist(), [*cuts[1:].tolist(), len(middle)]):
            if hi - lo < 2:
                continue
            places: dict[tuple[bytes, bytes], list[int]] = {}
            for k in range(lo, hi):
                places.setdefault((before[k], after[k]), []).append(k)
            variants = list(places)
            counts = [int(starts[places[v][0]]) for v in variants]
            found = repeated_starts(variants, counts) if len(variants) > 1 else [[]]
            for variant, n, repeated in zip(variants, counts, found):
                if len(places[variant]) > 1:
                    repeated = range(n)
                for k in places[variant]:
                    for u in repeated:
                        at = int(first[k]) + u
                        if rows and rows[-1] == row[k] and ends[-1] == at + length - 1 and begins[-1] < at:
                            ends[-1] += 1
                        else:
                            rows.append(row[k])
                            begins.append(at)
                            ends.append(at + length)
        columns = [pa.array(rows, type=pa.int64()), pa.array(begins, type=pa.int32()), pa.array(ends, type=pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, names=["row", "begin", "end"])

    return lambda batches: by_group(batches, ["middle"], resolve)


def _cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Merge each text's spans and take them out."""
    for texts, spans in columns:
        kept, merged = [], []
        for text, found in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
            text, runs = text or b"", []
            for span in sorted(found or [], key=lambda s: s["begin"]):
                if runs and span["begin"] <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                else:
                    runs.append(dict(span))
            edges = [0, *(e for r in runs for e in (r["begin"], r["end"])), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[0::2], edges[1::2])))
            merged.append(runs)
        kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
        yield pa.StructArray.from_arrays([pa.array(kept, type=pa.binary()), pa.array(merged, type=kind)], names=["kept", "spans"])


def _crowded_spans(pieces: DataFrame, length: int, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Spans of repeated strings among pieces of which very many share a middle.

    Equal pieces are repeated as a whole. A string of any other piece is known by its
    middle, its distance from it and the ``PIECE - 1`` bytes around it. Everything is
    counted by aggregation, so a string may recur in any number of texts.
    """
    piece, string = ["middle", "before", "after"], ["middle", "lead", "around"]
    one = F.min(F.struct("row", "first", "starts")).alias("one")
    kinds = keep(pieces.groupBy(*piece).agg(F.count("*").alias("n"), one), "piece-kinds")
    whole = pieces.join(kinds.where("n > 1").select(*piece), piece, "left_semi").select(
        "row", F.col("first").alias("begin"), (F.col("first") + F.col("starts") + (length - 1)).alias("end")
    )
    start = F.explode(F.sequence(F.lit(0), F.col("one.starts") - 1)).alias("start")
    strings = kinds.select("*", start).withColumn("lead", F.length("before") - F.col("start"))
    around = F.concat(F.expr("substring(before, start + 1)"), F.expr(f"substring(after, 1, {PIECE - 1} - lead)"))
    begin = (F.col("one.first") + F.col("start")).alias("begin")
    strings = keep(strings.select("middle", "lead", around.alias("around"), "n", "one.row", begin), "piece-strings")
    recurring = strings.groupBy(*string).agg(F.count("*").alias("kinds")).where("kinds > 1").select(*string)
    parts = strings.where("n = 1").join(recurring, string, "left_semi")
    return whole.union(parts.select("row", "begin", (F.col("begin") + length).alias("end")))


def _repeated_spans(texts: DataFrame, length: int, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``(row, begin, end)`` of repeated strings; spans of a row may overlap."""
    runs = keep(
        texts.mapInArrow(_runs(length), "row long, first int, starts int, anchor int, gram long, whole long"), "text-runs"
    )
    one = F.min(F.struct("row", "first", "starts", "anchor")).alias("one")
    kinds = keep(runs.groupBy("whole").agg(F.min("gram").alias("gram"), F.count("*").alias("n"), one), "run-kinds")
    # Runs that occur elsewhere from end to end need no closer look.
    copied = runs.join(kinds.where("n > 1").select("whole"), "whole").select(
        "row", F.col("first").alias("begin"), (F.col("first") + F.col("starts") + (length - 1)).alias("end")
    )
    # Others may in part, if their anchor does. One of each kind is compared.
    contested = kinds.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1").select("gram")
    sought = kinds.join(contested, "gram").select("one.*").groupBy("row").agg(
        F.collect_list(F.struct("first", "starts", "anchor")).alias("runs")
    )
    pieces = keep(
        texts.join(sought, "row").mapInArrow(
            _pieces(length), "middle long, row long, first int, starts int, before binary, after binary"
        ),
        "run-pieces",
    )
    sizes = pieces.groupBy("middle").agg(F.count("*").alias("pieces"))
    crowded = keep(sizes.where(F.col("pieces") > GROUP_PIECES).select("middle"), "crowded-middles")
    # Dealt by a hash of its own: a join by middle may have split its partitions.
    few = pieces.join(crowded, "middle", "left_anti").repartition(F.xxhash64("middle"))
    parts = few.sortWithinPartitions("middle", "row", "first").mapInArrow(_resolve(length), "row long, begin int, end int")
    many = keep(pieces.join(crowded, "middle", "left_semi"), "crowded-pieces")
    return copied.union(parts).union(_crowded_spans(many, length, keep))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that starts at least twice.

    ``docs`` needs ``doc_id`` and ``text``. Texts count as UTF-8 bytes, null as
    empty; strings never span two texts, may overlap, and are judged on the input.
    Adds ``kept`` (the remaining bytes, which may cut a character) and ``spans``
    (maximal removed byte ranges); existing columns of these names are replaced.
    Repeated rows are copies of each other, so all of their long texts go.
    """
    keyed = docs.drop("kept", "spans").withColumn("_row", F.xxhash64("doc_id", "text"))
    texts = keyed.select(F.col("_row").alias("row"), "text")
    with work_tables(docs.sparkSession) as keep:
        found = _repeated_spans(texts, length, keep)
        spans = stored(found.groupBy("row").agg(F.collect_set(F.struct("begin", "end")).alias("_spans")), "repeated-spans")
    cut = F.arrow_udf(_cut, "struct<kept: binary, spans: array<struct<begin: int, end: int>>>")
    joined = keyed.join(spans.withColumnRenamed("row", "_row"), "_row", "left").withColumn("_cut", cut("text", "_spans"))
    return joined.select(*[F.col(f"`{c}`") for c in keyed.columns if c != "_row"], "_cut.kept", "_cut.spans")
