"""Token ids of a corpus in Parquet files that can be read in part.

The files hold one row per document in ascending ``doc_id`` order: its metadata,
its number of tokens and its token ids as a list. Token ids are dictionary encoded
(a vocabulary fits one dictionary page), ascending numbers are delta encoded, and
row groups and pages are small enough for their statistics to skip most of a file.
So metadata is read without any token, and a slice of the token stream without the
rest of the corpus.

Each file numbers its own tokens from zero. A small second table, ``parts``, says
how many tokens lie before each file, which makes the positions global without a
second pass over the tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 512
BLOCK_BYTES = 1 << 20  # text encoded at once
REMEMBERED_WORDS = 500_000  # per Python process; some 100 MB
LONG_WORD = 64  # bytes; longer words are not remembered
WORDS_PER_CALL = 500
SIGNS = b"!#$%&*+,-./:;?"
PARTS = "part int, first long"


class Encoder:
    """Token ids of texts as little-endian 32-bit integers.

    ``model`` is the content of a tokenizer file. With ``words_apart`` each distinct
    run between white space is encoded once and remembered. That is right for byte-level
    tokenizers that mark word ends, drop white space and part letters from signs.
    """

    def __init__(self, model: str, words_apart: bool):
        # One task is one core; Spark runs the tasks side by side.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True  # a text that spells one stays text
        self.known: dict[bytes, bytes] | None = {} if words_apart else None
        if words_apart:
            ending, vocabulary = json.loads(model)["model"]["end_of_word_suffix"], self.tokenizer.get_vocab()
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(ending)]] = True

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of words, encoding many with one call."""
        stems = [w.rstrip(SIGNS) for w in words]
        plain = [s.decode().isalpha() for s in stems]
        for at in range(0, len(words), WORDS_PER_CALL):
            some = list(compress(words[at : at + WORDS_PER_CALL], plain[at : at + WORDS_PER_CALL]))
            # Letters end once at least, and signs after them once more. So with no
            # more ends than that in all, the ends tell where each word stops.
            least = np.fromiter((1 + (w[-1] in SIGNS) for w in some), dtype=np.int64, count=len(some))
            ids = self._ids([b" ".join(some).decode()])[0]
            ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
            if len(ends) == least.sum():
                data, ends = ids.tobytes(), ends[np.cumsum(least) - 1].tolist()
                self.known.update(zip(some, [data[a:b] for a, b in zip([0, *ends], ends)]))
        rest = [w for w in words if w not in self.known]
        self.known.update(zip(rest, [i.tobytes() for i in self._ids([w.decode() for w in rest])]))

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        if self.known is None:
            return [ids.tobytes() for ids in self._ids([t.decode() for t in texts])]
        words = [t.split() for t in texts]
        distinct = set().union(*words)
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {w: self.known[w] for w in distinct if w in self.known}
        self._learn(list(distinct.difference(self.known)))
        encoded = [b"".join(map(self.known.__getitem__, w)) for w in words]
        for word in distinct:
            if len(word) > LONG_WORD:
                del self.known[word]
        return encoded


@lru_cache(maxsize=1)
def encoder(model: str, words_apart: bool) -> Encoder:
    """One encoder per Python process, so that later tasks know the words of earlier ones."""
    return Encoder(model, words_apart)


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in lists of about ``BLOCK_BYTES``, each with its first row."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, side="right")))
        yield at, [t or b"" for t in texts.slice(at, to - at).cast(pa.binary()).to_pylist()]
        at = to


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    metadata: tuple[str, ...] = (),
    words_apart: bool = False,
    row_group_bytes: int = ROW_GROUP_BYTES,
    page_rows: int = PAGE_ROWS,
) -> None:
    """Write the token ids of ``docs(doc_id, text)`` below ``folder``, a new folder.

    Every document ends with ``end_id``; a null or empty text is that id alone. Rows
    are sorted by ``doc_id``, nulls first; rows that share one are ordered by a hash
    of their text, and repeated rows all stay. ``metadata`` names further columns
    to keep, in a struct of their own, so that no name can clash; all others are
    left out. A very long text makes one long row and needs memory for itself only.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = file.read()
    end = np.array([end_id], dtype="<u4").tobytes()
    kept = [F.struct(*metadata).alias("metadata")] if metadata else []
    rows = docs.select("doc_id", *kept, F.xxhash64("text").alias("order"), "text")
    rows = rows.repartitionByRange("doc_id", "order").sortWithinPartitions("doc_id", "order")

    carried = [c for c in rows.columns if c not in ("order", "text")]
    names = [*carried, "part", "before", "n_tokens", "ids"]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = encoder(model, words_apart), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at, texts in _blocks(batch.column("text")):
                ids = [i + end for i in encode(texts)]
                size = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
                ends = np.cumsum(size)
                tokens = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), type=pa.int32()), tokens)
                own = batch.slice(at, len(texts))
                numbers = [pa.array(np.full(len(ids), part, dtype=np.int32)), pa.array(before + ends - size), pa.array(size)]
                yield pa.RecordBatch.from_arrays([*map(own.column, carried), *numbers, lists], names)
                before += int(ends[-1])

    schema = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in carried)
    written = rows.mapInArrow(encoded, f"{schema}, part int, before long, n_tokens long, ids array<int>")
    options = {
        "parquet.block.size": row_group_bytes,
        "parquet.page.row.count.limit": page_rows,
        "parquet.writer.version": "v2",  # its numbers are delta encoded where a dictionary doesn't pay
        "parquet.enable.dictionary": "true",
        "parquet.enable.dictionary#doc_id": "false",
        "parquet.enable.dictionary#before": "false",
    }
    written.write.options(**options).parquet(f"{folder}/tokens")
    spark = docs.sparkSession
    # One number per file.
    counts = sorted(spark.read.parquet(f"{folder}/tokens").groupBy("part").agg(F.sum("n_tokens")).collect())
    first = accumulate((n for _, n in counts), initial=0)
    spark.createDataFrame([(p, f) for (p, _), f in zip(counts, first)], PARTS).coalesce(1).write.parquet(f"{folder}/parts")


def _located(spark: SparkSession, folder: str) -> DataFrame:
    parts = spark.read.schema(PARTS).parquet(f"{folder}/parts")
    rows = spark.read.parquet(f"{folder}/tokens").join(parts, "part")
    return rows.withColumn("start", F.col("first") + F.col("before")).drop("first", "before")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all earlier documents), ``n_tokens``, ``ids`` and,
    where it was kept, ``metadata``. Only the columns and pages that a query needs are read."""
    return _located(spark, folder).drop("part")


def read_token_range(spark: SparkSession, folder: str, begin: int, end: int) -> DataFrame:
    """The tokens at positions ``begin`` to ``end`` (exclusive) of the whole stream, as
    ``doc_id``, ``start`` and ``ids`` cut to that range. Files outside of it are skipped."""
    parts = sorted(spark.read.schema(PARTS).parquet(f"{folder}/parts").collect())
    low = max((p.part for p in parts if p.first <= begin), default=0)
    high = max((p.part for p in parts if p.first < end), default=-1)
    rows = _located(spark, folder).where(F.col("part").between(low, high))
    rows = rows.where((F.col("start") < end) & (F.col("start") + F.col("n_tokens") > begin))
    skipped = F.greatest(F.lit(begin) - F.col("start"), F.lit(0))
    length = F.least(F.lit(end) - F.col("start"), F.col("n_tokens")) - skipped
    return rows.select("doc_id", (F.col("start") + skipped).alias("start"), F.slice("ids", (skipped + 1).cast("int"), length.cast("int")).alias("ids"))


def ids_crc32(ids):
    """Checksum of each list of token ids as little-endian 32-bit integers."""
    import zlib

    @F.arrow_udf("long")
    def checksum(lists: pa.Array) -> pa.Array:
        values = np.ascontiguousarray(lists.flatten().to_numpy(zero_copy_only=False), dtype="<u4")
        ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)) * 4
        data = memoryview(values).cast("B")
        return pa.array([zlib.crc32(data[lo:hi]) for lo, hi in zip([0, *ends[:-1].tolist()], ends.tolist())], type=pa.int64())

    return checksum(ids)
