"""How the sources of one language differ in the words they use.

Terms are counted with numpy inside the tasks. Up to 8 bytes of a term fit one 64-bit
integer and up to 16 bytes two; these are sorted by radix, 16 bits at a time, and runs of
equal terms are counted. Longer terms are sorted as bytes, in buckets of similar length.
Spark adds up the counts, keeps the terms that enough documents use and compares sources.

All arithmetic is exact. A term's smoothed share in a group of documents is
``1 + floor(1e9 * (count + 5) / (N + 5 * V))`` with ``V`` kept terms of the language that
occur ``N`` times in the group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm.text_blocks import LOWER, TextBlock
from tidings.operators.components import stored, work_tables

MIN_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
UNIT = 1_000_000_000
BLOCK_BYTES = 8 << 20
CELLS = 1 << 20  # shares compared at once
IS_LETTER = np.zeros(256, dtype=bool)
IS_LETTER[np.r_[65:91, 97:123, 128:256]] = True


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """Stable order of rows given as 64-bit integers, the most significant first."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if digit.size and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]  # a radix sort for 16 bits
    return order


def _packed(data: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The first ``size`` bytes (1 to 8) at each place as one integer, in byte order."""
    eight = np.ndarray((len(data) - 7,), dtype=">u8", buffer=data, strides=(1,))[begin].astype(np.uint64)
    unused = (64 - 8 * np.minimum(size, 8)).astype(np.uint64)
    return (eight >> unused) << unused


def _runs(changes: list[np.ndarray], group: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where runs of one term and group start, their lengths and their documents.

    Rows are sorted by term, then group, then document; ``changes`` are arrays that
    differ between terms.
    """
    new = np.ones(len(group), dtype=bool)
    new[1:] = group[1:] != group[:-1]
    for values in changes:
        new[1:] |= values[1:] != values[:-1]
    new_doc = new.copy()
    new_doc[1:] |= doc[1:] != doc[:-1]
    start = np.flatnonzero(new)
    return start, np.diff(np.append(start, len(new))), np.add.reduceat(new_doc.astype(np.int64), start)


def count_terms(texts: list[bytes], group: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Count the terms of texts that are sorted by ``group``.

    Yields the terms of each length bucket as bytes, with their groups, their
    occurrences and the number of texts they occur in.
    """
    block = TextBlock(texts)
    data = np.concatenate([LOWER[block.data], np.zeros(16, dtype=np.uint8)])
    begin, end, first = block.words(IS_LETTER)
    doc, size = np.repeat(np.arange(len(texts)), np.diff(first)), end - begin
    for low, high in ((1, 8), (9, 16)):
        rows = np.flatnonzero((size >= low) & (size <= high))
        if len(rows):
            words = [_packed(data, begin[rows] + at, size[rows] - at) for at in range(0, high, 8)]
            order = radix_order(words)
            words, own = [w[order] for w in words], doc[rows[order]]
            start, n, docs = _runs(words, group[own], own)
            terms = np.column_stack([w[start] for w in words]).astype(">u8").view(f"S{high}").ravel()
            yield terms, [group[own[start]], n, docs]
    longer = np.flatnonzero(size > 16)
    bucket = np.ceil(np.log2(size[longer]))
    for width in np.unique(bucket):
        rows = longer[bucket == width]
        terms = np.array([data[a:b].tobytes() for a, b in zip(begin[rows], end[rows])])
        order = np.argsort(terms, kind="stable")
        terms, own = terms[order], doc[rows[order]]
        start, n, docs = _runs([terms], group[own], own)
        yield terms[start], [group[own[start]], n, docs]


def _blocks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    begin = held = 0
    for k, text in enumerate(texts):
        held += len(text)
        if held >= BLOCK_BYTES:
            yield begin, k + 1
            begin, held = k + 1, 0
    if begin < len(texts):
        yield begin, len(texts)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["lang", "source", "term", "n", "docs"]
    for batch in batches:
        table = pa.Table.from_batches([batch]).sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
        lang, source = (table[c].combine_chunks() for c in ("lang", "source"))
        change = np.zeros(len(table), dtype=np.int64)
        for names_of in (lang, source):
            codes = names_of.dictionary_encode().indices.to_numpy()
            change[1:] |= codes[1:] != codes[:-1]
        group = np.cumsum(change)
        of_group = np.append(0, np.flatnonzero(change))
        texts = table["text"].cast(pa.binary()).to_pylist()
        for lo, hi in _blocks(texts):
            for terms, (own, n, docs) in count_terms(texts[lo:hi], group[lo:hi]):
                where = pa.array(of_group[own])
                columns = [lang.take(where), source.take(where), pa.array(terms, type=pa.binary()).cast(pa.string()), pa.array(n), pa.array(docs)]
                yield pa.RecordBatch.from_arrays(columns, names)


def share(n: Column, total: Column, kept: Column) -> Column:
    """Smoothed share of a term that occurs ``n`` times; 0 where no term is kept."""
    wide = lambda c: c.cast("decimal(20,0)")
    part = F.call_function("div", UNIT * (wide(n) + SMOOTHING), wide(total) + SMOOTHING * wide(kept))
    return F.when(kept > 0, part + 1).otherwise(F.lit(0).cast("long"))


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up, over many terms, how far the shares of each two sources lie apart."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            rows = pa.Table.from_batches([batch]).take(pa.array(np.flatnonzero(langs.indices.to_numpy() == code))).combine_chunks()
            unused = np.array(rows["unused"][0].as_py(), dtype=np.int64)
            step = max(1, CELLS // len(unused))
            for at in range(0, len(rows), step):
                used = rows["used"].slice(at, step).combine_chunks()
                term = np.repeat(np.arange(len(used)), used.value_lengths().to_numpy())
                place, p = (used.flatten().field(k).to_numpy() for k in range(2))
                shares = np.tile(unused, (len(used), 1))
                shares[term, place] = p
                apart = [np.abs(shares - shares[:, [k]]).sum(axis=0) for k in range(len(unused))]
                columns = [pa.array([lang] * len(unused)), pa.array(np.arange(len(unused), dtype=np.int32)), pa.array(apart, type=pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "place", "apart"])


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def compare_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the word use of each source with the others of its language.

    ``docs`` has ``lang``, ``source`` and ``text``; null counts as an empty string in each,
    repeated rows all count and other columns don't matter. A term is a run of ASCII letters
    and non-ASCII characters, with only A-Z lower-cased; a language keeps the terms that at
    least ``min_documents`` of its documents use. Returns ``lang, source, part, item, value,
    rank``, a stored table:

    * ``pair``: for each other source ``item`` of the language, the sum over all kept terms of
      the difference between both shares (0 without kept terms).
    * ``term``: the ``top_terms`` kept terms of the source whose share exceeds that in the
      whole language most, with that difference.

    The order is by falling value, then by item. There is one ``pair`` row for each two sources
    of a language, so the result grows with the square of their number.
    """
    named = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = named.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    by_source = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = by_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("sources")
    )
    with work_tables(docs.sparkSession) as keep:
        terms = keep(terms.where(F.col("docs") >= min_documents).drop("docs"), "terms")
        counts = terms.select("lang", "term", "total", F.inline("sources"))
        sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
        languages = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("total").alias("lang_size"))
        groups = named.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(languages, "lang", "left")
        place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
        groups = keep(groups.fillna(0).withColumn("place", place), "groups")

        shares = counts.join(groups, ["lang", "source"]).withColumns(
            {"p": share(F.col("n"), F.col("size"), F.col("kept")), "q": share(F.col("total"), F.col("lang_size"), F.col("kept"))}
        )
        typical = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
        typical = _ranked(typical, "term").where(F.col("rank") <= top_terms)

        # The shares of unused terms, by place; one row per language.
        unused = F.struct("place", share(F.lit(0), F.col("size"), F.col("kept")).alias("p"))
        unused = groups.groupBy("lang").agg(F.array_sort(F.collect_list(unused)).getField("p").alias("unused"))
        used = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "p")).alias("used")).drop("term")
        # Languages without kept terms take part with one term whose shares are all 0.
        bare = groups.where("kept = 0").select("lang").distinct()
        used = used.union(bare.select("lang", F.array().cast(used.schema["used"].dataType)))
        apart = used.join(unused, "lang").mapInArrow(_differences, "lang string, place int, apart array<long>")
        apart = apart.select("lang", "place", F.posexplode("apart").alias("other", "value")).where("place != other")
        apart = apart.groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))
        name = groups.select("lang", "place", "source")
        pairs = apart.join(name, ["lang", "place"]).join(name.toDF("lang", "other", "item"), ["lang", "other"])
        return stored(_ranked(pairs, "pair").unionByName(typical), "divergence")
