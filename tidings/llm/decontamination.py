"""Find benchmark passages in training documents with a positional inverted index.

Every task indexes the words of its documents: for each benchmark term a sorted
list of positions. A window of consecutive benchmark words is looked up from its
rarest term; that term's positions, shifted by its place in the window, are
intersected with the shifted lists of the other terms. What remains are exact
occurrences. The same lists answer proximity: all terms close to the rarest one.
The index is split by document, so nothing is shuffled and a term or passage
that most documents share costs no more than its own occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.operators.components import stored
from tidings.llm.text_blocks import TextBlock, text_blocks

WINDOW = 10
NEAR = 20
QUERY_BYTES = 64 << 20  # benchmark text that one pass holds in a task
MATCHES = "struct<n_words: long, hit_words: array<int>, items: array<string>, near_items: array<string>>"


@dataclass
class Phrases:
    """Windows of benchmark items as rows of term numbers, padded with -1."""

    vocabulary: np.ndarray  # sorted word hashes
    terms: np.ndarray
    item: np.ndarray
    item_ids: list[str]


def phrases(items: list[tuple[str, bytes]], window: int = WINDOW) -> Phrases:
    """Cut items into windows of consecutive words; a shorter item is one window."""
    block = TextBlock([text for _, text in items])
    begin, end, first = block.words()
    vocabulary, term = np.unique(block.hash(begin, end), return_inverse=True)
    rows, owner = [], []
    for k, (lo, hi) in enumerate(zip(first[:-1], first[1:])):
        for at in range(lo, max(hi - window, lo) + 1 if hi > lo else lo):
            row = np.full(window, -1, dtype=np.int64)
            row[: min(window, hi - at)] = term[at : min(at + window, hi)]
            rows.append(row)
            owner.append(k)
    terms, owner = np.array(rows, dtype=np.int64).reshape(-1, window), np.array(owner, dtype=np.int64)
    if len(terms):
        pairs = np.unique(np.column_stack([terms, owner]), axis=0)
        terms, owner = pairs[:, :-1], pairs[:, -1]
    return Phrases(vocabulary, terms, owner, [item_id for item_id, _ in items])


def _occurrences(block: TextBlock, sought: Phrases, near: int):
    """Words per text; (text, word) of every hit word; (text, item) found exactly
    and found close together."""
    begin, end, first = block.words()
    count = np.diff(first)
    owner = np.repeat(np.arange(len(block)), count)
    nothing = np.zeros((0, 2), dtype=np.int64)
    if not len(begin) or not len(sought.terms):
        return count, nothing, nothing, nothing
    window = sought.terms.shape[1]
    # Texts lie far enough apart that no window or neighbourhood spans two.
    position = np.arange(len(begin)) + (owner + 1) * (window + near)
    word = block.hash(begin, end)
    term = np.minimum(np.searchsorted(sought.vocabulary, word), len(sought.vocabulary) - 1)
    known = sought.vocabulary[term] == word
    text_at = np.repeat(-1, position[-1] + window + near + 1)
    text_at[position] = owner
    span = len(text_at)
    postings = np.sort(term[known] * span + position[known])
    ends = np.searchsorted(postings, np.arange(len(sought.vocabulary) + 1) * span)
    length = np.append(np.diff(ends), span)  # a padded place is never the rarest
    alive = np.flatnonzero(np.all(length[sought.terms] > 0, axis=1))
    if not len(alive):
        return count, nothing, nothing, nothing
    terms = sought.terms[alive]
    order = np.argsort(length[terms], axis=1, kind="stable")
    rarest = np.take_along_axis(terms, order[:, :1], axis=1)[:, 0]
    row = np.repeat(np.arange(len(alive)), length[rarest])
    within = np.arange(len(row)) - np.repeat(np.cumsum(length[rarest]) - length[rarest], length[rarest])
    centre = postings[ends[rarest[row]] + within] % span

    def has(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        at = np.searchsorted(postings, low)
        return (at < len(postings)) & (postings[np.minimum(at, len(postings) - 1)] <= high)

    exact_row, start = row, centre - order[row, 0]
    near_row, middle = row, centre
    for rank in range(1, window):
        place = order[exact_row, rank]
        t = terms[exact_row, place]
        key = t * span + start + place
        fits = (t < 0) | has(key, key)
        exact_row, start = exact_row[fits], start[fits]
        if near:
            t = terms[near_row, order[near_row, rank]]
            key = t * span + middle
            fits = (t < 0) | has(key - near, key + near)
            near_row, middle = near_row[fits], middle[fits]
    length_of = (terms >= 0).sum(axis=1)
    marks = np.zeros(span + 1, dtype=np.int64)
    np.add.at(marks, start, 1)
    np.add.at(marks, start + length_of[exact_row], -1)
    hit = np.flatnonzero(np.cumsum(marks)[:-1])
    hit_text = text_at[hit]
    hits = np.column_stack([hit_text, hit - position[first[hit_text]]])
    found = np.column_stack([text_at[start], sought.item[alive[exact_row]]])
    close = np.column_stack([text_at[middle], sought.item[alive[near_row]]]) if near else nothing
    return count, hits, np.unique(found, axis=0), np.unique(close, axis=0)


def _lists(pairs: np.ndarray, n: int, kind: pa.DataType, names: list[str] | None = None) -> pa.Array:
    """Second members of (text, value) pairs, sorted by text, as one list per text."""
    offsets = np.searchsorted(pairs[:, 0], np.arange(n + 1)).astype(np.int32)
    values = [names[k] for k in pairs[:, 1]] if names is not None else pairs[:, 1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))


def match_column(sought: Phrases, near: int):
    """An Arrow function from text to its matches."""

    @F.arrow_udf(MATCHES)
    def matches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = []
            for block in text_blocks(batch):
                count, hits, found, close = _occurrences(block, sought, near)
                n = len(block)
                columns = [
                    pa.array(count.astype(np.int64)),
                    _lists(hits, n, pa.int32()),
                    _lists(found, n, pa.string(), sought.item_ids),
                    _lists(close, n, pa.string(), sought.item_ids),
                ]
                parts.append(pa.StructArray.from_arrays(columns, names=["n_words", "hit_words", "items", "near_items"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], type=_matches_type())

    return matches


def _matches_type() -> pa.StructType:
    texts = pa.list_(pa.string())
    return pa.struct([("n_words", pa.int64()), ("hit_words", pa.list_(pa.int32())), ("items", texts), ("near_items", texts)])


def _query_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark's items in blocks of bounded size, fetched one partition at a time."""
    rows = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    held, size = [], 0
    for item_id, text in rows.toLocalIterator():
        held.append((item_id, bytes(text)))
        size += len(text)
        if size >= QUERY_BYTES:
            yield held
            held, size = [], 0
    yield held


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, near: int = NEAR) -> DataFrame:
    """Add ``matches`` to ``docs``: the benchmark passages that each text holds.

    ``benchmark`` has ``item_id`` and ``text``; items without an id or words match
    nothing. The column holds ``n_words``, ``hit_words`` (positions of words inside
    an exact occurrence of a window), ``items`` (ids with such an occurrence) and
    ``near_items`` (ids with a window whose words all lie within ``near`` words of
    its rarest one). Null and empty texts have no words and no matches. An existing
    column ``matches`` is replaced. A benchmark beyond the size that a task may hold
    is searched in several passes.
    """
    out = None
    for block in _query_blocks(benchmark):
        found = match_column(phrases(block, window), near)(F.col("text"))
        if out is None:
            out = docs.withColumn("matches", found)
            continue
        out = stored(out, "matched-documents").withColumn("_more", found)
        joined = [
            F.array_sort(F.array_union(f"matches.{name}", f"_more.{name}")).alias(name)
            for name in ("hit_words", "items", "near_items")
        ]
        out = out.withColumn("matches", F.struct("matches.n_words", *joined)).drop("_more")
    return out
