"""Toxicity scores from boosted trees over dense text features.

The features are densities of a learned lexicon, hits close to a second-person
word, capitals, punctuation and obfuscated spellings. The lexicon holds whole
words and word beginnings that labelled toxic texts use far more often than
others, so that inflected forms count too. Training reads a bounded sample of
labelled rows; scoring is one pass over whole texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.boosted_trees import BoostedTrees, Isotonic, fit_isotonic, fit_trees
from tidings.llm.text_blocks import IS_WORD, LOWER, TextBlock, per_text_sum, text_blocks

MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.3
STEM_BYTES = (4, 5, 6)
MIN_TEXTS = 5  # labelled texts that must hold a lexicon entry
MIN_LIFT = 8.0  # times as frequent in toxic texts as in others

# Second-person words of English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos usted ustedes ti tus vosotros"

# Characters that stand for a letter in disguised words, and the letter meant.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
PLAIN_LETTERS = LOWER.copy()
for _sign, _letter in LOOKALIKES.items():
    PLAIN_LETTERS[ord(_sign)] = ord(_letter)
IS_DISGUISED_WORD = IS_WORD.copy()
IS_DISGUISED_WORD[[ord(c) for c in "@$!*"]] = True

_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[np.r_[33:48, 58:65, 91:97, 123:127]] = True


def _word_keys(block: TextBlock, begin: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Hashes of each word and of its first bytes (0 where the word is shorter)."""
    keys = [block.hash(begin, end)]
    for n in STEM_BYTES:
        stem = block.hash(begin, np.minimum(begin + n, end)) ^ np.uint64(n)
        keys.append(np.where(end - begin >= n, stem, np.uint64(0)))
    return keys


def _is_in(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(keys), dtype=bool)
    return table[np.minimum(np.searchsorted(table, keys), len(table) - 1)] == keys


def _second_person_hashes() -> np.ndarray:
    words = [w.encode() for w in SECOND_PERSON.split()]
    block = TextBlock(words)
    return np.sort(block.hash(block.start, block.end))


def features(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """One row of dense features per text; ``lexicon`` is a sorted array of word keys."""
    second_person = _second_person_hashes()
    out = []
    for block in text_blocks(texts):
        begin, end, first = block.words()
        words = np.maximum(np.diff(first), 1)
        keys = _word_keys(block, begin, end)
        whole = _is_in(keys[0], lexicon)
        stem = np.zeros(len(begin), dtype=bool)
        for k in keys[1:]:
            stem |= _is_in(k, lexicon)
        hit = whole | stem
        # A second-person word at most three words away from a hit.
        near = np.zeros(len(begin), dtype=bool)
        you = np.flatnonzero(_is_in(keys[0], second_person))
        for step in range(-3, 4):
            at = you + step
            near[at[(at >= 0) & (at < len(begin))]] = True
        plain = block.with_letters(PLAIN_LETTERS)
        masked_begin, masked_end, masked_first = block.words(IS_DISGUISED_WORD)
        masked = np.zeros(len(masked_begin), dtype=bool)
        for k in _word_keys(plain, masked_begin, masked_end):
            masked |= _is_in(k, lexicon)
        hits = per_text_sum(hit, first)
        disguised = np.maximum(per_text_sum(masked, masked_first) - hits, 0)
        size = np.maximum(block.size, 1)
        letters, marks = (
            np.diff(np.append(0, np.cumsum(table[block.data]))[np.append(0, block.end + 1)])
            for table in (_UPPER, _PUNCTUATION)
        )
        shouted = per_text_sum((end - begin >= 3) & _all_upper(block, begin, end), first)
        out.append(
            np.column_stack([
                per_text_sum(whole, first) / words, per_text_sum(stem, first) / words, np.log1p(hits),
                per_text_sum(hit & near, first) / words, letters / size, shouted / words,
                marks / size, disguised / words, np.log1p(np.diff(first)),
            ])
        )
    return np.concatenate(out) if out else np.zeros((0, 9))


def _all_upper(block: TextBlock, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    upper = np.append(0, np.cumsum(_UPPER[block.data]))
    return upper[end] - upper[begin] == end - begin


@dataclass
class ToxicityModel:
    lexicon: np.ndarray
    trees: BoostedTrees | None
    calibration: Isotonic | None

    def score(self, texts: pa.Array) -> np.ndarray:
        if self.trees is None or self.calibration is None:
            return np.zeros(len(texts))
        return self.calibration(self.trees.margin(features(texts, self.lexicon)))

    def column(self, text: Column) -> Column:
        """Toxicity score, 0 to 1, of a text column; a null text scores as an empty one."""

        @F.arrow_udf("double")
        def toxicity(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in texts:
                yield pa.array(self.score(batch), type=pa.float64())

        return toxicity(text)


def _key_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch: how many texts of each label hold each word key."""
    for batch in batches:
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        for block in text_blocks(batch.column("text")):
            begin, end, first = block.words()
            text = np.repeat(np.arange(len(block)), np.diff(first)).astype(np.uint64)
            keys = np.concatenate(_word_keys(block, begin, end))
            text = np.tile(text, 1 + len(STEM_BYTES))
            order = np.lexsort((text, keys))
            keys, text = keys[order], text[order]
            new = np.ones(len(keys), dtype=bool)
            new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
            keys, toxic = keys[new], labels[block.first + text[new].astype(np.int64)] == 1
            keys, at = np.unique(keys, return_inverse=True)
            ones = np.bincount(at, toxic, minlength=len(keys)).astype(np.int64)
            rows = np.bincount(at, minlength=len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(ones), pa.array(rows - ones)], ["key", "toxic", "clean"]
            )


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn a model from ``docs(doc_id, text)`` and ``labels(doc_id, label)``.

    At most ``max_rows`` labels, picked by a hash of ``doc_id``, are used: half
    for the lexicon, a third for the trees and a sixth for the calibration. Labels
    other than 0 and 1 are left out. Without rows of both labels the model scores
    every text 0.
    """
    order = F.xxhash64(F.lit("toxicity"), "doc_id")
    usable = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"), order.alias("order"))
    # At most max_rows small rows, so their broadcast is bounded and no text is shuffled.
    picked = F.broadcast(usable.orderBy("order", "label").limit(max_rows))
    sample = docs.select("doc_id", "text").join(picked, "doc_id").withColumn("part", F.pmod(F.col("order"), F.lit(6)))
    counts = (
        sample.where("part < 3")
        .select("text", "label")
        .mapInArrow(_key_counts, "key long, toxic long, clean long")
        .groupBy("key")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    totals = sample.where("part < 3").agg(F.sum("label"), F.count("*")).first()
    toxic, rows = int(totals[0] or 0), int(totals[1])
    if toxic == 0 or toxic == rows:
        return ToxicityModel(np.zeros(0, dtype=np.uint64), None, None)
    lift = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (rows - toxic + 1))
    found = counts.where((F.col("toxic") >= MIN_TEXTS) & (lift >= MIN_LIFT) & (F.col("key") != 0)).select("key").toPandas()
    lexicon = np.sort(found["key"].to_numpy(dtype=np.int64).view(np.uint64))

    def rows_of_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = features(batch.column("text"), lexicon)
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), batch.column("label"), pa.array(list(values), type=pa.list_(pa.float64()))],
                ["part", "label", "features"],
            )

    rest = (
        sample.where("part >= 3")
        .select("text", F.col("part").cast("int").alias("part"), "label")
        .mapInArrow(rows_of_features, "part int, label int, features array<double>")
        .toPandas()
    )
    label = rest["label"].to_numpy()
    if len(np.unique(label)) < 2:
        return ToxicityModel(lexicon, None, None)
    x = np.stack(rest["features"])
    order_rows = np.lexsort((*x.T, label, rest["part"]))  # the same trees however the rows arrive
    x, label, part = x[order_rows], label[order_rows], rest["part"].to_numpy()[order_rows]
    fit, hold = part < 5, part == 5
    if len(np.unique(label[fit])) < 2 or len(np.unique(label[hold])) < 2:
        fit = hold = np.ones(len(part), dtype=bool)
    trees = fit_trees(x[fit], label[fit])
    return ToxicityModel(lexicon, trees, fit_isotonic(trees.margin(x[hold]), label[hold]))
