"""Language identification with averaged subword embeddings.

Each word gives a few subwords: the word itself, its beginning and its end. They
are hashed into a table of embeddings; a text is the mean of its subwords, and a
linear softmax names the language. Both are trained by stochastic gradient
descent on a bounded sample. Some of its texts take part a second time in disguise,
with the letters swapped by a random cipher: they stand for every language that nobody
taught and train a class of their own. Confidences are calibrated on rows kept aside,
which also set the confidence below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.text_blocks import LOWER, TextBlock, text_blocks

MAX_TRAINING_ROWS = 6_000
DISGUISED = 0.25  # of the training rows
MAX_SUBWORDS = 4_096  # of a training text; the most frequent ones of longer texts
BUCKETS = 1 << 16
SIZE = 16
EPOCHS = 4
PRECISION = 0.99  # wanted of accepted predictions
UNKNOWN = "und"
PREDICTION = "struct<lang: string, score: double, accepted: boolean>"


def _subwords(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashed subwords, five per word, and where each text's subwords begin."""
    begin, end, first = block.words()
    cuts = [(begin, end), *[(begin, np.minimum(begin + n, end)) for n in (2, 4)], *[(np.maximum(end - n, begin), end) for n in (2, 4)]]
    hashes = [block.hash(a, b) ^ np.uint64(k * 0x9E3779B1) for k, (a, b) in enumerate(cuts)]
    return (np.column_stack(hashes).ravel() % np.uint64(BUCKETS)).astype(np.int32), first * len(cuts)


@dataclass
class LanguageModel:
    languages: list[str]
    logits: np.ndarray  # of each hashed subword: its embedding times the softmax weights;
    # the last column stands for all other languages
    bias: np.ndarray
    sharpness: float = 1.0
    least_score: float = 0.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Calibrated probability of each language and of any other, one row per text."""
        out = [np.zeros((0, len(self.bias)))]
        for block in text_blocks(texts):
            buckets, first = _subwords(block)
            sums = np.zeros((len(block), len(self.bias)))
            for k, column in enumerate(self.logits.T):
                running = np.concatenate([[0.0], np.cumsum(column[buckets], dtype=np.float64)])
                sums[:, k] = running[first[1:]] - running[first[:-1]]
            out.append(sums / np.maximum(np.diff(first), 1)[:, None] + self.bias)
        return softmax(np.concatenate(out) * self.sharpness)

    def column(self, text: Column) -> Column:
        """``lang``, ``score`` and ``accepted`` of a text column.

        ``lang`` is ``und`` with score 0 for null and for texts without a letter.
        """

        @F.arrow_udf(PREDICTION)
        def language(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in texts:
                p = self.scores(batch)[:, :-1]
                best, score = np.argmax(p, axis=1), p.max(axis=1)
                columns = [pa.array(np.array(self.languages, dtype=object)[best], type=pa.string()), pa.array(score), pa.array(score >= self.least_score)]
                yield pa.StructArray.from_arrays(columns, names=["lang", "score", "accepted"])

        nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
        if not self.languages:
            return nothing
        return F.when(F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False)), language(text)).otherwise(nothing)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True)) if x.size else x
    return e / e.sum(axis=-1, keepdims=True) if x.size else x


def cipher(seed: int) -> np.ndarray:
    """A random swap of the letters a-z and of the bytes of other scripts."""
    draw, letters = np.random.default_rng(seed), LOWER.copy()
    for kind in (np.arange(97, 123), np.arange(128, 256)):
        letters[kind] = draw.permutation(kind)
    letters[65:91] = letters[97:123]
    return letters


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as distinct subwords with their counts; some also in disguise."""
    for batch in batches:
        rows = []
        for text, lang, order in zip(*[batch.column(c).to_pylist() for c in ("text", "lang", "order")]):
            block = TextBlock([text.encode()])
            seen = [(lang, block)]
            if order % 1000 < 1000 * DISGUISED:
                seen.append((None, block.with_letters(cipher(order % (1 << 32)))))
            for name, block in seen:
                ids, counts = np.unique(_subwords(block)[0], return_counts=True)
                most = np.sort(np.argsort(-counts, kind="stable")[:MAX_SUBWORDS])
                rows.append((name, order, ids[most], counts[most].astype(np.float32)))
        types = [pa.string(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.float32())]
        columns = [pa.array([r[k] for r in rows], type=t) for k, t in enumerate(types)]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "order", "ids", "counts"])


def fit_languages(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel:
    """Learn from rows ``(doc_id, text, lang)``; at most ``max_rows``, picked by a
    hash of ``doc_id``, are used, a fifth of them for calibration. A prediction is
    accepted if its language is likelier than all else together and if 99 % of the
    predictions kept aside that score as high are right. Rows without a
    language or text are left out. Without any, the model answers ``und``."""
    usable = labelled.where("lang is not null and text is not null")
    chosen = usable.select("doc_id", F.xxhash64(F.lit("language"), "doc_id").alias("order")).orderBy("order").limit(max_rows)
    # At most max_rows small rows, so their broadcast is bounded.
    sample = usable.join(F.broadcast(chosen.distinct()), "doc_id").select("text", "lang", "order")
    # As Arrow: a Python object for each subword would take ten times the memory.
    rows = sample.mapInArrow(_bags, "lang string, order long, ids array<int>, counts array<float>").toArrow().to_pandas()
    rows = rows[rows["ids"].map(len) > 0].sort_values(["order", "lang"])
    languages = sorted(rows["lang"].dropna().unique())
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 1)), np.zeros(1))
    # Disguised texts have no language; their class comes last.
    target = np.array([len(languages) if lang is None else languages.index(lang) for lang in rows["lang"]])
    bags = [(i, c / np.sum(c, dtype=np.float64)) for i, c in zip(rows["ids"], rows["counts"])]
    draw = np.random.default_rng(7)
    embedding = draw.normal(0, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32)
    weights, bias = np.zeros((SIZE, len(languages) + 1), dtype=np.float32), np.zeros(len(languages) + 1, dtype=np.float32)
    held = np.arange(len(bags)) % 5 == 4
    fit = np.flatnonzero(~held)
    steps, done = EPOCHS * len(fit), 0
    for _ in range(EPOCHS):
        for k in draw.permutation(fit):
            ids, share = bags[k]
            rate = 0.5 * (1 - done / steps)
            mean = share @ embedding[ids]
            error = softmax(mean @ weights + bias)
            error[target[k]] -= 1
            back = weights @ error
            weights -= rate * np.outer(mean, error)
            bias -= rate * error
            embedding[ids] -= (rate * len(ids) * share[:, None] * back).clip(-1, 1)
            done += 1
    model = LanguageModel(languages, embedding @ weights, bias)
    test = np.flatnonzero(held) if held.any() else fit
    logits = np.stack([bags[k][1] @ model.logits[bags[k][0]] for k in test]) + bias
    truth = target[test]

    def loss(sharpness: float) -> float:
        return -np.log(np.maximum(softmax(logits * sharpness)[np.arange(len(test)), truth], 1e-12)).mean()

    model.sharpness = float(min(np.geomspace(0.05, 20, 60), key=loss))
    p = softmax(logits * model.sharpness)[:, :-1]
    order = np.argsort(-p.max(axis=1), kind="stable")
    right = np.cumsum(p.argmax(axis=1)[order] == truth[order]) / np.arange(1, len(test) + 1)
    good = np.flatnonzero(right >= PRECISION)
    model.least_score = max(0.5, float(p.max(axis=1)[order[good[-1]]])) if len(good) else 1.0
    return model
