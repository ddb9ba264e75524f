"""The feature job on the hand-made corpus, checked value by value."""

from __future__ import annotations

import datetime as dt

import pytest

from tidings.plans.corpus import Corpus
from tests.golden import golden_articles, golden_resources

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def corpus(spark):
    return Corpus(golden_articles(spark), golden_resources(spark), partitions=4)


def test_polarity_values(corpus):
    rows = {r.object_key.split("_")[-1][:2]: r for r in corpus.sentiment.collect()}
    assert set(rows) == {"a1", "a2", "a3", "a5", "a6", "a7", "a8", "a9"}  # a4 has a null part
    assert rows["a1"].polarity == pytest.approx(0.525)
    assert rows["a2"].polarity == pytest.approx(-0.805)
    assert rows["a3"].polarity == 0 and rows["a3"].label == "positive"
    assert rows["a5"].polarity == pytest.approx(-0.7)
    assert rows["a9"].polarity == pytest.approx(0.7)


def test_word_frequencies(corpus):
    got = {r.word: (r.positive, r.negative) for r in corpus.word_frequencies.collect()}
    assert got == {
        "": (2, 0),
        "bad": (1, 5),
        "bank": (1, 1),
        "child": (0, 1),
        "dont": (1, 0),
        "fall": (0, 2),
        "good": (3, 0),
        "market": (1, 2),
        "news": (2, 1),
        "not": (1, 0),
        "q": (1, 0),
        "rally": (2, 0),
        "storm": (0, 2),
        "u": (1, 0),
        "wait": (1, 1),
    }


def test_feature_rows(corpus):
    rows = list(
        (
            (r.timestamp.replace(tzinfo=None) if r.timestamp else None),
            r.categories,
            tuple(r.words),
            tuple(r.feature),
            r.actual_label,
        )
        for r in corpus.features().collect()
    )
    def t(hour):
        return dt.datetime(2024, 7, 25, hour)

    expected = sorted(
        [
            (t(1), "business", ("good", "market", "bank", "rally", "not", "bad", "news"), (1, 11, 9), 1),
            (t(1), "tech", ("good", "market", "bank", "rally", "not", "bad", "news"), (1, 11, 9), 1),
            (
                t(2),
                "general",
                ("bad", "storm", "market", "fall", "bad", "bad", "storm", "market", "fall", "bad"),
                (1, 6, 32),
                0,
            ),
            (t(3), "general", ("q", "", "u", "news", "", "dont", "wait"), (1, 10, 2), 1),
            (None, "sports", ("good", "good", "rally"), (1, 8, 0), 1),
        ],
        key=lambda r: (r[0] is None, r[0] or dt.datetime.min, r[1]),
    )
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or dt.datetime.min, r[1]))
    assert rows == expected


def test_single_label_corpus_has_zero_negative(spark):
    one = Corpus(golden_articles(spark, ids={"a1"}), golden_resources(spark), partitions=2)
    freqs = one.word_frequencies.collect()
    assert freqs and all(r.negative == 0 for r in freqs)
    assert set(one.word_frequencies.columns) == {"word", "negative", "positive"}
