"""Polarities spread over neighbouring words, against a direct solution of the system."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidings.operators.propagation import spread_values
from tidings.plans import reviews
from tidings.plans.articles import corpus_for
from tidings.plans.corpus import CONTENT_COLUMNS, Corpus
from tidings.sources.tables import read_table


def _solve(weights: dict[str, Counter], known: dict[str, float]) -> dict[str, float]:
    words = [w for w in weights if w not in known]
    at = {w: i for i, w in enumerate(words)}
    system, right = np.eye(len(words)), np.zeros(len(words))
    for word in words:
        total = sum(weights[word].values())
        for other, n in weights[word].items():
            if other in known:
                right[at[word]] += 0.85 * n / total * known[other]
            else:
                system[at[word], at[other]] -= 0.85 * n / total
    return dict(zip(words, np.linalg.solve(system, right))) if words else {}


def test_context_lexicon_equals_a_direct_solution(spark, sf001, scratch):
    lexicon = {r.word: r.polarity for r in read_table(spark, sf001, "lexicon").collect()}
    known = {w: float(p) for w, p in lexicon.items() if p is not None}
    skipped = {r.word for r in read_table(spark, sf001, "stop_words").collect()} | (set(lexicon) - set(known))
    weights, occurrences = defaultdict(Counter), Counter()
    for (text,) in corpus_for(spark, sf001).kept_articles.select("text").collect():
        words = [w for w in re.findall("[a-z]+(?:'[a-z]+)?", text.lower()) if w not in skipped]
        occurrences.update(words)
        for a, b in zip(words, words[1:]):
            if a != b:
                weights[a][b] += 1
                weights[b][a] += 1
    expected = _solve(weights, known)
    got = {r.word: r for r in reviews.context_lexicon(spark, sf001, root=f"{scratch}/c").collect()}
    assert set(got) == set(occurrences) - set(known)
    for word, r in got.items():
        assert (r.occurrences, r.neighbours) == (occurrences[word], len(weights[word]))
        assert r.polarity == pytest.approx(expected.get(word, 0.0), abs=1e-5)
    agreement = spark.read.parquet(f"{scratch}/c/agreement").collect()
    assert {r.labels for r in agreement} == {"lexicon", "with new words"}
    assert len({r.articles for r in agreement}) == 1 and all(0 < r.agreeing <= r.articles for r in agreement)


def test_spreading_over_chains_islands_and_signs(spark):
    # A chain from a known word, two words that only know each other, and a pair of opposites.
    pairs = [("good", "a", 3), ("a", "b", 1), ("b", "c", 2), ("x", "y", 5), ("good", "m", 1), ("bad", "m", 1)]
    weights = defaultdict(Counter)
    for a, b, n in pairs:
        weights[a][b] = weights[b][a] = n
    links = spark.createDataFrame([(a, b, n) for a, row in weights.items() for b, n in row.items()], "word string, neighbour string, weight long")
    known = spark.createDataFrame([("good", 1.0), ("bad", -1.0), ("unused", 0.5)], "word string, value double")
    got = dict(spread_values(links, known, 0.85, 1e-6).collect())
    assert got == pytest.approx(_solve(weights, {"good": 1.0, "bad": -1.0}), abs=1e-6)
    assert got["x"] == got["y"] == got["m"] == 0
    reverse = dict(spread_values(links, known.withColumn("value", -F.col("value")), 0.85, 1e-6).collect())
    assert reverse == pytest.approx({word: -value for word, value in got.items()}, abs=1e-12)
    assert spread_values(links.where("weight > 9"), known, 0.85, 1e-6).collect() == []


def test_a_task_sorts_the_words_of_few_articles_however_many_there_are(spark):
    article = {c: F.lit(None).cast("string") for c in CONTENT_COLUMNS} | {
        "object_key": F.concat(F.lit("a"), F.col("id")),
        **{c: F.lit("one of two") for c in ("title", "description", "snippet")},
    }
    articles = spark.range(2000).select(*[column.alias(name) for name, column in article.items()])
    skipped = spark.createDataFrame([("of",)], "word string")
    rows = reviews.following_words(Corpus(articles, None), skipped, text_per_task=1000)
    assert {(r.word, r.next): r["count"] for r in rows.groupBy("word", "next").count().collect()} == {
        ("one", "two"): 6000,
        ("two", "one"): 4000,
        ("two", None): 2000,
    }
    # 2,000 articles of 32 characters: 64 tasks with 188 words on average.
    assert rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 600
