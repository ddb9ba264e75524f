"""The per-object JSON archive reader and the corpus options."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from tidings.plans.corpus import Corpus
from tests.golden import GOLDEN_ARTICLES, golden_articles, golden_resources


def _write_objects(folder):
    for uuid, title, desc, snippet, published, cats in GOLDEN_ARTICLES:
        name = f"news-articles/{published}_{uuid}.json"
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        article = {"uuid": uuid, "title": title, "description": desc, "snippet": snippet,
                   "language": "en", "published_at": published, "source": "example.com",
                   "categories": cats, "unknown_field": 1}
        with open(path, "w") as out:
            out.write(json.dumps(article))
    with open(os.path.join(folder, "news-articles", "notes.txt"), "w") as out:
        out.write("not an article")


def test_given_labels_replace_lexicon_labels(spark):
    labels = spark.createDataFrame(
        [("news-articles/2024-07-25T01:00:00.000000Z_a1.json", "negative")], "object_key string, label string"
    )
    corpus = Corpus(golden_articles(spark), golden_resources(spark), labels=labels)
    got = {r.object_key[-7:-5]: r.label for r in corpus.sentiment.collect()}
    assert got["a1"] == "negative" and got["a2"] == "negative" and got["a3"] == "positive"


def test_drop_empty_tokens_and_keep_words(spark):
    base = Corpus(golden_articles(spark), golden_resources(spark))
    no_empty = Corpus(golden_articles(spark), golden_resources(spark), drop_empty_tokens=True)
    assert base.word_frequencies.where(F.col("word") == "").count() == 1
    assert no_empty.word_frequencies.where(F.col("word") == "").count() == 0
    res = golden_resources(spark)
    with_not = res.stop_words.unionByName(spark.createDataFrame([("not",)], "word string"))
    resources = type(res)(res.lexicon, with_not, res.nouns, res.noun_exceptions)
    kept = Corpus(golden_articles(spark), resources)
    strict = Corpus(golden_articles(spark), resources, keep_words=())
    assert kept.word_frequencies.where(F.col("word") == "not").count() == 1
    assert strict.word_frequencies.where(F.col("word") == "not").count() == 0
