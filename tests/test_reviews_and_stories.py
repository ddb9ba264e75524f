"""Review-based models, lexicon releases, story groups and the streaming word model."""

from __future__ import annotations

import dataclasses
import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidings.functions.times import utc_date
from tidings.plans import analytics, reviews
from tidings.plans.articles import corpus_for
from tidings.plans.corpus import Corpus
from tidings.plans.ingest import archive_scan
from tidings.sources.tables import read_resources, read_table
from tidings.streaming import ingest as stream_ingest
from tidings.streaming import monitors, tables


def test_restatement_equals_scoring_with_each_release_alone(spark, sf01):
    articles = read_table(spark, sf01, "articles")
    releases = read_table(spark, sf01, "lexicon_releases")
    days = sorted(r[0] for r in releases.select("released_on").distinct().collect())
    stored = dict(articles.select("object_key", utc_date(F.col("stored_at"))).collect())
    resources = read_resources(spark, sf01)
    scores = {}
    for day in days:
        lexicon = releases.where(F.col("released_on") == F.lit(day))
        corpus = Corpus(articles, dataclasses.replace(resources, lexicon=lexicon))
        scores[day] = {r[0]: (r[1], r[2]) for r in corpus.sentiment.select("object_key", "polarity", "label").collect()}
    got = analytics.lexicon_restatement(spark, sf01).collect()
    assert len(got) == len(scores[days[0]])
    for r in got:
        day = max((d for d in days if d <= stored[r.object_key]), default=None)
        own = scores[day][r.object_key] if day else (None, None)
        newest = scores[days[-1]][r.object_key]
        assert (r.released_on, r.polarity, r.label) == (day, *own)
        assert (r.newest_polarity, r.newest_label) == newest
        assert r.changed == (own[1] != newest[1] if day else None)


def test_accuracy_counts_add_up(spark, sf01):
    rows = {r.model: r for r in reviews.sentiment_accuracy(spark, sf01).collect()}
    assert set(rows) == {"lexicon", "logistic", "naive_bayes"}
    assert len({r.articles for r in rows.values()}) == 1
    for r in rows.values():
        assert r.true_positive + r.false_positive + r.true_negative + r.false_negative == r.articles > 0


def test_review_model_ignores_later_reviews_and_labels_every_article(spark, sf01, scratch):
    got = {r.object_key: r for r in reviews.reviewed_label_model(spark, sf01, root=f"{scratch}/m").collect()}
    assert len(got) == corpus_for(spark, sf01).kept_articles.count()
    assert all(0 <= r.probability <= 1 and (r.label == "positive") == (r.probability >= 0.5) for r in got.values())
    assert spark.read.parquet(f"{scratch}/m/accuracy").first().reviewed > 0
    # With a cutoff before every article there is nothing to learn from.
    blank = reviews.reviewed_label_model(spark, sf01, cutoff="2000-01-01T00:00:00Z").select("probability").distinct()
    assert [r[0] for r in blank.collect()] == [0.5]


@pytest.fixture()
def growing(sf001, scratch):
    """A data folder whose topic can grow by further files."""
    folder = f"{scratch}/tables"
    os.makedirs(folder)  # copying the folder itself would copy its access rights
    for name in os.listdir(sf001):
        if not name.startswith("topic_messages"):
            shutil.copyfile(f"{sf001}/{name}", f"{folder}/{name}")
    return folder


def _grow_topic(sf001, folder, part):
    messages = pq.read_table(f"{sf001}/topic_messages.parquet")
    odd = pc.bit_wise_and(messages["offset"], 1)
    pq.write_table(messages.filter(pc.equal(odd, part)), f"{folder}/topic_messages-{part}.parquet")


def test_topic_subscription_resumes_without_loss_or_repeat(spark, sf001, growing, scratch):
    for part in (0, 1):
        _grow_topic(sf001, growing, part)
        got = stream_ingest.topic_subscribe(spark, growing, f"{scratch}/stream").collect()
    assert sorted(map(repr, got)) == sorted(map(repr, stream_ingest.topic_subscribe(spark, sf001).collect()))


def test_archive_alarm_resumes_without_loss_or_repeat(spark, sf001, growing, scratch):
    for part in (0, 1):
        _grow_topic(sf001, growing, part)
        got = monitors.stream_archive_alarm(spark, growing, f"{scratch}/stream").collect()
    assert got and sorted(map(repr, got)) == sorted(map(repr, monitors.stream_archive_alarm(spark, sf001).collect()))
