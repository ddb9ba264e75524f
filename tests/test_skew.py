"""Hot keys: a third of all rows in one group still gives exact, whole results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidings import schemas
from tidings.operators import ingest as ing
from tidings.plans.corpus import Corpus
from tests.golden import golden_articles, golden_resources


def _with_copies(spark, copies):
    """The golden corpus plus ``copies`` identical copies of article a2 (made up)."""
    base = golden_articles(spark)
    a2 = base.where(F.col("uuid") == "a2")
    numbered = a2.select("*", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("_i"))
    extra = numbered.select(
        *[F.concat(F.col("object_key"), F.lit("-copy-"), F.col("_i").cast("string")).alias("object_key")
          if c == "object_key" else F.col(c) for c in base.columns]
    )
    return base.unionByName(extra)


def test_hot_copy_group_is_exact(spark):
    copies = 30  # with a1..a9 this makes the copy group about three quarters of all rows
    corpus = Corpus(_with_copies(spark, copies), golden_resources(spark), partitions=4)
    groups = {r.title: r for r in corpus.content_groups().collect()}
    hot = groups["Bad storms"]
    n = copies + 2  # a2, a6 and the copies
    assert hot.n_articles == n
    one = ["bad", "storm", "market", "fall", "bad"]
    assert hot.words == one * n
    freqs = {r.word: (r.positive, r.negative) for r in corpus.word_frequencies.collect()}
    assert hot.negative_freq == n * sum(freqs[w][1] for w in one)
    plan = corpus.content_groups()._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan or "partial_count" in plan


def test_hot_object_key_keeps_the_latest_version(spark):
    t0 = dt.datetime(2024, 7, 1)
    rows = []
    for i in range(400):
        # 300 versions of one story (made up), the rest distinct stories.
        uuid = "hot" if i < 300 else f"u{i}"
        value = f'{{"uuid":"{uuid}","published_at":"2024-07-01T00:00:00Z","title":"v{i}"}}'.encode()
        rows.append((None, value, "news-articles", i % 6, i, t0 + dt.timedelta(minutes=i % 300), 0))
    msgs = spark.createDataFrame(rows, schemas.TOPIC_MESSAGES).repartition(8)
    latest = {r.object_key: r for r in ing.latest_per_key(ing.archive_rows(msgs)).collect()}
    assert len(latest) == 101
    hot = latest["news-articles/2024-07-01T00:00:00Z_hot.json"]
    assert (hot.timestamp, hot.partition, hot.offset) == (t0 + dt.timedelta(minutes=299), 299 % 6, 299)
