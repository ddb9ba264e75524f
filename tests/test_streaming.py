"""Streaming jobs equal their batch counterparts, also across a restart.

The topic dump is split into several files. The first run sees only some of
them; the second run, on the same checkpoint, sees the rest. The final tables
must equal the batch results over all messages: nothing lost, nothing twice.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidings.operators import feed as fd
from tidings.operators import ingest as ing
from tidings.plans import ingest as batch_ingest
from tidings.plans.corpus import Corpus
from tidings.sources.tables import read_resources, read_table
from tidings.streaming import ingest as sing
from tidings.streaming import monitors, tables
from tidings.streaming.common import read_table_stream, run_to_end
from tests.oracle_compare import assert_matches


def _split_table(spark, data_dir, folder, table="topic_messages", key="offset", parts=4):
    """Write a table as ``parts`` files."""
    msgs = read_table(spark, data_dir, table)
    bucket = F.pmod(F.col(key), F.lit(parts))
    for i in range(parts):
        msgs.where(bucket == i).coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def _stage(spark, parts, inbox, upto, table="topic_messages"):
    """Copy the first ``upto`` parts into the watched folder as files of the table."""
    for i, part in enumerate(parts[:upto]):
        target = f"{inbox}/{table}-{i}.parquet"
        if not os.path.exists(target):
            df = spark.read.parquet(part)
            df.coalesce(1).write.parquet(f"{inbox}/_tmp{i}")
            produced = [f for f in os.listdir(f"{inbox}/_tmp{i}") if f.endswith(".parquet")][0]
            os.rename(f"{inbox}/_tmp{i}/{produced}", target)


@pytest.fixture(scope="module")
def split(spark, sf001, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("topic"))
    return _split_table(spark, sf001, f"{base}/parts")


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_keyed_tables_restart(spark, sf001, split, tmp_path):
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    resources = read_resources(spark, sf001)
    roots = {n: str(tmp_path / n) for n in ("latest", "sentiment", "words", "rejects")}
    for upto in (1, 3, 4):
        _stage(spark, split, inbox, upto)

        def stream():
            return read_table_stream(spark, inbox, "topic_messages", max_files_per_trigger=1)

        run_to_end(tables.start_latest_per_key(stream(), roots["latest"]))
        run_to_end(tables.start_article_sentiment(stream(), resources, roots["sentiment"], hourly=True))
        run_to_end(tables.start_word_label_counts(stream(), resources, roots["words"]))
        run_to_end(monitors.start_reject_rate(stream(), roots["rejects"]))

    latest = ing.latest_per_key(batch_ingest.archive_rows(spark, sf001))
    got_latest = tables.KeyedVersions(f"{roots['latest']}/table", tables.LATEST_SCHEMA).current(spark)
    assert_matches(_rows(got_latest), _rows(latest.select(*got_latest.columns)))

    articles = ing.parse_archive_articles(latest)
    corpus = Corpus(articles, resources)
    expected_sent = corpus.sentiment.select("object_key", "source", "ts", "polarity", "label")
    assert_matches(_rows(tables.read_article_sentiment(spark, roots["sentiment"])), _rows(expected_sent))

    hourly = (
        corpus.sentiment.where(F.col("ts").isNotNull())
        .groupBy(F.window("ts", "1 hour").start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("stories"),
            F.count(F.when(F.col("label") == "positive", 1)).alias("positive"),
            F.count(F.when(F.col("label") == "negative", 1)).alias("negative"),
            F.avg("polarity").alias("mean_polarity"),
        )
    )
    assert_matches(_rows(tables.read_hourly_sentiment(spark, roots["sentiment"])), _rows(hourly))

    words = corpus.word_frequencies.select("word", "negative", "positive")
    assert_matches(_rows(tables.read_word_label_counts(spark, roots["words"])), _rows(words))

    rejects = monitors.read_reject_rate(spark, roots["rejects"]).select("window_start", "messages")
    routed = ing.route(ing.distinct_messages(read_table(spark, sf001, "topic_messages")))
    expected_rejects = routed.groupBy(F.window("timestamp", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    assert_matches(_rows(rejects), _rows(expected_rejects))


def test_late_messages_and_bursts_restart(spark, sf001, split, tmp_path):
    inbox, late, bursts = (str(tmp_path / n) for n in ("inbox", "late", "bursts"))
    os.makedirs(inbox)
    for upto in (2, 4):
        _stage(spark, split, inbox, upto)
        run_to_end(monitors.start_late_messages(read_table_stream(spark, inbox, "topic_messages", 1), late))
        run_to_end(monitors.start_source_bursts(read_table_stream(spark, inbox, "topic_messages", 1), bursts))
    messages = read_table(spark, sf001, "topic_messages")
    expected = _rows(monitors.late_messages(messages))
    assert expected
    assert_matches(_rows(spark.read.parquet(f"{late}/late")), expected)
    sessions = monitors.source_sessions(messages).select("source", "s.start", "s.end", "messages")
    assert_matches(_rows(monitors.read_source_bursts(spark, bursts)), _rows(sessions))


def test_feed_to_topic_matches_batch_publish(spark, sf001, tmp_path):
    got = sing.feed_to_topic(spark, sf001, root=str(tmp_path / "f2t"))
    expected = fd.publishable(read_table(spark, sf001, "feed_pages")).select("page_id", "pos", "value")
    assert_matches(_rows(got), _rows(expected))


def test_keyed_versions_compaction_keeps_the_table(spark, sf001, split, tmp_path):
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    _stage(spark, split, inbox, 4)
    root = str(tmp_path / "latest")
    stream = read_table_stream(spark, inbox, "topic_messages", max_files_per_trigger=1)
    run_to_end(tables.start_latest_per_key(stream, root, compact_every=2))
    store = tables.KeyedVersions(f"{root}/table", tables.LATEST_SCHEMA)
    assert spark.read.parquet(f"{root}/table/base/_commits").count() >= 1
    latest = ing.latest_per_key(batch_ingest.archive_rows(spark, sf001))
    got = store.current(spark)
    assert_matches(_rows(got), _rows(latest.select(*got.columns)))
