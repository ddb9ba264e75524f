"""Golden messages and pages: routing, naming, last write wins, feed unnesting.

All message values and page bodies are made up for the test; some are broken
on purpose (truncated JSON, missing keys, null values).
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tidings import schemas
from tidings.operators import feed as fd
from tidings.operators import ingest as ing

T0 = dt.datetime(2024, 7, 26, 12, 0, 0)

GOLDEN_VALUES = [
    '{"uuid":"a1","published_at":"2024-07-25T01:00:00.000000Z","title":"v1"}',
    '{"uuid":"a1","published_at":"2024-07-25T01:00:00.000000Z","title":"v2"}',
    '{"uuid":"a1","published_at":"2024-07-26T01:00:00.000000Z","title":"v3"}',
    '{"uuid":"a2"}',
    "{bad",
    None,
    '{"uuid":null,"published_at":"2024-07-25T01:00:00.000000Z"}',
    '{"uuid":"a0","published_at":"2020-01-01T00:00:00.000000Z","extra":1}',
]


def golden_messages(spark, replay_first=True):
    rows = []
    for offset, value in enumerate(GOLDEN_VALUES):
        raw = value.encode() if value is not None else None
        rows.append((None, raw, "news-articles", 0, offset, T0 + dt.timedelta(seconds=offset), 0))
    if replay_first:
        rows.append(rows[1])  # a replayed delivery of offset 1
    return spark.createDataFrame(rows, schemas.TOPIC_MESSAGES)


def test_routing_reasons(spark):
    routed = {r.offset: (r.status, r.reject_reason) for r in ing.route(ing.distinct_messages(golden_messages(spark))).collect()}
    assert routed == {
        0: ("accepted", None),
        1: ("accepted", None),
        2: ("accepted", None),
        3: ("rejected", "missing_key"),
        4: ("rejected", "malformed"),
        5: ("rejected", "null_value"),
        6: ("rejected", "missing_key"),
        7: ("accepted", None),
    }


def test_archive_rows_and_latest(spark):
    archive = ing.archive_rows(ing.distinct_messages(golden_messages(spark)))
    assert archive.count() == 8
    latest = ing.latest_per_key(archive)
    got = {r.object_key: json.loads(r.payload).get("title") for r in latest.collect()}
    assert got == {
        "news-articles/2024-07-25T01:00:00.000000Z_a1.json": "v2",
        "news-articles/2024-07-26T01:00:00.000000Z_a1.json": "v3",
        "news-articles/2020-01-01T00:00:00.000000Z_a0.json": None,
    }
    # Applying the resolution again changes nothing.
    again = ing.latest_per_key(latest.withColumn("status", F.lit("accepted")))
    assert sorted(r.object_key for r in again.collect()) == sorted(got)
    extra = [json.loads(r.payload) for r in latest.collect() if "a0" in r.object_key][0]
    assert extra["extra"] == 1


def test_parse_archive_articles_drops_unknown_fields(spark):
    latest = ing.latest_per_key(ing.archive_rows(golden_messages(spark)))
    parsed = ing.parse_archive_articles(latest)
    assert "extra" not in parsed.columns
    ts = {r.object_key: r.ts for r in parsed.collect()}
    assert ts["news-articles/2020-01-01T00:00:00.000000Z_a0.json"] == dt.datetime(2020, 1, 1)


ARTICLE = {"uuid": "u{}", "title": "t{}", "language": "{}", "published_at": "2024-07-25T01:00:00Z", "extra": None}


def _article(i, lang):
    a = {k: (v.format(i) if k != "language" else lang) if isinstance(v, str) else v for k, v in ARTICLE.items()}
    return a


def golden_pages(spark):
    langs = ["en", "fr", "en", "en", "en"]
    pages = [
        (1, T0, 200, json.dumps({"meta": {}, "data": [_article(i, lang) for i, lang in enumerate(langs)]})),
        (2, T0, 200, '{"data":[]}'),
        (3, T0, 429, '{"error":{"code":"x"}}'),
        (4, T0, 500, "{bad"),
        (5, T0, 500, ""),
    ]
    return spark.createDataFrame(pages, schemas.FEED_PAGES)


def test_feed_unnest_and_select(spark):
    pages = golden_pages(spark)
    rows = fd.feed_articles(pages).collect()
    assert [(r.page_id, r.pos) for r in rows] == [(1, i) for i in range(5)]
    chosen = [(r.page_id, r.pos) for r in fd.select_articles(pages).collect()]
    assert sorted(chosen) == [(1, 0), (1, 2), (1, 3)]
    outcomes = {r.page_id: r.outcome for r in fd.classify_pages(pages).collect()}
    assert outcomes == {1: "ok", 2: "empty", 3: "error", 4: "malformed", 5: "malformed"}


def test_publish_round_trip(spark):
    pages = golden_pages(spark)
    messages = fd.publishable(pages).collect()
    originals = json.loads(pages.where("page_id = 1").first().body)["data"]
    for m in messages:
        assert m.key is None
        decoded = json.loads(bytes(m.value).decode("utf-8"))
        assert decoded == originals[m.pos]  # same fields, JSON nulls kept, nothing added


def test_sentiment_shift_on_update(spark, tmp_path):
    from tests.golden import golden_articles, golden_resources
    from tidings.plans import ingest as ingest_jobs

    folder = str(tmp_path)
    stored = golden_articles(spark, ids={"a1", "a2"}).withColumn("stored_at", F.lit(T0).cast("timestamp"))
    stored.write.parquet(f"{folder}/articles.parquet")
    res = golden_resources(spark)
    res.lexicon.write.parquet(f"{folder}/lexicon.parquet")
    res.stop_words.write.parquet(f"{folder}/stop_words.parquet")
    res.nouns.write.parquet(f"{folder}/nouns.parquet")
    res.noun_exceptions.write.parquet(f"{folder}/noun_exceptions.parquet")
    # Made-up edits: a1 turns negative an hour after it was stored; a2 is
    # resent unchanged but older than its stored copy, so it is no update.
    a1 = {"uuid": "a1", "published_at": "2024-07-25T01:00:00.000000Z", "title": "Bad markets",
          "description": "Banks fall", "snippet": "Very bad news", "language": "en", "source": "example.com"}
    a2 = {"uuid": "a2", "published_at": "2024-07-25T02:00:00.000000Z", "title": "Bad storms",
          "description": "The markets fall", "snippet": "Very bad", "language": "en", "source": "example.com"}
    rows = [
        (None, json.dumps(a1).encode(), "news-articles", 0, 1, T0 + dt.timedelta(hours=1), 0),
        (None, json.dumps(a2).encode(), "news-articles", 0, 2, T0 - dt.timedelta(hours=1), 0),
    ]
    spark.createDataFrame(rows, schemas.TOPIC_MESSAGES).write.parquet(f"{folder}/topic_messages.parquet")
    got = ingest_jobs.sentiment_shift_on_update(spark, folder).collect()
    assert [(r.object_key[-7:-5], r.stored_label, r.updated_label) for r in got] == [("a1", "positive", "negative")]
    assert got[0].polarity_change < 0
