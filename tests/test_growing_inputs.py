"""Tables that grow between runs, folder tables, and odd JSON. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

from pyspark.sql import functions as F

from tidings import schemas
from tidings.functions import json as js
from tidings.plans import analytics, articles, features, ingest
from tidings.streaming import ingest as stream_ingest


def _copy_tables(source, target, names):
    os.makedirs(target)
    for name in names:
        shutil.copyfile(f"{source}/{name}.parquet", f"{target}/{name}.parquet")


RESOURCES = ["lexicon", "nouns", "noun_exceptions", "stop_words"]


def test_new_articles_bring_all_their_words(spark, sf001, tmp_path):
    data = str(tmp_path / "data")
    _copy_tables(sf001, data, RESOURCES)
    table = spark.read.schema(schemas.TABLES["articles"]).parquet(f"{sf001}/articles.parquet")
    table.limit(5).write.parquet(f"{data}/articles.parquet")
    articles.explode_words(spark, data).count()
    new = table.where("title is not null").limit(1).select(
        *[
            {"object_key": F.lit("new"), "title": F.lit("Zyxwv qqqq"), "description": F.lit(""), "snippet": F.lit("zyxwv")}
            .get(c, F.col(c)).alias(c)
            for c in table.columns
        ]
    )
    new.write.mode("append").parquet(f"{data}/articles.parquet")
    words = [r.word for r in articles.explode_words(spark, data).where("object_key = 'new'").orderBy("pos").collect()]
    assert [w for w in words if w] == ["zyxwv", "qqqq", "zyxwv"]
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_streams_read_file_and_folder_tables(spark, sf001, tmp_path):
    batch = ingest.archive_rows(spark, sf001).count()
    folder = str(tmp_path / "folder")
    spark.read.parquet(f"{sf001}/topic_messages.parquet").repartition(3).write.parquet(f"{folder}/topic_messages.parquet")
    assert batch > 0
    for data in (sf001, folder):
        assert stream_ingest.topic_to_archive(spark, data).count() == batch


def test_long_pages_keep_every_article(spark):
    rows = spark.range(3000).select(
        (F.col("id") / 1500).cast("long").alias("page_id"), (F.col("id") % 1500).cast("int").alias("pos"),
        F.lit(None).cast("binary").alias("key"), F.lit(b"{}").alias("value"), F.current_timestamp().alias("fetched_at"),
    )
    assert stream_ingest.topic_stand_in_columns(rows).select("offset").distinct().count() == 3000


def test_json_is_one_whole_value(spark):
    cases = {
        '{"a": 1}': True, '{"a": 1} trailing': False, '{"a": 1}, {"a": 2}': False, '{"a": 1}] x': False,
        '{"a": 1} } x': False, '{"a": 1, "a": 2}': True, "": False, "[1]": False, '{"a": ': False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "text string")
    got = {r.text: r.ok for r in df.select("text", js.is_object(js.parse(F.col("text"))).alias("ok")).collect()}
    assert got == cases


def _messages(spark, path, payloads, first_offset=0):
    day = dt.datetime(2024, 7, 1)
    rows = [(None, json.dumps(p).encode(), "news-articles", 0, i, day, 0) for i, p in enumerate(payloads, first_offset)]
    spark.createDataFrame(rows, schemas.TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(path)


def test_unknown_fields_with_any_name(spark, tmp_path):
    _messages(spark, f"{tmp_path}/topic_messages.parquet", [{"it's": 1, "x.y": None}, {"it's": None}])
    got = {r.field: (r.messages, r.non_null) for r in ingest.unknown_payload_fields(spark, str(tmp_path)).collect()}
    assert got == {"it's": (2, 1), "x.y": (1, 0)}


def test_labels_without_scored_words_keep_a_row(spark, sf001, tmp_path):
    data = str(tmp_path / "data")
    _copy_tables(sf001, data, RESOURCES)
    table = spark.read.schema(schemas.TABLES["articles"]).parquet(f"{sf001}/articles.parquet")
    plain = {"title": "qqqq", "description": "qqqq", "snippet": "qqqq"}
    table.limit(2).withColumns({k: F.lit(v) for k, v in plain.items()}).write.parquet(f"{data}/articles.parquet")
    rows = analytics.negation_share(spark, data).collect()
    assert [(r.label, r.scored_tokens, r.negated_share) for r in rows] == [("positive", 0, None)]


def test_word_counts_add_each_story_once(spark, sf001, tmp_path):
    data, root = str(tmp_path / "data"), str(tmp_path / "store")
    _copy_tables(sf001, data, [*RESOURCES, "articles"])
    story = {"published_at": "2024-07-01T00:00:00Z", "description": "", "snippet": ""}
    topic = f"{data}/topic_messages.parquet"
    _messages(spark, topic, [story | {"uuid": "n1", "title": "zyxwv zyxwv"}])
    count = lambda: {r.word: r.positive + r.negative for r in features.word_counts_merge(spark, data, root).collect()}
    assert count()["zyxwv"] == 2
    _messages(spark, topic, [story | {"uuid": "n2", "title": "zyxwv"}], first_offset=1)
    assert count()["zyxwv"] == 3


def test_word_counts_follow_growing_articles_and_edited_stories(spark, sf001, tmp_path):
    data, fresh = str(tmp_path / "data"), str(tmp_path / "fresh")
    _copy_tables(sf001, data, RESOURCES)
    table = spark.read.schema(schemas.TABLES["articles"]).parquet(f"{sf001}/articles.parquet").orderBy("object_key")
    article = {"published_at": "2024-07-01T00:00:00Z", "description": "", "snippet": ""}
    half = table.where("crc32(cast(object_key as binary)) % 2 = 0")
    half.write.parquet(f"{data}/articles.parquet")
    _messages(spark, f"{data}/topic_messages.parquet", [article | {"uuid": u, "title": "zyxwv"} for u in ("n1", "n2")])
    count = lambda root: {r.word: (r.positive, r.negative) for r in features.word_counts_merge(spark, data, root).collect()}
    assert count(f"{fresh}/a")["zyxwv"] == (2, 0)
    # The rest of the archive arrives, with one story that the topic had; the other one is edited.
    key = "news-articles/2024-07-01T00:00:00Z_n1.json"
    stored = {"object_key": F.lit(key), "title": F.lit("qqqq zyxwv zyxwv"), "description": F.lit(""), "snippet": F.lit("")}
    rest = table.exceptAll(half)
    rest.union(table.where("title is not null").limit(1).withColumns(stored)).write.mode("append").parquet(f"{data}/articles.parquet")
    _messages(spark, f"{data}/topic_messages.parquet", [article | {"uuid": "n2", "title": "wvuts"}], first_offset=2)
    grown = count(f"{fresh}/a")
    assert grown["zyxwv"] == (2, 0) and grown["wvuts"] == (1, 0)
    assert grown == count(f"{fresh}/a") == count(f"{fresh}/b")
