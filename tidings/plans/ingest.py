"""Batch jobs over the topic dump and the fetched feed pages.

These are the batch forms of the ingest path (feed page -> article -> topic
message -> archive). The streaming jobs in ``tidings.streaming`` apply the same
operators to unbounded inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions import json as js
from tidings.functions.times import parse_published_at, seconds_between, utc_date
from tidings.operators import feed as fd
from tidings.operators import ingest as ing
from tidings.schemas import ARTICLE_FIELD_NAMES
from tidings.session import new_output_dir
from tidings.operators.upsert import upsert_articles
from tidings.sources import archive as arc
from tidings.sources import topic
from tidings.sources.tables import read_table

DAY_SECONDS = 86_400


def _messages(spark, data_dir) -> DataFrame:
    return ing.distinct_messages(read_table(spark, data_dir, "topic_messages"))


def route_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message with its status and, for rejects, the reason."""
    return ing.route(_messages(spark, data_dir)).select("partition", "offset", "status", "reject_reason")


def archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows for every distinct message (not written)."""
    return ing.archive_rows(_messages(spark, data_dir))


def archive_write(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store every distinct message in a new archive partitioned by status and
    publish_date, then return the stored rows."""
    target = target or new_output_dir(spark, "archive")
    arc.write_archive(archive_rows(spark, data_dir), target)
    return arc.read_archive(spark, target)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-written accepted message per object name."""
    return ing.latest_per_key(archive_rows(spark, data_dir))


def scan_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read an archive as an article table: accepted rows, latest version per
    object name, payload parsed into the article fields."""
    latest = ing.latest_per_key(arc.read_archive(spark, archive_path))
    return ing.parse_archive_articles(latest)


ARCHIVE_SCAN_COLUMNS = [
    "object_key",
    "publish_date",
    "ts",
    "uuid",
    "title",
    "description",
    "snippet",
    "language",
    "published_at",
    "source",
    "categories",
]


def archive_scan(spark: SparkSession, data_dir: str, archive_path: str | None = None) -> DataFrame:
    """Write the archive from the topic dump (unless given) and scan it back."""
    if archive_path is None:
        archive_path = new_output_dir(spark, "archive")
        arc.write_archive(archive_rows(spark, data_dir), archive_path)
    return scan_archive(spark, archive_path).select(*ARCHIVE_SCAN_COLUMNS)


def archive_compaction(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the archive, publish a compacted copy next to it and read the copy."""
    root = root or new_output_dir(spark, "archive_compaction")
    archive_path = f"{root}/archive"
    arc.write_archive(archive_rows(spark, data_dir), archive_path)
    arc.compact(spark, archive_path, f"{root}/compacted")
    return arc.read_compacted(spark, f"{root}/compacted")


def _accepted_with_lag(spark, data_dir) -> DataFrame:
    routed = ing.route(_messages(spark, data_dir)).where(F.col("status") == "accepted")
    published = parse_published_at(F.col("_published_at"))
    return routed.where(published.isNotNull()).select(
        "timestamp",
        js.field_string(F.col("_v"), "source").alias("source"),
        seconds_between(F.col("timestamp"), published).alias("lag_s"),
    )


def ingest_lag_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: seconds from publication to arrival on the topic."""
    rows = _accepted_with_lag(spark, data_dir).where(F.col("source").isNotNull())
    return rows.groupBy("source").agg(
        F.count(F.lit(1)).cast("long").alias("messages"),
        F.avg("lag_s").alias("mean_lag_s"),
        F.max("lag_s").cast("long").alias("max_lag_s"),
        (F.count(F.when(F.col("lag_s") > DAY_SECONDS, 1)) / F.count(F.lit(1))).alias("late_share"),
    )


def approx_ingest_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per day of message time: exact message count and approximate 50th, 90th
    and 99th percentile of the publication-to-topic lag (rank error 1/accuracy)."""
    rows = _accepted_with_lag(spark, data_dir)
    q = F.percentile_approx("lag_s", [0.5, 0.9, 0.99], accuracy)
    per = rows.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("messages"), q.alias("_q")
    )
    return per.select(
        "day",
        "messages",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def unknown_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level message fields outside the article schema, with how many
    messages carry each and how many carry a non-null value."""
    msgs = _messages(spark, data_dir).select(F.col("value").cast("string").alias("payload"))
    objects = msgs.select(js.parse(F.col("payload")).alias("v")).where(js.is_object(F.col("v")))
    fields = objects.lateralJoin(spark.tvf.variant_explode(F.col("v").outer()))
    unknown = fields.where(~F.col("key").isin(*ARTICLE_FIELD_NAMES))
    return unknown.groupBy(F.col("key").alias("field")).agg(
        F.count(F.lit(1)).cast("long").alias("messages"),
        F.count(F.when(~F.is_variant_null("value"), 1)).cast("long").alias("non_null"),
    )


def feed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per article in the data list of every fetched page."""
    return fd.feed_articles(read_table(spark, data_dir, "feed_pages"))


def feed_select(spark: SparkSession, data_dir: str, language: str = "en", limit: int = 3) -> DataFrame:
    """English articles only, at most three per page, as the feed request asks."""
    selected = fd.select_articles(read_table(spark, data_dir, "feed_pages"), language, limit)
    return selected.select("page_id", "pos", "uuid", "title", "language", "published_at", "source")


def topic_publish(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Encode each selected feed article as a keyless UTF-8 JSON message and
    write the messages to a file sink of the topic's shape."""
    messages = fd.publishable(read_table(spark, data_dir, "feed_pages"))
    target = target or new_output_dir(spark, "topic_publish")
    topic.write_messages(messages, target)
    return topic.read_messages(spark, target).select("page_id", "pos", "key", "value")


def page_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable, empty, error and broken pages and their article counts per HTTP status."""
    pages = fd.classify_pages(read_table(spark, data_dir, "feed_pages"))
    return pages.groupBy("http_status", "outcome").agg(
        F.count(F.lit(1)).cast("long").alias("pages"),
        F.coalesce(F.sum("n_articles"), F.lit(0)).cast("long").alias("articles"),
    )


def feed_poll_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of polling: pages, articles, and how many were new or repeats.

    ``uuid`` and ``published_at`` name a story. Its first appearance (by fetch
    time, page and position) is new; all others repeat it. Appearances are
    counted per story and day first, so a story polled very often is no hot key.
    """
    pages = read_table(spark, data_dir, "feed_pages")
    day = utc_date(F.col("fetched_at")).alias("day")
    polls = pages.groupBy(day).agg(F.count(F.lit(1)).alias("polls"))
    found = fd.feed_articles(pages).where("uuid is not null and published_at is not null")
    seen = found.select("page_id", "uuid", "published_at").join(pages.select("page_id", day), "page_id")
    per_day = seen.groupBy("uuid", "published_at", "day").agg(F.count(F.lit(1)).alias("n"))
    first = Window.partitionBy("uuid", "published_at")
    articles = (
        per_day.withColumn("_new", (F.col("day") == F.min("day").over(first)).cast("long"))
        .groupBy("day")
        .agg(F.sum("n").alias("articles"), F.sum("_new").alias("new_stories"))
    )
    filled = polls.join(articles, "day", "left").fillna(0, ["articles", "new_stories"])
    return filled.select(
        "day",
        "polls",
        "articles",
        "new_stories",
        (F.col("articles") - F.col("new_stories")).alias("repeats"),
        F.when(F.col("articles") > 0, F.col("new_stories") / F.col("articles")).alias("new_share"),
    )


def article_table_upsert(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the latest accepted topic messages into the article table by
    object name and return the merged table (written to ``target``)."""
    articles = read_table(spark, data_dir, "articles")
    archive_path = new_output_dir(spark, "archive")
    arc.write_archive(archive_rows(spark, data_dir), archive_path)
    updates = scan_archive(spark, archive_path)
    merged = upsert_articles(articles, updates)
    target = target or new_output_dir(spark, "article_table")
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def sentiment_shift_on_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored stories whose newer version on the topic changes their sentiment.

    A topic version updates a stored article when it has the same object name
    and a later message time than the article's ``stored_at``. Both versions
    are scored with the lexicon; rows are the updates whose label differs,
    with both labels and the polarity change.
    """
    from tidings.plans.corpus import Corpus
    from tidings.sources.tables import read_resources

    articles = read_table(spark, data_dir, "articles")
    resources = read_resources(spark, data_dir)
    latest = ing.latest_per_key(archive_rows(spark, data_dir))
    updates = ing.parse_archive_articles(latest)
    stored = articles.select("object_key", "stored_at")
    newer = updates.join(stored, "object_key").where(F.col("timestamp") > F.col("stored_at"))
    keys = newer.select("object_key")
    before = Corpus(articles.join(keys, "object_key", "left_semi"), resources).sentiment
    after = Corpus(newer.drop("stored_at"), resources).sentiment
    pairs = before.select("object_key", "source", F.col("label").alias("stored_label"), F.col("polarity").alias("_p0")).join(
        after.select("object_key", F.col("label").alias("updated_label"), F.col("polarity").alias("_p1")), "object_key"
    )
    return pairs.where(F.col("stored_label") != F.col("updated_label")).select(
        "object_key", "source", "stored_label", "updated_label", (F.col("_p1") - F.col("_p0")).alias("polarity_change")
    )
