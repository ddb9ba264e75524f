"""Streaming ingest: feed pages -> topic -> archive.

``start_feed_to_topic`` publishes the selected articles of each fetched page;
``start_topic_to_archive`` validates every message and appends it to the
archive partitioned by status and publish date. Chained through the topic they
form the continuous ingest, triggered every 120 seconds (the feed's poll
cadence) or once for a backfill.

Delivery guarantees: both stages checkpoint their source progress and write
through sinks that commit per micro-batch (Kafka or a file sink with its
commit log), so a restart neither loses nor repeats work. Exact repeats of a
message (same topic, partition and offset) are dropped by streaming
deduplication whose state lives in the checkpoint; accepted and rejected rows
of a micro-batch land in one sink and commit together. A storage error fails
the micro-batch, which is retried from the checkpoint, never skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings import schemas
from tidings.functions import json as js
from tidings.operators import feed as fd
from tidings.operators import ingest as ing
from tidings.session import new_output_dir
from tidings.sources import archive as arc
from tidings.sources.topic import read_topic_stream
from tidings.streaming.common import POLL_INTERVAL, read_table_stream, run_to_end, trigger_options

TOPIC_NAME = "news-articles"
# Offsets of the file stand-in for the topic: the low bits number a page's
# articles. No page of at most 2 GB can hold more than they count.
ARTICLE_BITS = 28


def topic_stand_in_columns(messages: DataFrame) -> DataFrame:
    """Give published messages the columns a topic reader delivers.

    Kafka assigns partition, offset and timestamp itself; the Parquet stand-in
    uses partition 0, an offset derived from (page_id, pos) and the page's
    fetch time.
    """
    return messages.select(
        "page_id",
        "pos",
        "key",
        "value",
        F.lit(TOPIC_NAME).alias("topic"),
        F.lit(0).alias("partition"),
        (F.shiftleft(F.col("page_id").cast("long"), ARTICLE_BITS) + F.col("pos")).alias("offset"),
        F.col("fetched_at").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def start_feed_to_topic(
    pages: DataFrame,
    topic_target: str,
    checkpoint: str,
    fmt: str = "parquet",
    options: dict | None = None,
    trigger: str | None = "availableNow",
):
    """Publish the English articles (at most three per page) of each page."""
    messages = fd.publishable(pages, carry=("fetched_at",))
    if fmt == "kafka":
        writer = messages.select("key", "value").writeStream.format("kafka").option("topic", topic_target)
        writer = writer.options(**(options or {}))
        return writer.option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start()
    out = topic_stand_in_columns(messages)
    writer = out.writeStream.format(fmt).option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger))
    return writer.start(topic_target)


def start_topic_to_archive(
    messages: DataFrame, archive_path: str, checkpoint: str, trigger: str | None = "availableNow"
):
    """Validate each distinct message and append it to the archive."""
    rows = ing.archive_rows(messages.dropDuplicates(ing.MESSAGE_ID))
    writer = (
        rows.select(*schemas.ARCHIVE.fieldNames())
        .writeStream.format("parquet")
        .partitionBy(*arc.ARCHIVE_PARTITIONS)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
    )
    return writer.start(archive_path)


def feed_to_topic(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replay ``feed_pages`` as a stream into a topic folder; return the
    published messages (page_id, pos, value)."""
    root = root or new_output_dir(spark, "feed_to_topic")
    pages = read_table_stream(spark, data_dir, "feed_pages")
    run_to_end(start_feed_to_topic(pages, f"{root}/topic", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/topic").select("page_id", "pos", "value")


def topic_to_archive(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replay ``topic_messages`` as a stream into an archive; return its rows."""
    root = root or new_output_dir(spark, "topic_to_archive")
    messages = read_table_stream(spark, data_dir, "topic_messages")
    run_to_end(start_topic_to_archive(messages, f"{root}/archive", f"{root}/checkpoint"))
    return arc.read_archive(spark, f"{root}/archive")


DECODED_FIELDS = ["uuid", "title", "published_at", "language", "source", "categories"]


def start_topic_subscribe(messages: DataFrame, target: str, checkpoint: str, trigger: str | None = "availableNow"):
    """Decode each message value into article fields and append the rows to ``target``."""
    article = js.article_struct(js.parse(F.col("value").cast("string"))).alias("_a")
    rows = messages.select(*ing.MESSAGE_ID, "timestamp", article)
    writer = rows.select(*ing.MESSAGE_ID, "timestamp", *[f"_a.{c}" for c in DECODED_FIELDS]).writeStream
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start(target)


def topic_subscribe(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Read the topic as a stream and return every message with its article fields.

    Messages delivered twice are stored as they come and resolved on read, so the
    stream keeps no state that grows with the topic.
    """
    root = root or new_output_dir(spark, "topic_subscribe")
    messages = read_table_stream(spark, data_dir, "topic_messages")
    run_to_end(start_topic_subscribe(messages, f"{root}/decoded", f"{root}/checkpoint"))
    return ing.distinct_messages(spark.read.parquet(f"{root}/decoded")).drop("topic")


def start_ingest_stream(
    spark: SparkSession,
    pages: DataFrame,
    root: str,
    trigger: str | None = POLL_INTERVAL,
    topic: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> tuple:
    """Start both stages: pages -> topic -> archive below ``root``.

    Returns the two running queries (publish, archive). With the default
    trigger they run every 120 seconds, the feed's poll cadence; the archive
    stage watches the topic, so new messages flow through on its next trigger.
    The topic is a folder below ``root`` unless ``topic`` names another one, or
    a Kafka topic with ``fmt="kafka"`` and the broker in ``options``.
    """
    topic = topic or (TOPIC_NAME if fmt == "kafka" else f"{root}/topic")
    first = start_feed_to_topic(pages, topic, f"{root}/checkpoint-topic", fmt, options, trigger)
    messages = read_topic_stream(spark, topic, fmt, options)
    second = start_topic_to_archive(messages, f"{root}/archive", f"{root}/checkpoint-archive", trigger)
    return first, second


def ingest_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Backfill: feed pages to topic to archive, each stage draining its input
    once (``availableNow``), on checkpoints a continuous run can resume from;
    return the archive."""
    root = root or new_output_dir(spark, "ingest_stream")
    pages = read_table_stream(spark, data_dir, "feed_pages")
    run_to_end(start_feed_to_topic(pages, f"{root}/topic", f"{root}/checkpoint-topic"))
    messages = read_topic_stream(spark, f"{root}/topic")
    run_to_end(start_topic_to_archive(messages, f"{root}/archive", f"{root}/checkpoint-archive"))
    return arc.read_archive(spark, f"{root}/archive").select(
        "object_key", "payload", "status", "reject_reason", "publish_date"
    )
