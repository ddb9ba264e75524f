"""Streaming monitors over the topic: reject rate, late stories, source bursts, unstored stories.

All count every distinct message, however late it arrives: no watermark drops
data. Window counts are kept in the streaming state store (checkpointed), and
each micro-batch's updated windows go to a batch log that readers resolve to
the newest value per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions import json as js
from tidings.functions.times import parse_published_at
from tidings.operators import ingest as ing
from tidings.session import new_output_dir
from tidings.sources.batchlog import BatchLog
from tidings.streaming.common import read_table_stream, run_to_end, trigger_options

DAY_SECONDS = 86_400
SESSION_GAP = "30 minutes"


def _log_each_batch(log: BatchLog):
    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)

    return write


def reject_counts(messages: DataFrame) -> DataFrame:
    """Hourly message counts and rejects by reason, over distinct messages."""
    routed = ing.route(messages.dropDuplicates(ing.MESSAGE_ID))
    reason = F.col("reject_reason")
    return routed.groupBy(F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).cast("long").alias("messages"),
        F.count(F.when(reason == "null_value", 1)).cast("long").alias("null_value"),
        F.count(F.when(reason == "malformed", 1)).cast("long").alias("malformed"),
        F.count(F.when(reason == "missing_key", 1)).cast("long").alias("missing_key"),
    )


REJECT_SCHEMA = "window_start timestamp, messages long, null_value long, malformed long, missing_key long"


def start_reject_rate(messages: DataFrame, root: str, trigger: str | None = "availableNow"):
    counts = reject_counts(messages).select(
        F.col("w.start").alias("window_start"), "messages", "null_value", "malformed", "missing_key"
    )
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(_log_each_batch(BatchLog(f"{root}/windows")))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**trigger_options(trigger))
        .start()
    )


def read_reject_rate(spark: SparkSession, root: str) -> DataFrame:
    rows = BatchLog(f"{root}/windows").read(spark, REJECT_SCHEMA)
    latest = rows.groupBy("window_start").agg(
        F.max_by(F.struct("messages", "null_value", "malformed", "missing_key"), F.col("batch_id")).alias("_r")
    )
    out = latest.select("window_start", "_r.*")
    rejected = F.col("null_value") + F.col("malformed") + F.col("missing_key")
    return out.withColumn("reject_share", rejected / F.col("messages"))


def stream_reject_rate(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replay the topic dump; return hourly counts and the reject share."""
    root = root or new_output_dir(spark, "stream_reject_rate")
    run_to_end(start_reject_rate(read_table_stream(spark, data_dir, "topic_messages"), root))
    return read_reject_rate(spark, root)


def late_messages(messages: DataFrame, max_lag_s: int = DAY_SECONDS) -> DataFrame:
    """Accepted distinct messages published more than ``max_lag_s`` before arrival."""
    routed = ing.route(messages.dropDuplicates(ing.MESSAGE_ID)).where(F.col("status") == "accepted")
    published = parse_published_at(F.col("_published_at"))
    lag_us = F.unix_micros("timestamp") - F.unix_micros(published)
    return routed.where(published.isNotNull() & (lag_us > F.lit(max_lag_s * 1_000_000))).select(
        "partition",
        "offset",
        ing.object_key(F.col("_published_at"), F.col("_uuid")).alias("object_key"),
        published.alias("published_ts"),
        (lag_us / F.lit(3_600_000_000.0)).alias("lag_hours"),
    )


def start_late_messages(messages: DataFrame, root: str, trigger: str | None = "availableNow"):
    """Append late stories to a side table; the archive still stores them."""
    return (
        late_messages(messages)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**trigger_options(trigger))
        .start(f"{root}/late")
    )


def stream_late_messages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_output_dir(spark, "stream_late_messages")
    run_to_end(start_late_messages(read_table_stream(spark, data_dir, "topic_messages"), root))
    return spark.read.parquet(f"{root}/late")


def source_sessions(messages: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Per source, sessions of messages less than ``gap`` apart."""
    routed = ing.route(messages.dropDuplicates(ing.MESSAGE_ID)).where(F.col("status") == "accepted")
    events = routed.select(js.field_string(F.col("_v"), "source").alias("source"), "timestamp").where(
        F.col("source").isNotNull()
    )
    return events.groupBy("source", F.session_window("timestamp", gap).alias("s")).agg(
        F.count(F.lit(1)).cast("long").alias("messages")
    )


SESSION_SCHEMA = "source string, session_start timestamp, session_end timestamp, messages long"


def start_source_bursts(messages: DataFrame, root: str, trigger: str | None = "availableNow"):
    """Session windows per source; each micro-batch logs the full session table
    (sessions can merge when a late message bridges a gap)."""
    sessions = source_sessions(messages).select(
        "source", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "messages"
    )
    return (
        sessions.writeStream.outputMode("complete")
        .foreachBatch(_log_each_batch(BatchLog(f"{root}/sessions")))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**trigger_options(trigger))
        .start()
    )


def read_source_bursts(spark: SparkSession, root: str) -> DataFrame:
    rows = BatchLog(f"{root}/sessions").read(spark, SESSION_SCHEMA)
    newest = rows.agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, "batch_id", "left_semi").select("source", "session_start", "session_end", "messages")


def stream_source_bursts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_output_dir(spark, "stream_source_bursts")
    run_to_end(start_source_bursts(read_table_stream(spark, data_dir, "topic_messages"), root))
    return read_source_bursts(spark, root)


ALARM_DELAY = "1 hour"
ARRIVALS = "object_key string, first_seen timestamp, stored_at timestamp, clock timestamp"


def start_archive_alarm(messages: DataFrame, articles: DataFrame, root: str, trigger: str | None = "availableNow"):
    """Follow when each story reached the topic and when the archive first stored it.

    Both streams feed one keyed state with the earliest time of each kind; the stories
    that a micro-batch changes go to a log. Earliest times don't depend on the order of
    reading, and replays change nothing.
    """
    nothing, time = F.lit(None).cast("timestamp"), F.col("timestamp")
    seen = ing.archive_rows(messages).select("object_key", time.alias("first_seen"), nothing.alias("stored_at"), time.alias("clock"))
    stored = articles.select("object_key", nothing.alias("first_seen"), "stored_at", nothing.alias("clock"))
    arrivals = seen.unionByName(stored).groupBy("object_key").agg(
        F.min("first_seen").alias("first_seen"), F.min("stored_at").alias("stored_at"), F.max("clock").alias("clock")
    )
    return (
        arrivals.writeStream.outputMode("update")
        .foreachBatch(_log_each_batch(BatchLog(f"{root}/arrivals")))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**trigger_options(trigger))
        .start()
    )


def read_archive_alarms(spark: SparkSession, root: str) -> DataFrame:
    """One row per story that the archive hadn't stored ``ALARM_DELAY`` after it was first
    seen on the topic. Stories stay pending until the topic has moved past that time."""
    rows = BatchLog(f"{root}/arrivals").read(spark, ARRIVALS)
    clock = rows.agg(F.max("clock")).first()[0]
    stories = rows.where("object_key is not null").groupBy("object_key").agg(
        F.min("first_seen").alias("first_seen"), F.min("stored_at").alias("stored_at")
    )
    due = stories.withColumn("deadline", F.col("first_seen") + F.expr(f"interval {ALARM_DELAY}"))
    late = F.col("stored_at").isNull() | (F.col("stored_at") > F.col("deadline"))
    return due.where((F.col("deadline") < F.lit(clock)) & late).select("object_key", "first_seen", "deadline")


def stream_archive_alarm(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stories on the topic that the archive has not stored within an hour."""
    root = root or new_output_dir(spark, "stream_archive_alarm")
    messages, articles = (read_table_stream(spark, data_dir, name) for name in ("topic_messages", "articles"))
    run_to_end(start_archive_alarm(messages, articles, root))
    return read_archive_alarms(spark, root)
