"""Message routing, archive rows and last-write-wins resolution.

Messages have the columns of a topic reader: key, value, topic, partition,
offset, timestamp. A (topic, partition, offset) identifies one message; exact
repeats are replayed deliveries and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions import json as js
from tidings.functions.times import parse_published_at, utc_date

ARCHIVE_PREFIX = "news-articles/"
MESSAGE_ID = ["topic", "partition", "offset"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset)."""
    return messages.dropDuplicates(MESSAGE_ID)


def route(messages: DataFrame) -> DataFrame:
    """Add ``payload``, ``reject_reason`` and ``status`` to each message.

    Reasons, in order: 'null_value' (no value), 'malformed' (not a JSON
    object), 'missing_key' (uuid or published_at absent or null). A late
    publish time is never a reason.
    """
    payload = F.col("value").cast("string")
    parsed = messages.withColumn("payload", payload).withColumn("_v", js.parse(F.col("payload")))
    uuid = js.field_string(F.col("_v"), "uuid")
    published = js.field_string(F.col("_v"), "published_at")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~js.is_object(F.col("_v")), F.lit("malformed"))
        .when(uuid.isNull() | published.isNull(), F.lit("missing_key"))
    )
    return (
        parsed.withColumn("_uuid", uuid)
        .withColumn("_published_at", published)
        .withColumn("reject_reason", reason)
        .withColumn("status", F.when(F.col("reject_reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")))
    )


def object_key(published_at, uuid) -> "F.Column":
    """The archive object name of an article."""
    return F.concat(F.lit(ARCHIVE_PREFIX), published_at, F.lit("_"), uuid, F.lit(".json"))


def archive_rows(messages: DataFrame) -> DataFrame:
    """Archive rows of routed messages (see ``tidings.schemas.ARCHIVE``)."""
    routed = route(messages)
    accepted = F.col("status") == "accepted"
    ts = parse_published_at(F.col("_published_at"))
    return routed.select(
        F.when(accepted, object_key(F.col("_published_at"), F.col("_uuid"))).alias("object_key"),
        "payload",
        "timestamp",
        "partition",
        "offset",
        "reject_reason",
        "status",
        F.when(accepted, utc_date(ts)).alias("publish_date"),
    )


def latest_per_key(archive: DataFrame) -> DataFrame:
    """The last-written accepted row per object_key.

    Last means the greatest (timestamp, partition, offset). ``max_by`` keeps
    one candidate per key in each aggregation buffer, so partial aggregation
    collapses a hot key before the shuffle.
    """
    accepted = archive.where(F.col("status") == "accepted")
    cols = ["object_key", "payload", "timestamp", "partition", "offset", "publish_date"]
    best = accepted.groupBy("object_key").agg(
        F.max_by(F.struct(*cols), F.struct("timestamp", "partition", "offset")).alias("_row")
    )
    return best.select("_row.*")


def parse_archive_articles(latest: DataFrame) -> DataFrame:
    """Article fields parsed from each payload, with object_key, publish_date,
    ``ts`` (the parsed publish time) and the message's version columns
    (timestamp, partition, offset) where present."""
    fields = js.article_struct(js.parse(F.col("payload")))
    version = [c for c in ("timestamp", "partition", "offset") if c in latest.columns]
    parsed = latest.select("object_key", "publish_date", *version, fields.alias("_a"))
    return parsed.select(
        "object_key",
        "publish_date",
        parse_published_at(F.col("_a.published_at")).alias("ts"),
        *[F.col(f"_a.{name}").alias(name) for name in js.ARTICLE_FIELDS.fieldNames()],
        *version,
    )
