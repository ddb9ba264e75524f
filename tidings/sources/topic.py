"""The article topic: publish messages and read them back, batch or stream.

In production the topic is Kafka (``fmt="kafka"`` with the broker options);
Spark's Kafka connector must then be on the classpath. Without a broker the
same jobs use a Parquet folder of the topic's shape as a stand-in, which is
also what the tests use. The Kafka paths are not exercised by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings import schemas


def write_messages(
    messages: DataFrame, target: str, fmt: str = "parquet", topic: str | None = None, options: dict | None = None
) -> None:
    """Append messages (at least ``key`` and ``value``) to the topic."""
    if fmt == "kafka":
        writer = messages.select("key", "value").write.format("kafka").options(**(options or {}))
        writer.option("topic", topic or target).save()
    else:
        messages.write.mode("append").format(fmt).save(target)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_topic_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a streaming DataFrame with the Kafka source's columns.

    For Kafka, ``source`` is the topic name and reading starts at the earliest
    offset unless the checkpoint says otherwise; messages that the broker lost
    before they were read fail the stream. For the file stand-in,
    ``source`` is a folder (or file) of Parquet messages read with the declared
    message schema.
    """
    if fmt == "kafka":
        opts = {"subscribe": source, "startingOffsets": "earliest", "failOnDataLoss": "true"}
        opts.update(options or {})
        return spark.readStream.format("kafka").options(**opts).load()
    reader = spark.readStream.schema(schemas.TOPIC_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.options(**(options or {})).parquet(source)
