"""Streaming tables keyed by story: upserts with retraction of old versions.

A story (object_key) can arrive again in a newer version, and only its latest
version may count. ``KeyedVersions`` keeps the winning version of each key as
a batch log of per-micro-batch winners; a micro-batch compares its own latest
versions with the current table, records the newer ones and hands back both
the replaced (old) and the replacing (new) rows. Aggregates built on top then
add the new rows' contributions and subtract the old ones, so a newer version
replaces the older one in every count, however late it arrives.

Every write goes through ``BatchLog``, so a replayed micro-batch changes
nothing; stream progress lives in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.text import has_text
from tidings.operators import ingest as ing
from tidings.operators import sentiment as sent
from tidings.plans import models
from tidings.plans.articles import corpus_for
from tidings.plans.corpus import Corpus, with_text
from tidings.session import new_output_dir
from tidings.sources.batchlog import BatchLog
from tidings.sources.tables import Resources, read_resources
from tidings.sources.tables import read_if_written
from tidings.streaming.common import read_table_stream, run_to_end, trigger_options

VERSION = ["timestamp", "partition", "offset"]


class KeyedVersions:
    """The latest version per object_key, kept as a log of micro-batch winners.

    Every ``compact_every`` batches the table so far is stored as one entry of a
    second batch log, so resolving the current table reads one such base plus the
    batches after it instead of the whole history.
    """

    def __init__(self, root: str, schema: str, compact_every: int = 20):
        self.root = root.rstrip("/")
        self.log = BatchLog(f"{self.root}/log")
        self.bases = BatchLog(f"{self.root}/base")
        self.schema = schema  # DDL of the rows; must hold object_key and VERSION
        self.columns = [part.strip().split(" ")[0] for part in schema.split(",")]
        self.compact_every = compact_every

    def current(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        rows = self.log.read(spark, self.schema, before_batch)
        base = self.bases.newest(spark, before_batch)
        if base is not None:
            held = self.bases.read(spark, self.schema, only=base)
            rows = held.unionByName(rows.where(F.col("batch_id") > F.lit(base)))
        best = rows.groupBy("object_key").agg(
            F.max_by(F.struct(*self.columns), F.struct(*VERSION)).alias("_row")
        )
        return best.select(*[F.col(f"_row.{c}").alias(c) for c in self.columns])

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Store the table as of batch ``upto`` as a new base."""
        self.bases.write(self.current(spark, before_batch=upto + 1), upto)

    def apply(self, latest: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Record the rows of ``latest`` (one per key) that are newer than the
        table; return (old rows they replace, new rows)."""
        spark = latest.sparkSession
        keys = latest.select("object_key")
        prev = self.current(spark, before_batch=batch_id).join(keys, "object_key", "left_semi")
        prev_version = prev.select("object_key", F.struct(*VERSION).alias("_old"))
        newer = latest.join(prev_version, "object_key", "left").where(
            F.col("_old").isNull() | (F.struct(*VERSION) > F.col("_old"))
        )
        winners = newer.select(*self.columns).persist()
        self.log.write(winners, batch_id)
        old = prev.join(winners.select("object_key"), "object_key", "left_semi")
        if self.compact_every and batch_id % self.compact_every == self.compact_every - 1:
            self.compact(spark, batch_id)
        return old, winners


def _batch_latest(batch: DataFrame) -> DataFrame:
    return ing.latest_per_key(ing.archive_rows(batch.dropDuplicates(ing.MESSAGE_ID)))


def _start(messages: DataFrame, each, root: str, trigger: str | None):
    return (
        messages.writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**trigger_options(trigger))
        .start()
    )


# -- latest version per key ---------------------------------------------------

LATEST_SCHEMA = (
    "object_key string, payload string, timestamp timestamp, partition int, offset long, publish_date date"
)


def start_latest_per_key(
    messages: DataFrame, root: str, trigger: str | None = "availableNow", compact_every: int = 20
):
    """Maintain the table of the latest accepted version of each story."""
    store = KeyedVersions(f"{root}/table", LATEST_SCHEMA, compact_every)

    def each(batch: DataFrame, batch_id: int) -> None:
        _, new = store.apply(_batch_latest(batch), batch_id)
        new.unpersist()

    return _start(messages, each, root, trigger)


def stream_latest_per_key(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_output_dir(spark, "stream_latest_per_key")
    run_to_end(start_latest_per_key(read_table_stream(spark, data_dir, "topic_messages"), root))
    return KeyedVersions(f"{root}/table", LATEST_SCHEMA).current(spark)


# -- per-story sentiment and hourly sentiment ----------------------------------

SENTIMENT_SCHEMA = (
    "object_key string, timestamp timestamp, partition int, offset long, source string, ts timestamp, "
    "has_text boolean, polarity double, label string"
)
HOURLY_DELTA_SCHEMA = "window_start timestamp, stories long, positive long, negative long, polarity_sum double"


def score_versions(latest: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Sentiment of each story version; versions without text are kept with
    ``has_text`` false so that they still replace older versions."""
    articles = with_text(ing.parse_archive_articles(latest))
    versions = articles.select("object_key", *VERSION, "source", "ts", "text")
    scored = sent.score_texts(versions.where(has_text(F.col("text"))), "object_key", "text", lexicon)
    return versions.join(scored.select("object_key", "polarity", "label"), "object_key", "left").select(
        "object_key", *VERSION, "source", "ts", has_text(F.col("text")).alias("has_text"), "polarity", "label"
    )


def _hourly_contribution(rows: DataFrame, sign: int) -> DataFrame:
    counted = rows.where(F.col("has_text") & F.col("ts").isNotNull())
    s = F.lit(sign)
    return counted.select(
        F.window("ts", "1 hour").start.alias("window_start"),
        s.cast("long").alias("stories"),
        (F.when(F.col("label") == "positive", s).otherwise(F.lit(0))).cast("long").alias("positive"),
        (F.when(F.col("label") == "negative", s).otherwise(F.lit(0))).cast("long").alias("negative"),
        (F.col("polarity") * s).alias("polarity_sum"),
    )


def start_article_sentiment(
    messages: DataFrame, resources: Resources, root: str, hourly: bool = False, trigger: str | None = "availableNow"
):
    """Label each story as it arrives, keeping its latest version; with
    ``hourly`` also maintain sentiment per hour of publication."""
    store = KeyedVersions(f"{root}/table", SENTIMENT_SCHEMA)
    deltas = BatchLog(f"{root}/hourly")

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = score_versions(_batch_latest(batch), resources.lexicon)
        old, new = store.apply(rows, batch_id)
        if hourly:
            change = _hourly_contribution(old, -1).unionByName(_hourly_contribution(new, 1))
            summed = change.groupBy("window_start").agg(
                *[F.sum(c).alias(c) for c in ("stories", "positive", "negative", "polarity_sum")]
            )
            deltas.write(summed, batch_id)
        new.unpersist()

    return _start(messages, each, root, trigger)


def read_article_sentiment(spark: SparkSession, root: str) -> DataFrame:
    table = KeyedVersions(f"{root}/table", SENTIMENT_SCHEMA).current(spark)
    return table.where(F.col("has_text")).select("object_key", "source", "ts", "polarity", "label")


def read_hourly_sentiment(spark: SparkSession, root: str) -> DataFrame:
    rows = BatchLog(f"{root}/hourly").read(spark, HOURLY_DELTA_SCHEMA)
    sums = rows.groupBy("window_start").agg(
        *[F.sum(c).alias(c) for c in ("stories", "positive", "negative", "polarity_sum")]
    )
    return sums.where(F.col("stories") > 0).select(
        "window_start",
        F.col("stories").cast("long").alias("stories"),
        F.col("positive").cast("long").alias("positive"),
        F.col("negative").cast("long").alias("negative"),
        (F.col("polarity_sum") / F.col("stories")).alias("mean_polarity"),
    )


def stream_article_sentiment(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_output_dir(spark, "stream_article_sentiment")
    messages = read_table_stream(spark, data_dir, "topic_messages")
    run_to_end(start_article_sentiment(messages, read_resources(spark, data_dir), root))
    return read_article_sentiment(spark, root)


def stream_hourly_sentiment(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_output_dir(spark, "stream_hourly_sentiment")
    messages = read_table_stream(spark, data_dir, "topic_messages")
    run_to_end(start_article_sentiment(messages, read_resources(spark, data_dir), root, hourly=True))
    return read_hourly_sentiment(spark, root)


# -- word frequencies over the latest versions ----------------------------------

WORD_DELTA_SCHEMA = "word string, negative long, positive long"


def _signed_counts(versions: DataFrame, resources: Resources, sign: int) -> DataFrame:
    articles = ing.parse_archive_articles(versions)
    counts = Corpus(articles, resources).word_label_counts
    return counts.select("word", "label", (F.col("n") * F.lit(sign)).alias("n"))


def start_word_label_counts(
    messages: DataFrame, resources: Resources, root: str, trigger: str | None = "availableNow"
):
    """Keep word counts per label over the latest version of each story."""
    store = KeyedVersions(f"{root}/versions", LATEST_SCHEMA)
    deltas = BatchLog(f"{root}/counts")

    def each(batch: DataFrame, batch_id: int) -> None:
        old, new = store.apply(_batch_latest(batch), batch_id)
        change = _signed_counts(old, resources, -1).unionByName(_signed_counts(new, resources, 1))
        summed = change.groupBy("word").agg(
            F.coalesce(F.sum(F.when(F.col("label") == "negative", F.col("n"))), F.lit(0)).cast("long").alias("negative"),
            F.coalesce(F.sum(F.when(F.col("label") == "positive", F.col("n"))), F.lit(0)).cast("long").alias("positive"),
        )
        deltas.write(summed, batch_id)
        new.unpersist()

    return _start(messages, each, root, trigger)


def read_word_label_counts(spark: SparkSession, root: str) -> DataFrame:
    rows = BatchLog(f"{root}/counts").read(spark, WORD_DELTA_SCHEMA)
    sums = rows.groupBy("word").agg(
        F.sum("negative").cast("long").alias("negative"), F.sum("positive").cast("long").alias("positive")
    )
    return sums.where((F.col("negative") != 0) | (F.col("positive") != 0))


def stream_word_label_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_output_dir(spark, "stream_word_label_counts")
    messages = read_table_stream(spark, data_dir, "topic_messages")
    run_to_end(start_word_label_counts(messages, read_resources(spark, data_dir), root))
    return read_word_label_counts(spark, root)


# -- sentiment by the trained word model --------------------------------------------

MODEL_SCHEMA = "object_key string, timestamp timestamp, partition int, offset long, log_odds double"


def start_model_sentiment(
    messages: DataFrame, resources: Resources, model_path: str, root: str, trigger: str | None = "availableNow"
):
    """Score each story with the model saved at ``model_path`` as it arrives.

    Versions without text or words are kept without a score, so that they still
    replace older ones."""
    store = KeyedVersions(f"{root}/table", MODEL_SCHEMA)

    def each(batch: DataFrame, batch_id: int) -> None:
        latest = _batch_latest(batch)
        words = Corpus(ing.parse_archive_articles(latest), resources).lemma_rows
        scores = models.score_naive_bayes(words, model_path)
        rows = latest.select("object_key", *VERSION).join(scores, "object_key", "left")
        _, new = store.apply(rows, batch_id)
        new.unpersist()

    return _start(messages, each, root, trigger)


def read_model_sentiment(spark: SparkSession, root: str) -> DataFrame:
    table = KeyedVersions(f"{root}/table", MODEL_SCHEMA).current(spark).where("log_odds is not null")
    return table.select("object_key", "log_odds", models.predicted_label(F.col("log_odds")).alias("predicted"))


def stream_model_sentiment(
    spark: SparkSession, data_dir: str, root: str | None = None, cutoff: str = models.HOLDOUT_CUTOFF
) -> DataFrame:
    """Sentiment of the latest version of each story on the topic, by the naive
    Bayes model of the archive. The model is trained on the first run in ``root``;
    later runs go on with the saved one."""
    root = root or new_output_dir(spark, "stream_model_sentiment")
    model_path = f"{root}/model"
    if read_if_written(spark, f"{model_path}/prior", "prior double") is None:
        models.fit_naive_bayes(corpus_for(spark, data_dir), cutoff, model_path)
    messages = read_table_stream(spark, data_dir, "topic_messages")
    run_to_end(start_model_sentiment(messages, read_resources(spark, data_dir), model_path, root))
    return read_model_sentiment(spark, root)
