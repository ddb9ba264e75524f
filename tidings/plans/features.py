"""The feature jobs: from labelled, lemmatized articles to the published table.

``sentiment_features`` is the flagship batch job. It labels, cleans and
lemmatizes every archived article, counts words per label over the whole
corpus, regroups articles by content and writes one feature row per content
group and category: ``[1, positive_freq, negative_freq]`` plus the binary
target. The word counts include every article with words, even those later
dropped for having no category, and each article's own words count towards its
own label (the features leak the target; ``holdout_features`` is the
leak-free variant).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings import schemas
from tidings.functions.times import parse_published_at, utc_date
from tidings.operators import features as feat
from tidings.operators import ingest as ing
from tidings.operators import words as wd
from tidings.operators.sentiment import label_target
from tidings.plans import ingest as ingest_jobs
from tidings.plans.corpus import Corpus
from tidings.sources import archive as arc
from tidings.sources.batchlog import BatchLog
from tidings.sources.tables import read_resources, read_table
from tidings.plans.articles import corpus_for
from tidings.session import new_output_dir
from tidings.sources import warehouse

HOLDOUT_CUTOFF = "2024-08-01T00:00:00Z"


def collect_article_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word lists regrouped by article content; identical articles merge."""
    groups = corpus_for(spark, data_dir).content_groups()
    return groups.select(*feat.GROUP_KEYS, "words", "n_articles")


def class_frequency_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per content group: sums of its words' corpus positive and negative counts."""
    groups = corpus_for(spark, data_dir).content_groups()
    return groups.select(*feat.GROUP_KEYS, "positive_freq", "negative_freq")


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per content group: [1, positive_freq, negative_freq]."""
    groups = corpus_for(spark, data_dir).content_groups()
    return groups.select(
        *feat.GROUP_KEYS, feat.feature_vector(F.col("positive_freq"), F.col("negative_freq")).alias("feature")
    )


def select_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten output columns per content group, categories still a list."""
    return feat.select_output(corpus_for(spark, data_dir).content_groups())


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature rows as a lazy plan (nothing written)."""
    return corpus_for(spark, data_dir).features()


def _write_features(spark: SparkSession, data_dir: str, write, articles: DataFrame | None = None) -> None:
    """Run ``write`` on the feature rows of ``articles`` (the archive by default).
    The corpus shares one scan and shuffle of them among its stages, then
    releases it."""
    articles = read_table(spark, data_dir, "articles") if articles is None else articles
    corpus = Corpus(articles, read_resources(spark, data_dir), persist_articles=True)
    try:
        write(corpus.features())
    finally:
        corpus.release()


def sentiment_features(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Compute the feature table over all archived articles, write it to
    ``target`` (a fresh folder under the shared folder by default) and return
    the written table."""
    target = target or new_output_dir(spark, "sentiment_features")
    _write_features(spark, data_dir, lambda rows: rows.write.mode("errorifexists").parquet(target))
    return warehouse.read_parquet(spark, target, schemas.FEATURES)


def warehouse_append(
    spark: SparkSession, data_dir: str, target: str | None = None, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Append this run's feature rows to the warehouse table, with no run
    marker and no deduplication: after n runs every row is there n times."""
    target = target or new_output_dir(spark, "warehouse_features")
    _write_features(spark, data_dir, lambda rows: warehouse.append_table(rows, target, fmt, options))
    return warehouse.read_parquet(spark, target, schemas.FEATURES)


def _as_date(run_date) -> dt.date:
    if run_date is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(run_date, dt.date):
        return run_date
    return dt.date.fromisoformat(str(run_date))


def latest_versions(articles: DataFrame) -> DataFrame:
    """One row per object_key: the version stored last."""
    version = F.struct("stored_at", F.xxhash64(*articles.columns))  # the hash settles equal times
    best = articles.groupBy("object_key").agg(F.max_by(F.struct(*articles.columns), version).alias("_row"))
    return best.select("_row.*")


def _publish_for_date(spark: SparkSession, data_dir: str, articles: DataFrame, target: str, day: dt.date) -> DataFrame:
    """Publish the feature rows of ``articles`` as the snapshot of ``day``; return it."""
    _write_features(spark, data_dir, lambda rows: warehouse.publish_snapshot(rows, target, day), articles)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.FEATURES.fields)
    return warehouse.read_snapshots(spark, target, schema, day)


def refresh_features(
    spark: SparkSession, data_dir: str, run_date=None, target: str | None = None
) -> DataFrame:
    """Daily job: recompute features over the whole archive, each object in its
    latest version, and publish them as the ``run_date`` snapshot of a snapshot
    table.

    Only that date's snapshot changes: a retry for the same date leaves exactly
    one visible copy and other dates stay untouched. Returns the snapshot's
    rows for ``run_date``.
    """
    target = target or new_output_dir(spark, "feature_snapshots")
    articles = latest_versions(read_table(spark, data_dir, "articles"))
    snapshot = _publish_for_date(spark, data_dir, articles, target, _as_date(run_date))
    return snapshot.select("run_date", *schemas.FEATURES.fieldNames())


def topic_to_features(spark: SparkSession, data_dir: str, run_date=None, root: str | None = None) -> DataFrame:
    """From topic to warehouse: archive every message, resolve each story to its
    latest accepted version and publish the feature rows of all stories.

    The archive grows under ``{root}/archive`` and the features are the
    ``run_date`` snapshot under ``{root}/features``. A retry archives messages
    again, which changes no story, and leaves one visible copy of the rows.
    """
    root = root or new_output_dir(spark, "topic_to_features")
    arc.write_archive(ingest_jobs.archive_rows(spark, data_dir), f"{root}/archive")
    stories = ingest_jobs.scan_archive(spark, f"{root}/archive")
    snapshot = _publish_for_date(spark, data_dir, stories, f"{root}/features", _as_date(run_date))
    return snapshot.select(*schemas.FEATURES.fieldNames())


def holdout_features(spark: SparkSession, data_dir: str, cutoff: str = HOLDOUT_CUTOFF) -> DataFrame:
    """Leak-free features: word counts from articles published before
    ``cutoff``, feature rows for articles published on or after it. Words a
    test article shares only with other test articles count 0."""
    corpus = corpus_for(spark, data_dir)
    boundary = parse_published_at(F.lit(cutoff))
    train_keys = corpus.sentiment.where(F.col("ts") < boundary).select("object_key")
    test = corpus.sentiment.where(F.col("ts") >= boundary)
    train_kept = corpus.kept_tokens.join(train_keys, "object_key", "left_semi")
    train_counts = wd.word_label_pivot(wd.word_label_counts(train_kept, corpus.lemma_forms))
    return corpus.features(frequencies=train_counts, labelled=test)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features without hindsight: each article's word sums count only
    articles that the archive stored on earlier days (UTC).

    A word's counts are added up over the days on which it occurs. An article's own
    day is always among those of its words, so a plain join on word and day finds the
    counts as of that article; no range join is needed.
    """
    corpus = corpus_for(spark, data_dir)
    stored = read_table(spark, data_dir, "articles").select("object_key", utc_date(F.col("stored_at")).alias("day"))
    uses = corpus.lemma_rows.groupBy("object_key", "label", "word").agg(F.count("*").alias("n")).join(stored, "object_key")
    per_day = uses.groupBy("word", "day").agg(*[F.sum(F.when(F.col("label") == c, F.col("n")).otherwise(0)).alias(c) for c in ("positive", "negative")])
    earlier = Window.partitionBy("word").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = per_day.select("word", "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("positive", "negative")])
    sums = [F.sum(F.col("n") * F.col(c)) for c in ("positive", "negative")]
    rows = uses.join(known, ["word", "day"]).groupBy("object_key", "day", "label").agg(feat.feature_vector(*sums).alias("feature"))
    return rows.select("object_key", "day", "feature", label_target(F.col("label")).alias("actual_label"))


VERSION = ["timestamp", "partition", "offset"]
COUNTED = "object_key string, timestamp timestamp, partition int, offset long, word string, negative long, positive long"


def _log_new_counts(spark: SparkSession, data_dir: str, stories: DataFrame, log: BatchLog) -> None:
    """Log the word counts of articles and story versions that no earlier run counted.

    Counts of articles are summed over all new ones, and those of stories kept per
    story, as a newer version or an archived article may replace them. A row without
    a word names an article, or a story version, that is counted.
    """
    articles, resources = read_table(spark, data_dir, "articles"), read_resources(spark, data_dir)
    known = log.read(spark, COUNTED).where("word is null")
    nothing = [F.lit(None).cast(t).alias(c) for c, t in zip(VERSION, ("timestamp", "int", "long"))]
    new = articles.join(known.where("timestamp is null"), "object_key", "left_anti")
    sums = Corpus(new, resources).word_frequencies.select(F.lit(None).cast("string").alias("object_key"), *nothing, "word", "negative", "positive")
    pending = stories.join(articles, "object_key", "left_anti").join(known, ["object_key", *VERSION], "left_anti")
    words = Corpus(ing.parse_archive_articles(pending), resources).lemma_rows
    by_story = words.groupBy("object_key", "word").agg(*[F.count_if(F.col("label") == c).alias(c) for c in ("negative", "positive")])
    by_story = pending.select("object_key", *VERSION).join(by_story, "object_key")
    names = new.select("object_key", *nothing).union(pending.select("object_key", *VERSION))
    entry = sums.unionByName(by_story).unionByName(names, allowMissingColumns=True)
    newest = log.newest(spark)
    log.write(entry, 0 if newest is None else newest + 1)


def word_counts_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep a stored word-frequency table current without recounting the archive.

    It covers ``articles`` and the archived stories from the topic whose object name
    ``articles`` doesn't hold, in their latest version. Each run counts only what is new
    in either and appends that to a log; the table is the sum over the log. So both may
    grow between runs, and running again changes nothing.
    """
    root = root or new_output_dir(spark, "word_counts")
    arc.write_archive(ingest_jobs.archive_rows(spark, data_dir), f"{root}/archive")
    log = BatchLog(f"{root}/counts")
    _log_new_counts(spark, data_dir, ing.latest_per_key(arc.read_archive(spark, f"{root}/archive")), log)
    rows = log.read(spark, COUNTED)
    stories = rows.where("timestamp is not null").join(read_table(spark, data_dir, "articles"), "object_key", "left_anti")
    latest = stories.where("word is null").groupBy("object_key").agg(F.max(F.struct(*VERSION)).alias("_v")).select("object_key", "_v.*")
    counts = rows.where("object_key is null").unionByName(stories.join(latest, ["object_key", *VERSION], "left_semi").where("word is not null"))
    return counts.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("negative", "positive")])
