"""Data-quality and provenance reports over the article archive.

Most are single aggregations over ``articles`` with partial aggregation;
``archive_loss_audit`` joins it to the topic by object name. None needs the text
chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.times import parse_published_at, seconds_between
from tidings.operators import ingest as ing
from tidings.plans.ingest import archive_rows
from tidings.sources.tables import read_table

QUALITY_COLUMNS = [
    "uuid",
    "title",
    "description",
    "keywords",
    "snippet",
    "url",
    "image_url",
    "language",
    "published_at",
    "source",
    "categories",
    "locale",
]
AUDITED_FIELDS = ["title", "description", "snippet", "language", "source", "categories"]
DAY_SECONDS = 86_400


def duplicate_content_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stories stored more than once with exactly the same title, description and snippet."""
    articles = read_table(spark, data_dir, "articles").where(
        F.col("title").isNotNull() & F.col("description").isNotNull() & F.col("snippet").isNotNull()
    )
    # Grouping by a digest keeps the sorts off the article text.
    content = F.sha2(F.to_json(F.struct("title", "description", "snippet")), 256)
    return (
        articles.groupBy(content.alias("_content"))
        .agg(
            F.min("object_key").alias("first_object_key"),
            F.count(F.lit(1)).cast("long").alias("n_objects"),
            F.countDistinct("source").cast("long").alias("n_sources"),
            F.min("stored_at").alias("first_stored"),
            F.max("stored_at").alias("last_stored"),
        )
        .where(F.col("n_objects") >= 2)
        .select("first_object_key", "n_objects", "n_sources", "first_stored", "last_stored")
    )


def uuid_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Story ids stored under more than one object name."""
    articles = read_table(spark, data_dir, "articles").where(F.col("uuid").isNotNull())
    ts = parse_published_at(F.col("published_at"))
    return (
        articles.groupBy("uuid")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_objects"),
            F.countDistinct("published_at").cast("long").alias("n_published_at"),
            F.min(ts).alias("first_ts"),
            F.max(ts).alias("last_ts"),
            (F.coalesce(F.min("title") != F.max("title"), F.lit(False))).alias("titles_differ"),
        )
        .where(F.col("n_objects") >= 2)
    )


def field_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: rows, nulls, empty values and (for published_at) unparseable values."""
    articles = read_table(spark, data_dir, "articles")
    aggs = [F.count(F.lit(1)).cast("long").alias("rows")]
    for c in QUALITY_COLUMNS:
        col = F.col(c)
        empty = (F.size(col) == 0) if c == "categories" else (col == F.lit(""))
        aggs.append(F.count(F.when(col.isNull(), 1)).cast("long").alias(f"{c}__nulls"))
        aggs.append(F.count(F.when(empty, 1)).cast("long").alias(f"{c}__empties"))
        if c == "published_at":
            bad = col.isNotNull() & parse_published_at(col).isNull()
            aggs.append(F.count(F.when(bad, 1)).cast("long").alias(f"{c}__invalid"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{c}__invalid"))
    wide = articles.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__nulls").alias("nulls"),
                F.col(f"{c}__empties").alias("empties"),
                F.col(f"{c}__invalid").alias("invalid"),
            )
            for c in QUALITY_COLUMNS
        ]
    )
    return wide.select("rows", F.inline(entries)).select("column_name", "rows", "nulls", "empties", "invalid")


def url_domain_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles whose link is missing or points away from their source host."""
    articles = read_table(spark, data_dir, "articles")
    url = F.col("url")
    host = F.when(
        url.isNotNull() & (F.instr(url, "://") > 0),
        F.lower(F.regexp_extract(url, r"://([^/:]*)", 1)),
    )
    flagged = articles.select("object_key", "source", host.alias("url_host")).withColumn(
        "reason",
        F.when(F.col("url_host").isNull(), F.lit("no_url"))
        .when(F.col("source").isNull(), F.lit("no_source"))
        .when(F.col("url_host") != F.lower(F.col("source")), F.lit("host_mismatch")),
    )
    return flagged.where(F.col("reason").isNotNull())


def publication_delay_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: mean and maximum seconds from publication to archive, and the late share."""
    articles = read_table(spark, data_dir, "articles")
    ts = parse_published_at(F.col("published_at"))
    rows = articles.where(F.col("source").isNotNull() & ts.isNotNull()).select(
        "source", seconds_between(F.col("stored_at"), ts).alias("delay_s")
    )
    return rows.groupBy("source").agg(
        F.count(F.lit(1)).cast("long").alias("articles"),
        F.avg("delay_s").alias("mean_delay_s"),
        F.max("delay_s").cast("long").alias("max_delay_s"),
        (F.count(F.when(F.col("delay_s") > DAY_SECONDS, 1)) / F.count(F.lit(1))).alias("late_share"),
    )


def archive_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stories that reached the topic but are missing from the article archive
    or stored there with other content.

    Each story counts in its latest accepted version. ``changed_fields`` names
    the fields that differ (null equals null only); it is empty for a missing one.
    """
    latest = ing.parse_archive_articles(ing.latest_per_key(archive_rows(spark, data_dir)))
    sent = latest.select("object_key", F.col("timestamp").alias("topic_time"), *AUDITED_FIELDS)
    stored = read_table(spark, data_dir, "articles").select(
        "object_key", F.lit(True).alias("_stored"), *[F.col(c).alias(f"_{c}") for c in AUDITED_FIELDS]
    )
    differing = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_{c}")), F.lit(c)) for c in AUDITED_FIELDS])
    )
    missing = F.col("_stored").isNull()
    audited = sent.join(stored, "object_key", "left").select(
        "object_key",
        F.when(missing, "missing").otherwise("different").alias("problem"),
        F.when(missing, F.array().cast("array<string>")).otherwise(differing).alias("changed_fields"),
        "topic_time",
    )
    return audited.where((F.col("problem") == "missing") | (F.size("changed_fields") > 0))
