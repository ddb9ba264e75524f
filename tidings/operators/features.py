"""Feature rows: regroup articles by content, sum word counts, build vectors.

Articles with identical content (title, description, snippet, language, publish
time, source, categories and label) merge into one group. Members of a group
share their text and therefore their word list and count sums, so a group is
reduced to one representative plus its size; the merged word list is the
representative's list repeated once per member. No group is ever collected
into one buffer, however many copies it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.operators.sentiment import label_target

GROUP_KEYS = ["title", "description", "snippet", "language", "ts", "source", "categories", "label"]


def content_digest():
    """Digest of the eight group keys. JSON leaves out null fields, so null and
    empty values differ; it would round the time."""
    content = F.to_json(F.struct(*[k for k in GROUP_KEYS if k != "ts"], F.unix_micros("ts").alias("ts")))
    return F.sha2(content, 256)


def content_groups(labelled: DataFrame, words: DataFrame) -> DataFrame:
    """One row per content group of articles that have words.

    ``labelled``: object_key and the eight group keys. ``words``: object_key,
    words, positive_freq, negative_freq. Output: the eight keys, words (member
    lists concatenated in object_key order), n_articles and the summed
    positive_freq / negative_freq.
    """
    joined = labelled.select("object_key", *GROUP_KEYS).join(
        words.select("object_key", "words", "positive_freq", "negative_freq"), "object_key", "inner"
    )
    # Grouping by a digest keeps the sorts off the article text.
    grouped = joined.groupBy(content_digest().alias("_content")).agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.min_by(F.struct(*GROUP_KEYS, "words", "positive_freq", "negative_freq"), F.col("object_key")).alias("_rep"),
    )
    n = F.col("n_articles")
    return grouped.select(
        *[F.col(f"_rep.{k}").alias(k) for k in GROUP_KEYS],
        F.flatten(F.array_repeat(F.col("_rep.words"), n.cast("int"))).alias("words"),
        n.cast("long").alias("n_articles"),
        (F.col("_rep.positive_freq") * n).cast("long").alias("positive_freq"),
        (F.col("_rep.negative_freq") * n).cast("long").alias("negative_freq"),
    )


def feature_vector(positive_freq, negative_freq):
    """[1, positive_freq, negative_freq] as 64-bit integers."""
    return F.array(F.lit(1).cast("long"), positive_freq.cast("long"), negative_freq.cast("long"))


def select_output(groups: DataFrame) -> DataFrame:
    """The ten output columns per group, categories still a list."""
    return groups.select(
        "title",
        "description",
        "snippet",
        "language",
        F.col("ts").alias("timestamp"),
        "source",
        "categories",
        "words",
        feature_vector(F.col("positive_freq"), F.col("negative_freq")).alias("feature"),
        label_target(F.col("label")).alias("actual_label"),
    )


def explode_output_categories(rows: DataFrame) -> DataFrame:
    """One row per category entry; an empty or null list gives no row."""
    cols = [c if c != "categories" else F.explode("categories").alias("categories") for c in rows.columns]
    return rows.select(*cols)


def feature_rows(groups: DataFrame) -> DataFrame:
    """The published feature table: one row per group and category entry."""
    return explode_output_categories(select_output(groups))
