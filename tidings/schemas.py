"""Declared schemas of every table the jobs read or write.

Reading with a declared schema skips inference, keeps types stable across
files and lets the Parquet reader prune columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(name, dtype=StringType(), nullable=True):
    return StructField(name, dtype, nullable)


# The fields of one article as the news API returns it.
ARTICLE_FIELDS = StructType(
    [
        _s("uuid"),
        _s("title"),
        _s("description"),
        _s("keywords"),
        _s("snippet"),
        _s("url"),
        _s("image_url"),
        _s("language"),
        _s("published_at"),
        _s("source"),
        _s("categories", ArrayType(StringType())),
        _s("relevance_score", DoubleType()),
        _s("locale"),
    ]
)
ARTICLE_FIELD_NAMES = [f.name for f in ARTICLE_FIELDS.fields]

# One stored archive object per row, as a reader of the article archive sees it.
ARTICLES = StructType(
    [_s("object_key")] + list(ARTICLE_FIELDS.fields) + [_s("stored_at", TimestampType())]
)

# Columns of a message as a stream reader of the topic delivers them.
TOPIC_MESSAGES = StructType(
    [
        _s("key", BinaryType()),
        _s("value", BinaryType()),
        _s("topic"),
        _s("partition", IntegerType()),
        _s("offset", LongType()),
        _s("timestamp", TimestampType()),
        _s("timestampType", IntegerType()),
    ]
)

# Raw poll responses of the news API.
FEED_PAGES = StructType(
    [
        _s("page_id", LongType()),
        _s("fetched_at", TimestampType()),
        _s("http_status", IntegerType()),
        _s("body"),
    ]
)

# Language resources.
LEXICON = StructType(
    [
        _s("word"),
        _s("polarity", DecimalType(3, 2)),
        _s("intensity", DecimalType(3, 2)),
        _s("negator", BooleanType()),
    ]
)
# The lexicon as it stood at each release.
LEXICON_RELEASES = StructType(
    [
        _s("word"),
        _s("released_on", DateType()),
        _s("polarity", DecimalType(3, 2)),
        _s("intensity", DecimalType(3, 2)),
        _s("negator", BooleanType()),
    ]
)
NOUNS = StructType([_s("lemma")])
NOUN_EXCEPTIONS = StructType([_s("form"), _s("lemma")])
STOP_WORDS = StructType([_s("word")])

# People's sentiment reviews of archived articles.
ARTICLE_REVIEWS = StructType(
    [
        _s("review_id", LongType()),
        _s("object_key"),
        _s("reviewer"),
        _s("label"),
        _s("reviewed_at", TimestampType()),
    ]
)

# The append-only message archive, partitioned by status and publish_date.
ARCHIVE = StructType(
    [
        _s("object_key"),
        _s("payload"),
        _s("timestamp", TimestampType()),
        _s("partition", IntegerType()),
        _s("offset", LongType()),
        _s("reject_reason"),
        _s("status"),
        _s("publish_date", DateType()),
    ]
)

# The feature table the flagship job publishes.
FEATURES = StructType(
    [
        _s("title"),
        _s("description"),
        _s("snippet"),
        _s("language"),
        _s("timestamp", TimestampType()),
        _s("source"),
        _s("categories"),
        _s("words", ArrayType(StringType())),
        _s("feature", ArrayType(LongType())),
        _s("actual_label", IntegerType()),
    ]
)

TABLES = {
    "articles": ARTICLES,
    "topic_messages": TOPIC_MESSAGES,
    "feed_pages": FEED_PAGES,
    "article_reviews": ARTICLE_REVIEWS,
    "lexicon": LEXICON,
    "lexicon_releases": LEXICON_RELEASES,
    "nouns": NOUNS,
    "noun_exceptions": NOUN_EXCEPTIONS,
    "stop_words": STOP_WORDS,
}
