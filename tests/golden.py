"""A tiny hand-made corpus whose results are worked out by hand.

The articles, lexicon and dictionaries are made up for the tests. Each article
exercises one rule: negation, intensifiers, merged copies, null parts, articles
without words or categories, junk publish times and the suffix rules.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.feature import StopWordsRemover

from tidings import schemas
from tidings.sources.tables import Resources


def _at(hour):
    return f"2024-07-25T{hour:02d}:00:00.000000Z"


# uuid, title, description, snippet, published_at, categories
GOLDEN_ARTICLES = [
    ("a1", "Good markets", "Banks rally", "Not bad news", _at(1), ["business", "tech"]),
    ("a2", "Bad storms", "The markets fall", "Very bad", _at(2), ["general"]),
    ("a3", "Q3 - U.S. news", "", "Don't wait", _at(3), ["general"]),
    ("a4", "Good", None, "news", _at(4), ["general"]),
    ("a5", "Bad banks", "Children wait", "news", _at(5), []),
    ("a6", "Bad storms", "The markets fall", "Very bad", _at(2), ["general"]),
    ("a7", "2024", "!!", "42", _at(7), ["general"]),
    ("a8", "The", "and", "of", _at(8), ["general"]),
    ("a9", "Good", "good", "rallies", "junk", ["sports"]),
]


def golden_articles(spark, ids=None):
    rows = []
    for uuid, title, desc, snippet, published, cats in GOLDEN_ARTICLES:
        if ids and uuid not in ids:
            continue
        key = f"news-articles/{published}_{uuid}.json"
        rows.append(
            (key, uuid, title, desc, None, snippet, None, None, "en", published, "example.com", cats, None, None, None)
        )
    return spark.createDataFrame(rows, schemas.ARTICLES)


def golden_resources(spark):
    lexicon = spark.createDataFrame(
        [
            ("good", Decimal("0.70"), None, False),
            ("bad", Decimal("-0.70"), None, False),
            ("very", None, Decimal("1.30"), False),
            ("not", None, None, True),
            ("no", None, None, True),
            ("never", None, None, True),
        ],
        schemas.LEXICON,
    )
    stop = [w for w in StopWordsRemover.loadDefaultStopWords("english") if w != "not"]
    nouns = ["market", "bank", "storm", "rally", "news", "child", "us", "u"]
    return Resources(
        lexicon=lexicon,
        stop_words=spark.createDataFrame([(w,) for w in stop], schemas.STOP_WORDS),
        nouns=spark.createDataFrame([(w,) for w in nouns], schemas.NOUNS),
        noun_exceptions=spark.createDataFrame([("children", "child")], schemas.NOUN_EXCEPTIONS),
    )
