"""Properties: text rules against a plain statement of them, count laws,
independence from partitioning."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidings.functions.text import normalize_text, sentiment_tokens, tokenize
from tidings.plans.corpus import Corpus
from tests.golden import golden_articles, golden_resources

WS = " \t\n\x0b\x0c\r"


def clean_py(text):
    return "".join(c for c in text.lower() if ("a" <= c <= "z") or c in WS)


def tokenize_py(clean):
    if clean == "":
        return [""]
    parts = re.split(f"[{re.escape(WS)}]", clean)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


# Text drawn from letters, white space, punctuation, digits, accents and CJK.
ALPHABET = st.sampled_from(list("abcXYZ ") + list(WS) + list(".,'-!09") + ["é", "Ü", "中", " ", "’"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=25)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_clean_and_split_follow_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(normalize_text(F.col("t")).alias("c"), tokenize(normalize_text(F.col("t"))).alias("k")).collect()
    for text, row in zip(texts, got):
        assert row.c == clean_py(text)
        assert row.k == tokenize_py(clean_py(text))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_sentiment_tokens_follow_the_pattern(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(sentiment_tokens(F.col("t")).alias("k")).collect()
    for text, row in zip(texts, got):
        assert row.k == re.findall(r"[a-z]+(?:'[a-z]+)?", text.lower())


def test_frequency_totals_equal_word_rows(spark, sf001):
    from tidings.plans.articles import corpus_for

    corpus = corpus_for(spark, sf001)
    totals = corpus.word_frequencies.agg(F.sum("negative") + F.sum("positive")).first()[0]
    assert totals == corpus.word_rows.count() == corpus.kept_tokens.count()


def test_results_do_not_depend_on_partitioning(spark):
    resources = golden_resources(spark)
    one = Corpus(golden_articles(spark), resources, partitions=1)
    many = Corpus(golden_articles(spark).repartition(7), resources, partitions=5)
    for a, b in ((one.word_frequencies, many.word_frequencies), (one.features(), many.features())):
        assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_keyword_list_trims_all_white_space(spark):
    from tidings.functions.text import keyword_list

    rows = [("  Alpha ,\tbeta,,alpha , \n",), (None,), ("",), (" , ",), ("Gamma",)]
    df = spark.createDataFrame(rows, "k string")
    got = [r.kw for r in df.select(keyword_list(F.col("k")).alias("kw")).collect()]
    assert got == [["alpha", "beta"], [], [], [], ["gamma"]]


def test_time_rules_ignore_the_session_zone(spark):
    import datetime as dt

    from tidings.functions.times import parse_published_at, utc_date, utc_hour

    rows = [("2024-07-25T01:30:00.000000Z",), ("2024-07-24T23:30:00-04:00",), ("2024-07-25T01:30:00",), (None,)]
    df = spark.createDataFrame(rows, "p string")
    exprs = [
        F.unix_micros(parse_published_at(F.col("p"))).alias("us"),
        utc_date(parse_published_at(F.col("p"))).alias("day"),
        utc_hour(parse_published_at(F.col("p"))).alias("hour"),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([tuple(r) for r in df.select(*exprs).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    expected_us = int(dt.datetime(2024, 7, 25, 1, 30, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert results[0][0] == (expected_us, dt.date(2024, 7, 25), 1)
    assert results[0][1] == (expected_us + 2 * 3_600_000_000, dt.date(2024, 7, 25), 3)
    assert results[0][2] == (None, None, None) and results[0][3] == (None, None, None)
