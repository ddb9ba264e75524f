"""Per-article text jobs: each stage of the article chain as its own table.

Every job reads ``articles`` (and the language resources it needs) from
``data_dir`` and returns a lazy DataFrame keyed by ``object_key`` or by word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.text import normalize_text as clean_text
from tidings.functions.text import tokenize as split_tokens
from tidings.functions.times import parse_published_at as parse_time
from tidings.operators import words as wd
from tidings.operators.lemmas import with_lemmas
from tidings.operators.sentiment import label_target
from tidings.plans.corpus import Corpus, with_text
from tidings.sources.tables import read_resources, read_table


def corpus_for(spark: SparkSession, data_dir: str) -> Corpus:
    """The article chain over ``{data_dir}/articles.parquet`` and its resources."""
    return Corpus(read_table(spark, data_dir, "articles"), read_resources(spark, data_dir))


def parse_published_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article's raw publish time and its UTC instant (null if unparseable)."""
    articles = read_table(spark, data_dir, "articles")
    return articles.select("object_key", "published_at", parse_time(F.col("published_at")).alias("ts"))


def compose_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article's title, description and snippet joined by single spaces."""
    articles = read_table(spark, data_dir, "articles")
    return with_text(articles).select("object_key", "text")


def filter_has_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles whose composed text is neither null nor empty."""
    return corpus_for(spark, data_dir).kept_articles.select("object_key", "text")


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text: lower-cased, only a-z and white space left."""
    kept = corpus_for(spark, data_dir).kept_articles
    return kept.select("object_key", clean_text(F.col("text")).alias("clean"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned text split at each white-space character."""
    kept = corpus_for(spark, data_dir).kept_articles
    return kept.select("object_key", split_tokens(clean_text(F.col("text"))).alias("tokens"))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token lists without stop words ('not' kept), order and repeats preserved."""
    corpus = corpus_for(spark, data_dir)
    lists = wd.regroup_list(corpus.kept_tokens, "object_key", "tpos", "token", "kept")
    return wd.with_empty_lists(corpus.kept_articles, lists, "object_key", "kept")


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept token lists with every token replaced by its noun lemma."""
    corpus = corpus_for(spark, data_dir)
    lists = wd.regroup_list(corpus.lemma_rows, "object_key", "tpos", "word", "words")
    return wd.with_empty_lists(corpus.kept_articles, lists, "object_key", "words")


def lemma_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct kept token with its lemma and number of occurrences."""
    corpus = corpus_for(spark, data_dir)
    counts = corpus.kept_tokens.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    return with_lemmas(counts, corpus.lemma_forms).select("token", "lemma", "occurrences")


def explode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per lemmatized word occurrence with its position and article label."""
    return corpus_for(spark, data_dir).word_rows


def explode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per category entry of every article, in list order."""
    articles = read_table(spark, data_dir, "articles")
    return articles.select("object_key", F.posexplode("categories").alias("idx", "category")).withColumn(
        "idx", F.col("idx").cast("int")
    )


def sentiment_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article: scored token count, exact score sum and mean polarity."""
    return corpus_for(spark, data_dir).sentiment.select("object_key", "scored", "polarity_sum", "polarity")


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article: 'positive' when the score sum is at least 0, else 'negative'."""
    return corpus_for(spark, data_dir).sentiment.select("object_key", "label")


def article_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-article sentiment with publish time, source and language."""
    return corpus_for(spark, data_dir).sentiment.select(
        "object_key", "uuid", "source", "language", "ts", "polarity", "label"
    )


def binary_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article: 1 when labelled positive, else 0."""
    sentiment = corpus_for(spark, data_dir).sentiment
    return sentiment.select("object_key", label_target(F.col("label")).alias("actual_label"))


def word_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each lemmatized word per sentiment label."""
    return corpus_for(spark, data_dir).word_label_counts


def word_label_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word with its negative and positive occurrence counts."""
    return corpus_for(spark, data_dir).word_frequencies


def top_words_per_label(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The most frequent non-empty words of each label, ranked 1..top."""
    counts = corpus_for(spark, data_dir).word_label_counts.where(F.col("word") != "")
    order = Window.partitionBy("label").orderBy(F.desc("n"), F.asc("word"))
    return (
        counts.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= top)
        .select("label", "rank", "word", "n")
    )
