"""Word rows: cleaning, stop words, lemmas, per-label counts and per-article lists.

Token occurrences are rows ``(object_key, tpos, token)``. Stop words leave by an
anti join to the stop-word table; lemmas arrive by joining the dictionary's forms and
corpus counts by joining the table of words, never by per-row Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import normalize_text, tokenize
from tidings.operators.joins import lookup_join
from tidings.operators.lemmas import with_lemmas

KEEP_WORDS = ("not",)


def with_tokens(articles: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``tokens``: the cleaned text split at each white-space character."""
    return articles.withColumn("tokens", tokenize(normalize_text(F.col(text_col))))


def active_stop_words(stop_words: DataFrame, keep=KEEP_WORDS) -> DataFrame:
    """Stop words minus the ones deliberately kept ('not' carries sentiment)."""
    return stop_words.where(~F.col("word").isin(*keep)).select(F.col("word").alias("token")).distinct()


def explode_with_position(df: DataFrame, carry: list, array_col, pos: str, value: str) -> DataFrame:
    """One row per array element with its index; empty or null arrays give no row.

    Uses the outer generator plus a null filter: a plain ``posexplode`` makes
    the optimizer infer ``size(array) > 0`` and push it below exchanges with
    the whole array expression substituted, which recomputes an expensive
    array (regex cleaning, JSON parsing) several times per row.
    """
    exploded = df.select(*carry, F.posexplode_outer(array_col).alias(pos, value))
    return exploded.where(F.col(pos).isNotNull())


def token_rows(articles: DataFrame, carry: list[str], tokens_col: str = "tokens") -> DataFrame:
    """One row per token: carried columns, ``tpos`` (index in the token list), ``token``."""
    return explode_with_position(articles, carry, tokens_col, "tpos", "token")


def kept_token_rows(tokens: DataFrame, stop_words: DataFrame, keep=KEEP_WORDS) -> DataFrame:
    """Token rows without stop words (exact match); order and repeats preserved."""
    return tokens.join(active_stop_words(stop_words, keep), "token", "left_anti")


def regroup_list(rows: DataFrame, key: str, order_col: str, value_col: str, out: str) -> DataFrame:
    """Rebuild a per-key list of ``value_col`` ordered by ``order_col``."""
    ordered = F.sort_array(F.collect_list(F.struct(F.col(order_col).alias("o"), F.col(value_col).alias("v"))))
    # Field access on an array of structs yields the array of that field and,
    # unlike a lambda, is compiled by whole-stage code generation.
    return rows.groupBy(key).agg(ordered.getField("v").alias(out))


def with_empty_lists(keys: DataFrame, lists: DataFrame, key: str, out: str) -> DataFrame:
    """Every key of ``keys`` with its list from ``lists``, or [] when it has none."""
    return keys.select(key).join(lists, key, "left").select(
        key, F.coalesce(F.col(out), F.array().cast("array<string>")).alias(out)
    )


def word_label_counts(kept: DataFrame, forms: DataFrame) -> DataFrame:
    """(word, label, n): occurrences per lemma and label.

    Counts by (token, label) first, so the lookup in ``forms`` (see ``lemma_forms``)
    and the second aggregate work on vocabulary-sized data instead of occurrences.
    """
    by_token = kept.groupBy("token", "label").agg(F.count(F.lit(1)).alias("n"))
    return (
        with_lemmas(by_token.where(F.col("token").isNotNull()), forms)
        .groupBy(F.col("lemma").alias("word"), "label")
        .agg(F.sum("n").cast("long").alias("n"))
    )


def word_label_pivot(counts: DataFrame) -> DataFrame:
    """(word, negative, positive) from (word, label, n); absent pairs are 0.

    Both label columns exist even when the corpus has a single label.
    """
    return counts.groupBy("word").agg(
        F.coalesce(F.sum(F.when(F.col("label") == "negative", F.col("n"))), F.lit(0)).cast("long").alias("negative"),
        F.coalesce(F.sum(F.when(F.col("label") == "positive", F.col("n"))), F.lit(0)).cast("long").alias("positive"),
    )


def with_frequencies(words: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Word rows (object_key, tpos, word) with the corpus counts of their word:
    positive and negative, 0 for words the frequency table does not know."""
    joined = lookup_join(words, frequencies.select("word", "positive", "negative"), "word", ["object_key", "tpos"])
    return joined.select("object_key", "tpos", "word", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("positive", "negative")])


def group_article_words(joined: DataFrame) -> DataFrame:
    """Per article: ``words`` (lemmas in text order) and the sums of their corpus
    counts, repeats included, from rows carrying (tpos, word, positive, negative)."""
    ordered = F.sort_array(F.collect_list(F.struct(F.col("tpos").alias("o"), F.col("word").alias("v"))))
    return joined.groupBy("object_key").agg(
        ordered.getField("v").alias("words"),
        F.sum("positive").cast("long").alias("positive_freq"),
        F.sum("negative").cast("long").alias("negative_freq"),
    )


def word_rows(words: DataFrame, carry: list[str]) -> DataFrame:
    """One row per element of ``words``: carried columns, ``pos``, ``word``."""
    return explode_with_position(words, carry, "words", "pos", "word").withColumn("pos", F.col("pos").cast("int"))
