"""Lexicon sentiment: score tokens, sum per article, label.

Scoring follows the usual lexicon method (De Smedt and Daelemans 2012; Taboada
et al. 2011):

1. Tokens are the matches of ``[a-z]+('[a-z]+)?`` in the lower-cased raw text.
2. A token with a lexicon polarity is scored.
3. If the previous token has an intensity, the score is multiplied by it and
   clamped to [-1, 1].
4. The token before the intensifier (or before the word when there is none)
   negates the score, multiplying it by -0.5, when it is a lexicon negator or
   ends in "n't".
5. Polarity is the mean score, 0 when nothing is scored; the label comes from
   the sign of the exact decimal sum (zero counts as positive).

Plan: the token array is turned into (token, previous, one before) triples in
the row, exploded, and joined three times to the lexicon. The lexicon is a
fixed-size resource, so the planner broadcasts it (once, reused by the three
joins) and all three joins run in one pipelined stage next to the scan. Only scored tokens survive the first
(inner) join, so the aggregate that follows sees a small fraction of the text.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import sentiment_tokens

SUM_TYPE = "decimal(38,6)"
SCORE_TYPE = "decimal(12,6)"
NEGATION_FACTOR = Decimal("-0.5")


def scored_tokens(
    df: DataFrame, keys: list[str], text_col: str, lexicon: DataFrame, release: str | None = None
) -> DataFrame:
    """One row per scored token of ``text_col``: keys, score, negated, intensified.

    ``release`` names a column of ``keys`` and ``lexicon``: a text then meets only
    the lexicon rows of its own release.
    """
    toks = F.col("_toks")
    n = F.size(toks)
    with_tokens = df.select(*keys, sentiment_tokens(F.col(text_col)).alias("_toks"))
    context = F.arrays_zip(
        toks.alias("tok"),
        F.slice(F.concat(F.array(F.lit(None).cast("string")), toks), 1, n).alias("prev"),
        F.slice(F.concat(F.array(F.lit(None).cast("string"), F.lit(None).cast("string")), toks), 1, n).alias("prev2"),
    )
    # inline_outer + a null filter: see words.explode_with_position.
    triples = with_tokens.select(*keys, F.inline_outer(context)).where(F.col("tok").isNotNull())

    # One projection of the lexicon serves all three lookups, so Spark
    # broadcasts it once and reuses the exchange for each alias.
    version = [F.col(release).alias("_release")] if release else []
    lex = lexicon.select("word", "polarity", "intensity", "negator", *version)
    word, prev, neg = lex.alias("w"), lex.alias("p"), lex.alias("n")

    def matches(token: str, side: str) -> Column:
        same_word = F.col(token) == F.col(f"{side}.word")
        return same_word & (F.col(release) == F.col(f"{side}._release")) if release else same_word

    hits = (
        triples.join(word, matches("tok", "w"), "inner")
        .where(F.col("w.polarity").isNotNull())
        .join(prev, matches("prev", "p"), "left")
        .select(*keys, "tok", "prev", "prev2", F.col("w.polarity").alias("_p"), F.col("p.intensity").alias("_m"))
    )
    intensified = F.col("_m").isNotNull()
    hits = hits.withColumn("_negtok", F.when(intensified, F.col("prev2")).otherwise(F.col("prev")))
    hits = hits.join(neg, matches("_negtok", "n"), "left").select(
        *[c for c in hits.columns], F.col("n.negator").alias("_is_negator")
    )

    base = F.when(
        intensified,
        F.least(F.greatest(F.col("_p") * F.col("_m"), F.lit(Decimal(-1))), F.lit(Decimal(1))),
    ).otherwise(F.col("_p"))
    negated = F.coalesce(F.col("_is_negator"), F.lit(False)) | F.coalesce(
        F.col("_negtok").endswith("n't"), F.lit(False)
    )
    score = F.when(negated, base * F.lit(NEGATION_FACTOR)).otherwise(base)
    return hits.select(
        *keys,
        score.cast(SCORE_TYPE).alias("score"),
        negated.alias("negated"),
        intensified.alias("intensified"),
    )


def polarity_sums(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: ``scored`` (count) and ``polarity_sum`` (exact decimal)."""
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("scored"),
        F.sum("score").cast(SUM_TYPE).alias("polarity_sum"),
    )


def polarity_of(scored: Column, polarity_sum: Column) -> Column:
    """Mean score as a double; 0 when nothing is scored."""
    return F.when(scored > 0, polarity_sum.cast("double") / scored).otherwise(F.lit(0.0))


def label_of(polarity_sum: Column) -> Column:
    """'positive' when the exact sum is at least zero, else 'negative'."""
    return F.when(F.coalesce(polarity_sum, F.lit(Decimal(0))) >= 0, F.lit("positive")).otherwise(
        F.lit("negative")
    )


def attach_sentiment(df: DataFrame, key: str, sums: DataFrame) -> DataFrame:
    """Left-join per-key sums so unscored rows survive with score 0 (positive).

    The sums are one narrow row per key; a shuffled hash join builds its
    per-partition hash table from them and streams the (wide) rows of ``df``
    unsorted, where a sort-merge join would sort the article text.
    """
    joined = df.join(sums.hint("shuffle_hash"), key, "left")
    scored = F.coalesce(F.col("scored"), F.lit(0)).cast("int")
    total = F.coalesce(F.col("polarity_sum"), F.lit(Decimal(0)).cast(SUM_TYPE)).cast(SUM_TYPE)
    return (
        joined.withColumn("scored", scored)
        .withColumn("polarity_sum", total)
        .withColumn("polarity", polarity_of(F.col("scored"), F.col("polarity_sum")))
        .withColumn("label", label_of(F.col("polarity_sum")))
    )


def score_texts(df: DataFrame, key: str, text_col: str, lexicon: DataFrame) -> DataFrame:
    """``df`` with scored, polarity_sum, polarity and label for ``text_col``."""
    sums = polarity_sums(scored_tokens(df, [key], text_col, lexicon), [key])
    return attach_sentiment(df, key, sums)


def label_target(label: Column) -> Column:
    """Binary training target: 1 for 'positive', 0 for anything else."""
    return F.when(label == F.lit("positive"), F.lit(1)).otherwise(F.lit(0)).cast("int")
