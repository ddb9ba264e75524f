"""Noun lemmatization against a dictionary.

For each token w (after stop-word removal):

1. Candidates are w itself, then the lemmas of the irregular forms whose form
   is w. If w has no irregular form, w plus the result of each suffix rule
   below that fits, applied once, in rule order.
2. Candidates found in the noun dictionary survive.
3. The shortest survivor wins; ties go to candidate order, then to
   alphabetical order. With no survivor, w stays.

This is the WordNet noun lookup (Beckwith, Miller and Tengi, 1993) with no part
of speech given.

Only dictionary nouns can replace a token. So the rules run backwards: every noun gives
the forms that lead to it, and each form keeps its best noun. That table grows with the
dictionary, not with the text; token rows look their lemma up where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Noun suffix rules (suffix -> replacement), applied in this order.
NOUN_SUFFIX_RULES = [
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
]


def lemma_forms(nouns: DataFrame, noun_exceptions: DataFrame) -> DataFrame:
    """(token, lemma): the lemma of every form that leads to a noun of the dictionary.

    A token that is not listed is its own lemma.
    """
    noun = F.col("lemma")
    # The first rule leaves the noun as it is.
    rules = F.array(
        *[
            F.struct(F.lit(i).alias("ord"), F.lit(suffix).alias("_suffix"), F.lit(repl).alias("_repl"))
            for i, (suffix, repl) in enumerate([("", ""), *NOUN_SUFFIX_RULES])
        ]
    )
    stem = F.expr("substring(lemma, 1, length(lemma) - length(_repl))")
    regular = (
        nouns.select("lemma", F.inline_outer(rules))
        .where(noun.endswith(F.col("_repl")))
        .select("lemma", F.concat(stem, "_suffix").alias("token"), "ord")
    )
    is_noun = nouns.select("lemma", F.lit(True).alias("_is_noun")).distinct()
    irregular = noun_exceptions.join(is_noun, "lemma", "left").select(
        F.when(F.col("_is_noun"), noun).alias("lemma"), F.col("form").alias("token"), F.lit(1).alias("ord")
    )
    forms = regular.withColumn("_irregular", F.lit(False)).unionByName(irregular.withColumn("_irregular", F.lit(True)))

    # The shortest noun wins, then candidate order, then the alphabet. The suffix
    # rules don't hold for a form that is listed as irregular.
    rank = F.when(noun.isNotNull(), F.struct(F.length(noun).alias("len"), "ord", "lemma"))
    best = forms.groupBy("token").agg(
        F.bool_or("_irregular").alias("_listed"),
        F.min(F.when(F.col("_irregular") | (F.col("ord") == 0), rank)).alias("_exception"),
        F.min(F.when(~F.col("_irregular"), rank)).alias("_regular"),
    )
    lemma = F.when(F.col("_listed"), F.col("_exception.lemma")).otherwise(F.col("_regular.lemma"))
    return best.select("token", lemma.alias("lemma")).where(F.col("lemma").isNotNull())


def with_lemmas(rows: DataFrame, forms: DataFrame) -> DataFrame:
    """``rows`` with the ``lemma`` of their ``token``. ``forms`` is of dictionary size,
    so it goes to the rows; they are not shuffled."""
    known = F.broadcast(forms.withColumnRenamed("lemma", "_known"))
    return rows.join(known, "token", "left").withColumn("lemma", F.coalesce("_known", "token")).drop("_known")
