"""People's reviews of articles: consensus labels, and models measured against them.

Reviews are resolved to one label per article first; every other job here joins
those labels to articles, so it reads a table of one narrow row per reviewed
article.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.text import sentiment_tokens
from tidings.functions.times import parse_published_at
from tidings.operators.components import stored, work_tables
from tidings.operators.propagation import spread_values
from tidings.operators.sentiment import score_texts
from tidings.operators.words import explode_with_position
from tidings.plans import models
from tidings.plans.articles import corpus_for
from tidings.plans.corpus import Corpus, with_text
from tidings.plans.features import HOLDOUT_CUTOFF
from tidings.session import new_output_dir
from tidings.sources.tables import read_table

WORD_FEATURES = 1 << 16  # hashed word features of the review model
TEXT_PER_TASK = 10_000_000  # characters whose words one task sorts


def consensus(reviews: DataFrame) -> DataFrame:
    """One row per reviewed object: votes, undecided reviewers and ``human_label``.

    A reviewer's latest review of an object replaces the earlier ones, whatever
    it says. Labels other than exactly 'positive' or 'negative' are undecided;
    ties and objects without votes have a null ``human_label``.
    """
    latest = reviews.groupBy("object_key", "reviewer").agg(
        F.max_by("label", F.struct("reviewed_at", "review_id")).alias("label")
    )
    positive = F.count(F.when(F.col("label") == "positive", 1))
    negative = F.count(F.when(F.col("label") == "negative", 1))
    return latest.groupBy("object_key").agg(
        positive.alias("positive"),
        negative.alias("negative"),
        (F.count(F.lit(1)) - positive - negative).alias("undecided"),
        F.when(positive > negative, "positive").when(negative > positive, "negative").alias("human_label"),
    )


def review_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sentiment label per reviewed article from all its reviewers."""
    return consensus(read_table(spark, data_dir, "article_reviews"))


def _human_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_consensus(spark, data_dir).where("human_label is not null").select("object_key", "human_label")


def lexicon_candidates(spark: SparkSession, data_dir: str, min_articles: int = 10) -> DataFrame:
    """Words outside the lexicon with the articles of each human label that hold
    them, and how far they lean to positive (smoothed log ratio of shares)."""
    labelled = corpus_for(spark, data_dir).kept_articles.select("object_key", "text").join(
        _human_labels(spark, data_dir), "object_key"
    )
    positive = F.count(F.when(F.col("human_label") == "positive", 1))
    negative = F.count(F.when(F.col("human_label") == "negative", 1))
    totals = labelled.agg(positive.alias("_p"), negative.alias("_n"))
    words = labelled.select("human_label", F.explode(F.array_distinct(sentiment_tokens(F.col("text")))).alias("word"))
    counts = words.groupBy("word").agg(positive.alias("positive"), negative.alias("negative"))
    known = read_table(spark, data_dir, "lexicon").select("word")
    unknown = counts.where(F.col("positive") + F.col("negative") >= min_articles).join(known, "word", "left_anti")
    lean = F.log((F.col("positive") + 1) / (F.col("_p") + 2)) - F.log((F.col("negative") + 1) / (F.col("_n") + 2))
    # ``totals`` is a single row.
    return unknown.join(F.broadcast(totals)).select("word", "positive", "negative", lean.alias("lean"))


def following_words(corpus: Corpus, skipped: DataFrame, text_per_task: int = TEXT_PER_TASK) -> DataFrame:
    """``(word, next)``: every word of each article with the one after it, as if the
    ``skipped`` words weren't there; ``next`` is null at the end.

    A task sorts all words of its articles, and these take far more room than the
    shuffled text. So the number of tasks follows the length of the text.
    """
    length = with_text(corpus.articles).agg(F.sum(F.length("text"))).first()[0] or 0
    tasks = max(corpus.articles.sparkSession.sparkContext.defaultParallelism, math.ceil(length / text_per_task))
    articles = Corpus(corpus.articles, corpus.resources, tasks).kept_articles
    tokens = explode_with_position(articles, ["object_key"], sentiment_tokens(F.col("text")), "pos", "word")
    following = F.lead("word").over(Window.partitionBy("object_key").orderBy("pos")).alias("next")
    return tokens.join(skipped, "word", "left_anti").select("word", following)


def context_lexicon(
    spark: SparkSession, data_dir: str, damping: float = 0.85, error: float = 1e-5, root: str | None = None
) -> DataFrame:
    """Polarities for words the lexicon lacks, estimated from the words beside them.

    Lexicon polarities spread over the graph of adjacent words, in which stop
    words and lexicon words without polarity are skipped. A word that no chain of
    neighbours links to the lexicon gets 0. ``{root}/agreement`` tells how often the
    labels of reviewed articles equal people's, with the lexicon alone and with the
    new words added to it.
    """
    root = root or new_output_dir(spark, "context_lexicon")
    corpus = corpus_for(spark, data_dir)
    lexicon = read_table(spark, data_dir, "lexicon")
    skipped = read_table(spark, data_dir, "stop_words").select("word").union(
        lexicon.where("polarity is null").select("word")
    )
    pairs = following_words(corpus, skipped)
    with work_tables(spark) as keep:
        pairs = keep(pairs.groupBy("word", "next").agg(F.count(F.lit(1)).alias("n")), "word-pairs")

        beside = pairs.where("next is not null and next != word")
        both = beside.union(beside.select("next", "word", "n"))
        links = both.groupBy("word", F.col("next").alias("neighbour")).agg(F.sum("n").alias("weight"))
        known = lexicon.where("polarity is not null").select("word", F.col("polarity").cast("double").alias("value"))
        spread = spread_values(links, known, damping, error)
        words = pairs.groupBy("word").agg(F.sum("n").alias("occurrences")).join(known, "word", "left_anti")
        found = (
            words.join(links.groupBy("word").agg(F.count(F.lit(1)).alias("neighbours")), "word", "left")
            .join(spread, "word", "left")
            .select(
                "word",
                "occurrences",
                F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
                F.coalesce("value", F.lit(0.0)).alias("polarity"),
            )
        )
        found = stored(found, "context-lexicon")

    learned = found.select(
        "word",
        F.col("polarity").cast("decimal(9,6)").alias("polarity"),
        F.lit(None).cast("decimal(3,2)").alias("intensity"),
        F.lit(False).alias("negator"),
    ).where("polarity != 0")
    reviewed = corpus.kept_articles.select("object_key", "text").join(_human_labels(spark, data_dir), "object_key")
    agreement = [
        score_texts(reviewed, "object_key", "text", words).agg(
            F.lit(name).alias("labels"),
            F.count(F.lit(1)).alias("articles"),
            F.count_if(F.col("label") == F.col("human_label")).alias("agreeing"),
        )
        for name, words in (("lexicon", lexicon), ("with new words", lexicon.unionByName(learned)))
    ]
    agreement[0].union(agreement[1]).write.parquet(f"{root}/agreement")
    return found


def sentiment_accuracy(spark: SparkSession, data_dir: str, cutoff: str = HOLDOUT_CUTOFF) -> DataFrame:
    """How often the lexicon and both classifiers agree with people on later articles."""
    bayes = models.naive_bayes_sentiment(spark, data_dir, cutoff)
    logistic = models.sentiment_logistic_model(spark, data_dir, cutoff).select(
        "object_key", F.when(F.col("prediction") == 1, "positive").otherwise("negative").alias("logistic")
    )
    judged = (
        bayes.select("object_key", F.col("actual").alias("lexicon"), F.col("predicted").alias("naive_bayes"))
        .join(_human_labels(spark, data_dir), "object_key")
        .join(logistic, "object_key")
    )
    names = ["lexicon", "logistic", "naive_bayes"]

    def count(name, predicted, human):
        return F.count(F.when((F.col(name) == predicted) & (F.col("human_label") == human), 1))

    per_model = [
        F.struct(
            F.lit(name).alias("model"),
            F.count(F.lit(1)).alias("articles"),
            count(name, "positive", "positive").alias("true_positive"),
            count(name, "positive", "negative").alias("false_positive"),
            count(name, "negative", "negative").alias("true_negative"),
            count(name, "negative", "positive").alias("false_negative"),
        )
        for name in names
    ]
    rows = judged.agg(F.array(*per_model).alias("_m")).select(F.inline("_m"))
    right = F.col("true_positive") + F.col("true_negative")
    return rows.withColumn("accuracy", F.when(F.col("articles") > 0, right / F.col("articles")))


def _review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """object_key, ts and features: hashed distinct words of the text and its lexicon polarity."""
    sentiment = corpus_for(spark, data_dir).sentiment
    rows = sentiment.select(
        "object_key", "ts", "polarity", F.array_distinct(sentiment_tokens(F.col("text"))).alias("_words")
    )
    hashed = HashingTF(inputCol="_words", outputCol="_hashed", numFeatures=WORD_FEATURES, binary=True).transform(rows)
    return VectorAssembler(inputCols=["polarity", "_hashed"], outputCol="features").transform(hashed)


def reviewed_label_model(
    spark: SparkSession, data_dir: str, cutoff: str = HOLDOUT_CUTOFF, root: str | None = None
) -> DataFrame:
    """Learn sentiment from reviews of articles before ``cutoff`` and label every article.

    The fitted model is saved to ``{root}/model`` and its accuracy on reviewed
    articles from the cutoff on to ``{root}/accuracy``. Without any reviewed
    training article every probability is 0.5 and no model is saved.
    """
    root = root or new_output_dir(spark, "reviewed_label_model")
    articles = _review_features(spark, data_dir)
    humans = _human_labels(spark, data_dir)
    boundary = parse_published_at(F.lit(cutoff))
    target = (F.col("human_label") == "positive").cast("double").alias("target")
    train = articles.where(F.col("ts") < boundary).join(humans, "object_key").select("features", target).persist()
    try:
        if train.isEmpty():
            probability, scored = F.lit(0.5), articles
        else:
            model = LogisticRegression(labelCol="target", regParam=0.05, maxIter=100).fit(train)
            model.save(f"{root}/model")
            probability, scored = vector_to_array("probability")[1], model.transform(articles)
    finally:
        train.unpersist()
    labelled = scored.select("object_key", "ts", probability.alias("probability")).withColumn(
        "label", F.when(F.col("probability") >= 0.5, "positive").otherwise("negative")
    )
    correct = F.count(F.when(F.col("label") == F.col("human_label"), 1))
    later = labelled.where(F.col("ts") >= boundary).join(humans, "object_key")
    later.agg(
        F.count(F.lit(1)).alias("reviewed"),
        correct.alias("correct"),
        F.avg((F.col("label") == F.col("human_label")).cast("double")).alias("accuracy"),
    ).write.parquet(f"{root}/accuracy")
    return labelled.select("object_key", "probability", "label")
