"""The shared article chain behind every text job.

``Corpus`` composes the operators in the order the feature job needs them:

    articles -> compose text -> keep articles with text -> parse publish time
             -> score sentiment -> label
             -> clean -> tokenize -> drop stop words -> lemmatize
             -> count words per label -> per-article word lists and sums
             -> regroup by content -> feature rows

Each stage is a lazy DataFrame built once and shared; building one starts no job
and caches nothing. Articles are hash-partitioned by ``object_key`` once, right
after the scan; the per-article aggregates (sentiment sums, word lists) and the
joins between them then reuse that partitioning instead of shuffling again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.text import compose_text, has_text
from tidings.functions.times import parse_published_at
from tidings.operators import features as feat
from tidings.operators import sentiment as sent
from tidings.operators import words as wd
from tidings.operators.lemmas import lemma_forms, with_lemmas
from tidings.sources.tables import Resources

CONTENT_COLUMNS = [
    "object_key",
    "uuid",
    "title",
    "description",
    "snippet",
    "language",
    "published_at",
    "source",
    "categories",
]


def with_text(articles: DataFrame) -> DataFrame:
    """Add ``text`` (title, description and snippet; null if any part is null)."""
    return articles.withColumn("text", compose_text(F.col("title"), F.col("description"), F.col("snippet")))


def prepare_articles(articles: DataFrame) -> DataFrame:
    """Content columns plus ``text`` and ``ts``, only for articles with text."""
    return (
        with_text(articles.select(*CONTENT_COLUMNS))
        .where(has_text(F.col("text")))
        .withColumn("ts", parse_published_at(F.col("published_at")))
    )


class Corpus:
    """Lazy stages of the article chain over one set of articles."""

    def __init__(
        self,
        articles: DataFrame,
        resources: Resources,
        partitions: int | None = None,
        persist_articles: bool = False,
        labels: DataFrame | None = None,
        drop_empty_tokens: bool = False,
        keep_words: tuple = wd.KEEP_WORDS,
    ):
        """``persist_articles`` keeps the labelled article table and the kept
        token rows (memory, then local disk; recomputed from lineage if an
        executor is lost) so that the stages reading them share one scan, one
        shuffle and one scoring pass; use it in jobs that call ``release`` when
        done, such as table writers.

        ``labels`` (object_key, label) replaces the lexicon labels with another
        labeller's; polarity then stays the lexicon's. ``drop_empty_tokens``
        removes the empty tokens adjacent white space produces (kept by
        default: they count as a word). ``keep_words`` are stop words that stay
        ('not' by default, as it carries sentiment)."""
        self.articles = articles
        self.resources = resources
        self.partitions = partitions
        self.persist_articles = persist_articles
        self.labels = labels
        self.drop_empty_tokens = drop_empty_tokens
        self.keep_words = tuple(keep_words)
        self._persisted: list[DataFrame] = []

    def release(self) -> None:
        """Drop what ``persist_articles`` kept."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    @cached_property
    def kept_articles(self) -> DataFrame:
        """Articles with text, hash-partitioned by object_key."""
        # The explicit key filter matches the not-null filter the joins below
        # infer, so consumers that read the same columns share one exchange.
        prepared = prepare_articles(self.articles).where(F.col("object_key").isNotNull())
        if self.partitions:
            out = prepared.repartition(self.partitions, "object_key")
        else:
            out = prepared.repartition("object_key")
        return out

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.persist_articles:
            return df
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(kept)
        return kept

    @cached_property
    def scored_tokens(self) -> DataFrame:
        return sent.scored_tokens(self.kept_articles, ["object_key"], "text", self.resources.lexicon)

    @cached_property
    def sentiment(self) -> DataFrame:
        """Kept articles with scored, polarity_sum, polarity and label."""
        sums = sent.polarity_sums(self.scored_tokens, ["object_key"])
        scored = sent.attach_sentiment(self.kept_articles, "object_key", sums)
        if self.labels is not None:
            given = self.labels.select("object_key", F.col("label").alias("_given"))
            scored = scored.join(given, "object_key", "left").withColumn(
                "label", F.coalesce(F.col("_given"), F.col("label"))
            ).drop("_given")
        return self._keep(scored)

    @cached_property
    def tokens(self) -> DataFrame:
        """object_key, label, tokens (the cleaned, split text)."""
        return wd.with_tokens(self.sentiment.select("object_key", "label", "text")).drop("text")

    @cached_property
    def kept_tokens(self) -> DataFrame:
        """Token occurrences without stop words: object_key, label, tpos, token."""
        rows = wd.token_rows(self.tokens, ["object_key", "label"])
        if self.drop_empty_tokens:
            rows = rows.where(F.col("token") != "")
        return self._keep(wd.kept_token_rows(rows, self.resources.stop_words, self.keep_words))

    @cached_property
    def lemma_forms(self) -> DataFrame:
        """(token, lemma) for the forms that the noun dictionary resolves."""
        return lemma_forms(self.resources.nouns, self.resources.noun_exceptions)

    @cached_property
    def word_label_counts(self) -> DataFrame:
        return wd.word_label_counts(self.kept_tokens, self.lemma_forms)

    @cached_property
    def word_frequencies(self) -> DataFrame:
        """(word, negative, positive) over every article with words."""
        return wd.word_label_pivot(self.word_label_counts)

    def article_words(self, frequencies: DataFrame | None = None) -> DataFrame:
        """object_key, words, positive_freq, negative_freq per article with words.

        The sums are over ``frequencies``, the corpus counts by default.
        """
        frequencies = self.word_frequencies if frequencies is None else frequencies
        return wd.group_article_words(wd.with_frequencies(self.lemma_rows, frequencies))

    @cached_property
    def lemma_rows(self) -> DataFrame:
        """Kept token occurrences with their lemma: object_key, label, tpos, word."""
        rows = with_lemmas(self.kept_tokens, self.lemma_forms)
        return rows.select("object_key", "label", "tpos", F.col("lemma").alias("word"))

    @cached_property
    def word_rows(self) -> DataFrame:
        """One row per lemmatized word occurrence: object_key, pos, word, label.

        ``pos`` is the index among the article's kept words; the window runs
        within the object_key partitioning the rows already have.
        """
        order = Window.partitionBy("object_key").orderBy("tpos")
        return self.lemma_rows.select(
            "object_key", (F.row_number().over(order) - 1).cast("int").alias("pos"), "word", "label"
        )

    def content_groups(self, frequencies: DataFrame | None = None, labelled: DataFrame | None = None) -> DataFrame:
        labelled = self.sentiment if labelled is None else labelled
        return feat.content_groups(labelled, self.article_words(frequencies))

    def features(self, frequencies: DataFrame | None = None, labelled: DataFrame | None = None) -> DataFrame:
        """The feature table: one row per content group and category entry."""
        return feat.feature_rows(self.content_groups(frequencies, labelled))
