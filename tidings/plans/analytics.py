"""Sentiment analytics over the labelled article table.

Every job starts from the per-article sentiment (one row per article with
text, keyed by object_key) and aggregates it by day, source, category, hour,
keyword or word. Aggregates run with partial (map-side) aggregation, so the
shuffles carry one row per key and map task, not one per article.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.text import has_text, keyword_list
from tidings.functions.times import parse_published_at, utc_date, utc_hour
from tidings.operators import ranking
from tidings.operators import sentiment as sent
from tidings.operators.periods import steady_periods
from tidings.plans.articles import corpus_for
from tidings.plans.corpus import with_text
from tidings.sources.tables import read_resources, read_table


def _is(label: str):
    return F.col("label") == F.lit(label)


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1))).cast("long")


def _label_counts():
    return [
        F.count(F.lit(1)).cast("long").alias("articles"),
        _count_if(_is("positive")).alias("positive"),
        _count_if(_is("negative")).alias("negative"),
    ]


def _sentiment(spark, data_dir) -> DataFrame:
    return corpus_for(spark, data_dir).sentiment


def daily_sentiment_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and source: article counts by label and mean polarity."""
    s = _sentiment(spark, data_dir).where(F.col("ts").isNotNull() & F.col("source").isNotNull())
    return (
        s.groupBy(utc_date(F.col("ts")).alias("day"), "source")
        .agg(*_label_counts(), F.avg("polarity").alias("mean_polarity"))
    )


def _article_categories(df: DataFrame) -> DataFrame:
    """One row per article and distinct non-null category."""
    return df.select("*", F.explode(ranking.distinct_non_null(F.col("categories"))).alias("category"))


def daily_sentiment_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and category: positive and negative article counts and share."""
    s = _sentiment(spark, data_dir).where(F.col("ts").isNotNull())
    return (
        _article_categories(s)
        .groupBy(utc_date(F.col("ts")).alias("day"), "category")
        .agg(*_label_counts())
        .withColumn("positive_share", F.col("positive") / F.col("articles"))
    )


def rolling_category_sentiment(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Trailing seven-day article and positive counts per category and day."""
    daily = daily_sentiment_by_category(spark, data_dir)
    w = Window.partitionBy("category").orderBy(F.unix_date(F.col("day"))).rangeBetween(-(days - 1), 0)
    return daily.select(
        "category",
        "day",
        F.sum("articles").over(w).cast("long").alias("articles_7d"),
        F.sum("positive").over(w).cast("long").alias("positive_7d"),
    ).withColumn("positive_share_7d", F.col("positive_7d") / F.col("articles_7d"))


def source_sentiment_ranking(spark: SparkSession, data_dir: str, min_articles: int = 50) -> DataFrame:
    """Sources with at least ``min_articles`` articles ranked by mean polarity."""
    s = _sentiment(spark, data_dir).where(F.col("source").isNotNull())
    per_source = (
        s.groupBy("source")
        .agg(F.count(F.lit(1)).cast("long").alias("articles"), F.avg("polarity").alias("mean_polarity"))
        .where(F.col("articles") >= min_articles)
    )
    return ranking.global_rank(per_source, [F.desc("mean_polarity"), F.asc("source")]).select(
        "source", "articles", "mean_polarity", "rank"
    )


def source_day_over_day_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in a source's mean polarity since its previous active day."""
    daily = daily_sentiment_by_source(spark, data_dir)
    w = Window.partitionBy("source").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_mean = F.lag("mean_polarity").over(w)
    return daily.select(
        "source", "day", "mean_polarity", prev_day.alias("prev_day"), (F.col("mean_polarity") - prev_mean).alias("delta")
    )


def category_label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative article counts per category over the corpus."""
    s = _sentiment(spark, data_dir)
    return (
        _article_categories(s)
        .groupBy("category")
        .agg(*_label_counts())
        .withColumn("positive_share", F.col("positive") / F.col("articles"))
    )


def language_daily_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily article volume per language and its share of the day."""
    articles = read_table(spark, data_dir, "articles")
    ts = parse_published_at(F.col("published_at"))
    per = (
        articles.where(ts.isNotNull())
        .groupBy(utc_date(ts).alias("day"), "language")
        .agg(F.count(F.lit(1)).cast("long").alias("articles"))
    )
    return per.withColumn("share", F.col("articles") / F.sum("articles").over(Window.partitionBy("day")))


def hour_of_day_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article count, positive share and mean polarity per UTC publish hour."""
    s = _sentiment(spark, data_dir).where(F.col("ts").isNotNull())
    return s.groupBy(utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).cast("long").alias("articles"),
        (_count_if(_is("positive")) / F.count(F.lit(1))).alias("positive_share"),
        F.avg("polarity").alias("mean_polarity"),
    )


def top_sources_per_day(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` sources by article count on each UTC publish day."""
    articles = read_table(spark, data_dir, "articles")
    ts = parse_published_at(F.col("published_at"))
    per = (
        articles.where(ts.isNotNull() & F.col("source").isNotNull())
        .groupBy(utc_date(ts).alias("day"), "source")
        .agg(F.count(F.lit(1)).cast("long").alias("articles"))
    )
    ranked = ranking.top_k_per_group(per, ["day"], [F.desc("articles"), F.asc("source")], top)
    return ranked.select("day", "rank", "source", "articles")


def polarity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per tenth of polarity, bins -1.0 .. 0.9, from the exact quotient."""
    s = _sentiment(spark, data_dir)
    # bin = floor(10 * polarity_sum / scored) in exact integer arithmetic:
    # polarity_sum has six decimals, so sum * 10^7 is an integer.
    scaled = s.select(
        (F.col("polarity_sum") * F.lit(10_000_000)).cast("long").alias("_num"),
        (F.col("scored").cast("long") * F.lit(1_000_000)).alias("_den"),
    )
    exact = F.when(F.col("_den") > 0, F.expr("(_num - pmod(_num, _den)) div _den")).otherwise(F.lit(0))
    bins = scaled.select(F.least(F.greatest(exact, F.lit(-10)), F.lit(9)).alias("bin"))
    per = bins.groupBy("bin").agg(F.count(F.lit(1)).cast("long").alias("articles"))
    total = F.sum("articles").over(Window.partitionBy())
    return per.select(
        (F.col("bin") / F.lit(10.0)).alias("bin_low"), "articles", (F.col("articles") / total).alias("share")
    )


def negation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article label: scored, negated and intensified sentiment tokens."""
    corpus = corpus_for(spark, data_dir)
    labels = corpus.sentiment.select("object_key", "label")
    # Labels whose articles have no scored word keep their row.
    tokens = labels.join(corpus.scored_tokens.withColumn("_scored", F.lit(1)), "object_key", "left")
    return (
        tokens.groupBy("label")
        .agg(
            F.count("_scored").cast("long").alias("scored_tokens"),
            _count_if(F.col("negated")).alias("negated_tokens"),
            _count_if(F.col("intensified")).alias("intensified_tokens"),
        )
        .withColumn(
            "negated_share",
            F.when(F.col("scored_tokens") > 0, F.col("negated_tokens") / F.col("scored_tokens")),
        )
    )


def field_sentiment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-table of the title's label against the snippet's label."""
    articles = read_table(spark, data_dir, "articles").where(
        F.col("title").isNotNull() & F.col("snippet").isNotNull()
    )
    lexicon = read_resources(spark, data_dir).lexicon
    base = articles.select("object_key", "title", "snippet").repartition("object_key")
    title_sums = sent.polarity_sums(sent.scored_tokens(base, ["object_key"], "title", lexicon), ["object_key"])
    snippet_sums = sent.polarity_sums(sent.scored_tokens(base, ["object_key"], "snippet", lexicon), ["object_key"])
    both = (
        base.select("object_key")
        .join(title_sums.select("object_key", F.col("polarity_sum").alias("t_sum")), "object_key", "left")
        .join(snippet_sums.select("object_key", F.col("polarity_sum").alias("s_sum")), "object_key", "left")
    )
    return both.groupBy(
        sent.label_of(F.col("t_sum")).alias("title_label"), sent.label_of(F.col("s_sum")).alias("snippet_label")
    ).agg(F.count(F.lit(1)).cast("long").alias("articles"))


def keyword_sentiment(spark: SparkSession, data_dir: str, min_articles: int = 10) -> DataFrame:
    """Article count and positive share per publisher keyword."""
    corpus = corpus_for(spark, data_dir)
    articles = read_table(spark, data_dir, "articles").select("object_key", "keywords")
    keywords = keyword_list(F.col("keywords"))
    per_article = articles.select("object_key", F.explode_outer(keywords).alias("keyword")).where(
        F.col("keyword").isNotNull()
    )
    labelled = per_article.join(corpus.sentiment.select("object_key", "label"), "object_key")
    return (
        labelled.groupBy("keyword")
        .agg(F.count(F.lit(1)).cast("long").alias("articles"), _count_if(_is("positive")).alias("positive"))
        .where(F.col("articles") >= min_articles)
        .withColumn("positive_share", F.col("positive") / F.col("articles"))
    )


def category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles carrying both categories of each unordered category pair."""
    articles = read_table(spark, data_dir, "articles")
    cats = F.sort_array(ranking.distinct_non_null(F.col("categories")))
    with_cats = articles.select(cats.alias("c")).where(F.size("c") >= 2)
    n = F.size("c")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.transform(F.slice(F.col("c"), i + 1, n), lambda b: F.struct(F.element_at("c", i).alias("category_a"), b.alias("category_b"))),
        )
    )
    return (
        with_cats.select(F.inline(pairs))
        .groupBy("category_a", "category_b")
        .agg(F.count(F.lit(1)).cast("long").alias("articles"))
    )


def bigram_counts_per_label(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """Adjacent non-empty word pairs per label, with at least ``min_count`` occurrences."""
    corpus = corpus_for(spark, data_dir)
    order = Window.partitionBy("object_key").orderBy("pos")
    rows = corpus.word_rows.select("label", F.col("word").alias("first"), F.lead("word").over(order).alias("second"))
    return (
        rows.where(F.col("second").isNotNull() & (F.col("first") != "") & (F.col("second") != ""))
        .groupBy("first", "second", "label")
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
        .where(F.col("n") >= min_count)
    )


def tfidf_top_terms(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` words of each category by term frequency x inverse category frequency."""
    corpus = corpus_for(spark, data_dir)
    occurrences = corpus.word_rows.where(F.col("word") != "")
    per_article = occurrences.groupBy("object_key", "word").agg(F.count(F.lit(1)).alias("c"))
    cats = _article_categories(corpus.kept_articles.select("object_key", "categories")).select("object_key", "category")
    tf = per_article.join(cats, "object_key").groupBy("category", "word").agg(F.sum("c").cast("long").alias("tf"))
    df_words = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    categories = tf.select("category").distinct()
    n_categories = categories.withColumn("C", F.count(F.lit(1)).over(Window.partitionBy()))
    scored = (
        tf.join(df_words, "word")
        .join(n_categories, "category")
        .withColumn("score", F.col("tf") * F.log(F.col("C") / F.col("df")))
    )
    ranked = ranking.top_k_per_group(scored, ["category"], [F.desc("score"), F.asc("word")], top)
    return ranked.select("category", "rank", "word", "tf", "score")


def _dated_word_rows(spark, data_dir) -> DataFrame:
    corpus = corpus_for(spark, data_dir)
    days = corpus.kept_articles.where(F.col("ts").isNotNull()).select("object_key", utc_date(F.col("ts")).alias("day"))
    return corpus.word_rows.where(F.col("word") != "").join(days, "object_key")


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: words seen for the first time and the running vocabulary size."""
    rows = _dated_word_rows(spark, data_dir)
    word_days = rows.groupBy("word", "day").agg(F.count(F.lit(1)).alias("n"))
    first = word_days.groupBy("word").agg(F.min("day").alias("day"))
    new_per_day = first.groupBy("day").agg(F.count(F.lit(1)).cast("long").alias("new_words"))
    days = word_days.select("day").distinct()
    daily = days.join(new_per_day, "day", "left").select("day", F.coalesce("new_words", F.lit(0)).cast("long").alias("new_words"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("vocabulary", F.sum("new_words").over(running).cast("long"))


def emerging_terms(spark: SparkSession, data_dir: str, min_count: int = 20, factor: float = 5.0, days: int = 7) -> DataFrame:
    """Words whose count on a day reaches ``factor`` times their mean over the
    previous ``days`` days (missing days count 0) and at least ``min_count``."""
    rows = _dated_word_rows(spark, data_dir)
    counts = rows.groupBy("word", "day").agg(F.count(F.lit(1)).cast("long").alias("n_day"))
    w = Window.partitionBy("word").orderBy(F.unix_date(F.col("day"))).rangeBetween(-days, -1)
    prev = counts.withColumn("mean_prev7", F.coalesce(F.sum("n_day").over(w), F.lit(0)) / F.lit(float(days)))
    day_list = counts.select("day").distinct()
    first_day = day_list.withColumn("_first", F.min("day").over(Window.partitionBy()))
    qualified = prev.join(first_day, "day").where(F.col("day") >= F.date_add(F.col("_first"), days))
    out = qualified.where((F.col("n_day") >= min_count) & (F.col("n_day") >= F.lit(factor) * F.col("mean_prev7")))
    return out.select(
        "day",
        "word",
        "n_day",
        "mean_prev7",
        F.when(F.col("mean_prev7") > 0, F.col("n_day") / F.col("mean_prev7")).alias("ratio"),
    )



def daily_word_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publish day and non-empty word: occurrences in negative and in
    positive articles, for word trend charts without rerunning the chain."""
    rows = _dated_word_rows(spark, data_dir)
    return rows.groupBy("day", "word").agg(
        F.count(F.when(F.col("label") == "negative", 1)).cast("long").alias("negative"),
        F.count(F.when(F.col("label") == "positive", 1)).cast("long").alias("positive"),
    )


def source_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and publish month: how many of its articles carry each
    category and that share of the month's articles, to watch editorial drift.

    Over all archived articles with a source and a parseable publish time; an
    article counts once per distinct non-null category.
    """
    articles = read_table(spark, data_dir, "articles")
    ts = parse_published_at(F.col("published_at"))
    dated = articles.where(F.col("source").isNotNull() & ts.isNotNull()).select(
        "object_key", "source", "categories", F.trunc(utc_date(ts), "month").alias("month")
    )
    totals = dated.groupBy("source", "month").agg(F.count(F.lit(1)).alias("_total"))
    per_category = (
        _article_categories(dated)
        .groupBy("source", "month", "category")
        .agg(F.count(F.lit(1)).cast("long").alias("articles"))
    )
    return per_category.join(totals, ["source", "month"]).select(
        "source", "month", "category", "articles", (F.col("articles") / F.col("_total")).alias("share")
    )


def lexicon_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's sentiment under the lexicon release in force when it was
    stored and under the newest release, and whether its label changes.

    Articles stored before the first release have only the newest values.
    """
    releases = read_table(spark, data_dir, "lexicon_releases")
    # One row: the release dates, a handful per year.
    dates = releases.agg(F.collect_set("released_on").alias("_dates"))
    stored_on = utc_date(F.col("stored_at"))
    articles = (
        with_text(read_table(spark, data_dir, "articles"))
        .where(has_text(F.col("text")))
        .join(F.broadcast(dates))
        .select(
            "object_key",
            "text",
            F.array_max(F.filter("_dates", lambda d: d <= stored_on)).alias("released_on"),
            F.array_max("_dates").alias("_newest"),
        )
    )
    both = F.array_distinct(F.array_compact(F.array("released_on", "_newest")))
    texts = articles.select("object_key", "text", F.explode(both).alias("release"))
    keys = ["object_key", "release"]
    sums = sent.polarity_sums(sent.scored_tokens(texts, keys, "text", releases.withColumnRenamed("released_on", "release"), "release"), keys)
    # At most two releases per article.
    per_article = sums.groupBy("object_key").agg(
        F.map_from_entries(F.collect_list(F.struct("release", F.struct("scored", "polarity_sum")))).alias("_sums")
    )
    joined = articles.drop("text").join(per_article, "object_key", "left")

    def under(release: str):
        found = F.try_element_at("_sums", F.col(release))
        polarity = sent.polarity_of(F.coalesce(found["scored"], F.lit(0)), found["polarity_sum"])
        known = F.col(release).isNotNull()
        return F.when(known, polarity), F.when(known, sent.label_of(found["polarity_sum"]))

    polarity, label = under("released_on")
    newest_polarity, newest_label = under("_newest")
    return joined.select(
        "object_key",
        "released_on",
        polarity.alias("polarity"),
        label.alias("label"),
        newest_polarity.alias("newest_polarity"),
        newest_label.alias("newest_label"),
        (label != newest_label).alias("changed"),
    )


def source_tone_periods(spark: SparkSession, data_dir: str, min_articles: int = 50) -> DataFrame:
    """Periods of steady sentiment per source, with the shift from the period before.

    Shows when a source's tone changed and by how much; sources with fewer than
    ``min_articles`` dated articles are left out.
    """
    dated = _sentiment(spark, data_dir).where(F.col("ts").isNotNull() & F.col("source").isNotNull())
    periods = steady_periods(dated.select("source", "ts", "polarity"), "source", utc_date(F.col("ts")), "polarity", min_articles)
    return periods.withColumnRenamed("mean_value", "mean_polarity")
