"""Feed pages: unnest, select and encode the articles of news API responses.

A page body is ``{"meta": {...}, "data": [article, ...]}``. Error bodies,
empty bodies, broken JSON and pages without a data list yield no articles
instead of failing the job. Pages are parsed once into a variant, so each
article can be typed for analysis or re-encoded exactly as it arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions import json as js
from tidings.operators.words import explode_with_position


def _data(body):
    return F.try_variant_get(js.parse(body), "$.data", "array<variant>")


def article_elements(pages: DataFrame) -> DataFrame:
    """One row per data element: page_id, pos and the element as a variant."""
    rows = explode_with_position(pages, ["page_id"], _data(F.col("body")), "pos", "_e")
    return rows.withColumn("pos", F.col("pos").cast("int"))


def _typed(rows: DataFrame) -> DataFrame:
    return rows.select("page_id", "pos", js.article_struct(F.col("_e")).alias("_a"), "_e").select(
        "page_id", "pos", *[F.col(f"_a.{n}").alias(n) for n in js.ARTICLE_FIELDS.fieldNames()], "_e"
    )


def feed_articles(pages: DataFrame) -> DataFrame:
    """Typed article rows of every page: page_id, pos and the article fields."""
    return _typed(article_elements(pages)).drop("_e")


def selected_elements(pages: DataFrame, language: str = "en", limit: int = 3, carry: tuple = ()) -> DataFrame:
    """The first ``limit`` articles of each page whose language equals
    ``language`` exactly; pos stays the index in the page's data list.

    Selection happens inside each page's row, so it needs no shuffle.
    """
    indexed = F.transform(_data(F.col("body")), lambda e, i: F.struct(i.cast("int").alias("pos"), e.alias("_e")))
    wanted = F.filter(indexed, lambda x: js.field_string(x["_e"], "language") == F.lit(language))
    chosen = pages.select("page_id", *carry, F.explode_outer(F.slice(wanted, 1, limit)).alias("_x"))
    return chosen.where(F.col("_x").isNotNull()).select("page_id", *carry, "_x.pos", "_x._e")


def select_articles(pages: DataFrame, language: str = "en", limit: int = 3) -> DataFrame:
    """Typed rows of the selected articles."""
    return _typed(selected_elements(pages, language, limit)).drop("_e")


def publishable(pages: DataFrame, language: str = "en", limit: int = 3, carry: tuple = ()) -> DataFrame:
    """Selected articles as topic messages: page_id, pos, key (null) and value,
    the article's own JSON object as UTF-8 bytes (fields and values as found)."""
    rows = selected_elements(pages, language, limit, carry)
    return rows.select(
        "page_id",
        "pos",
        *carry,
        F.lit(None).cast("binary").alias("key"),
        F.to_json(F.col("_e")).cast("binary").alias("value"),
    )


def classify_pages(pages: DataFrame) -> DataFrame:
    """Each page with ``outcome`` and ``n_articles`` (elements of its data list).

    Outcomes, in order: 'malformed' (not a JSON object, empty included),
    'error' (has an error member), 'no_data' (data absent or not a list),
    'empty' (data has no elements), 'ok'.
    """
    v = js.parse(F.col("body"))
    keys = js.top_level_keys(F.col("body"))
    data = F.try_variant_get(v, "$.data", "array<variant>")
    outcome = (
        F.when(~js.is_object(v), F.lit("malformed"))
        .when(F.coalesce(F.array_contains(keys, "error"), F.lit(False)), F.lit("error"))
        .when(data.isNull(), F.lit("no_data"))
        .when(F.size(data) == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return pages.select(
        "page_id",
        "http_status",
        outcome.alias("outcome"),
        F.coalesce(F.size(data), F.lit(0)).cast("long").alias("n_articles"),
    )
