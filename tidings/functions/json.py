"""JSON helpers for message values and feed pages.

Parsing uses Spark's variant type: ``try_parse_json`` validates the whole
document (null for malformed text) and keeps every field with its original
value, so an article can be re-encoded exactly as it arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidings.schemas import ARTICLE_FIELDS


def parse(text: Column) -> Column:
    """A variant of the JSON text, or null when the text is not one valid JSON value.

    The parser stops after the first value and would ignore what follows it, so
    the text is also parsed inside a list and inside an object: text after the
    value breaks one of them. Of a repeated field the last value counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    in_list = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    single = in_list.isNotNull() & in_object.isNotNull() & F.try_variant_get(in_list, "$[1]", "variant").isNull()
    return F.when(single, F.try_parse_json(text))


def is_object(variant: Column) -> Column:
    """True when the variant is a JSON object."""
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


def field_string(variant: Column, name: str) -> Column:
    """A top-level field as a string; null when absent or JSON null."""
    return F.try_variant_get(variant, f"$.{name}", "string")


def article_struct(variant: Column) -> Column:
    """The article fields of a JSON object with their declared types.

    Absent fields and JSON nulls are null; a field of the wrong type is null;
    unknown fields are dropped.
    """
    return F.struct(
        *[F.try_variant_get(variant, f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in ARTICLE_FIELDS.fields]
    )


def top_level_keys(text: Column) -> Column:
    """Field names of a JSON object text, null when it is not an object."""
    return F.json_object_keys(text)
