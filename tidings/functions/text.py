"""Text expressions: composing, cleaning and splitting article text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six white-space characters of Java's \s: space, tab, line feed,
# vertical tab, form feed, carriage return.
WHITESPACE_CLASS = r" \t\n\x0B\f\r"

# A sentiment token: a run of ASCII letters with an optional apostrophe part.
SENTIMENT_TOKEN = r"[a-z]+(?:'[a-z]+)?"


def compose_text(title: Column, description: Column, snippet: Column) -> Column:
    """Title, description and snippet joined by single spaces.

    ``concat`` (not ``concat_ws``) so that any null part makes the text null.
    """
    return F.concat(title, F.lit(" "), description, F.lit(" "), snippet)


def has_text(text: Column) -> Column:
    """True when the composed text is neither null nor empty."""
    return text.isNotNull() & (text != F.lit(""))


def normalize_text(text: Column) -> Column:
    """Lower-case, then delete every character but a-z and white space.

    Deleting glues neighbours ('U.S.' -> 'us'); white space is kept as is.
    """
    return F.regexp_replace(F.lower(text), f"[^a-z{WHITESPACE_CLASS}]", "")


def tokenize(clean: Column) -> Column:
    """Split at every single white-space character.

    Adjacent white space yields empty tokens and a leading one a leading empty
    token; trailing empty tokens are dropped. An empty text gives [''] and a
    white-space-only text gives [] (the behaviour of Spark ML's Tokenizer).
    """
    ws = f"[{WHITESPACE_CLASS}]"
    return (
        F.when(clean.isNull(), F.lit(None))
        .when(clean == F.lit(""), F.array(F.lit("")))
        .when(clean.rlike(f"^{ws}+$"), F.array().cast("array<string>"))
        .otherwise(F.split(F.regexp_replace(clean, f"{ws}+\\z", ""), ws, -1))
    )


def sentiment_tokens(text: Column) -> Column:
    """Tokens scored by the sentiment lexicon, in text order, from raw text."""
    return F.regexp_extract_all(F.lower(text), F.lit(SENTIMENT_TOKEN), 0)


def keyword_list(keywords: Column) -> Column:
    """Distinct keywords of a comma-separated string: each piece trimmed of
    white space and lower-cased, empty pieces dropped; null gives []."""
    ws = f"[{WHITESPACE_CLASS}]*"
    tidy = F.regexp_replace(F.lower(F.coalesce(keywords, F.lit(""))), f"{ws},{ws}", ",")
    tidy = F.regexp_replace(tidy, f"^{ws}|{ws}$", "")
    return F.array_distinct(F.array_remove(F.split(tidy, ","), ""))
