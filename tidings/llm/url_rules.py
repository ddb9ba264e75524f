"""Allow and block rules for URLs as a sorted range join.

A URL's canonical key is its host with the labels reversed, then its path. For
one host, every rule covers the interval of keys that begin with its path, and
such intervals nest. URLs and rules are sorted together; a sweep carries the
stack of nested rules opened last, and the innermost one that still covers the
URL is its rule for that host. A URL takes part once for each domain above it,
as a rule also holds for subdomains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_AFTER_SCHEME = "://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Host in lower case; empty for null or a URL without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _AFTER_SCHEME, 1), UPPER, UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """Path up to a query or fragment; empty for null or a URL without ``://``."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def _reversed_host(labels: Column) -> Column:
    return F.concat_ws(".", F.reverse(labels))


def _stacks(rules: DataFrame) -> DataFrame:
    """Each rule with the rules of its host that enclose it, outermost first."""
    plain = rules.select(
        _reversed_host(F.split(F.translate("host", UPPER, UPPER.lower()), r"\.")).alias("key"),
        F.col("path"),
        F.concat("host", "path").alias("rule"),
        "verdict",
    )
    # Of repeated rules with different verdicts, the later in the alphabet (block) counts.
    single = plain.where("rule is not null").groupBy("key", "path").agg(F.max(F.struct("verdict", "rule")).alias("r"))
    beginnings = F.transform(F.sequence(F.lit(0), F.char_length("path")), lambda n: F.substring("path", F.lit(1), n))
    inner = single.select("key", F.col("path").alias("inner"), F.explode(beginnings).alias("path"))
    outer = F.struct(F.char_length("path").alias("length"), "path", "r.rule", "r.verdict")
    nested = inner.join(single, ["key", "path"]).groupBy("key", "inner").agg(F.sort_array(F.collect_list(outer)).alias("stack"))
    return nested.withColumnRenamed("inner", "path")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains where the URL's path starts with the rule's; the longest wins, and
    of two equally long ones that with the longer host. Without a fitting rule
    ``rule`` is null and ``verdict`` is ``default``. Null URLs and those without
    ``://`` have an empty host and path. Existing columns of these names are
    replaced; repeated rows are kept. The sorted sweep runs in as many slices as
    there are shuffle partitions, each over a share of the distinct URLs and all
    rules, so a host with very many pages is spread evenly.
    """
    spark = pages.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    judged = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))}).drop("rule", "verdict")
    targets = judged.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: _reversed_host(F.slice(labels, -n, n)))
    sought = targets.select(
        F.pmod(F.xxhash64("host", "path"), F.lit(slices)).cast("int").alias("slice"), F.explode(above).alias("key"), "path", "host"
    )
    stacks = _stacks(rules)
    opened = stacks.select(F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), "key", "path", "stack")
    both = sought.unionByName(opened, allowMissingColumns=True)
    sweep = Window.partitionBy("slice").orderBy("key", "path", F.col("host").asc_nulls_first())
    last = F.last(F.when(F.col("host").isNull(), F.struct(F.col("key").alias("of"), "stack")), ignorenulls=True)
    active = both.withColumn("open", last.over(sweep.rowsBetween(Window.unboundedPreceding, 0))).where("host is not null")
    covering = F.filter("open.stack", lambda r: F.startswith(F.col("path"), r["path"]))
    fitting = active.where("open.of = key").withColumn("r", F.try_element_at(covering, F.lit(-1))).where("r is not null")
    longest = F.max_by(F.struct("r.rule", "r.verdict"), F.struct(F.char_length("r.rule"), F.char_length("key")))
    found = fitting.groupBy("host", "path").agg(longest.alias("_found"))
    kept = [F.col(f"`{c}`") for c in judged.columns]
    return judged.join(found, ["host", "path"], "left").select(
        *kept, F.col("_found.rule").alias("rule"), F.coalesce("_found.verdict", F.lit(default)).alias("verdict")
    )
