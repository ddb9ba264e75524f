"""Mix sources to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _group(source: str, weights: Mapping[str, float]):
    """The source if it has a weight of its own, else a common rest group (null)."""
    return F.when(F.col(source).isin(list(weights)), F.col(source))


def repetition_rates(
    docs: DataFrame, weights: Mapping[str, float], rest: float = 0.0, epochs: float = 1.0, source: str = "source"
) -> DataFrame:
    """Mean repetitions per source so that text sizes meet the target weights.

    Returns ``mix_group`` (null for all sources without a weight, which share
    ``rest``), ``rate`` and ``reach``: the Poisson distribution function of that
    rate at 0, 1, 2, ... until it rounds to 1. One row per named source at most
    and one for the rest, whatever the data hold.
    """
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("double") + 1)
    named = F.map_from_arrays(F.array(*map(F.lit, weights)), F.array(*[F.lit(float(w)) for w in weights.values()]))
    weight = F.coalesce(named[F.col("mix_group")] if weights else F.lit(None).cast("double"), F.lit(float(rest)))
    sizes = docs.groupBy(_group(source, weights).alias("mix_group")).agg(size.alias("size")).withColumn("weight", weight)
    # Weights of sources that the data lack go to the others in proportion.
    totals = sizes.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.coalesce(F.try_divide(F.col("weight") * epochs * F.col("all_size"), F.col("all_weight") * F.col("size")), F.lit(0.0))
    rates = sizes.join(F.broadcast(totals)).select("mix_group", rate.alias("rate"))
    last = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 30).cast("int")
    start = F.struct((-F.col("rate")).alias("log_p"), F.exp(-F.col("rate")).alias("p"), F.array(F.exp(-F.col("rate"))).alias("reach"))

    def longer(state, k):
        log_p = state["log_p"] + F.log(F.greatest("rate", F.lit(1e-300)) / k)
        p = state["p"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), p.alias("p"), F.concat(state["reach"], F.array(p)).alias("reach"))

    return rates.withColumn("reach", F.aggregate(F.sequence(F.lit(1), last), start, longer, lambda s: s["reach"]))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float],
    rest: float = 0.0,
    epochs: float = 1.0,
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Repeat or drop documents so that sources reach their target share of text.

    Each row's number of copies is a Poisson draw whose mean is its source's
    repetition rate, inverted from a hash of ``seed``, ``doc_id`` and text; rerun
    tasks and later runs draw the same. Copies are numbered from 1 in ``copy`` and
    shuffled over all partitions, in random order within each. ``weights`` are
    relative; sources without a weight, null included, share ``rest``. ``epochs``
    is the size of the mix in sizes of the input. An existing column ``copy`` is
    replaced. Rows that agree in id and text draw the same number.
    """
    rates = repetition_rates(docs, weights, rest, epochs, source)
    # At most one row per weight given and one more: small enough for every task.
    table = F.broadcast(rates.withColumnRenamed("mix_group", "_group"))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("copies"), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    rows = docs.withColumn("_row_group", _group(source, weights)).withColumn("_draw", draw)
    rows = rows.join(table, F.col("_row_group").eqNullSafe(F.col("_group")))
    # Copies: how many values of the distribution function lie below the draw.
    copies = F.size(F.filter("reach", lambda p: p < F.col("_draw")))
    rows = rows.withColumn("_copies", copies).where("_copies > 0").drop("_row_group", "_group", "_draw", "rate", "reach", "copy")
    repeated = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copies")
    place = F.xxhash64(F.lit(seed), F.lit("place"), "doc_id", "text", "copy")
    return repeated.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place")
