"""Spread known word values over a graph of neighbouring words.

Each word without a value takes ``damping`` times the weighted mean of its
neighbours' values. That is a linear system with exactly one solution. It is solved
by Chebyshev iteration (Golub and Varga 1961), which needs about a quarter of the
steps of plain repetition. A step is one join and one aggregation over the links, so
neither the words nor the links have to fit in one task or in the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.operators.components import stored, work_tables

STEPS_PER_TABLE = 4  # steps planned as one job before the values are written


def spread_values(links: DataFrame, known: DataFrame, damping: float, error: float) -> DataFrame:
    """``(word, value)`` for every word of ``links`` that ``known`` lacks.

    ``links(word, neighbour, weight)`` holds each link in both directions with a
    positive weight, and no word as its own neighbour; ``known(word, value)`` stays
    fixed. Values are within ``error`` of the exact solution. The result is stored.
    """
    known = known.select(F.col("word").alias("neighbour"), F.col("value").alias("_known"))
    with work_tables(links.sparkSession) as keep:
        open_links = links.join(known.select(F.col("neighbour").alias("word")), "word", "left_anti")
        total = open_links.groupBy("word").agg(F.sum("weight").alias("_total"))
        share = (F.lit(damping) * F.col("weight") / F.col("_total")).alias("share")
        shares = keep(
            open_links.join(total, "word").join(known, "neighbour", "left").select("word", "neighbour", share, "_known"),
            "word-shares",
        )
        fixed = shares.groupBy("word").agg(F.coalesce(F.sum(F.col("share") * F.col("_known")), F.lit(0.0)).alias("fixed"))
        # A link from each word to itself carries its own state through the join.
        own = fixed.select("word", F.col("word").alias("neighbour"), F.lit(0.0).alias("share"), "fixed")
        open_shares = shares.where("_known is null").select("word", "neighbour", "share", F.lit(None).cast("double").alias("fixed"))
        edges = keep(open_shares.unionByName(own), "word-edges")
        values = own.select("word", F.col("fixed").alias("value"), F.lit(0.0).alias("before"), F.lit(1.0).alias("residual"))
        speed, steps = 1.0, 0
        while True:
            for _ in range(STEPS_PER_TABLE):
                values = _step(edges, values, speed)
                steps += 1
                speed = 1 / (1 - damping**2 * speed / (2 if steps == 1 else 4))
            values = keep(values, "word-values")
            # The largest residual bounds the largest error by 1 / (1 - damping).
            if (values.agg(F.max("residual")).first()[0] or 0.0) <= error * (1 - damping):
                return stored(values.select("word", F.col("before").alias("value")), "spread-values")


def _step(edges: DataFrame, values: DataFrame, speed: float) -> DataFrame:
    state = values.select(F.col("word").alias("neighbour"), "value", "before")
    is_own = F.col("fixed").isNotNull()
    sums = edges.join(state, "neighbour").groupBy("word").agg(
        (F.sum(F.col("share") * F.col("value")) + F.max("fixed")).alias("_mean"),
        F.max(F.when(is_own, F.col("value"))).alias("_value"),
        F.max(F.when(is_own, F.col("before"))).alias("_before"),
    )
    return sums.select(
        "word",
        (F.lit(speed) * (F.col("_mean") - F.col("_before")) + F.col("_before")).alias("value"),
        F.col("_value").alias("before"),
        F.abs(F.col("_mean") - F.col("_value")).alias("residual"),
    )
