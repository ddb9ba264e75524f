"""Connected components of a link table, computed across the cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.session import new_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: several later steps read the rows instead of
    recomputing them, also after an executor is lost.
    """
    return _written(df, new_output_dir(df.sparkSession, name))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Store tables like ``stored`` and delete them when the block ends.

    For steps that only one job needs: its result must be stored outside of them
    before the block ends.
    """
    made = []

    def keep(df: DataFrame, name: str) -> DataFrame:
        made.append(new_output_dir(spark, name))
        return _written(df, made[-1])

    try:
        yield keep
    finally:
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is
    its smallest node.

    Alternates the large-star and small-star steps until the links form stars.
    Each step is an aggregation and a join, so a node with very many links is
    pre-aggregated and its join can be split; nothing is gathered per component.
    Repeated links and links of a node to itself do no harm. The result is stored.
    """
    with work_tables(links.sparkSession) as keep:
        stars = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
        nodes = stars
        seen = None
        while True:
            state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
            if state == seen or state[0] == 0:
                break
            seen = state
            # Large star: larger neighbours of a node move to its smallest neighbour.
            both = stars.select("a", "b").union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
            least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
            large = both.join(least, "a").where("b >= a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
            # Small star: a node and its smaller neighbours move to the smallest of them.
            large = keep(large.where("a != b"), "links")
            least = large.groupBy("a").agg(F.min("b").alias("m"))
            small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
            stars = keep(small.where("a != b").distinct(), "links")
        alone = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        found = alone.join(stars.withColumnRenamed("a", "node"), "node", "left")
        return stored(found.select("node", F.coalesce("b", "node").alias("component")), "components")
