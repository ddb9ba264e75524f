"""Read the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidings import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with the table's declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet.

    Any other problem, such as storage that cannot be reached, raises: it must
    never pass for an empty table.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


@dataclass(frozen=True)
class Resources:
    """The language resources the text jobs need.

    All four are small tables of fixed size (a lexicon, a noun dictionary, its
    irregular forms and a stop-word list). They are joined, never collected:
    the planner broadcasts them after its own size estimate and falls back to a
    shuffle join for a table above ``spark.sql.autoBroadcastJoinThreshold``.
    """

    lexicon: DataFrame
    stop_words: DataFrame
    nouns: DataFrame
    noun_exceptions: DataFrame


def read_resources(spark: SparkSession, data_dir: str) -> Resources:
    return Resources(
        lexicon=read_table(spark, data_dir, "lexicon"),
        stop_words=read_table(spark, data_dir, "stop_words"),
        nouns=read_table(spark, data_dir, "nouns"),
        noun_exceptions=read_table(spark, data_dir, "noun_exceptions"),
    )
