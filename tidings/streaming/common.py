"""Shared pieces of the streaming jobs: triggers, inputs and run helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings import schemas

POLL_INTERVAL = "120 seconds"  # the feed is polled every two minutes


def trigger_options(trigger: str | None) -> dict:
    """``"availableNow"`` (backfill: process what is there, then stop), a
    processing-time interval such as ``"120 seconds"``, or None for the
    default micro-batch cadence."""
    if trigger is None:
        return {}
    if trigger == "availableNow":
        return {"availableNow": True}
    return {"processingTime": trigger}


def read_table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` from ``folder``.

    Files or folders of files named ``{name}.parquet`` or ``{name}-*.parquet``
    are picked up as they appear; the schema is declared, never inferred.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{{{name},{name}-*}}.parquet")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to drain its input and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
