"""Publishing feature tables: plain appends and run-dated snapshots.

The default format is Parquet on shared storage. A warehouse connector that is
deployed on the cluster (for example ``format="bigquery"`` with its table and
staging options) plugs in through ``fmt`` and ``options``; such connectors are
not part of this package and are not exercised by its tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.sources.batchlog import BatchLog


def append_table(df: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append every row of ``df`` to ``target``; existing rows are never touched."""
    writer = df.write.format(fmt).mode("append").options(**(options or {}))
    if fmt in ("parquet", "orc", "json", "csv"):
        writer.save(target)
    else:
        writer.option("table", target).save()


def publish_snapshot(rows: DataFrame, root: str, run_date) -> None:
    """Publish ``rows`` as the ``run_date`` snapshot of the table at ``root``.

    Each attempt writes a folder of its own and is then recorded in a commit
    log; readers take the newest committed attempt per date. A retry after
    success or after a failed attempt therefore leaves exactly one visible
    copy of that date's rows, other dates stay untouched, and nothing is
    overwritten or deleted.
    """
    BatchLog(root, key="run_date", key_type="date").write(rows, run_date)


def read_snapshots(spark: SparkSession, root: str, schema: str, run_date=None) -> DataFrame:
    """The visible rows of a snapshot table, optionally for one ``run_date``."""
    rows = BatchLog(root, key="run_date", key_type="date").read(spark, schema).drop("attempt")
    if run_date is not None:
        rows = rows.where(F.col("run_date") == F.lit(run_date))
    return rows


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
