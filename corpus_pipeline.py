"""Build a training corpus: filter, deduplicate, decontaminate, mix and shard documents.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and
returns the documents for the next one; ``run`` writes every stage's result to
the shared folder and reads it back, so that a lost executor costs no earlier
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import jobs
from tidings.operators.components import stored
from tidings.llm.decontamination import find_benchmark
from tidings.llm.mixing import mix_sources
from tidings.llm.ngram_join import similar_documents
from tidings.llm.sharding import shard_documents
from tidings.llm.toxicity import THRESHOLD


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold."""
    model = jobs.toxicity_model(spark, data_dir)
    return docs.where(model.column(F.col("text")) < THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by near-equal wording.

    Of rows that repeat both id and text one stays, too.
    """
    found = similar_documents(docs)
    own = ["doc_id", "text_hash"]
    repeated = found.where("kept and set_id is not null").groupBy(own).count().where("count > 1").select(own)
    repeated = stored(repeated, "repeated-rows")

    def matching(rows: DataFrame, how: str) -> DataFrame:
        same = [docs["doc_id"].eqNullSafe(rows["doc_id"]), F.xxhash64(docs["text"]) == rows["text_hash"]]
        return docs.join(rows, same, how)

    single = matching(found.where("not kept").select(own).union(repeated), "left_anti")
    once = matching(repeated, "left_semi").withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"])
    return single.unionByName(once.drop("_text"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents without a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    found = find_benchmark(docs, benchmark, near=0)
    return found.where(F.size("matches.hit_words") == 0).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources meet their target shares."""
    return mix_sources(docs, jobs.SOURCE_WEIGHTS, jobs.REST_WEIGHT).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the mixed documents into shards of near equal bytes."""
    return shard_documents(docs, jobs.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the sharded training corpus."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
