"""Corpus jobs over a folder of tables, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import toxicity as toxic
from tidings.llm.clustering import cluster_vectors
from tidings.llm.decontamination import find_benchmark
from tidings.llm.divergence import compare_sources
from tidings.llm.embedding_dedup import similar_vectors
from tidings.llm.language_id import fit_languages
from tidings.llm.mixing import mix_sources
from tidings.llm.ngram_join import similar_documents
from tidings.llm.repeated_text import remove_repeats
from tidings.llm.sharding import shard_documents
from tidings.llm.token_counts import count_tokens, read_vocabulary
from tidings.llm.token_files import ids_crc32, read_tokens, write_tokens
from tidings.llm.url_rules import judge_urls
from tidings.session import new_output_dir

HELD_OUT_FOLD = 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _held_out():
    """Whether a document belongs to the quarter that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == HELD_OUT_FOLD, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxic.ToxicityModel:
    """Fit the toxicity model on the labelled documents outside the held-out quarter."""
    labels = _table(spark, data_dir, "labels").where(~_held_out()).select("doc_id", F.col("toxic").alias("label"))
    return toxic.fit_toxicity(_table(spark, data_dir, "documents"), labels)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model learned from ``labels``."""
    model = toxicity_model(spark, data_dir)
    scored = _table(spark, data_dir, "documents").select("doc_id", _held_out().alias("held_out"), model.column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxic.THRESHOLD).cast("int"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return similar_documents(_table(spark, data_dir, "documents").select("doc_id", "text"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents hold ten consecutive words of a benchmark item."""
    found = find_benchmark(_table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark"))
    items = F.array_sort("matches.items")
    return found.select(
        "doc_id",
        F.col("matches.n_words").alias("n_words"),
        F.size("matches.hit_words").cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.size("matches.hit_words") > 0).alias("contaminated"),
        F.size("matches.near_items").cast("long").alias("n_near_items"),
    )


# Target shares of text: the crawl's largest source counts for a tenth, the other
# named ones for equal parts of the rest; unknown sources get one such part together.
SOURCE_WEIGHTS = {"src0": 0.1} | {f"src{k}": 0.9 / 20 for k in range(1, 20)}
REST_WEIGHT = 0.9 / 20


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat documents so that their sources meet ``SOURCE_WEIGHTS``, in shuffled order."""
    return mix_sources(_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, REST_WEIGHT)


SHARDS = 8


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into eight shards of near equal bytes."""
    sharded = shard_documents(_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS)
    return sharded.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by ``URL_RULES``."""
    rows = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(("host", "path", "verdict"), r)]) for r in URL_RULES])
    rules = spark.range(1).select(F.inline(rows))
    return judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the language of every document with a model learned from three quarters of them."""
    documents = _table(spark, data_dir, "documents")
    model = fit_languages(documents.where(~_held_out()).select("doc_id", "text", "lang"))
    found = documents.select("doc_id", _held_out().alias("held_out"), model.column(F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted")


def count_document_tokens(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Count the greedy longest-match tokens of every document. The vocabulary file
    defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(_table(spark, data_dir, "documents").select("doc_id", "text"), read_vocabulary(path)).drop("text")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.95 or more and keep one of each group."""
    return similar_vectors(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte string that occurs more than once in the documents."""
    cleaned = remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return cleaned.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


END_OF_DOCUMENT = 1


def write_document_tokens(
    spark: SparkSession, data_dir: str, folder: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write the token ids of all documents to ``folder`` and report what its files hold.

    ``folder`` defaults to a new one below ``spark.checkpoint.dir``, and the tokenizer to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. That one drops white space.
    """
    folder = folder or new_output_dir(spark, "document-tokens")
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = _table(spark, data_dir, "documents")
    write_tokens(documents, folder, path, END_OF_DOCUMENT, metadata=("lang", "source"), words_apart=True)
    tokens = read_tokens(spark, folder)
    return tokens.select("doc_id", "start", "n_tokens", ids_crc32(F.col("ids")).alias("ids_crc32"))


EMBEDDING_SIZE = 64


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all embeddings by k-means and report how tight each cluster is."""
    labelled, centroids = cluster_vectors(_table(spark, data_dir, "embeddings"), EMBEDDING_SIZE)
    # One row per cluster.
    spread = dict(labelled.groupBy("cluster").agg(F.sum("distance")).collect())
    sizes = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    clusters = spark.createDataFrame([(k, spread.get(k, 0), sum(spread.values()), d) for k, d in enumerate(digests)], sizes)
    return labelled.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])


def audit_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the sources of each language differ in the words of all their documents."""
    return compare_sources(_table(spark, data_dir, "documents"))
