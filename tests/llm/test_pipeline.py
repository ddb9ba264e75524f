"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, text_hash string, kept string"


def test_one_document_of_each_group_stays(spark):
    def text(name):
        return " ".join(f"{name}{k}" for k in range(60))

    rows = [
        (0, text("a")), (1, text("a")), (2, text("a") + " more"),  # copies and a near copy
        (3, text("b")), (3, text("b")), (3, text("b")),  # one row three times
        (4, text("c")), (4, text("a")), (4, text("d")),  # one id with three texts, one of them a copy
        (None, text("e")), (None, text("b")), (None, text("f")), (None, text("f")),
        (5, None), (6, None), (7, ""), (7, ""), (8, "!!"),  # without words: linked with nothing
    ]
    docs = spark.createDataFrame([(*r, "mine", "x") for r in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [
        (0, text("a")), (3, text("b")), (4, text("c")), (4, text("d")), (None, text("e")), (None, text("f")),
        (5, None), (6, None), (7, ""), (7, ""), (8, "!!"),
    ]
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, expected))
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up documents, among them null, empty and repeated ones and a column named like an operator's."""
    words = lambda k: " ".join(f"w{k}x{j}" for j in range(30))
    rows = [(k, words(k), f"src{k % 20}") for k in range(400)] + [(3, words(3), "src3")] * 3
    rows += [(None, words(900), None), (None, None, None), (401, "", "src1"), (402, None, "src2"), (403, "leaked " + words(7), "src4")]
    return spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, text string, source string, copy string")


def test_documents_with_a_benchmark_passage_go(spark, odd_docs, tmp_path):
    passage = " ".join(f"w7x{j}" for j in range(5, 20))
    spark.createDataFrame([(1, passage), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_contaminated(spark, odd_docs, str(tmp_path))
    gone = odd_docs.exceptAll(kept).collect()
    assert kept.columns == odd_docs.columns and sorted(r.doc_id for r in gone) == [7, 403]


def test_toxic_documents_go_and_odd_ones_stay(spark, odd_docs, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet")
    toxic = documents.join(spark.read.parquet(f"{sf01}/labels.parquet").where("toxic = 1"), "doc_id", "left_semi")
    assert toxic.count() > 0
    assert corpus_pipeline.drop_toxic(spark, toxic, sf01).count() < toxic.count() / 2
    assert corpus_pipeline.drop_toxic(spark, odd_docs, sf01).exceptAll(odd_docs).count() == 0
    assert corpus_pipeline.drop_toxic(spark, odd_docs.where("text is null or text = ''"), sf01).count() == 3


def test_mixing_and_sharding_keep_columns_and_rows(spark, odd_docs):
    mixed = corpus_pipeline.mix(spark, odd_docs, "")
    assert mixed.columns == odd_docs.columns
    assert mixed.select("doc_id", "text").distinct().exceptAll(odd_docs.select("doc_id", "text").distinct()).count() == 0
    sharded = corpus_pipeline.shard(spark, odd_docs, "")
    assert sharded.select(odd_docs.columns).exceptAll(odd_docs).count() == 0 and sharded.count() == odd_docs.count()
    assert [stage(spark, odd_docs.limit(0), "").count() for stage in (corpus_pipeline.mix, corpus_pipeline.shard)] == [0, 0]
