"""Token files: round trips against encoding each whole text, layout and partial reads."""

from __future__ import annotations

import os
import zlib
from glob import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidings.llm import jobs
from tidings.llm.token_files import ids_crc32, read_token_range, read_tokens, write_tokens

# Made-up texts, among them one that spells a special token and one with rare white space.
TEXTS = [
    "The quick brown fox isn't here.", None, "", " \n ", "A B C\x1cD\x85E", "é É ́x", "ÀÉÎ İstanbul ΣΑΣ ς",
    "say <|endoftext|> twice<|endoftext|>", "日本語 текст 🙂👍🏽 ½", "don't DON'T 'S 's", "x1y22 3.14 $5,000", "\x1f a\x1fb \x1f\x1f c", "word " * 40_000, "z" * 5000,
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected_ids(path, texts, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for t in texts]


@pytest.mark.parametrize("words_apart", [True, False])
def test_files_hold_every_document_in_order(spark, scratch, tokenizer_file, words_apart):
    rows = [(37 * k % 101, t, f"s{k % 3}", "mine", 7) for k, t in enumerate(TEXTS)] + [(None, "no id", None, "x", 1), (5, "twice", "a", "x", 1), (5, "twice", "a", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, ids string, start int").repartition(4)
    folder = f"{scratch}/tokens"
    write_tokens(docs, folder, tokenizer_file, 1, metadata=("source", "ids"), words_apart=words_apart)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    ids = expected_ids(tokenizer_file, [r[1] for r in ordered], 1)
    back = read_tokens(spark, folder).withColumn("crc", ids_crc32(F.col("ids"))).orderBy("start").collect()
    assert [(r.doc_id, r.ids, r.metadata.source, r.metadata["ids"]) for r in back] == [(o[0], i, o[2], o[3]) for o, i in zip(ordered, ids)]
    stream = [i for row in ids for i in row]
    assert [r.start for r in back] == [sum(map(len, ids[:k])) for k in range(len(ids))]
    assert all(r.n_tokens == len(r.ids) and r.crc == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.ids)) for r in back)
    for begin, end in [(0, 5), (3, 40), (0, len(stream)), (len(stream) - 2, len(stream) + 9), (17, 17), (len(stream), len(stream) + 1)]:
        cut = read_token_range(spark, folder, begin, end).orderBy("start").collect()
        assert [i for r in cut for i in r.ids] == stream[begin:end] and (not cut or cut[0].start == begin)


def test_pages_are_encoded_and_indexed(spark, scratch, tokenizer_file):
    docs = spark.range(6000, numPartitions=3).select(F.col("id").alias("doc_id"), F.concat(F.lit("page number "), "id").alias("text"))
    write_tokens(docs.repartition(2), scratch + "/t", tokenizer_file, 1, row_group_bytes=1 << 15, page_rows=100, words_apart=True)
    files = [pq.ParquetFile(f) for f in glob(f"{scratch}/t/tokens/*.parquet")]
    assert sum(f.metadata.num_rows for f in files) == 6000 and sum(f.num_row_groups for f in files) > len(files)
    group = files[0].metadata.row_group(0)
    columns = {group.column(k).path_in_schema: group.column(k) for k in range(group.num_columns)}
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings and "RLE_DICTIONARY" in columns["ids.list.element"].encodings
    assert all(c.has_column_index and c.has_offset_index for c in columns.values())
    plan = read_tokens(spark, scratch + "/t").where("doc_id = 77").select("n_tokens")._jdf.queryExecution().toString()
    assert "EqualTo(doc_id,77)" in plan and "ids:array" not in plan.split("== Physical Plan ==")[1]


def test_no_documents_give_no_tokens(spark, scratch, tokenizer_file):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), scratch + "/none", tokenizer_file, 1)
    assert read_tokens(spark, scratch + "/none").count() == 0
    assert read_token_range(spark, scratch + "/none", 0, 10).count() == 0


def test_report_on_a_folder_of_tables(spark, sf001, tokenizer_file):
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    ids = expected_ids(tokenizer_file, [r.text for r in texts], 1)
    got = jobs.write_document_tokens(spark, sf001).orderBy("doc_id").collect()
    start = 0
    for row, text, own in zip(got, texts, ids, strict=True):
        crc = zlib.crc32(b"".join(i.to_bytes(4, "little") for i in own))
        assert tuple(row) == (text.doc_id, start, len(own), crc)
        start += len(own)
