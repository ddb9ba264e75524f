"""Corpus operators on small made-up texts, compared with brute force."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidings.llm import repeated_text
from tidings.llm.decontamination import find_benchmark
from tidings.llm.language_id import fit_languages
from tidings.llm.mixing import mix_sources, repetition_rates
from tidings.llm.ngram_join import runs_needed, similar_documents
from tidings.llm.repeated_text import remove_repeats
from tidings.llm.sharding import shard_documents
from tidings.llm.suffix_order import suffix_array
from tidings.llm.token_counts import END, LongestMatch, count_tokens
from tidings.llm.toxicity import fit_toxicity

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, source string, set_id string, copy string"


def words(text):
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefgéß") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented prose with copies, near copies, a shared passage, a very long text and odd rows."""
    rng = random.Random(5)
    base = [prose(rng, rng.randint(1, 200)) for _ in range(60)]
    passage = prose(rng, 120)
    near = [" ".join("zz" if k % 97 == 50 else w for k, w in enumerate(t.split())) for t in base[:25]]
    shared = [f"{prose(rng, 20)} {passage} {prose(rng, 20)}" for _ in range(5)]
    odd = [None, None, "", "  ", "!!", "one", "One", "two three", "a" * 1500, prose(rng, 30_000), "日本語 текст 🙂"]
    return [*base, *base[:10], base[0], base[0], *near, *shared, *odd]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns that clash with names the operators use.
    rows = [(k, t, ["a", "b", None][k % 3], "mine", "mine") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_documents_equal_all_pairs(docs, texts, empty):
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    linked = {k: [j for j, b in enumerate(sets) if j != k and a and b and len(a & b) >= 0.8 * len(a | b)] for k, a in enumerate(sets)}
    got = {r.doc_id: r for r in similar_documents(docs).collect()}
    assert {k: r.n_links for k, r in got.items()} == {k: len(v) for k, v in linked.items()}
    for k in linked:
        reached, todo = {k}, [k]
        while todo:
            new = [j for j in linked[todo.pop()] if j not in reached]
            reached.update(new)
            todo += new
        assert got[k].component_id == min(reached) and got[k].kept == (k == min(reached))
    assert runs_needed(0.8) == 10
    assert similar_documents(empty).count() == 0


def test_repeats_equal_brute_force(docs, texts, empty):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[k : k + 400] for b in raw for k in range(len(b) - 399))
    got = {r.doc_id: r for r in remove_repeats(docs).collect()}
    for k, b in enumerate(raw):
        mark = bytearray(len(b))
        for at in range(len(b) - 399):
            if seen[b[at : at + 400]] > 1:
                mark[at : at + 400] = b"\1" * 400
        assert bytes(got[k].kept) == bytes(x for x, m in zip(b, mark) if not m), k
        assert sum(s.end - s.begin for s in got[k].spans) == sum(mark)
    assert remove_repeats(empty).count() == 0


def test_no_task_holds_all_pieces_of_a_common_passage(spark, monkeypatch):
    rng = random.Random(8)
    passage = prose(rng, 200).encode()[:420].decode(errors="ignore")
    rows = [(k, f"{prose(rng, 8)} {passage} {prose(rng, 8)}") for k in range(1500)]
    resolve = repeated_text._resolve

    def watched(length):
        def groups(batches):
            def checked():
                for batch in batches:
                    held.update(batch.column("middle").to_pylist())
                    assert max(held.values()) <= 1024
                    yield batch

            held = Counter()
            yield from resolve(length)(checked())

        return groups

    monkeypatch.setattr(repeated_text, "_resolve", watched)
    raw = [t.encode() for _, t in rows]
    seen = Counter(b[k : k + 400] for b in raw for k in range(len(b) - 399))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.spans for r in remove_repeats(docs).collect()}
    for k, b in enumerate(raw):
        starts = [at for at in range(len(b) - 399) if seen[b[at : at + 400]] > 1]
        assert [(s.begin, s.end) for s in got[k]] == [(starts[0], starts[-1] + 400)]


def test_suffix_array_equals_sorting():
    rng = random.Random(3)
    for _ in range(2000):
        s = [rng.randint(1, rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 30))]
        assert suffix_array(s) == sorted(range(len(s)), key=lambda k: s[k:])


def test_benchmark_passages_equal_brute_force(spark, docs, texts, empty):
    long = next(t for t in texts if t and len(words(t)) > 60)
    items = [(1, " ".join(words(long)[5:30])), (2, "TWO, three!"), (3, None), (4, ""), (5, "never seen at all"), (5, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9)) if w else []:
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(item))
    got = {r.doc_id: r.matches for r in find_benchmark(docs, benchmark).collect()}
    for k, t in enumerate(texts):
        w, hit, found = words(t), set(), set()
        for window, ids in windows.items():
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= ids
        assert (got[k].n_words, got[k].hit_words, sorted(got[k].items)) == (len(w), sorted(hit), sorted(found))
    assert find_benchmark(empty, benchmark).count() == 0
    assert find_benchmark(docs, benchmark.limit(0)).where("size(matches.items) > 0").count() == 0


def test_near_matches_need_all_words_close(spark):
    docs = spark.createDataFrame([(1, "b x a x c"), (2, "a " + "x " * 50 + "b c"), (3, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "a b c")], "item_id long, text string")
    got = {r.doc_id: (r.matches["items"], r.matches.near_items) for r in find_benchmark(docs, benchmark).collect()}
    assert got == {1: ([], ["7"]), 2: ([], []), 3: ([], [])}


def test_mixing_meets_weights_and_repeats_itself(spark, empty):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("some text").alias("text"),
        F.when(F.col("id") % 3 == 0, "small").when(F.col("id") % 30 == 1, None).otherwise("hot").alias("source"),
    )
    weights = {"small": 3.0, "hot": 1.0, "absent": 5.0}
    mixed = mix_sources(docs, weights, rest=1.0, epochs=2.0)
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(sum(sizes.values()) / 40_000 - 1) < 0.03
    assert abs(sizes["small"] / sizes["hot"] / 3 - 1) < 0.06 and abs(sizes[None] / sizes["hot"] - 1) < 0.06
    key = lambda df: sorted((r.doc_id, r.copy) for r in df.select("doc_id", "copy").collect())
    assert key(mixed) == key(mix_sources(docs.repartition(7), weights, rest=1.0, epochs=2.0))
    copies = [r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect()]
    rate = next(r.rate for r in repetition_rates(docs, weights, 1.0, 2.0).collect() if r.mix_group == "small")
    assert abs(copies.count(1) / 6667 - rate * np.exp(-rate)) < 0.02
    assert mix_sources(empty, weights).count() == 0


def test_shards_are_even_gapless_and_keep_equal_texts(docs, texts, empty, spark):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.concat(F.lit("w "), (F.col("id") % 1500).cast("string")), 9).alias("text"))
    rows = shard_documents(many, shards=5).collect()
    size = Counter()
    slots = {}
    for r in rows:
        size[r.shard] += len(r.text) + 1
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(size) == set(range(5)) and max(size.values()) < 1.03 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({(r.text, r.shard) for r in rows}) == 1500
    hot = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"))
    counts = [r["count"] for r in shard_documents(hot, shards=4).groupBy("shard").count().collect()]
    assert len(counts) == 4 and max(counts) < 1.02 * min(counts)
    odd = shard_documents(docs, shards=2)
    assert odd.count() == len(texts) and odd.columns == [*docs.columns, "shard", "slot"]
    assert shard_documents(empty, shards=3).count() == 0


def test_large_groups_of_equal_texts_share_a_shard_of_equal_bytes(spark):
    # Four shards of about 2,500 rows: groups of 60 %, 30 % and five of 5 % of a shard.
    groups = [1500, 750, *[125] * 5]
    copies = [n for n, rows in enumerate(groups) for _ in range(rows)]
    texts = [f"{'shared' if i < len(copies) else 'single'} text {copies[i] if i < len(copies) else i:09}" for i in range(10_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = shard_documents(docs, shards=4).collect()
    size = Counter(r.shard for r in rows)
    assert set(size) == set(range(4)) and max(size.values()) < 1.03 * min(size.values())
    assert len({(r.text, r.shard) for r in rows}) == len(set(texts))


def greedy(word, vocabulary):
    """Longest match by trying every length; 1 if the word cannot be spelt."""
    at = n = 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in vocabulary), None)
        if end is None:
            return 1
        at, n = end, n + 1
    return n


def test_token_counts_equal_greedy_search(docs, texts, empty):
    rng = random.Random(9)
    for _ in range(300):
        vocabulary = {tuple(rng.choice([1, 2, 3]) for _ in range(rng.randint(1, 5))) for _ in range(rng.randint(1, 12))}
        automaton = LongestMatch(vocabulary)
        for _ in range(20):
            word = tuple(rng.choice([1, 2, 3]) for _ in range(rng.randint(1, 12)))
            assert automaton.count(word) == greedy(word, vocabulary)
    pieces = {(b,) for b in range(256)} | {(b, END) for b in range(256)} | {tuple(b"ab"), (*b"cd", END), tuple("é".encode())}
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, list(pieces)).collect()}
    for k, t in enumerate(texts):
        if len(t or "") < 5000:
            runs = re.findall(rb"[0-9a-z\x80-\xff]+|[!-/:-@\[-`{-~]+", (t or "").encode().lower())
            assert got[k] == sum(greedy((*run, END), pieces) for run in runs)
    assert count_tokens(empty, list(pieces)).count() == 0


def test_languages_are_learned_and_odd_texts_rejected(spark, empty):
    rng = random.Random(1)
    ends = {"xx": ["ing", "ed"], "yy": ["ung", "keit"]}
    make = lambda lang: " ".join(prose(rng, 1) + rng.choice(ends[lang]) for _ in range(12))
    rows = [(k, make(lang), lang) for k, lang in enumerate(["xx", "yy"] * 300)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    test = [(k, make(lang), lang) for k, lang in enumerate(["xx", "yy"] * 50)]
    df = spark.createDataFrame(test, "doc_id long, text string, lang string")
    assert df.withColumn("p", model.column(F.col("text"))).where("p.lang = lang").count() >= 97
    odd = spark.createDataFrame([(None,), ("",), ("123 !?",)], "text string").select(model.column(F.col("text")).alias("p"))
    assert [(r.p.lang, r.p.score) for r in odd.collect()] == [("und", 0.0)] * 3
    untaught = fit_languages(empty.withColumn("lang", F.lit("xx")))
    assert df.select(untaught.column(F.col("text")).alias("p")).where("p.lang = 'und'").count() == 100


def test_learning_languages_takes_little_memory(spark):
    rng = random.Random(2)
    rows = [(k, prose(rng, 500), lang) for k, lang in enumerate(["xx", "yy"] * 200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    tracemalloc.start()
    try:
        fit_languages(labelled)
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()


def test_texts_of_other_languages_are_rejected(spark, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet")
    model = fit_languages(documents.where("doc_id % 3 != 0").select("doc_id", "text", "lang"))
    known = documents.where("doc_id % 3 = 0 and length(text) > 200").select("lang", model.column(F.col("text")).alias("p"))
    rates = known.agg(F.avg((F.col("p.lang") == F.col("lang")).cast("int")), F.avg(F.col("p.accepted").cast("int"))).first()
    assert min(rates) > 0.95
    rng = random.Random(3)
    foreign = [
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan ja heille on annettu järki",
        "すべての人間は、生まれながらにして自由であり、かつ、尊厳と権利とについて平等である",
        "Все люди рождаются свободными и равными в своем достоинстве и правах",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw",
        *[" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(30)) for _ in range(16)],
    ]
    found = spark.createDataFrame([(t,) for t in foreign], "text string").select(model.column(F.col("text")).alias("p")).collect()
    assert sum(r.p.accepted for r in found) <= 2


def test_equal_ids_are_dealt_out_when_mixing(spark):
    docs = spark.range(8000).select(F.lit(None).cast("long").alias("doc_id"), F.col("id").cast("string").alias("text"), F.lit("a").alias("source"), F.lit("x").alias("copy"))
    mixed = mix_sources(docs, {"a": 1.0}, epochs=2.0).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert len(mixed) == 1 or mixed.max() < 1.5 * mixed.mean()


def test_toxicity_is_learned_from_labels(spark, empty):
    # "grobnik" and its forms stand in for insults.
    rng = random.Random(2)
    make = lambda bad: " ".join([prose(rng, 1) for _ in range(40)] + [f"grobnik{rng.choice('abcdefg')}" for _ in range(3 * bad)])
    texts = [(k, make(k % 4 == 0)) for k in range(1200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(900)] + [(1100, None)], "doc_id long, label int")
    model = fit_toxicity(docs, labels)
    scored = docs.where("doc_id >= 900").withColumn("score", model.column(F.col("text")))
    assert scored.where("(score >= 0.3) = (doc_id % 4 = 0)").count() >= 294
    assert ((s := model.score(pa.array([None, "", "!!", "grobnika " * 9]))) >= 0).all() and s[:3].max() < 0.3 <= s[3]
    assert fit_toxicity(docs, labels.where("label = 0")).score(pa.array(["x"]))[0] == 0
