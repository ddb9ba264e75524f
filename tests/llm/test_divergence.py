"""Word use of sources against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidings.llm import divergence, jobs
from tidings.llm.divergence import compare_sources, count_terms, radix_order

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def terms_of(text):
    return TERM.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def plain_comparison(docs, least, top):
    """``docs`` are (lang, source, text)."""
    uses, counts = Counter(), {}
    for lang, source, text in docs:
        own = terms_of(text)
        uses.update((lang or "", t) for t in set(own))
        counts.setdefault((lang or "", source or ""), Counter()).update(own)
    out = []
    for lang in {key[0] for key in counts}:
        kept = [t for (l, t), n in uses.items() if l == lang and n >= least]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[x] for x in kept) + 5 * len(kept)) for t in kept}
        own = {s: c for (l, s), c in counts.items() if l == lang}
        shares, whole = {s: share(c) for s, c in own.items()}, share(sum(own.values(), Counter()))
        for s, p in shares.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), o.encode()) for o, q in shares.items() if o != s]
            terms = [(whole[t] - p[t], t.encode()) for t in kept if own[s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_comparison_equals_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_BYTES", 3000)
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcXYé") for _ in range(rng.choice([1, 2, 3, 8, 9, 16, 17, 18, 33])))
    words = [word() for _ in range(120)] + ["日本語" * 5, "🙂", "B", "b"]
    prose = lambda n: rng.choice([" ", "-", "3"]).join(rng.choices(words, range(1, len(words) + 1), k=n))
    docs = [(rng.choice(["en", "fr", None]), rng.choice(["a", "b", "é", "hot", "hot", None]), prose(rng.randint(0, 60))) for _ in range(300)]
    docs += [("en", "a", None), ("en", "a", ""), ("", "b", "x"), ("en", "mute", "!! 12"), ("en", "hot", prose(20_000))]
    docs += [("xx", "s1", "rare words"), ("xx", "s2", None)] + [docs[0]] * 9  # no kept term; repeated rows
    table = spark.createDataFrame([(*d, "old", 1) for d in docs], "lang string, source string, text string, term string, n int")
    got = compare_sources(table.repartition(4), min_documents=12, top_terms=7)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect())) == plain_comparison(docs, 12, 7)
    assert compare_sources(table.limit(0)).count() == 0


def test_terms_are_counted_by_length():
    texts = [b"Aa aA b", "é".encode() * 30 + b" abcdefghi abcdefgh", b"", b"b " + b"q" * 17 + b" " + "é".encode() * 30]
    got = {}
    for terms, numbers in count_terms(texts, np.array([0, 0, 1, 1])):
        got |= {(t, g): (n, d) for t, g, n, d in zip(terms.tolist(), *map(np.ndarray.tolist, numbers))}
    long = "é".encode() * 30
    assert got == {
        (b"aa", 0): (2, 1), (b"b", 0): (1, 1), (b"b", 1): (1, 1), (b"abcdefgh", 0): (1, 1), (b"abcdefghi", 0): (1, 1),
        (long, 0): (1, 1), (long, 1): (1, 1), (b"q" * 17, 1): (1, 1),
    }


def test_radix_order_is_a_stable_sort():
    draw = np.random.default_rng(1)
    words = [draw.integers(0, high, 5000).astype(np.uint64) << np.uint64(s) for high, s in ((3, 61), (1000, 11))]
    assert (radix_order(words) == np.lexsort(words[::-1])).all() and len(radix_order([words[0][:0]])) == 0


def test_report_on_a_folder_of_tables(spark, sf001, monkeypatch):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("lang", "source", "text").collect()
    got = jobs.audit_source_divergence(spark, sf001)
    assert sorted(map(tuple, got.collect())) == plain_comparison(rows, 30, 50)
    assert got.where(F.col("rank") > 50).where("part = 'term'").count() == 0
