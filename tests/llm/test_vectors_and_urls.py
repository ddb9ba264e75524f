"""Embedding links, URL rules and components against brute force on made-up rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tidings.operators.components import connected_components
from tidings.llm.embedding_dedup import similar_vectors
from tidings.llm.url_rules import judge_urls


def test_vector_links_equal_all_pairs(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(40, 24))
    rows = [c + draw.normal(size=24) * 0.2 * draw.random() for c in centres for _ in range(6)] + [centres[0]] * 5
    rows += [centres[0] * 7.0]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 0.0]]
    data = [(k, None if v is None else list(v), "x") for k, v in enumerate([*map(np.ndarray.tolist, rows), *odd])]
    got = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, unit string")).collect()}
    unit = np.stack(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert [got[k].n_links for k in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    label = np.arange(len(rows))
    for _ in rows:
        label = np.array([label[n].min() for n in near])
    assert [got[k].component_id for k in range(len(rows))] == label.tolist()
    assert all(got[k].n_links == 0 and got[k].kept for k in range(len(rows), len(data)))
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(6)
    names = rng.sample(range(10_000), 300)
    links = list(zip(names[:200], names[1:200])) + [(names[200], n) for n in names[201:299]] + [(names[299], names[299])]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    groups = [names[:200], names[200:299], names[299:]]
    assert got == {n: min(g) for g in groups for n in g}


RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("example.com", "/en/a", "allow"),
    ("example.com", "/en/ab", "block"), ("net", "/", "block"), ("net", "/", "allow"),
]


def test_url_rules_equal_trying_all(spark):
    hosts = ["com", "example.com", "www.Example.com", "a.b.example.com", "notexample.com", "x.net", "net", "org"]
    paths = ["", "/", "/en", "/en/", "/en/a", "/en/ab/c?x=/en/", "/en/b#y", "?q"]
    urls = [f"https://{h}{p}" for h in hosts for p in paths] * 2 + [None, "", "no scheme/en/", "://", "a://b://c"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("old"))
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == len(urls)
    for r in got:
        fits = [
            (len(h + p), len(h), v, h + p) for h, p, v in RULES
            if r.path.startswith(p) and (r.host == h or r.host.endswith("." + h))
        ]
        best = max(fits, default=(0, 0, "allow", None))
        assert (r.rule, r.verdict) == (best[3], best[2]), r
    by_url = {r.url: (r.host, r.path) for r in got}
    assert by_url[None] == by_url[""] == by_url["no scheme/en/"] == ("", "") and by_url["a://b://c"] == ("b:", "//c")
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow' and rule is null").count() == len(urls)
    assert judge_urls(pages.limit(0), rules).count() == 0
