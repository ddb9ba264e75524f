"""The lookup join spreads the hot key and equals a plain join."""

from __future__ import annotations

from tidings.operators.joins import lookup_join


def test_lookup_join_equals_a_plain_join(spark):
    # One hot key ('') holds most rows, as the empty token does in real text.
    big_rows = [(f"a{i % 7}", i, "" if i % 3 else f"w{i % 11}") for i in range(600)]
    big = spark.createDataFrame(big_rows, "object_key string, tpos int, token string")
    small = spark.createDataFrame([("", "")] + [(f"w{i}", f"l{i}") for i in range(11)], "token string, lemma string")
    joined = lookup_join(big, small, "token", ["object_key", "tpos"])
    plain = big.join(small, "token")
    expected = sorted(tuple(r) for r in plain.select("object_key", "tpos", "token", "lemma").collect())
    assert sorted(tuple(r) for r in joined.select("object_key", "tpos", "token", "lemma").collect()) == expected


def test_lemmas_come_to_the_rows_without_a_shuffle(spark):
    from tidings.operators.lemmas import with_lemmas

    rows = spark.createDataFrame([("a1", "storms"), ("a1", "of")], "object_key string, token string")
    forms = spark.createDataFrame([("storms", "storm")], "token string, lemma string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = with_lemmas(rows, forms)
        assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.lemma for r in found.collect()) == ["of", "storm"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
