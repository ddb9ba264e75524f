"""Writers: appends accumulate, snapshots replace one date, merges are idempotent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidings.plans import features
from tidings.plans.corpus import Corpus
from tidings.sources.tables import read_resources, read_table


def test_warehouse_append_accumulates(spark, sf001, tmp_path):
    target = str(tmp_path / "wh")
    once = features.warehouse_append(spark, sf001, target=target).count()
    twice = features.warehouse_append(spark, sf001, target=target).count()
    assert twice == 2 * once


def test_refresh_replaces_only_its_date(spark, sf001, tmp_path):
    target = str(tmp_path / "snap")
    d1, d2 = dt.date(2024, 9, 1), dt.date(2024, 9, 2)
    n = features.refresh_features(spark, sf001, run_date=d1, target=target).count()
    features.refresh_features(spark, sf001, run_date=d2, target=target)
    features.refresh_features(spark, sf001, run_date=d1, target=target)  # retry of the first date
    from tidings import schemas
    from tidings.sources import warehouse

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.FEATURES.fields)
    visible = warehouse.read_snapshots(spark, target, schema)
    per_date = {r.run_date: r["count"] for r in visible.groupBy("run_date").count().collect()}
    assert per_date == {d1: n, d2: n}


def test_feature_table_is_written_with_declared_schema(spark, sf001, tmp_path):
    out = features.sentiment_features(spark, sf001, target=str(tmp_path / "features"))
    assert [f.name for f in out.schema.fields][-3:] == ["words", "feature", "actual_label"]
    assert out.where(F.size("feature") != 3).count() == 0
    articles = read_table(spark, sf001, "articles")
    assert out.count() == Corpus(articles, read_resources(spark, sf001)).features().count()
