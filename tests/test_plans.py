"""Plan checks: the jobs stay inside the JVM and read only what they need."""

from __future__ import annotations

from tidings.plans import analytics, features


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_no_python_evaluation(spark, sf001):
    rows = features.build_features(spark, sf001)
    rows.collect()  # adaptive execution shows generated code only in the final plan
    plan = _plan(rows)
    assert "isFinalPlan=true" in plan
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_scans_prune_columns(spark, sf001):
    plan = _plan(analytics.daily_sentiment_by_source(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "articles" in line]
    assert scans
    for line in scans:
        # The daily source report never reads links, keywords or storage times.
        for unused in ("url", "image_url", "keywords", "stored_at", "relevance_score", "locale"):
            assert f"{unused}#" not in line.split("Batched")[0]
