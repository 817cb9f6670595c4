"""Saved models score as they did when they were trained."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.operators.anomaly import isolation_scores, saved_forest_scores
from basketry.plans import models
from basketry.sources.models import newest_model


def test_reloaded_models_give_the_same_scores(spark, sf0001, sf001, tmp_path, monkeypatch):
    lake = spark.conf.get("spark.basketry.lake.dir")
    spark.conf.set("spark.basketry.lake.dir", str(tmp_path))
    try:
        first = {r.customer_id: r for r in models.score_customers(spark, sf0001).collect()}
        risk, segment = newest_model(spark, "churn"), newest_model(spark, "segments")
        trained = {r.customer_id: r for r in spark.read.parquet(f"{risk.path}/scores").collect()}
        assigned = {r.customer_id: r for r in spark.read.parquet(f"{segment.path}/assignments").collect()}
        assert first and set(first) == set(trained) == set(assigned)
        for k, r in first.items():
            assert r.churn_probability == pytest.approx(trained[k].churn_probability, abs=1e-12) and r.risk_band == trained[k].risk_band
            assert (r.segment_rank, r.segment_name) == (assigned[k].segment_rank, assigned[k].segment_name)

        # From here on nothing may be fitted, on other tables either.
        monkeypatch.setattr(models, "churn_scores", None)
        monkeypatch.setattr(models, "customer_segments", None)
        monkeypatch.setattr(models.churn, "fit_churn", None)
        monkeypatch.setattr(models.segments, "fit_segments", None)
        again = {r.customer_id: r for r in models.score_customers(spark, sf0001, churn_run=risk.run, segment_run=segment.run).collect()}
        assert again == first
        other = models.score_customers(spark, sf001)
        assert other.columns == ["customer_id", "churn_probability", "risk_band", "segment_rank", "segment_name"] and other.count() > len(first)
        with pytest.raises(LookupError):
            models.score_customers(spark, sf0001, churn_run="run-never")
        written = spark.read.parquet(f"{tmp_path}/customer_scores/*").select("churn_run", "segment_run").distinct().collect()
        assert [tuple(r) for r in written] == [(risk.run, segment.run)]
    finally:
        spark.conf.set("spark.basketry.lake.dir", lake)


def test_reloaded_forest_gives_the_same_scores(spark, tmp_path):
    rows = spark.range(400).select(F.concat(F.lit("k"), "id").alias("sku_id"), *[(F.rand(i) * 10**i).alias(c) for i, c in enumerate("zab")])
    first = {r.sku_id: r.anomaly_score for r in isolation_scores(rows, "sku_id", ["z", "a", "b"], trees=20, forest_path=f"{tmp_path}/f").collect()}
    again = {r.sku_id: r.anomaly_score for r in saved_forest_scores(rows, "sku_id", ["z", "a", "b"], f"{tmp_path}/f").collect()}
    assert again == first and max(first.values()) == 1 and min(first.values()) == 0
    far = rows.limit(5).withColumn("a", F.lit(1e6))
    assert all(0 <= r.anomaly_score <= 1 for r in saved_forest_scores(far, "sku_id", ["z", "a", "b"], f"{tmp_path}/f").collect())
