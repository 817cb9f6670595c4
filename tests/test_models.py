"""Model queries: laws that hold whatever the fitted parameters are, and planted-signal checks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators.anomaly import isolation_scores
from basketry.plans import customers, models
from tests.oracle import assert_same, duck


def test_segments_cover_every_customer(spark, sf001):
    seg = {r.customer_id: r for r in models.customer_segments(spark, sf001).collect()}
    matrix = customers.customer_matrix(spark, sf001)
    ids = [r.customer_id for r in matrix.select("customer_id").collect()]
    assert len(seg) == len(ids) == len(set(ids)) and set(seg) == set(ids)
    monetary = {r.customer_id: r.monetary for r in matrix.select("customer_id", "monetary").collect()}
    by_rank = {}
    for cid, r in seg.items():
        by_rank.setdefault(r.segment_rank, []).append(monetary[cid])
    means = [np.mean(by_rank[k]) for k in sorted(by_rank)]
    assert means == sorted(means, reverse=True)
    assert seg[ids[0]].segment_name in {"Champions", "Loyal", "Growth", "At Risk", "Dormant"}


def test_churn_scores_laws(spark, sf001):
    rows = models.churn_scores(spark, sf001).collect()
    assert len({r.customer_id for r in rows}) == len(rows) == customers.customer_matrix(spark, sf001).count()
    for r in rows:
        assert 0.0 <= r.churn_probability <= 1.0
        expected = "High" if r.churn_probability >= 0.7 else "Medium" if r.churn_probability >= 0.4 else "Low"
        assert r.risk_band == expected
    share = sum(r.in_holdout for r in rows) / len(rows)
    assert 0.2 <= share <= 0.3


def test_churn_drivers_laws(spark, sf001):
    rows = sorted(models.churn_drivers(spark, sf001).collect(), key=lambda r: r.rank)
    assert 0 < len(rows) <= 15
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    mags = [abs(r.coefficient) for r in rows]
    assert mags == sorted(mags, reverse=True)
    assert len({r.feature for r in rows}) == len(rows)


def test_isolation_forest_finds_planted_outliers(spark):
    rng = np.random.default_rng(3)
    normal = rng.normal(size=(400, 3))
    planted = np.array([[9.0, 9.0, 9.0], [-8.0, 10.0, -9.0]])
    # Made-up points for the test: a Gaussian cloud plus two far outliers.
    data = [(f"n{i}", *map(float, x)) for i, x in enumerate(normal)] + [(f"o{i}", *map(float, x)) for i, x in enumerate(planted)]
    df = spark.createDataFrame(data, "sku_id string, a double, b double, c double")
    scores = {r.sku_id: r.anomaly_score for r in isolation_scores(df, "sku_id", ["a", "b", "c"]).collect()}
    assert len(scores) == 402
    assert min(scores.values()) == 0.0 and max(scores.values()) == 1.0
    top = sorted(scores, key=scores.get, reverse=True)[:2]
    assert set(top) == {"o0", "o1"}


def test_inventory_scores_and_reports(spark, sf001):
    features = models.inventory_feature_frame(spark, sf001)
    n = features.count()
    anomaly = models.inventory_anomaly(spark, sf001).collect()
    assert len(anomaly) == n and all(0.0 <= r.anomaly_score <= 1.0 for r in anomaly)
    scores = models.inventory_scores(spark, sf001).collect()
    assert len(scores) == n
    for r in scores:
        assert r.order_quantity >= 0
        assert r.reorder_flag == (r.stockout_risk >= 60 or r.days_cover < 14 or r.order_quantity > 0)
    watch = models.inventory_watchlist(spark, sf001).orderBy("watch_rank").collect()
    assert len(watch) == min(50, n)
    risks = [r.stockout_risk for r in watch]
    assert risks == sorted(risks, reverse=True)
    cells = models.abc_xyz_matrix(spark, sf001).collect()
    assert len(cells) == 9 and sum(r.sku_count for r in cells) == n
    assert sum(r.is_worst for r in cells) == 1


def test_reports(spark, sf001):
    corr = models.feature_correlation(spark, sf001).collect()
    assert len(corr) == 25
    table = {(r.feature_a, r.feature_b): r.correlation for r in corr}
    for (a, b), v in table.items():
        assert v == pytest.approx(table[(b, a)]) and -1.0 - 1e-9 <= v <= 1.0 + 1e-9
    dist = {r.feature: r for r in models.feature_distribution(spark, sf001).collect()}
    assert set(dist) == set(models.DISTRIBUTION_FEATURES)
    values = [r.recency_days for r in customers.customer_matrix(spark, sf001).select("recency_days").collect()
              if r.recency_days is not None]
    q1, med, q3 = np.percentile(values, [25, 50, 75])
    d = dist["recency_days"]
    assert (d.q1, d.median, d.q3) == pytest.approx((q1, med, q3))
    assert d.lower_whisker >= q1 - 1.5 * (q3 - q1) and d.upper_whisker <= q3 + 1.5 * (q3 - q1)


def test_customer_mix_sums(spark, sf001):
    rows = models.customer_mix(spark, sf001).collect()
    n = customers.customer_matrix(spark, sf001).count()
    assert sum(r.customers for r in rows if r.dimension == "segment") == n
    bands = [r for r in rows if r.dimension == "risk_band"]
    assert {r.value for r in bands} == {"High", "Medium", "Low"} and sum(r.customers for r in bands) == n


def test_forecast_profile_and_summaries(spark, sf001):
    prof = models.forecast_profile(spark, sf001)
    assert prof.count() == prof.select("stock_code").distinct().count() > 0
    summaries = {r.model for r in models.model_summaries(spark, sf001).collect()}
    assert summaries == {"demand_forecast", "customer_segments", "churn", "inventory", "trends"}


def test_actions_scorecard_and_prediction_drift(spark, sf001):
    actions = models.customer_actions(spark, sf001)
    rows = actions.collect()
    assert len(rows) == customers.customer_matrix(spark, sf001).count()
    assert all(len(r.risk_factors) <= 3 and len(r.recommended_actions) == len(r.risk_factors) for r in rows)
    card = models.product_scorecard(spark, sf001)
    assert card.filter(F.col("stock_code").isNull()).count() == 0
    drift = models.prediction_drift(spark, sf001).collect()
    assert len(drift) == 1 and drift[0].feature == "churn_probability"


def test_feature_distribution_matches_sql(spark, sf001):
    assert_same(models.feature_distribution(spark, sf001), duck(sf001), models.FEATURE_DISTRIBUTION_SQL, ["feature"])
