"""Feature matrices read the landed order lines once, whatever number of features they hold."""

from __future__ import annotations

import datetime as dt

import pytest

from basketry.operators import churn
from basketry.operators import customers as ops
from basketry.plans import customers, drift, forecasting, inputs, lake, matrices, models, quality
from basketry.sources.lake import checkpoint_root, folders_in, kept_table


@pytest.fixture
def reads(monkeypatch):
    """Counts how often the order lines are prepared from the landed table."""
    found = []
    read = inputs.lines_with_amounts
    monkeypatch.setattr(inputs, "lines_with_amounts", lambda *args: found.append(args) or read(*args))
    return found


@pytest.mark.parametrize("query", [
    customers.customer_matrix, matrices.product_matrix, drift.baseline_profile, lake.feature_store_refresh, quality.dq_output_contract,
])
def test_lines_are_prepared_once_for_all_features(spark, sf0001, reads, query):
    assert query(spark, sf0001).count() > 0
    assert len(reads) == 1


def test_first_scoring_trains_and_scores_on_one_matrix(spark, sf0001, reads, tmp_path):
    before = spark.conf.get("spark.basketry.lake.dir")
    spark.conf.set("spark.basketry.lake.dir", str(tmp_path))
    try:
        assert models.score_customers(spark, sf0001).count() > 0
    finally:
        spark.conf.set("spark.basketry.lake.dir", before)
    assert len(reads) == 1


def test_kept_table_goes_with_its_block(spark):
    with kept_table(spark.range(5)) as table:
        assert table.count() == 5
        assert any("/table-" in path for path in folders_in(spark, checkpoint_root(spark)))
    assert not any("/table-" in path for path in folders_in(spark, checkpoint_root(spark)))


def test_behaviour_counts_days_channels_and_invoices(spark):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    lines = spark.createDataFrame([
        # Two purchases on one day, the next 47 hours after the last of them, then one copy of that time.
        ("a", "1", at(1, 8), 1, "x", "web"), ("a", "2", at(1, 20), 3, "x", "shop"), ("a", "3", at(3, 19), 2, "y", "web"),
        ("a", "3", at(3, 19), 2, None, "shop"),
        ("b", "4", at(5, 1), 1, None, None), ("b", "5", at(5, 2), 1, None, None),
        ("c", "6", at(5, 1), 1, "x", None), ("c", None, None, 1, "x", "web"),
    ], "customer_id string, invoice_no string, invoice_date timestamp_ntz, quantity long, category string, channel string")
    lines = lines.selectExpr("*", "CAST(quantity AS decimal(18,2)) AS _net")
    found = {r.customer_id: r for r in ops.customer_behaviour(lines).collect()}
    assert [(found[c].avg_days_between_orders, found[c].category_breadth, found[c].preferred_channel) for c in "abc"] == [
        (0.5, 2, "shop"), (0.0, 0, None), (None, 1, "web")]
    trend = {r.customer_id: (r.recent_invoices, r.prior_invoices) for r in ops.frequency_trend(lines).collect()}
    assert trend == {"a": (3, 0), "b": (2, 0), "c": (1, 0)}


def test_scores_do_not_build_the_order_values_again(spark, sf0001):
    values = ops.rfm(inputs.lines_with_amounts(spark, sf0001))
    assert "Relation [" not in ops.rfm_scores(values)._jdf.queryExecution().optimizedPlan().toString()


def test_forecasts_do_not_build_the_history_again(spark, sf0001):
    rows, _ = forecasting.forecasts(spark, sf0001)
    assert "Relation [" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_churn_metrics_do_not_score_again(spark, sf0001, monkeypatch):
    found = []
    metrics = churn.classifier_metrics
    monkeypatch.setattr(churn, "classifier_metrics", lambda scored, *args: found.append(scored) or metrics(scored, *args))
    assert models.churn_scores(spark, sf0001).count() > 0
    assert "UDF" not in found[0]._jdf.queryExecution().optimizedPlan().toString()
