"""Lake jobs: bronze copies, landing, source catalogue, audiences, feature store and refresh runs."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import functions as F

from basketry.plans import lake, refresh
from basketry.sources.landed import LANDED_TABLES, read_landed
from basketry.sources.lake import run_dir


def test_bronze_keeps_every_row(spark, odd):
    report = {r.table_name: r for r in lake.bronze_load(spark, odd).collect()}
    assert set(report) == set(LANDED_TABLES)
    for name, r in report.items():
        assert r.status == "loaded" and r.rows_read == r.rows_written == read_landed(spark, odd, name).count()


def test_landing_accepts_and_quarantines(spark, odd):
    accepted = lake.retail_lines_landing(spark, odd)
    lines = read_landed(spark, odd, "retail_lines")
    ok = (F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull() & F.col("description").isNotNull()
          & F.col("unit_price_gbp").between(0, 10000) & F.col("quantity").between(-10000, 10000)
          & F.col("invoice_date").isNotNull())
    assert accepted.count() == lines.filter(ok).count()
    assert accepted.columns == lines.columns


def test_source_inventory_and_freshness(spark, sf001):
    inv = {r.table_name: r for r in lake.source_inventory(spark, sf001).collect()}
    assert set(inv) == set(LANDED_TABLES)
    assert all(r.available and r.size_bytes > 0 for r in inv.values())
    assert inv["retail_lines"].row_count == read_landed(spark, sf001, "retail_lines").count()
    fresh = {r.table_name: r.status for r in lake.source_freshness(spark, sf001).collect()}
    assert set(fresh.values()) <= {"FRESH", "STALE", "MISSING"}


def test_campaign_audience_at_least_one(spark, sf001):
    aud = lake.campaign_audience(spark, sf001)
    per = {r.campaign_id: r["count"] for r in aud.groupBy("campaign_id").count().collect()}
    campaigns = read_landed(spark, sf001, "campaign_sends").select("campaign_id").distinct().count()
    assert len(per) == campaigns and min(per.values()) >= 1
    assert aud.count() == aud.select("campaign_id", "customer_id").distinct().count()


def test_feature_store(spark, sf001):
    rows = {r.matrix_name: r for r in lake.feature_store_refresh(spark, sf001).collect()}
    assert rows["product_features"].column_count == 24 and rows["customer_features"].column_count == 28
    store = run_dir(spark, "feature_store_check")
    lake.save_feature_matrix(spark, spark.range(3).withColumnRenamed("id", "units_sold_12m"), store, "tiny")
    loaded = lake.load_feature_matrix(spark, store, "tiny")
    assert loaded.schema["units_sold_12m"].metadata["description"]
    with pytest.raises(KeyError):
        lake.load_feature_matrix(spark, store, "never_saved")


def test_weekly_refresh_completes(spark, sf0001):
    steps = {r.step: r for r in refresh.weekly_refresh(spark, sf0001).collect()}
    assert all(r.status == "completed" for r in steps.values()), {k: v.error for k, v in steps.items()}
    assert {"quality_checks", "product_features", "customer_features", "inventory_scores", "churn_scores",
            "sku_trends", "demand_forecasts", "customer_segments", "product_baseline"} <= set(steps)


def test_steps_wait_for_their_inputs_only(spark):
    run = refresh.Run(spark, "made_up_pipeline", at_once=2)
    begun, go = [], threading.Event()

    def slow():
        assert go.wait(60)
        return spark.range(3)

    def noted(name):
        begun.append(name)
        return spark.range(2)

    first = run.write("first", slow)
    free = run.write("free", lambda: noted("free"))
    after = run.write("after", lambda rows: rows.union(rows), first)
    broken = run.write("broken", lambda rows: rows.select("nothing"), free)
    run.write("behind", lambda rows: rows, broken)
    assert free.result(60).rows == 2 and begun == ["free"] and not first.done() and not after.done()
    go.set()
    summary = {r.step: r for r in run.finish().collect()}
    assert [summary[k].status for k in ("first", "free", "after", "broken", "behind")] == ["completed", "completed", "completed", "failed", "skipped"]
    assert summary["after"].rows_written == 6 and "nothing" in summary["broken"].error
