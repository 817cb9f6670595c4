"""Loads and checks read the values of each table once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.functions.frames import most_frequent
from basketry.operators import customers, demand, products
from basketry.operators import quality as ops
from basketry.operators.lines import with_amounts
from basketry.plans import inputs, models, quality
from basketry.plans.inputs import table
from basketry.sources import landing


def scans(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")


def test_bronze_load_reports_every_source(spark, odd, tmp_path):
    report = landing.bronze_load(spark, odd, str(tmp_path), tables=["retail_lines", "nowhere", "sku_costs"])
    rows = {r.table_name: r for r in report.collect()}
    for name in ("retail_lines", "sku_costs"):
        n = spark.read.parquet(f"{odd}/{name}.parquet").count()
        assert (rows[name].rows_read, rows[name].rows_written, rows[name].status) == (n, n, "loaded")
        assert spark.read.parquet(f"{tmp_path}/{name}").count() == n
        # Counting needs no column of the files.
        assert "ReadSchema: struct<>" in landing.read_landed(spark, odd, name).groupBy().count()._jdf.queryExecution().toString()
    assert (rows["nowhere"].rows_read, rows["nowhere"].status) == (0, "failed")
    assert spark.read.parquet(f"{tmp_path}/load_report").where("reason IS NOT NULL").count() == 1


def test_checks_read_each_table_once(spark, odd):
    lines, costs = table(spark, odd, "retail_lines"), table(spark, odd, "sku_costs")
    assert scans(ops.continuity_check(lines, "retail_lines", "invoice_date")) == 1
    assert scans(ops.referential_check(lines, "retail_lines", "stock_code", costs, "sku_costs", "sku_id")) == 2
    both = quality.lake_checks(spark, odd, ["retail_lines"])
    assert scans(both) == 1 and both.count() == 2
    assert scans(ops.rollup(both)) == 1


def test_inventory_features_are_built_once(spark, sf0001):
    assert scans(models.inventory_feature_frame(spark, sf0001)) == 0


def test_model_summaries_prepare_the_order_lines_once(spark, sf0001, monkeypatch):
    found = []
    read = inputs.read_lines
    monkeypatch.setattr(inputs, "read_lines", lambda *args: found.append(args) or read(*args))
    assert models.model_summaries(spark, sf0001).count() == 5
    assert len(found) == 1


def test_behaviour_reads_the_lines_only_for_the_breadth(spark, odd):
    assert scans(customers.customer_behaviour(with_amounts(table(spark, odd, "retail_lines")))) == 1


@pytest.mark.parametrize("build, left", [(products.abc_xyz_classes, 0), (products.price_features, 0), (demand.sku_trends, 1)])
def test_sku_features_read_their_sums_and_not_the_lines_again(spark, odd, build, left):
    assert scans(build(with_amounts(table(spark, odd, "retail_lines")))) == left


def test_most_frequent_values_are_those_of_the_built_in_mode(spark):
    rows = spark.createDataFrame([
        ("a", "x", "p"), ("a", "x", "q"), ("a", "y", "q"), ("a", None, None), ("a", None, None), ("a", None, None),
        ("b", "z", None), ("b", "y", None), ("c", None, "p"),
    ], "sku string, category string, brand string")
    found = {r.sku: (r.category, r.brand) for r in most_frequent(rows, "sku", ["category", "brand"]).collect()}
    assert found == {"a": ("x", "q"), "b": ("y", None), "c": (None, "p")}
    modes = rows.groupBy("sku").agg(F.mode("category", True).alias("category"), F.mode("brand", True).alias("brand"))
    assert found == {r.sku: (r.category, r.brand) for r in modes.collect()}
