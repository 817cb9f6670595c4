"""Merging batches into the sales mart, and merging files of partitions without changing a row."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketry.plans import upkeep
from basketry.operators.sales_mart import merge_sales_mart
from basketry.sources import partitions
from basketry.sources.landed import read_lines
from tests.oracle import assert_same, duck

KEY = ["sale_date", "stock_code", "channel"]


def same(a, b) -> bool:
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_sales_mart_matches_sql(spark, odd):
    assert_same(upkeep.daily_sales_mart(spark, odd), duck(odd), upkeep.DAILY_SALES_MART_SQL, KEY)


def test_batches_in_any_order_give_the_same_mart(spark, odd, tmp_path):
    landed = read_lines(spark, odd).where("invoice_date >= '2024-07-01' OR invoice_date IS NULL")
    whole = merge_sales_mart(spark, landed, f"{tmp_path}/whole")
    # Copies of a line land in different batches.
    part = F.pmod(F.xxhash64(*landed.columns), F.lit(3))
    for batch in (2, 0, 1, 0):
        mart = merge_sales_mart(spark, landed.where(part == batch), f"{tmp_path}/mart")
    assert whole.count() > 0 and same(mart, whole)


def test_lines_find_their_date_later(spark, tmp_path):
    # Made-up line whose first copy has lost its date and SKU.
    line = "select 'A1' invoice_no, 1L line_no, {} stock_code, 'web' channel, 2L quantity, {} invoice_date, 1.5D unit_price_gbp, 0D discount_pct, 0.5D gross_margin_pct"
    undated = spark.sql(line.format("'x'", "cast(null as timestamp_ntz)"))
    dated = spark.sql(line.format("cast(null as string)", "timestamp_ntz'2024-01-02 10:00:00'"))
    for name, order in (("a", [undated, dated]), ("b", [dated, undated])):
        for batch in order:
            mart = merge_sales_mart(spark, batch, f"{tmp_path}/{name}")
        assert [(str(r.sale_date), r.stock_code, r.units_sold, r.net_revenue_gbp) for r in mart.collect()] == [("2024-01-02", "x", 2, 3.0)]


def test_only_days_of_the_batch_are_rewritten(spark, sf0001, tmp_path):
    landed = read_lines(spark, sf0001).where("invoice_date >= '2024-08-01'")
    target = f"{tmp_path}/mart"
    merge_sales_mart(spark, landed, target)
    files = lambda: {p for p in (tmp_path / "mart" / "mart").rglob("*.parquet")}
    before = files()
    day = landed.agg(F.max(F.to_date("invoice_date"))).first()[0]
    merge_sales_mart(spark, landed.where(F.to_date("invoice_date") == F.lit(day)), target)
    assert {p.parent.name for p in before ^ files()} == {f"sale_date={day}"}


def test_files_are_merged_once(spark, sf0001, tmp_path):
    path = f"{tmp_path}/lines"
    lines = read_lines(spark, sf0001).where("invoice_date IS NOT NULL")
    upkeep.append_by_landing_month(spark, lines, path)
    years = ["invoice_year"]
    before = spark.createDataFrame(spark.read.parquet(path).collect(), spark.read.parquet(path).schema)
    size = 30_000
    assert partitions.compact(spark, path, years, size) > 0
    assert same(spark.read.parquet(path), before)
    assert all(r.small <= 1 for r in partitions.partition_files(spark.read.parquet(path), years, size).collect())
    assert partitions.compact(spark, path, years, size) == 0


def test_a_replacement_that_was_cut_short_is_repeated(spark, tmp_path):
    path = f"{tmp_path}/table"
    rows = spark.range(100).select("id", (F.col("id") % 2).cast("int").alias("part"))
    partitions.replace_partitions(rows, path, ["part"])
    # As if a run had stopped after staging, with a partition already gone.
    partitions.stage(rows.where("part = 1").withColumn("id", F.col("id") + 1000), path, ["part"])
    assert partitions.finish_replacements(spark, path, ["part"]) == 1 and partitions.finish_replacements(spark, path, ["part"]) == 0
    got = spark.read.parquet(path)
    assert got.count() == 100 and got.where("part = 1").agg(F.min("id")).first()[0] == 1001


def test_compaction_reports_every_year(spark, sf0001):
    rows = {r.invoice_year: r for r in upkeep.table_compaction(spark, sf0001).collect()}
    assert sorted(rows) == [2021, 2022, 2023, 2024]
    assert all(r.files_after == 1 < r.files_before and r.row_count > 0 for r in rows.values())
