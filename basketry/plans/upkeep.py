"""Tables that are kept up to date and in shape: the daily sales mart and the files of the order-line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.calendar import month_start
from basketry.operators.sales_mart import merge_sales_mart
from basketry.plans.inputs import LINES_SQL
from basketry.plans.lake import retail_lines_landing
from basketry.sources.lake import run_dir
from basketry.sources.landed import read_lines
from basketry.sources.partitions import TARGET_BYTES, compact, partition_files
from basketry.sources.readers import few_partitions_per_task


def daily_sales_mart(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Daily sales per SKU and channel; with ``target``, the lines are merged into the mart that is there."""
    return merge_sales_mart(spark, read_lines(spark, root), target or run_dir(spark, "daily_sales_mart"))


DAILY_SALES_MART_SQL = f"""
WITH {LINES_SQL}
SELECT CAST(invoice_date AS DATE) AS sale_date, stock_code, channel, COALESCE(SUM(quantity) FILTER (WHERE quantity > 0), 0) AS units_sold,
       COALESCE(-SUM(quantity) FILTER (WHERE quantity < 0), 0) AS units_returned, CAST(COALESCE(SUM(_net), 0) AS DOUBLE) AS net_revenue_gbp,
       CAST(COALESCE(SUM(_margin), 0) AS DOUBLE) AS gross_margin_gbp
FROM amt WHERE stock_code IS NOT NULL GROUP BY 1, 2, 3
"""


def append_by_landing_month(spark: SparkSession, accepted: DataFrame, path: str) -> None:
    """Write accepted order lines by invoice year, in one append per month in which they landed."""
    months = f"{path}-by-month"
    with few_partitions_per_task(spark):
        accepted.withColumn("_month", month_start("ingested_at")).write.partitionBy("_month").parquet(months)
        landed = spark.read.parquet(months)
        for row in landed.select("_month").distinct().orderBy("_month").collect():
            month = landed.where(F.col("_month").eqNullSafe(F.lit(row["_month"]))).drop("_month")
            month.withColumn("invoice_year", F.year("invoice_date")).write.mode("append").partitionBy("invoice_year").parquet(path)


def table_compaction(spark: SparkSession, root: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the small files that monthly loads leave in the order-line table; report files before and after per year."""
    path = run_dir(spark, "order_lines")
    append_by_landing_month(spark, retail_lines_landing(spark, root), path)
    files = lambda: partition_files(spark.read.parquet(path), ["invoice_year"], target_bytes)
    # One row per year, taken before the files are replaced.
    before = spark.createDataFrame(files().select("invoice_year", F.col("files").alias("files_before")).collect(), "invoice_year int, files_before long")
    compact(spark, path, ["invoice_year"], target_bytes)
    return files().join(before, "invoice_year").select("invoice_year", "row_count", "files_before", F.col("files").alias("files_after"))
