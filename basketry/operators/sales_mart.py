"""Daily sales per SKU and channel, merged from order lines as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.calendar import day
from basketry.operators.lines import LINE_KEY, unique_lines, with_amounts
from basketry.sources.partitions import replace_partitions

LINE = (
    "invoice_no string, line_no long, stock_code string, channel string, quantity long, invoice_date timestamp_ntz, "
    "unit_price_gbp double, discount_pct double, gross_margin_pct double, sale_date date"
)
MART = (
    "sale_date date, stock_code string, channel string, units_sold long, units_returned long, "
    "net_revenue_gbp double, gross_margin_gbp double"
)


def daily_sales(lines: DataFrame) -> DataFrame:
    """Units sold and returned, revenue and margin per day, SKU and channel; one row per line comes in."""
    units = F.col("quantity")
    amount = lambda c: F.coalesce(F.sum(c).cast("double"), F.lit(0.0))
    return with_amounts(lines.where("stock_code IS NOT NULL")).groupBy("sale_date", "stock_code", "channel").agg(
        F.coalesce(F.sum(F.when(units > 0, units)), F.lit(0)).alias("units_sold"),
        F.coalesce(F.sum(F.when(units < 0, -units)), F.lit(0)).alias("units_returned"),
        amount("_net").alias("net_revenue_gbp"),
        amount("_margin").alias("gross_margin_gbp"),
    )


def merge_sales_mart(spark: SparkSession, landed: DataFrame, target: str) -> DataFrame:
    """Merge landed order lines into the mart under ``target`` and return all of it.

    The lines are appended to a log beside the mart, in order of their dates, so
    a line that is delivered again counts once and reading a few days skips most
    of the log. Only the days of the batch are computed and written again, so
    batches may come in any order and repeatedly, and a stopped merge is mended
    by merging its batch again. Copies that have lost their date take that of
    another copy of the line.
    """
    log, mart = f"{target}/lines", f"{target}/mart"
    columns = [c.split()[0] for c in LINE.split(", ") if not c.startswith("sale_date")]
    batch = landed.select(*columns, day("invoice_date").alias("sale_date"))
    batch.repartitionByRange("sale_date").sortWithinPartitions("sale_date").write.mode("append").parquet(log)
    lines = spark.read.schema(LINE).parquet(log)
    days = batch.select("sale_date")
    undated = lines.where("sale_date IS NULL").select(*LINE_KEY)
    some_undated = not undated.isEmpty()
    if some_undated:
        days = days.union(lines.join(undated, LINE_KEY, "left_semi").select("sale_date"))
    # As many dates as the calendar has; named in the filter, they reach the scan.
    named = [row.sale_date for row in days.where("sale_date IS NOT NULL").distinct().collect()]
    touched = lines.where(F.col("sale_date").isin(named) | F.col("sale_date").isNull())
    sales = daily_sales(unique_lines(touched.drop("sale_date")).withColumn("sale_date", day("invoice_date")))
    if some_undated:
        # An empty row replaces the partition without a date even if all its lines have found theirs.
        sales = sales.unionByName(spark.createDataFrame([(None,) * len(MART.split(", "))], MART))
    replace_partitions(sales, mart, ["sale_date"])
    return spark.read.schema(MART).parquet(mart).where("stock_code IS NOT NULL").select(*[c.split()[0] for c in MART.split(", ")])
