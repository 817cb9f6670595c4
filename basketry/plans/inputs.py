"""Shared inputs of the query entry points: landed tables read once per query."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from basketry.operators.lines import unique_lines, with_amounts
from basketry.sources.lake import kept_table
from basketry.sources.landed import read_landed, read_lines

#: What the feature matrices read of the order lines.
CUSTOMER_COLUMNS = ["invoice_no", "customer_id", "invoice_date", "quantity", "is_return", "category", "channel", "_net"]
PRODUCT_COLUMNS = [
    "invoice_no", "line_no", "stock_code", "invoice_date", "quantity", "unit_price_gbp", "discount_pct", "customer_id",
    "is_return", "category", "brand", "_net",
]


def lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines, one row per (invoice_no, line_no)."""
    return unique_lines(read_lines(spark, root))


def lines_with_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Order lines, one row per line, with decimal line amounts."""
    return with_amounts(lines(spark, root))


def prepared_lines(spark: SparkSession, root: str, *columns: str) -> AbstractContextManager[DataFrame]:
    """These columns of the lines with amounts, de-duplicated once for all features that are built in the block."""
    return kept_table(lines_with_amounts(spark, root).select(*dict.fromkeys(columns)))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_landed(spark, root, name)


# DuckDB text shared by the SQL statements of the queries: one row per line
# and the decimal line amounts, named like the Spark columns.
LINES_SQL = """
l AS (SELECT invoice_no, line_no, max(stock_code) AS stock_code, max(description) AS description, max(quantity) AS quantity, max(invoice_date) AS invoice_date, max(unit_price_gbp) AS unit_price_gbp, max(customer_id) AS customer_id, max(country) AS country, max(channel) AS channel, max(category) AS category, max(brand) AS brand, max(is_promotional) AS is_promotional, max(discount_pct) AS discount_pct, max(gross_margin_pct) AS gross_margin_pct, max(is_return) AS is_return,
       min(ingested_at) AS ingested_at FROM retail_lines GROUP BY invoice_no, line_no),
amt0 AS (
  SELECT *, ROUND(CAST(quantity AS DECIMAL(18,0)) * CAST(unit_price_gbp AS DECIMAL(18,4)), 2) AS _gross
  FROM l),
amt1 AS (
  SELECT *, ROUND(_gross * CAST(COALESCE(discount_pct, 0) AS DECIMAL(12,6)), 2) AS _discount FROM amt0),
amt2 AS (
  SELECT *, _gross - _discount AS _net, LEAST(GREATEST(gross_margin_pct, 0.10), 0.80) AS _margin_rate
  FROM amt1),
amt AS (SELECT *, ROUND(_net * CAST(_margin_rate AS DECIMAL(12,6)), 2) AS _margin FROM amt2)
"""
