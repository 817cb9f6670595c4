"""Conforming landed extracts that use other column names to the names the operators read.

Extracts from other tills or exports may call the SKU ``sku_id`` or ``sku``,
the invoice ``invoice_id`` and the category ``category_l1``, and carry dates
as text.  ``conform_lines`` renames or copies those columns once, while
planning, so every operator downstream sees one set of names and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Alternative column names, first found wins: target column -> candidates.
LINE_ALIASES = {
    "stock_code": ["stock_code", "sku_id", "sku", "StockCode"],
    "invoice_no": ["invoice_no", "invoice_id", "InvoiceNo"],
    "category": ["category", "category_l1"],
    "quantity": ["quantity", "Quantity"],
    "unit_price_gbp": ["unit_price_gbp", "unit_price", "Price"],
    "customer_id": ["customer_id", "Customer ID", "CustomerID"],
    "invoice_date": ["invoice_date", "InvoiceDate"],
    "description": ["description", "Description"],
    "country": ["country", "Country"],
}
LINE_TYPES = {"quantity": "bigint", "unit_price_gbp": "double"}


def conform_lines(df: DataFrame) -> DataFrame:
    """Order lines with the standard column names; text dates parsed, absent optional columns left out."""
    out = df
    for target, candidates in LINE_ALIASES.items():
        found = next((c for c in candidates if c in out.columns), None)
        if found is None or found == target:
            continue
        out = out.withColumn(target, F.col(f"`{found}`"))
    for col, dtype in LINE_TYPES.items():
        if col in out.columns:
            out = out.withColumn(col, F.col(col).try_cast(dtype))
    if "invoice_date" in out.columns and dict(out.dtypes)["invoice_date"] == "string":
        out = out.withColumn("invoice_date", F.try_to_timestamp(F.col("invoice_date")).cast("timestamp_ntz"))
    return out


# Columns that features and models expect, each a copy of another one.
COPIES = {"sku": "stock_code", "category_l1": "category", "invoice_id": "invoice_no"}


def conform_columns(df: DataFrame) -> DataFrame:
    """The same rows with ``stock_code`` for ``sku_id``, and the copies that are missing added at the end."""
    if "sku_id" in df.columns and "stock_code" not in df.columns:
        df = df.withColumnRenamed("sku_id", "stock_code")
    for new, old in COPIES.items():
        if old in df.columns and new not in df.columns:
            df = df.withColumn(new, F.col(old))
    return df
