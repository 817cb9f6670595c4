"""Conforming extracts with other column names."""

from __future__ import annotations

from datetime import datetime

from basketry.sources.conform import conform_lines


def test_aliases_and_types(spark):
    # Made-up extract rows for the test, in an export's column names.
    raw = spark.createDataFrame(
        [("10001", "A1", "3", "2.50", "C9", "2024-01-05 10:00:00", "United Kingdom")],
        "InvoiceNo string, sku_id string, Quantity string, Price string, `Customer ID` string, InvoiceDate string, Country string",
    )
    out = conform_lines(raw)
    row = out.select("invoice_no", "stock_code", "quantity", "unit_price_gbp", "customer_id", "invoice_date", "country").first()
    assert row.invoice_no == "10001" and row.stock_code == "A1" and row.quantity == 3
    assert row.unit_price_gbp == 2.5 and row.customer_id == "C9" and row.country == "United Kingdom"
    assert row.invoice_date == datetime(2024, 1, 5, 10, 0)
    assert dict(out.dtypes)["invoice_date"] == "timestamp_ntz"
