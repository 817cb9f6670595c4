"""Order lines: de-duplication of re-deliveries and per-line economics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.money import AMOUNT, PRICE, RATE, UNITS

LINE_KEY = ["invoice_no", "line_no"]


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per (invoice_no, line_no).

    Re-deliveries of a line carry the same values, but a copy may have lost
    some of them (NULL).  Each column therefore takes the line's non-NULL
    value (``max``, which is deterministic even if copies disagree), and
    ``ingested_at`` the earliest landing.  The plan is one hash aggregate on
    the line key with map-side partial aggregation, and Catalyst drops the
    aggregates of columns a query does not use, so the scan stays pruned.
    """
    others = [c for c in lines.columns if c not in LINE_KEY]
    aggs = [
        (F.min(c) if c == "ingested_at" else F.max(c)).alias(c) for c in others
    ]
    return lines.groupBy(*LINE_KEY).agg(*aggs)


def with_amounts(lines: DataFrame) -> DataFrame:
    """Add decimal line amounts ``_gross``, ``_discount``, ``_net``, ``_margin`` and ``_margin_rate``.

    gross = quantity x price; discount = gross x discount rate (NULL rate is 0);
    net = gross - discount; margin = net x margin rate clipped to [0.10, 0.80].
    Each amount is rounded half up to 2 places before it is used further.
    A NULL price makes every amount NULL.
    """
    qty = F.col("quantity").cast(UNITS)
    price = F.col("unit_price_gbp").cast(PRICE)
    disc = F.coalesce(F.col("discount_pct").cast(RATE), F.lit(0).cast(RATE))
    rate = F.least(F.greatest(F.col("gross_margin_pct"), F.lit(0.10)), F.lit(0.80))
    gross = F.round(qty * price, 2).cast(AMOUNT)
    return (
        lines.withColumn("_gross", gross)
        .withColumn("_discount", F.round(F.col("_gross") * disc, 2).cast(AMOUNT))
        .withColumn("_net", (F.col("_gross") - F.col("_discount")).cast(AMOUNT))
        .withColumn("_margin_rate", rate)
        .withColumn("_margin", F.round(F.col("_net") * rate.cast(RATE), 2).cast(AMOUNT))
    )


def line_economics(lines: DataFrame) -> DataFrame:
    """Gross sales, discount, net revenue and gross margin per order line."""
    return with_amounts(lines).select(
        "invoice_no",
        "line_no",
        F.col("_gross").cast("double").alias("gross_sales_gbp"),
        F.col("_discount").cast("double").alias("discount_amount_gbp"),
        F.col("_net").cast("double").alias("net_revenue_gbp"),
        F.col("_margin_rate").cast("double").alias("gross_margin_pct"),
        F.col("_margin").cast("double").alias("gross_margin_gbp"),
    )


def positive(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("quantity") > 0)
