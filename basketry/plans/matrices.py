"""Feature matrices: the product and customer tables every model reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import demand, inventory, products
from basketry.plans.customers import customer_matrix_frame
from basketry.plans.inputs import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, prepared_lines, table
from basketry.sources.lake import cut_lineage


def product_matrix_frame(
    spark: SparkSession, root: str, lines: DataFrame | None = None, inventory_features: DataFrame | None = None
) -> DataFrame:
    """Twelve-month product features joined to price, sparsity and inventory features by SKU.

    ``inventory_features`` are those of the same lines, if they are built already.
    """
    if lines is None:
        with prepared_lines(spark, root, *PRODUCT_COLUMNS) as prepared:
            return product_matrix_frame(spark, root, prepared, inventory_features)
    feats = products.product_features(lines, table(spark, root, "sku_costs"))
    price = products.price_features(lines).select(
        "stock_code", "price_band", "median_price", "promo_share", "avg_promo_discount"
    )
    weeks = cut_lineage(demand.weekly_units(lines).select("stock_code", "week_start", "weekly_units"))
    sparse = demand.sparse_demand(weeks, weeks).select("stock_code", "is_sparse")
    if inventory_features is None:
        classes = products.abc_xyz_classes(lines)
        inventory_features = inventory.inventory_features(table(spark, root, "stock_positions"), lines, classes)
    inv = inventory_features.select(
        "sku_id", "days_cover", "stockout_probability", "abc_class", "xyz_class"
    ).withColumnRenamed("sku_id", "stock_code")
    return cut_lineage(
        feats.join(price, "stock_code", "left")
        .join(sparse, "stock_code", "left")
        .join(inv, "stock_code", "left")
    )


def both_matrix_frames(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The product and the customer matrix, built from the same prepared lines."""
    with prepared_lines(spark, root, *PRODUCT_COLUMNS, *CUSTOMER_COLUMNS) as lines:
        return product_matrix_frame(spark, root, lines), customer_matrix_frame(spark, root, lines)


def product_matrix(spark: SparkSession, root: str) -> DataFrame:
    return product_matrix_frame(spark, root)


def customer_matrix(spark: SparkSession, root: str) -> DataFrame:
    return customer_matrix_frame(spark, root)
