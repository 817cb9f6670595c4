"""Dimensions with full history: which attributes a customer or product had on any day.

A history is derived from versions, one per key and day. Merging keeps the
versions, so a version that arrives late falls into the right period, and
batches may come in any order or twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.warehouse import UNKNOWN
from basketry.sources.payloads import variant_price

OPEN_END = "9999-12-31"
CUSTOMER_TRACKED = ["postcode_area", "age_band", "gender", "acquisition_channel", "preferred_category", "is_active"]
PRODUCT_TRACKED = ["sku", "title_clean", "brand_normalised", "price_gbp"]


def daily_versions(changes: DataFrame, key: str, values: list[str]) -> DataFrame:
    """The latest version per key and calendar day of ``updated_at``.

    Versions with equal times are copies; where one of them has lost a value, the same one is chosen each time.
    """
    return (
        changes.groupBy(key, F.to_date("updated_at").alias("day"))
        .agg(F.max(F.struct("updated_at", *values)).alias("_v"))
        .select(key, "day", "_v.*")
    )


def merge_versions(existing: DataFrame | None, changes: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Versions of all batches so far: those kept from earlier merges and the new changes."""
    columns = [key, "updated_at", *values]
    incoming = changes.select(columns)
    return daily_versions(incoming if existing is None else existing.select(columns).unionByName(incoming), key, values)


def _runs(versions: DataFrame, keys: list[str], tracked: list[str], broken: Column) -> DataFrame:
    """Number the runs of versions that agree in all tracked columns; ``broken`` starts a run whatever the values."""
    in_order = Window.partitionBy(*keys).orderBy("day")
    values = F.struct(*tracked)
    # The windows of a key are bounded by its days, not by its changes.
    return (
        versions.withColumn("_new", broken | ~values.eqNullSafe(F.lag(values).over(in_order)))
        .withColumn("_run", F.sum(F.col("_new").cast("int")).over(in_order))
    )


def customer_history(versions: DataFrame) -> DataFrame:
    """One row per period in which a customer's attributes stayed the same."""
    runs = _runs(versions, ["customer_id"], CUSTOMER_TRACKED, F.lit(False))
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    return runs.where("_new").select(
        "customer_id",
        *CUSTOMER_TRACKED,
        F.col("day").alias("valid_from"),
        F.coalesce(following, F.to_date(F.lit(OPEN_END))).alias("valid_to"),
        following.isNull().alias("is_current"),
    )


def product_history(versions: DataFrame) -> DataFrame:
    """One row per period in which a product held a variant with the same SKU, title, brand and price.

    A version without the variant ends its period; the variant may return later.
    """
    in_order = Window.partitionBy("product_id").orderBy("day")
    variants = (
        versions.withColumn("_nth", F.row_number().over(in_order))
        .withColumn("_until", F.coalesce(F.lead("day").over(in_order), F.to_date(F.lit(OPEN_END))))
        .select("product_id", "day", "_nth", "_until", "title", "vendor", F.explode("variants").alias("v"))
        .where("v.variant_id IS NOT NULL")
        .select(
            "product_id", "day", "_nth", "_until",
            F.col("v.variant_id").alias("variant_id"),
            F.struct(
                F.col("v.sku").alias("sku"),
                F.upper(F.trim(F.regexp_replace("title", r"\s+", " "))).alias("title_clean"),
                F.coalesce(F.upper(F.trim("vendor")), F.lit(UNKNOWN)).alias("brand_normalised"),
                variant_price(F.col("v.price")).alias("price_gbp"),
            ).alias("_held"),
        )
        .groupBy("product_id", "variant_id", "day", "_nth", "_until")
        .agg(F.max("_held").alias("_held"))
        .select("*", "_held.*")
    )
    keys = ["product_id", "variant_id"]
    before = F.lag("_nth").over(Window.partitionBy(*keys).orderBy("day"))
    runs = _runs(variants, keys, PRODUCT_TRACKED, F.coalesce(before != F.col("_nth") - 1, F.lit(True)))
    return (
        runs.groupBy(*keys, "_run")
        .agg(F.min_by("_held", "day").alias("_held"), F.min("day").alias("valid_from"), F.max("_until").alias("valid_to"))
        .select(*keys, "_held.*", "valid_from", "valid_to", (F.col("valid_to") == F.to_date(F.lit(OPEN_END))).alias("is_current"))
    )
