"""Flattening of nested landed payloads into rows.

Payload arrays are exploded with generators (``explode``, ``inline``), so the
work is spread across the tasks that read the payload rows; nothing is
gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.calendar import season_of
from basketry.functions.frames import first_per_key


def flatten_holidays(payloads: DataFrame) -> DataFrame:
    """One row per distinct (division, event date, event title)."""
    events = payloads.select(F.col("division").alias("region"), F.explode("events").alias("e"))
    flat = events.select(
        F.to_date(F.col("e.date")).alias("date"),
        F.col("e.title").alias("name"),
        "region",
    ).distinct()
    return flat.select(
        "date",
        "name",
        "region",
        F.year("date").cast("int").alias("year"),
        F.month("date").cast("int").alias("month"),
    )


def latest_weather_fetch(payloads: DataFrame) -> DataFrame:
    """The fetch with the greatest ``fetched_at`` per (location, month)."""
    return first_per_key(payloads, ["location", "month"], "fetched_at")


def flatten_weather(payloads: DataFrame) -> DataFrame:
    """One row per location and day from the parallel daily arrays, with the season."""
    zipped = payloads.select(
        "location",
        "month",
        F.inline(
            F.arrays_zip(
                F.col("daily.time").alias("time"),
                F.col("daily.temperature_2m_max").alias("temp_max_c"),
                F.col("daily.temperature_2m_min").alias("temp_min_c"),
                F.col("daily.precipitation_sum").alias("precipitation_mm"),
                F.col("daily.weathercode").alias("weather_code"),
            )
        ),
    )
    return zipped.select(
        F.to_date("time").alias("date"),
        "location",
        "temp_max_c",
        "temp_min_c",
        "precipitation_mm",
        F.col("weather_code").cast("long").alias("weather_code"),
        season_of(F.to_date("time")).alias("season"),
        "month",
    )


def current_catalogue(catalogue: DataFrame) -> DataFrame:
    """The version with the greatest ``updated_at`` per product."""
    return first_per_key(catalogue, ["product_id"], "updated_at")


def variant_price(price: Column) -> Column:
    """A variant's price as a number: 0 where it is missing, NULL where it isn't a number."""
    return F.coalesce(price.try_cast("double"), F.when(price.isNull(), F.lit(0.0)))


def flatten_variants(catalogue: DataFrame) -> DataFrame:
    """One row per variant of each product's current catalogue version."""
    current = current_catalogue(catalogue)
    rows = current.select(
        "product_id", "title", "vendor", "product_type", "tags", "created_at", "updated_at",
        F.explode("variants").alias("v"),
    )
    compare = F.nullif(F.col("v.compare_at_price"), F.lit(""))
    return rows.select(
        "product_id",
        F.col("v.variant_id").alias("variant_id"),
        "title",
        "vendor",
        "product_type",
        "tags",
        "created_at",
        "updated_at",
        F.col("v.sku").alias("sku"),
        variant_price(F.col("v.price")).alias("price_gbp"),
        compare.try_cast("double").alias("compare_at_price_gbp"),
        F.col("v.inventory_quantity").alias("inventory_quantity"),
        F.col("v.grams").alias("weight_g"),
        F.col("v.barcode").alias("barcode"),
    )


def trend_observations(search: DataFrame) -> DataFrame:
    """One clean weekly series per keyword from possibly overlapping fetch batches.

    Where a keyword was fetched in several batches, a week keeps the value of
    the first batch in name order; values are rounded half up to 1 place.
    """
    valued = search.filter(F.col("interest").isNotNull())
    return valued.groupBy(F.col("week_start").alias("date"), "keyword").agg(
        F.round(F.min_by("interest", "batch"), 1).alias("relative_interest")
    )


CATALOGUE_FIELDS = [
    "product_name", "brands", "categories", "categories_tags", "ingredients_text", "packaging", "countries_tags",
    "nutriscore_grade", "eco_score_grade", "states_tags",
]


def flatten_catalogue(pages: DataFrame) -> DataFrame:
    """Twelve product fields per product id from product-database pages (a ``products`` array per page).

    Absent text is ''; a product without an id gets a content digest as its id;
    the first occurrence (by page, then position) of an id is kept.
    """
    items = pages.select("page_id", F.posexplode("products").alias("_pos", "p")).where("p IS NOT NULL")
    flat = items.select(
        F.coalesce(F.nullif(F.col("p._id"), F.lit("")), F.sha2(F.to_json("p"), 256)).alias("product_id"),
        F.struct(
            *[F.coalesce(F.col(f"p.{name}"), F.lit("")).alias(name) for name in CATALOGUE_FIELDS],
            F.col("p.last_modified_t").alias("last_modified_t"),
        ).alias("_fields"),
        F.struct("page_id", "_pos").alias("_at"),
    )
    return flat.groupBy("product_id").agg(F.min_by("_fields", "_at").alias("_first")).select("product_id", "_first.*")


def flatten_listings(pages: DataFrame) -> DataFrame:
    """Marketplace listings: nested price, seller and city, first shipping option and category, fixed-price flag.

    One row per listing on a page, so a listing that two searches found has two.
    Absent numbers are 0; ``buy_it_now`` holds only when the buying options are exactly ["FIXED_PRICE"].
    """
    items = pages.select(F.explode("item_summaries").alias("i")).where("i IS NOT NULL")
    i = F.col("i")
    return items.select(
        i["itemId"].alias("listing_id"),
        i["title"].alias("title"),
        F.coalesce(i["price"]["value"].try_cast("double"), F.lit(0.0)).alias("price_gbp"),
        F.coalesce(i["seller"]["feedbackScore"], F.lit(0)).alias("seller_feedback_score"),
        i["condition"].alias("condition"),
        F.get(i["categories"], 0)["categoryName"].alias("category"),
        i["itemLocation"]["city"].alias("item_location"),
        i["itemCreationDate"].try_cast("timestamp_ntz").alias("listing_date"),
        i["itemEndDate"].try_cast("timestamp_ntz").alias("end_date"),
        F.coalesce(i["bidCount"], F.lit(0)).alias("bids"),
        F.coalesce(i["buyingOptions"] == F.array(F.lit("FIXED_PRICE")), F.lit(False)).alias("buy_it_now"),
        F.coalesce(F.get(i["shippingOptions"], 0)["shippingCost"]["value"].try_cast("double"), F.lit(0.0)).alias("shipping_cost_gbp"),
    )


# Trade-statistics field names as published, and the names used downstream.
TRADE_RENAMES = {
    "MonthId": "period", "CommodityId": "hs_code", "FlowTypeId": "flow", "CountryId": "trade_partner_country",
    "Value": "trade_value_gbp", "NetMass": "net_quantity_kg",
}


def conform_trade(payloads: DataFrame) -> DataFrame:
    """Monthly trade records, renamed to period, commodity, flow, partner, value and mass.

    A month that was fetched again counts as last fetched.
    """
    fetched = first_per_key(payloads.select("source", "month_id", "fetched_at", "value"), ["source", "month_id"], "fetched_at")
    return fetched.select(F.explode("value").alias("r")).select(*[F.col(f"r.{old}").alias(new) for old, new in TRADE_RENAMES.items()])


def flatten_observations(payloads: DataFrame) -> DataFrame:
    """One row per observation of the latest payload of each source, values as published.

    Nested fields are named by their path. A source whose latest payload has no observations has no rows.
    """
    latest = first_per_key(payloads.select("source", "fetched_at", "observations"), ["source"], "fetched_at")
    o = F.col("o")
    nested = [o["dimensions"][part][field].alias(f"dimensions_{part}_{field}") for part in ("time", "category") for field in ("id", "label")]
    return latest.select("source", "fetched_at", F.explode("observations").alias("o")).select(
        "source", "fetched_at", *nested, o["observation"].alias("observation")
    )
