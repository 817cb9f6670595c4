"""Declared schemas and readers for the landed tables.

Every landed table is read with its declared schema, so a drifting file fails
loudly instead of silently changing types, and Parquet column pruning and
filter pushdown apply to every query built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "retail_lines": (
        "invoice_no string, line_no bigint, stock_code string, description string, "
        "quantity bigint, invoice_date timestamp_ntz, unit_price_gbp double, customer_id string, "
        "country string, channel string, category string, brand string, is_promotional boolean, "
        "discount_pct double, gross_margin_pct double, is_return boolean, ingested_at timestamp_ntz"
    ),
    "catalogue_products": (
        "product_id bigint, title string, vendor string, product_type string, tags string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz, "
        "variants array<struct<variant_id:bigint,sku:string,price:string,compare_at_price:string,"
        "inventory_quantity:bigint,grams:bigint,barcode:string>>"
    ),
    "sku_costs": (
        "sku_id string, hs_code string, unit_cost_gbp double, unit_price_gbp double, "
        "weight_grams bigint, fulfilment_cost_gbp double, packaging_cost_gbp double, "
        "markdown_cost_gbp double, updated_at timestamp_ntz"
    ),
    "stock_positions": (
        "sku_id string, product_name string, category string, brand string, supplier_id string, "
        "supplier_name string, unit_cost_gbp double, unit_price_gbp double, lead_time_days bigint, "
        "avg_daily_demand double, safety_stock bigint, reorder_point bigint, stock_on_hand bigint, "
        "abc_class string, as_of timestamp_ntz"
    ),
    "stock_snapshots": (
        "snapshot_date date, product_id string, warehouse_id string, stock_on_hand bigint, "
        "safety_stock bigint, reorder_point bigint, supplier_id string, lead_time_days bigint, "
        "avg_daily_units_sold_30d double"
    ),
    "crm_customers": (
        "customer_id string, email string, postcode_area string, age_band string, gender string, "
        "acquisition_channel string, registration_date date, first_purchase_date timestamp_ntz, "
        "last_purchase_date timestamp_ntz, customer_lifetime_value_gbp double, total_orders bigint, "
        "is_active boolean, preferred_category string, updated_at timestamp_ntz"
    ),
    "campaign_sends": (
        "campaign_id string, campaign_name string, campaign_type string, sent_date timestamp_ntz, "
        "target_segment string, customer_id string, open_flag boolean, click_flag boolean, "
        "conversion_flag boolean, revenue_attributed_gbp double"
    ),
    "weather_payloads": (
        "location string, latitude double, longitude double, month string, fetched_at timestamp_ntz, "
        "daily struct<time:array<string>,temperature_2m_max:array<double>,"
        "temperature_2m_min:array<double>,precipitation_sum:array<double>,weathercode:array<bigint>>"
    ),
    "holiday_payloads": (
        "division string, events array<struct<title:string,date:string,notes:string,bunting:boolean>>, "
        "fetched_at timestamp_ntz"
    ),
    "market_observations": (
        "source string, period string, dimension string, sales_index double, "
        "internet_share_pct double, published_at timestamp_ntz"
    ),
    "search_interest": (
        "week_start date, keyword string, interest double, is_partial boolean, batch string"
    ),
    "run_log": (
        "pipeline_name string, run_id string, started_at timestamp_ntz, completed_at timestamp_ntz, "
        "status string, steps_completed array<string>, steps_failed array<string>, "
        "rows_processed array<struct<step:string,rows:bigint>>, error_message string"
    ),
}

LANDED_TABLES = tuple(SCHEMAS)

# Payloads kept as they were fetched; jobs flatten them before anything else reads them.
PAYLOAD_SCHEMAS: dict[str, str] = {
    "product_pages": (
        "page_id bigint, fetched_at timestamp_ntz, products array<struct<_id:string,product_name:string,brands:string,"
        "categories:string,categories_tags:string,ingredients_text:string,packaging:string,countries_tags:string,"
        "nutriscore_grade:string,eco_score_grade:string,states_tags:string,last_modified_t:bigint>>"
    ),
    "listing_pages": (
        "page_id bigint, search_text string, fetched_at timestamp_ntz, item_summaries array<struct<itemId:string,"
        "title:string,price:struct<value:string,currency:string>,seller:struct<username:string,feedbackScore:bigint>,"
        "condition:string,categories:array<struct<categoryId:string,categoryName:string>>,"
        "itemLocation:struct<city:string,country:string>,itemCreationDate:string,itemEndDate:string,bidCount:bigint,"
        "buyingOptions:array<string>,shippingOptions:array<struct<shippingCost:struct<value:string,currency:string>>>>>"
    ),
    "landed_documents": "file_name string, source_system string, landed_at timestamp_ntz, body string",
    "statistics_payloads": (
        "source string, month_id bigint, fetched_at timestamp_ntz, observations array<struct<dimensions:struct<"
        "time:struct<id:string,label:string>,category:struct<id:string,label:string>>,observation:string>>, "
        "value array<struct<MonthId:bigint,FlowTypeId:bigint,CommodityId:bigint,CountryId:bigint,Value:double,NetMass:double>>"
    ),
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS.get(name) or PAYLOAD_SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table under ``root`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "retail_lines")
