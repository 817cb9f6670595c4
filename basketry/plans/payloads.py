"""Queries that turn payloads and documents, kept as they were fetched, into tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.plans.inputs import table
from basketry.sources import payloads
from basketry.sources.conform import conform_columns
from basketry.sources.documents import load_documents
from basketry.sources.lake import run_dir

#: Core inputs of features and models: their names there and the landed tables.
CORE_INPUTS = {
    "transactions": "retail_lines", "inventory": "stock_positions", "costs": "sku_costs", "customers": "crm_customers",
    "campaigns": "campaign_sends",
}


def flatten_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Products of an open product database, one row per product id."""
    return payloads.flatten_catalogue(table(spark, root, "product_pages"))


def flatten_listings(spark: SparkSession, root: str) -> DataFrame:
    """Marketplace listings with price, seller, shipping and category."""
    return payloads.flatten_listings(table(spark, root, "listing_pages"))


def conform_trade(spark: SparkSession, root: str) -> DataFrame:
    """Overseas trade by month, commodity, flow and partner country."""
    return payloads.conform_trade(table(spark, root, "statistics_payloads"))


def flatten_observations(spark: SparkSession, root: str) -> DataFrame:
    """Sales index observations as last published."""
    return payloads.flatten_observations(table(spark, root, "statistics_payloads"))


FLATTEN_OBSERVATIONS_SQL = """
WITH p AS (SELECT * FROM statistics_payloads QUALIFY row_number() OVER (PARTITION BY source ORDER BY fetched_at DESC) = 1),
o AS (SELECT source, fetched_at, unnest(observations) AS o FROM p)
SELECT source, fetched_at, o.dimensions.time.id AS dimensions_time_id, o.dimensions.time.label AS dimensions_time_label,
       o.dimensions.category.id AS dimensions_category_id, o.dimensions.category.label AS dimensions_category_label,
       o.observation AS observation
FROM o
"""


def json_documents_load(spark: SparkSession, root: str) -> DataFrame:
    """Fields of all landed JSON documents, whatever their shape; unreadable ones go to quarantine."""
    return load_documents(spark, table(spark, root, "landed_documents"), run_dir(spark, "documents"))


def conform_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Write the core inputs with the column names that features and models expect; report rows and columns."""
    target = run_dir(spark, "conformed")
    report = []
    for name, source in CORE_INPUTS.items():
        conformed = conform_columns(table(spark, root, source))
        conformed.write.parquet(f"{target}/{name}")
        report.append(
            spark.read.parquet(f"{target}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.array(*map(F.lit, conformed.columns)).alias("column_names")
            )
        )
    return reduce(DataFrame.union, report)
