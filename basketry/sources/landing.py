"""Landing jobs: bronze copies with lineage, validated order lines and incremental weather.

Writers replace only what they produce: bronze tables are overwritten one per
source, accepted order lines replace only the invoice years present in the
input (dynamic partition overwrite), and weather loads only the
(location, month) partitions that have not landed yet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.keys import row_hash
from basketry.sources.lake import path_exists
from basketry.sources.landed import LANDED_TABLES, read_landed
from basketry.sources.payloads import flatten_weather, latest_weather_fetch
from basketry.sources.readers import few_partitions_per_task, sink_partitioned


def with_lineage(df: DataFrame, source_system: str) -> DataFrame:
    """Add load time (UTC), source file, source system and a digest of the original values."""
    original = list(df.columns)
    return df.select(
        *original,
        F.current_timestamp().alias("_ingested_at"),
        F.col("_metadata.file_path").alias("_source_file"),
        F.lit(source_system).alias("_source_system"),
        row_hash(*original).alias("_row_hash"),
    )


def bronze_load(spark: SparkSession, root: str, bronze_root: str, tables=LANDED_TABLES,
                source_system: str = "landing") -> DataFrame:
    """Copy every landed source into bronze with lineage; report rows per source.

    The values of each source are read once; both counts come from the files' own
    row counts. A source that cannot be read or written is reported as failed and
    does not stop the others; ``load_report`` beside the tables keeps the reason.
    """
    report = []
    for name in tables:
        target = f"{bronze_root.rstrip('/')}/{name}"
        try:
            source = read_landed(spark, root, name)
            with_lineage(source, source_system).write.mode("overwrite").parquet(target)
            report.append((name, source.count(), spark.read.schema(source.schema).parquet(target).count(), "loaded", None))
        except Exception as error:
            report.append((name, 0, 0, "failed", str(error)))
    kept = f"{bronze_root.rstrip('/')}/load_report"
    rows = spark.createDataFrame(report, "table_name string, rows_read bigint, rows_written bigint, status string, reason string")
    rows.write.mode("overwrite").parquet(kept)
    return spark.read.parquet(kept).drop("reason")


def line_rules() -> list[tuple[str, Column]]:
    """Acceptance rules for landed order lines, in the order they are tested."""
    price, qty = F.col("unit_price_gbp"), F.col("quantity")
    return [
        ("missing_invoice_no", F.col("invoice_no").isNull()),
        ("missing_stock_code", F.col("stock_code").isNull()),
        ("missing_description", F.col("description").isNull()),
        ("bad_price", price.isNull() | (price < 0) | (price > 10_000)),
        ("bad_quantity", qty.isNull() | (qty < -10_000) | (qty > 10_000)),
        ("missing_invoice_date", F.col("invoice_date").isNull()),
    ]


def reject_reason() -> Column:
    """The first failing acceptance rule of a line, NULL when it is accepted."""
    expr = None
    for reason, failed in line_rules():
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def land_order_lines(lines: DataFrame, accepted_path: str, quarantine_path: str, source_system: str = "tills") -> None:
    """Validate order lines, quarantine rejects with a reason, write accepted lines by invoice year.

    Only the invoice years present in the input are replaced.
    """
    tagged = with_lineage(lines, source_system).withColumn("_reject_reason", reject_reason())
    accepted = tagged.filter(F.col("_reject_reason").isNull()).drop("_reject_reason")
    rejected = tagged.filter(F.col("_reject_reason").isNotNull())
    with few_partitions_per_task(lines.sparkSession):
        sink_partitioned(accepted.withColumn("invoice_year", F.year("invoice_date")), accepted_path, ["invoice_year"])
    rejected.write.mode("append").parquet(quarantine_path)


WEATHER_DAY_SCHEMA = (
    "date date, temp_max_c double, temp_min_c double, precipitation_mm double, weather_code bigint, "
    "season string, location string, month string"
)


def landed_partitions(spark: SparkSession, target: str) -> DataFrame | None:
    """(location, month) pairs already written under ``target``, or None before the first load."""
    if not path_exists(spark, target):
        return None
    return spark.read.schema(WEATHER_DAY_SCHEMA).parquet(target).select("location", "month").distinct()


def missing_months(payloads: DataFrame, landed: DataFrame | None) -> DataFrame:
    """Months from each location's first to its latest fetched month that have not landed."""
    span = payloads.groupBy("location").agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    spine = span.select(
        "location",
        F.explode(
            F.sequence(
                F.to_date(F.concat("_first", F.lit("-01"))),
                F.to_date(F.concat("_last", F.lit("-01"))),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("_m"),
    ).select("location", F.date_format("_m", "yyyy-MM").alias("month"))
    if landed is None:
        return spine
    return spine.join(landed, ["location", "month"], "left_anti")


def load_weather(spark: SparkSession, payloads: DataFrame, target: str, max_months: int | None = None) -> DataFrame:
    """Load the weather months not yet landed under ``target``; return the months loaded.

    Each (location, month) partition is written whole with dynamic partition
    overwrite, so a stopped run leaves complete partitions only, and a rerun
    picks up exactly the months still missing.
    """
    todo = missing_months(payloads, landed_partitions(spark, target))
    if max_months is not None:
        todo = todo.orderBy("month", "location").limit(max_months)
    chosen = latest_weather_fetch(payloads).join(todo, ["location", "month"], "left_semi")
    days = flatten_weather(chosen)
    (
        days.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("location", "month")
        .parquet(target)
    )
    return todo


def read_weather(spark: SparkSession, target: str) -> DataFrame:
    days = spark.read.schema(WEATHER_DAY_SCHEMA).parquet(target)
    return days.select("date", "location", "temp_max_c", "temp_min_c", "precipitation_mm", "weather_code", "season")
