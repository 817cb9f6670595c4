"""Structured Streaming jobs over landed tables.

Each job reads a landing folder as a file stream with a declared schema and
writes through ``foreachBatch`` into idempotent sinks (see ``sinks``), with a
checkpoint location so a stopped job resumes where it left off:

* order-line ingest: every delivery is appended to bronze (one folder per
  batch id, so a replayed batch overwrites itself), and the de-duplicated line
  table keeps one row per (invoice_no, line_no) with its earliest landing time;
* revenue by day: after each batch the partial sums of the touched
  (invoice month, key bucket) partitions are recomputed from the de-duplicated
  lines, so re-deliveries never count twice and late lines update their own
  day;
* failed-run alerts: one alert per failed run id, appended only when new;
* CRM upsert: the newest version per customer wins whatever the arrival order.

Tables are partitioned by a hash bucket of their key (and by invoice month for
order lines), so a batch only rewrites the partitions it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.calendar import day
from basketry.functions.money import SUM
from basketry.operators.customers import customer_dimension
from basketry.operators.lines import LINE_KEY, unique_lines, with_amounts
from basketry.operators.runs import failed_run_alerts
from basketry.sources.landed import SCHEMAS, schema_of
from basketry.sources.lake import is_folder, path_exists
from basketry.streaming.sinks import keep_last, merge_into, read_current, write_version

BUCKETS = 8
#: Bytes of landed files that a micro-batch takes.
BATCH_BYTES = 16 << 30


def _bucket(*keys: str, buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def file_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over the Parquet files of one landed table.

    The table may be a file or a folder of part files named ``<table>.parquet``
    in ``folder``, or all files of ``folder``. A batch takes so many files, or
    else files of about ``BATCH_BYTES`` together.
    """
    reader = spark.readStream.schema(schema_of(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    own = f"{folder.rstrip('/')}/{table}.parquet"
    if is_folder(spark, own):
        return reader.parquet(own)
    if path_exists(spark, own):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
    return reader.parquet(folder)


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, then stop; a rerun resumes from ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# -- order lines ---------------------------------------------------------------

LINE_COLUMNS = [f.split(" ")[0] for f in SCHEMAS["retail_lines"].split(", ")]


def line_batch_handler(bronze: str, lines_table: str, daily_table: str | None = None):
    """foreachBatch handler: append to bronze, merge into de-duplicated lines, refresh touched days.

    The de-duplicated lines are partitioned by invoice month and key bucket, so
    a batch rewrites only the (month, bucket) partitions it touches, and the
    daily revenue keeps partial rows per (month, bucket, day, channel)
    recomputed from exactly those partitions.  Reading sums the partials.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch_id", F.lit(batch_id)).withColumn("_landed_at", F.current_timestamp()).write.mode(
            "overwrite"
        ).parquet(f"{bronze}/batch_id={batch_id}")
        keyed = batch.withColumn("_month", F.date_format("invoice_date", "yyyy-MM")).withColumn("_bucket", _bucket(*LINE_KEY))
        merged = merge_into(keyed, lines_table, ["_month", "_bucket"], unique_lines, batch_id)
        if daily_table is not None:
            write_version(revenue_partials(merged), daily_table, ["_month", "_bucket"], batch_id)

    return handle


def revenue_partials(lines: DataFrame) -> DataFrame:
    """Net revenue, units and lines per (month, key bucket, invoice day, channel) over positive lines."""
    amounts = with_amounts(lines.filter(F.col("quantity") > 0)).withColumn("invoice_day", day("invoice_date"))
    return amounts.groupBy("_month", "_bucket", "invoice_day", "channel").agg(
        F.coalesce(F.sum("_net"), F.lit(0)).cast(SUM).alias("net_revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def ingest_lines(spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int | None = None,
                 with_daily: bool = False) -> None:
    """Run the order-line stream from ``source`` into tables under ``target`` until caught up."""
    handler = line_batch_handler(f"{target}/bronze", f"{target}/lines", f"{target}/daily" if with_daily else None)
    run_until_caught_up(file_stream(spark, source, "retail_lines", files_per_batch), handler, checkpoint)


def read_ingested_lines(spark: SparkSession, target: str) -> DataFrame:
    return read_current(spark, f"{target}/lines", ["_month", "_bucket"]).select(*LINE_COLUMNS)


def read_daily(spark: SparkSession, target: str) -> DataFrame:
    """Running revenue per invoice day and channel: the sum of the stored partials."""
    partials = read_current(spark, f"{target}/daily", ["_month", "_bucket"])
    return partials.groupBy("invoice_day", "channel").agg(
        F.sum("net_revenue").cast(SUM).cast("double").alias("net_revenue_gbp"),
        F.sum("units").cast("long").alias("units"),
        F.sum("lines").cast("long").alias("lines"),
    )


# -- run-log alerts ------------------------------------------------------------

def alert_batch_handler(alerts_table: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = failed_run_alerts(batch).dropDuplicates(["run_id"])
        if path_exists(spark, alerts_table):
            seen = spark.read.parquet(alerts_table).select("run_id")
            new = new.join(seen, "run_id", "left_anti")
        new.write.mode("append").parquet(alerts_table)

    return handle


def stream_alerts(spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    run_until_caught_up(file_stream(spark, source, "run_log", files_per_batch), alert_batch_handler(target), checkpoint)


# -- CRM change log --------------------------------------------------------------

def crm_batch_handler(current_table: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("_bucket", _bucket("customer_id"))
        merge_into(keyed, current_table, ["_bucket"], keep_last(["customer_id"], "updated_at"), batch_id)

    return handle


def stream_crm(spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    run_until_caught_up(file_stream(spark, source, "crm_customers", files_per_batch), crm_batch_handler(target), checkpoint)


def read_customer_dimension(spark: SparkSession, target: str) -> DataFrame:
    current = read_current(spark, target, ["_bucket"]).drop("_bucket")
    return customer_dimension(current)
