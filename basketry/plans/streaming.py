"""Streaming queries: each runs its stream over the landed table until caught up and returns the result table.

``target`` is a new folder by default. A scheduled job passes the same one each
time, and so takes up where it stopped: the checkpoint lies beside the target,
unless another place is given each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.sources.lake import run_dir
from basketry.streaming import streams


def _beside(target: str) -> str:
    return f"{target.rstrip('/')}-checkpoint"


def retail_lines_stream_ingest(spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    # A lasting target also serves the daily revenue, whichever of the two streams lands a batch.
    lasting = target is not None
    target = target or run_dir(spark, "stream_lines")
    streams.ingest_lines(spark, root, target, checkpoint or _beside(target), with_daily=lasting)
    return streams.read_ingested_lines(spark, target)


def streaming_revenue_by_day(spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    target = target or run_dir(spark, "stream_revenue")
    streams.ingest_lines(spark, root, target, checkpoint or _beside(target), with_daily=True)
    return streams.read_daily(spark, target)


def streaming_failed_run_alerts(spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    target = target or run_dir(spark, "stream_alerts") + "/alerts"
    streams.stream_alerts(spark, root, target, checkpoint or _beside(target))
    return spark.read.parquet(target)


def crm_change_stream_upsert(spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    target = target or run_dir(spark, "stream_crm") + "/current"
    streams.stream_crm(spark, root, target, checkpoint or _beside(target))
    return streams.read_customer_dimension(spark, target)
