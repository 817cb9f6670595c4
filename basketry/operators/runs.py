"""Scheduled-job run-log analytics: history, health and staleness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import hours_between, seconds_between

# Jobs expected to run, with the age in hours after which a missing run alerts.
EXPECTED_JOBS = [("daily_pipeline", 26), ("weekly_pipeline", 170), ("bronze_load", 26), ("monthly_close", 26)]


def unique_runs(runs: DataFrame) -> DataFrame:
    """One row per run_id (repeated deliveries of a run are copies)."""
    return runs.dropDuplicates(["run_id"])


def _total_rows(col: str = "rows_processed") -> Column:
    return F.aggregate(F.col(col), F.lit(0).cast("long"), lambda acc, s: acc + F.coalesce(s["rows"], F.lit(0)))


def run_history(runs: DataFrame, n: int = 10) -> DataFrame:
    """Latest ``n`` runs per job with duration, step counts and rows processed."""
    w = Window.partitionBy("pipeline_name").orderBy(F.col("started_at").desc(), F.col("run_id").asc())
    ranked = unique_runs(runs).withColumn("run_rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("run_rank") <= n).select(
        "pipeline_name",
        "run_id",
        "run_rank",
        "started_at",
        "status",
        seconds_between(F.col("started_at"), F.col("completed_at")).alias("duration_seconds"),
        F.size("steps_completed").cast("int").alias("steps_completed_count"),
        F.size("steps_failed").cast("int").alias("steps_failed_count"),
        _total_rows().alias("total_rows"),
    )


def job_health(runs: DataFrame, as_of: Column) -> DataFrame:
    """Last status, hours since last start, mean duration, 7-day success rate and run count per job."""
    r = unique_runs(runs)
    recent = (F.col("started_at") >= as_of - F.expr("INTERVAL 7 DAYS")) & (F.col("started_at") < as_of)
    minutes = seconds_between(F.col("started_at"), F.col("completed_at")) / 60.0
    agg = r.groupBy("pipeline_name").agg(
        F.max_by("status", F.struct("started_at", "run_id")).alias("last_status"),
        F.max("started_at").alias("_last"),
        F.avg(F.when(F.col("completed_at").isNotNull(), minutes)).alias("avg_duration_minutes"),
        F.count_if(recent & (F.col("status") == "completed")).alias("_ok7"),
        F.count_if(recent).alias("_n7"),
        F.count(F.lit(1)).alias("run_count"),
    )
    return agg.select(
        "pipeline_name",
        "last_status",
        hours_between(F.col("_last"), as_of).alias("hours_since_last_run"),
        "avg_duration_minutes",
        F.when(F.col("_n7") > 0, F.col("_ok7") / F.col("_n7")).alias("success_rate_7d"),
        F.col("run_count").cast("long").alias("run_count"),
    )


def expected_jobs(spark: SparkSession, jobs=EXPECTED_JOBS) -> DataFrame:
    return spark.createDataFrame(list(jobs), "pipeline_name string, max_hours int")


def stale_jobs(runs: DataFrame, expected: DataFrame, as_of: Column) -> DataFrame:
    """Expected jobs that never ran or whose last start is older than their limit."""
    last = runs.groupBy("pipeline_name").agg(F.max("started_at").alias("last_started_at"))
    j = expected.join(last, "pipeline_name", "left")
    stale = F.col("last_started_at").isNull() | (hours_between(F.col("last_started_at"), as_of) > F.col("max_hours"))
    return j.select("pipeline_name", "max_hours", "last_started_at", stale.alias("is_stale"))


def failed_run_alerts(runs: DataFrame) -> DataFrame:
    """One alert row per failed run with its first failed step."""
    return runs.filter(F.col("status") == "failed").select(
        "run_id", "pipeline_name", "started_at",
        F.get(F.col("steps_failed"), 0).alias("failed_step"), "error_message",
    )
