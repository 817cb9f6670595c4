"""Run-log queries: recent history, health and staleness of the scheduled jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.functions.calendar import ntz
from basketry.operators import runs as ops
from basketry.plans.inputs import table

AS_OF = "2024-09-01 00:00:00"


def run_history(spark: SparkSession, root: str) -> DataFrame:
    return ops.run_history(table(spark, root, "run_log"))


RUN_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id) * FROM run_log),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY pipeline_name ORDER BY started_at DESC, run_id) AS INTEGER) AS run_rank FROM r)
SELECT pipeline_name, run_id, run_rank, started_at, status,
       epoch(completed_at - started_at) AS duration_seconds,
       CAST(len(steps_completed) AS INTEGER) AS steps_completed_count, CAST(len(steps_failed) AS INTEGER) AS steps_failed_count,
       CAST(COALESCE(list_sum([COALESCE(x.rows, 0) FOR x IN rows_processed]), 0) AS BIGINT) AS total_rows
FROM k WHERE run_rank <= 10
"""


def job_health(spark: SparkSession, root: str) -> DataFrame:
    return ops.job_health(table(spark, root, "run_log"), ntz(AS_OF))


JOB_HEALTH_SQL = f"""
WITH r AS (SELECT DISTINCT ON (run_id) * FROM run_log)
SELECT pipeline_name, arg_max(status, (started_at, run_id)) AS last_status,
       epoch(TIMESTAMP '{AS_OF}' - MAX(started_at)) / 3600.0 AS hours_since_last_run,
       AVG(epoch(completed_at - started_at) / 60.0) FILTER (WHERE completed_at IS NOT NULL) AS avg_duration_minutes,
       CASE WHEN COUNT(*) FILTER (WHERE started_at >= TIMESTAMP '{AS_OF}' - INTERVAL 7 DAY AND started_at < TIMESTAMP '{AS_OF}') > 0
            THEN COUNT(*) FILTER (WHERE status = 'completed' AND started_at >= TIMESTAMP '{AS_OF}' - INTERVAL 7 DAY AND started_at < TIMESTAMP '{AS_OF}')
                 / COUNT(*) FILTER (WHERE started_at >= TIMESTAMP '{AS_OF}' - INTERVAL 7 DAY AND started_at < TIMESTAMP '{AS_OF}') END AS success_rate_7d,
       CAST(COUNT(*) AS BIGINT) AS run_count
FROM r GROUP BY 1
"""


def stale_jobs(spark: SparkSession, root: str) -> DataFrame:
    return ops.stale_jobs(table(spark, root, "run_log"), ops.expected_jobs(spark), ntz(AS_OF))


STALE_JOBS_SQL = f"""
WITH e AS (SELECT * FROM (VALUES ('daily_pipeline', 26), ('weekly_pipeline', 170), ('bronze_load', 26), ('monthly_close', 26)) t(pipeline_name, max_hours)),
l AS (SELECT pipeline_name, MAX(started_at) AS last_started_at FROM run_log GROUP BY 1)
SELECT e.pipeline_name, CAST(e.max_hours AS INTEGER) AS max_hours, l.last_started_at,
       l.last_started_at IS NULL OR epoch(TIMESTAMP '{AS_OF}' - l.last_started_at) / 3600.0 > e.max_hours AS is_stale
FROM e LEFT JOIN l USING (pipeline_name)
"""
