"""Scheduled refresh jobs composed from the operators.

The order lines are de-duplicated once and written to the run folder; every
later step reads that table, so the line-level shuffle happens once per run
instead of once per feature.  Each step writes its output table, and the run
ends with a summary table and one run-log row (the input of the run-history
and job-health queries).  Steps that don't read from each other run at once.  A
quality FAIL is reported but does not stop the run; a failing step is recorded,
the steps that need its table are skipped, and the run is marked failed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import churn, customers, demand, forecast, inventory, products, segments
from basketry.operators import drift as drift_ops
from basketry.operators.lines import unique_lines, with_amounts
from basketry.plans.inputs import table
from basketry.plans.matrices import product_matrix_frame
from basketry.plans.models import anomaly_frame, churn_frame
from basketry.plans.quality import standard_checks
from basketry.sources.landed import read_lines
from basketry.sources.lake import run_dir

RUN_LOG_SCHEMA = (
    "pipeline_name string, run_id string, started_at timestamp_ntz, completed_at timestamp_ntz, status string, "
    "steps_completed array<string>, steps_failed array<string>, rows_processed array<struct<step:string,rows:bigint>>, "
    "error_message string"
)


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass
class Step:
    """What became of one step: its table, if it was written, or why not."""

    name: str
    status: str
    rows: int = 0
    error: str | None = None
    table: DataFrame | None = None


class Run:
    """One refresh run: steps that write a table each, and the run-log row.

    A step starts as soon as the steps it reads from are done, so independent
    steps share the cluster; with the FAIR scheduler each has a pool of its own.
    """

    def __init__(self, spark: SparkSession, pipeline: str, at_once: int = 4):
        self.spark = spark
        self.pipeline = pipeline
        self.run_id = uuid.uuid4().hex
        self.out = run_dir(spark, pipeline)
        self.started = _now()
        # Steps are begun in the order they are added, inputs first, so a waiting step never keeps its input from running.
        self.workers = ThreadPoolExecutor(at_once)
        self.added: list[Future[Step]] = []

    def write(self, name: str, build: Callable[..., DataFrame], *inputs: Future[Step]) -> Future[Step]:
        """Add a step that writes ``build(*tables)`` of its inputs; it is skipped if one of them wasn't written."""

        def run() -> Step:
            found = [step.result() for step in inputs]
            missing = [step.name for step in found if step.table is None]
            if missing:
                return Step(name, "skipped", error=f"not written: {', '.join(missing)}")
            self.spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
            try:
                build(*[step.table for step in found]).write.mode("overwrite").parquet(f"{self.out}/{name}")
                saved = self.spark.read.parquet(f"{self.out}/{name}")
                return Step(name, "completed", saved.count(), table=saved)
            except Exception as error:
                return Step(name, "failed", error=f"{type(error).__name__}: {error}")

        self.added.append(self.workers.submit(run))
        return self.added[-1]

    def finish(self) -> DataFrame:
        """Wait for all steps, log the run and return its summary, one row per step in the order they were added."""
        steps = [step.result() for step in self.added]
        self.workers.shutdown()
        done = _now()
        unfinished = [s for s in steps if s.status != "completed"]
        log = self.spark.createDataFrame(
            [(self.pipeline, self.run_id, self.started, done, "failed" if unfinished else "completed",
              [s.name for s in steps if s.status == "completed"], [s.name for s in unfinished],
              [(s.name, s.rows) for s in steps], unfinished[0].error if unfinished else None)],
            RUN_LOG_SCHEMA,
        )
        log.write.mode("append").parquet(f"{run_dir(self.spark, 'run_log').rsplit('/run-', 1)[0]}/log")
        summary = self.spark.createDataFrame(
            [(self.pipeline, self.run_id, s.name, s.rows, s.status, s.error) for s in steps],
            "pipeline_name string, run_id string, step string, rows_written bigint, status string, error string",
        )
        summary.write.mode("overwrite").parquet(f"{self.out}/summary")
        return self.spark.read.parquet(f"{self.out}/summary")


def _daily_steps(run: Run, root: str) -> dict[str, Future[Step]]:
    spark = run.spark

    def product_features(lines: DataFrame, features: DataFrame) -> DataFrame:
        return product_matrix_frame(spark, root, with_amounts(lines), features)

    def customer_features(lines: DataFrame) -> DataFrame:
        amounts = with_amounts(lines)
        return customers.customer_matrix(
            customers.rfm_scores(customers.rfm(amounts)), customers.customer_behaviour(amounts), customers.frequency_trend(amounts),
            customers.current_customers(table(spark, root, "crm_customers")))

    def inventory_features(lines: DataFrame) -> DataFrame:
        amounts = with_amounts(lines)
        return inventory.inventory_features(table(spark, root, "stock_positions"), amounts, products.abc_xyz_classes(amounts))

    def inventory_scores(features: DataFrame) -> DataFrame:
        return inventory.inventory_scores(features, anomaly_frame(spark, root, features))

    def churn_scores(customer: DataFrame) -> DataFrame:
        scored, _ = churn.fit_churn(churn_frame(spark, root, customer))
        return scored.select("customer_id", "churn_probability",
                             churn.risk_band(F.col("churn_probability")).alias("risk_band"), "in_holdout")

    lines = run.write("lines", lambda: unique_lines(read_lines(spark, root)))
    run.write("quality_checks", lambda: standard_checks(spark, root))
    customer = run.write("customer_features", customer_features, lines)
    features = run.write("inventory_features", inventory_features, lines)
    product = run.write("product_features", product_features, lines, features)
    run.write("churn_scores", churn_scores, customer)
    run.write("inventory_scores", inventory_scores, features)
    run.write("sku_trends", lambda lines: demand.sku_trends(with_amounts(lines)), lines)
    return {"lines": lines, "product": product, "customer": customer}


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Quality checks, both feature matrices, inventory, churn and trend scores, and a run summary."""
    run = Run(spark, "daily_pipeline")
    _daily_steps(run, root)
    return run.finish()


def weekly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The daily run plus demand forecasts, customer segments and drift baselines."""
    run = Run(spark, "weekly_pipeline")
    shared = _daily_steps(run, root)

    def customer_segments(customer: DataFrame) -> DataFrame:
        assigned, _, _ = segments.fit_segments(customer)
        return segments.name_segments(assigned)[0]

    run.write("customer_segments", customer_segments, shared["customer"])
    run.write("demand_forecasts", lambda lines: forecast.demand_forecast(forecast.weekly_history(with_amounts(lines)))[0], shared["lines"])
    for side, key in (("customer", "customer_id"), ("product", "stock_code")):
        profile = lambda matrix, side=side, key=key: drift_ops.profile(matrix, f"{side}_features", key)
        run.write(f"{side}_baseline", profile, shared[side])
    return run.finish()
