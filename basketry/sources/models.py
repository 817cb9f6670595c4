"""The register of saved models: which runs of a job left a trained model, and where.

A model's parts are written to the folder of the run that trained it. Its entry is
appended once all of them are in place, so a run that stopped halfway is never found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from basketry.sources.lake import lake_root, path_exists

ENTRY = "run string, path string, saved_at timestamp"


def _register(spark: SparkSession, job: str) -> str:
    return f"{lake_root(spark)}/models/{job}"


def record_model(spark: SparkSession, job: str, path: str) -> str:
    """Enter the model in ``path``, a run's own folder, as the newest of ``job``; returns the run's name."""
    run = path.rstrip("/").rsplit("/", 1)[-1]
    entry = spark.range(1).select(F.lit(run).alias("run"), F.lit(path).alias("path"), F.current_timestamp().alias("saved_at"))
    entry.write.mode("append").parquet(_register(spark, job))
    return run


def saved_models(spark: SparkSession, job: str) -> DataFrame:
    """All saved models of a job: run, path and saved_at."""
    if not path_exists(spark, _register(spark, job)):
        return spark.createDataFrame([], ENTRY)
    return spark.read.schema(ENTRY).parquet(_register(spark, job))


def newest_model(spark: SparkSession, job: str) -> Row | None:
    """The entry saved last, None if the job has saved no model."""
    return saved_models(spark, job).orderBy(F.col("saved_at").desc(), F.col("run").desc()).first()


def model_of_run(spark: SparkSession, job: str, run: str) -> Row:
    """The entry of one run; a run that saved no model is an error."""
    entry = saved_models(spark, job).where(F.col("run") == run).first()
    if entry is None:
        raise LookupError(f"run {run!r} of {job} has saved no model")
    return entry
