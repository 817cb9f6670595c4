"""Idempotent keyed sinks for micro-batches.

A table is partitioned, and every micro-batch adds a version: the partitions it
touches, read from the versions before it, combined with the batch, reduced to
one row per key and written whole to the batch's own folder. The newest version
of each partition is the current one. Nothing is replaced in place, so a crash
at any point loses nothing: the replayed batch starts from the same earlier
versions and writes its own folder again. This makes the streams exactly-once
without keeping every key in a state store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.lake import path_exists

VERSION = "_version"


def read_current(spark: SparkSession, path: str, partition_cols: Sequence[str], before: int | None = None) -> DataFrame:
    """The newest version of each partition, of those written before batch ``before`` if it is given."""
    versions = spark.read.parquet(path)
    if before is not None:
        versions = versions.where(F.col(VERSION) < before)
    # One row per partition, so it goes to every task and the table's rows stay where they are.
    newest = versions.groupBy(*partition_cols).agg(F.max(VERSION).alias(VERSION))
    return versions.join(F.broadcast(newest), [*partition_cols, VERSION], "left_semi").drop(VERSION)


def write_version(rows: DataFrame, path: str, partition_cols: Sequence[str], version: int) -> None:
    """Write whole partitions as the version of one batch; a replay writes the same folder again.

    The rows of a partition are brought together first, a large partition in several parts, so the number of
    files grows with the rows and not with the number of tasks times that of partitions.

    A later version shows that the batch numbers come from a checkpoint of another table or a new one.
    Going on would hide the batch's rows behind that version, so it is an error.
    """
    if path_exists(rows.sparkSession, f"{path}/{VERSION}={version + 1}"):
        raise ValueError(f"{path} has versions after {version}: resume it with its own checkpoint")
    together = rows.hint("rebalance", *[F.col(c) for c in partition_cols])
    together.write.mode("overwrite").partitionBy(*partition_cols).parquet(f"{path}/{VERSION}={version}")


def merge_into(
    batch: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    reduce: Callable[[DataFrame], DataFrame],
    version: int,
) -> DataFrame:
    """Merge ``batch`` into the table at ``path``, writing only the partitions it touches.

    Returns the merged rows of the touched partitions, read back from their new version.
    """
    spark = batch.sparkSession
    parts = list(partition_cols)
    combined = batch
    if version and path_exists(spark, path):
        touched = batch.select(*parts).distinct()
        existing = read_current(spark, path, parts, before=version)
        combined = existing.join(touched, parts, "left_semi").select(*batch.columns).unionByName(batch)
    write_version(reduce(combined), path, parts, version)
    merged = f"{path}/{VERSION}={version}"
    return spark.read.schema(batch.schema).parquet(merged)


def keep_first(keys: Sequence[str], order: str) -> Callable[[DataFrame], DataFrame]:
    """Reduce to the row with the smallest ``order`` per key (ties: any copy)."""

    def reduce(df: DataFrame) -> DataFrame:
        others = [c for c in df.columns if c not in keys]
        packed = F.min_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_row")
        return df.groupBy(*keys).agg(packed).select(*keys, *[F.col("_row")[c].alias(c) for c in others])

    return reduce


def keep_last(keys: Sequence[str], order: str) -> Callable[[DataFrame], DataFrame]:
    """Reduce to the row with the greatest ``order`` per key (ties: any copy)."""

    def reduce(df: DataFrame) -> DataFrame:
        others = [c for c in df.columns if c not in keys]
        packed = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_row")
        return df.groupBy(*keys).agg(packed).select(*keys, *[F.col("_row")[c].alias(c) for c in others])

    return reduce
