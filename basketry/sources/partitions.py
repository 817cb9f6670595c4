"""Replacing and merging the partitions of written tables, safe against a stop at any point.

New content is written whole beside the table before anything is replaced. If a
run stops during the replacement itself, the next one repeats it from there.
Nothing else may write to the same partitions meanwhile.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.lake import folders_in, leave_mark, path_exists, remove_made
from basketry.sources.readers import few_partitions_per_task, sink_partitioned

TARGET_BYTES = 128 << 20
ROWS_PER_FILE = 5_000_000


def _same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def _put_in_place(spark: SparkSession, staged: str, path: str, columns: Sequence[str]) -> None:
    """Replace partitions by the staged ones, each in its number of files of about equal size."""
    rows, files = spark.read.parquet(f"{staged}/rows"), spark.read.parquet(f"{staged}/files")
    # ``files`` has one row per partition of the table. Small ones share a task, each with files of its own.
    numbered = rows.join(F.broadcast(files), _same(rows, files, columns)).select(
        *[rows[c] for c in rows.columns], F.pmod(F.xxhash64(F.monotonically_increasing_id()), "files").alias("_file")
    )
    with few_partitions_per_task(spark):
        sink_partitioned(numbered.repartition(*columns, "_file").drop("_file"), path, columns)
    leave_mark(spark, f"{staged}/replaced")


def finish_replacements(spark: SparkSession, path: str, columns: Sequence[str]) -> int:
    """Repeat replacements that were staged but cut short; returns how many there were."""
    open_ = [
        staged for staged in folders_in(spark, f"{path}-staged")
        if path_exists(spark, f"{staged}/complete") and not path_exists(spark, f"{staged}/replaced")
    ]
    for staged in open_:
        _put_in_place(spark, staged, path, columns)
    return len(open_)


def stage(df: DataFrame, path: str, columns: Sequence[str], files: DataFrame | None = None) -> str:
    """Write what is to replace the partitions of ``path`` that ``df`` has; returns its folder."""
    spark = df.sparkSession
    staged = f"{path}-staged/{uuid.uuid4().hex}"
    # Partition columns are kept in the files, so that their types survive.
    df.write.parquet(f"{staged}/rows")
    if files is None:
        counts = spark.read.parquet(f"{staged}/rows").groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
        files = counts.select(*columns, F.ceil(F.col("_n") / ROWS_PER_FILE).alias("files"))
    files.write.parquet(f"{staged}/files")
    leave_mark(spark, f"{staged}/complete")
    return staged


def replace_partitions(df: DataFrame, path: str, columns: Sequence[str], files: DataFrame | None = None) -> None:
    """Replace the partitions of the table at ``path`` that ``df`` has rows for; others stay.

    ``files`` has the number of files for each partition; by default it follows the number of rows.
    """
    spark = df.sparkSession
    finish_replacements(spark, path, columns)
    staged = stage(df, path, columns, files)
    _put_in_place(spark, staged, path, columns)
    remove_made(spark, staged)


def partition_files(table: DataFrame, columns: Sequence[str], target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rows, files, bytes, and files under half the target size, per partition. Reads file footers only."""
    files = table.groupBy(*columns, "_metadata.file_path", "_metadata.file_size").agg(F.count(F.lit(1)).alias("_n"))
    return files.groupBy(*columns).agg(
        F.sum("_n").alias("row_count"),
        F.count(F.lit(1)).alias("files"),
        F.sum("file_size").alias("bytes"),
        F.count(F.when(F.col("file_size") < target_bytes / 2, 1)).alias("small"),
    )


def compact(spark: SparkSession, path: str, columns: Sequence[str], target_bytes: int = TARGET_BYTES) -> int:
    """Merge the files of each partition that has more than one under half the target size; returns how many partitions."""
    finish_replacements(spark, path, columns)
    table = spark.read.parquet(path)
    crowded = partition_files(table, columns, target_bytes).where("small > 1").select(
        *columns, F.greatest(F.floor(F.col("bytes") / target_bytes), F.lit(1)).alias("files")
    ).collect()
    if not crowded:
        return 0
    # Partitions are named in the filter, so that the scan skips all others.
    wanted = reduce(lambda a, b: a | b, [reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(row[c])) for c in columns]) for row in crowded])
    schema = ", ".join(f"{c} {table.schema[c].dataType.simpleString()}" for c in columns)
    replace_partitions(table.where(wanted), path, columns, spark.createDataFrame(crowded, f"{schema}, files long"))
    return len(crowded)
