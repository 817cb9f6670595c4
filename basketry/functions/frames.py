"""Small DataFrame combinators shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame to every row of ``df``.

    The single row is broadcast and matched on a constant key, so the plan is
    a broadcast hash join that never multiplies rows.
    """
    key = "_scalar_key"
    return (
        df.withColumn(key, F.lit(0))
        .join(F.broadcast(one_row.withColumn(key, F.lit(0))), key)
        .drop(key)
    )


def attach_scalars_left(df: DataFrame, maybe_row: DataFrame) -> DataFrame:
    """Like :func:`attach_scalars` but keeps ``df`` rows when ``maybe_row`` is empty."""
    key = "_scalar_key"
    return (
        df.withColumn(key, F.lit(0))
        .join(F.broadcast(maybe_row.withColumn(key, F.lit(0))), key, "left")
        .drop(key)
    )


def most_frequent(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The most frequent value of each text column per key, the first in order among equals; NULLs don't count.

    Values are counted within the tasks that read them, so neither the rows nor the key's counts are ever sorted as a whole.
    """
    counted = df.groupBy(key, *columns).agg(F.count(F.lit(1)).alias("_n"))
    values = (
        counted.select(key, "_n", F.posexplode(F.array(*columns)).alias("_column", "_value"))
        .where("_value IS NOT NULL")
        .groupBy(key, "_column", "_value").agg(F.sum("_n").alias("_n"))
    )
    best = F.struct(-F.col("_n"), F.col("_value"))
    return values.groupBy(key).agg(
        *[F.min_by("_value", F.when(F.col("_column") == i, best)).alias(c) for i, c in enumerate(columns)]
    )


def first_per_key(df: DataFrame, keys: list[str], newest: str) -> DataFrame:
    """Keep the row with the greatest ``newest`` per key (rows equal there are copies).

    Uses an aggregate with ``max_by`` so that every key is reduced map-side
    before the shuffle, which keeps a hot key from landing whole in one task.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, F.col(newest)).alias("_row"))
        .select(*keys, *[F.col("_row")[c].alias(c) for c in others])
    )
