"""Exact percentiles of large columns.

The built-in exact percentile keeps every distinct value of a group in one task.
Here a sketch of each group first gives narrow brackets around the wanted places.
They cut the values into ranges; counting each range tells exactly which of them
hold the wanted places and how far in, and only those few values are put in order.
A poor sketch would make the ranges larger, never the result wrong.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.sources.lake import cut_lineage

#: A bracket holds about four times this share of a group's rows.
STEP = 1e-4


def exact_percentiles(df: DataFrame, key: str, value: str, shares: Sequence[float], name: str = "percentiles") -> DataFrame:
    """Percentiles of ``value`` per ``key``, interpolated between neighbours: (key, count, array of doubles).

    NULL values don't count, and a key without any other has no row; NaN is the
    largest value, as in any order of doubles. Meant for few keys, such as the
    columns of a table in long form: brackets of all keys go to every task.
    """
    rows = df.select(F.col(key).alias("_key"), F.col(value).cast("double").alias("_value")).where("_value IS NOT NULL")
    around = sorted({min(max(share + side * 2 * STEP, 0.0), 1.0) for share in shares for side in (-1, 1)})
    groups = rows.groupBy(F.col("_key").alias("_of")).agg(
        F.count(F.lit(1)).alias("_count"), F.percentile_approx("_value", around, round(1 / STEP)).alias("_edges")
    )
    groups = cut_lineage(groups)
    counts = (
        rows.join(F.broadcast(groups), F.col("_key").eqNullSafe(F.col("_of")))
        .withColumn("_range", F.size(F.filter("_edges", lambda x: x <= F.col("_value"))))
        .groupBy("_key", "_range", "_value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )

    # Places count from 0; a share falls between two neighbouring ones.
    places = F.col("_count") - 1
    wanted = F.array_distinct(F.array(*[side(places * share).cast("long") for share in shares for side in (F.floor, F.ceil)]))
    earlier = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        counts.groupBy("_key", "_range").agg(F.sum("_n").alias("_held"))
        .withColumn("_before", F.coalesce(F.sum("_held").over(earlier), F.lit(0)))
        .join(F.broadcast(groups), F.col("_key").eqNullSafe(F.col("_of")))
        .withColumn("_inside", F.filter(wanted, lambda x: (x >= F.col("_before")) & (x < F.col("_before") + F.col("_held"))))
        .where(F.size("_inside") > 0)
        .select("_of", F.col("_range").alias("_in"), "_before", "_inside")
    )
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy("_of", "_in").orderBy("_value"))
    found = (
        counts.join(F.broadcast(ranges), F.col("_key").eqNullSafe(F.col("_of")) & (F.col("_range") == F.col("_in")))
        .withColumn("_upto", upto)
        .select("_of", "_value", F.explode(F.filter("_inside", lambda x: (x >= F.col("_upto") - F.col("_n")) & (x < F.col("_upto")))).alias("_place"))
        .groupBy("_of")
        .agg(F.map_from_entries(F.collect_list(F.struct("_place", "_value"))).alias("_at"))
        .withColumnRenamed("_of", "_key")
    )

    def between(share: float) -> Column:
        place = places * share
        low, high = (F.col("_at")[side(place).cast("long")] for side in (F.floor, F.ceil))
        return F.when(low == high, low).otherwise((F.ceil(place) - place) * low + (place - F.floor(place)) * high)

    return groups.join(found, F.col("_key").eqNullSafe(F.col("_of"))).select(
        F.col("_of").alias(key), F.col("_count").alias("count"), F.array(*[between(share) for share in shares]).alias(name)
    )
