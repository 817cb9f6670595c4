"""Distributed ordering helpers.

A window without ``partitionBy`` runs in a single task, and a window
partitioned by a hot key puts all of that key's rows in one task.  These
helpers give exact results without either:

* ``with_global_rank`` / ``with_global_running_sum`` range-partition the rows
  with a global sort, materialise them once, and add per-partition offsets
  computed from a table with one row per partition.
* ``with_previous_in_order`` finds each row's predecessor within a key in a
  given order by splitting every key into contiguous chunks, so a hot key is
  spread over many tasks; the first row of a chunk takes the last row of the
  key's previous chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.sources.lake import cut_lineage

_POS_BITS = 33


def _sorted_with_position(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    ordered = df.orderBy(*order).withColumn("_ord_rid", F.monotonically_increasing_id())
    ordered = cut_lineage(ordered)
    return ordered.withColumn("_ord_part", F.shiftright("_ord_rid", _POS_BITS)).withColumn(
        "_ord_pos", F.col("_ord_rid").bitwiseAND((1 << _POS_BITS) - 1)
    )


def _partition_offsets(ordered: DataFrame, value: Column | None) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_ord_n")]
    if value is not None:
        aggs.append(F.sum(value).alias("_ord_s"))
    sizes = ordered.groupBy("_ord_part").agg(*aggs)
    # One row per range partition: the running offsets are a tiny window.
    before = Window.orderBy("_ord_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_ord_n_before", F.coalesce(F.sum("_ord_n").over(before), F.lit(0)))
    if value is not None:
        sizes = sizes.withColumn("_ord_s_before", F.sum("_ord_s").over(before))
    return sizes


def with_global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based row number over the whole table in ``order``.

    ``order`` must be a total order (end it with a unique key) for the result
    to be deterministic.
    """
    ordered = _sorted_with_position(df, order)
    offsets = _partition_offsets(ordered, None).select("_ord_part", "_ord_n_before")
    out = ordered.join(F.broadcast(offsets), "_ord_part").withColumn(
        name, (F.col("_ord_n_before") + F.col("_ord_pos") + 1).cast("long")
    )
    return out.drop("_ord_rid", "_ord_part", "_ord_pos", "_ord_n_before")


def with_global_running_sum(
    df: DataFrame, order: Sequence[Column], value: str, name: str = "running_sum"
) -> DataFrame:
    """Add the running sum of ``value`` over the whole table in ``order``, own row included."""
    ordered = _sorted_with_position(df, order)
    offsets = _partition_offsets(ordered, F.col(value)).select("_ord_part", "_ord_s_before")
    within = Window.partitionBy("_ord_part").orderBy("_ord_pos").rowsBetween(Window.unboundedPreceding, 0)
    out = (
        ordered.join(F.broadcast(offsets), "_ord_part")
        .withColumn("_ord_s_within", F.sum(value).over(within))
        .withColumn(name, F.coalesce(F.col("_ord_s_before"), F.lit(0)) + F.col("_ord_s_within"))
    )
    return out.drop("_ord_rid", "_ord_part", "_ord_pos", "_ord_s_before", "_ord_s_within")


def with_global_running_sums(
    df: DataFrame, order: Sequence[Column], values: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Running sums of several columns over the whole table in ``order``, own row included."""
    ordered = _sorted_with_position(df, order)
    aggs = [F.count(F.lit(1)).alias("_ord_n")] + [F.sum(v).alias(f"_ord_s{i}") for i, v in enumerate(values)]
    sizes = ordered.groupBy("_ord_part").agg(*aggs)
    # One row per range partition: the running offsets are a tiny window.
    before = Window.orderBy("_ord_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_ord_part", *[F.coalesce(F.sum(f"_ord_s{i}").over(before), F.lit(0)).alias(f"_ord_b{i}") for i in range(len(values))]
    )
    within = Window.partitionBy("_ord_part").orderBy("_ord_pos").rowsBetween(Window.unboundedPreceding, 0)
    out = ordered.join(F.broadcast(offsets), "_ord_part")
    for i, (v, name) in enumerate(zip(values, names)):
        out = out.withColumn(name, F.col(f"_ord_b{i}") + F.sum(v).over(within))
    return out.drop("_ord_rid", "_ord_part", "_ord_pos", *[f"_ord_b{i}" for i in range(len(values))])


def with_previous_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<v>`` columns: the values of the preceding row of the same key.

    ``chunk`` must be monotone in ``order`` within a key (for example the hour
    of the first order column), so that chunks are contiguous runs.
    """
    keys = list(keys)
    order_cols = [F.col(c) for c in order]
    chunked = df.withColumn("_chunk", chunk)
    w_in = Window.partitionBy(*keys, "_chunk").orderBy(*order_cols)
    for v in values:
        chunked = chunked.withColumn(prefix + v, F.lag(v).over(w_in))
    chunked = chunked.withColumn("_first", F.row_number().over(w_in) == 1)

    last = chunked.groupBy(*keys, "_chunk").agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*order_cols)).alias("_last")
    )
    w_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    carry = last.withColumn("_carry", F.lag("_last").over(w_chunk)).select(*keys, "_chunk", "_carry")

    joined = chunked.join(carry, [*keys, "_chunk"], "left")
    for v in values:
        joined = joined.withColumn(
            prefix + v,
            F.when(F.col("_first"), F.col("_carry")[v]).otherwise(F.col(prefix + v)),
        )
    return joined.drop("_chunk", "_first", "_carry")
