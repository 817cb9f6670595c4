"""Median imputation and z-scoring with population standard deviation.

Statistics are computed for all columns together (exact medians, then moments
of the imputed values) and applied as column expressions, so scaling is a
projection that stays in whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.percentiles import exact_percentiles


def fit_scaling(df: DataFrame, columns: Sequence[str], zero_fill: Sequence[str] = ()) -> DataFrame:
    """One row per column: median (imputation value), mean and population std after imputation."""
    base = df.select(*[
        (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if c in zero_fill else F.col(c).cast("double")).alias(c)
        for c in columns
    ])
    cells = base.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])))
    medians = dict.fromkeys(columns)
    for r in exact_percentiles(cells, "column", "value", [0.5]).collect():
        medians[r.column] = r.percentiles[0]
    filled = base.select(*[F.coalesce(F.col(c), F.lit(medians[c] if medians[c] is not None else 0.0)).alias(c) for c in columns])
    moments = filled.agg(*[F.avg(c).alias(f"m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"s_{c}") for c in columns])
    m = moments.collect()[0].asDict()
    rows = [
        (c, float(medians[c]) if medians[c] is not None else 0.0, float(m[f"m_{c}"] or 0.0), float(m[f"s_{c}"] or 0.0))
        for c in columns
    ]
    return df.sparkSession.createDataFrame(rows, "column_name string, median double, mean double, std double")


def apply_scaling(df: DataFrame, scaling: DataFrame, zero_fill: Sequence[str] = (), prefix: str = "z_") -> DataFrame:
    """Add ``z_<col>`` = (imputed value - mean) / std, 0 where std is 0."""
    out = df
    for r in scaling.collect():
        c = r.column_name
        raw = F.col(c).cast("double")
        if c in zero_fill:
            raw = F.coalesce(raw, F.lit(0.0))
        filled = F.coalesce(raw, F.lit(r.median))
        z = (filled - F.lit(r.mean)) / F.lit(r.std) if r.std > 0 else F.lit(0.0)
        out = out.withColumn(prefix + c, z)
    return out
