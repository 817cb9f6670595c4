"""Drift statistics between a baseline and a current sample.

All features are handled in one long table of (feature, side, value), so one
pass serves every feature.  The population stability index bins values on
the baseline's deciles; the KS statistic compares the two empirical
distribution functions from counts per distinct value, cumulated with the
range-partitioned running sum so no single task holds a feature's values;
the chi-square test works on counts per level.  Tail probabilities are
computed in Python on the aggregated rows only.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.ordering import with_global_running_sums
from basketry.functions.percentiles import exact_percentiles
from basketry.functions.stats import chi2_sf, kolmogorov_q

BASELINE = "baseline"
CURRENT = "current"
EPSILON = 1e-6
DECILES = [i / 10 for i in range(11)]


def _ks_tail(x: pd.Series) -> pd.Series:
    return x.map(lambda v: kolmogorov_q(float(v)) if v is not None and not math.isnan(v) else None)


def _chi2_tail(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi2_sf(float(s), int(d)) if pd.notna(s) and pd.notna(d) else None for s, d in zip(stat, dof)])


def _ks_pvalue(x: Column) -> Column:
    """Kolmogorov tail of an aggregated statistic (one row per feature)."""
    return F.pandas_udf(_ks_tail, "double")(x)


def _chi2_pvalue(stat: Column, dof: Column) -> Column:
    """Chi-square tail of an aggregated statistic (one row per feature)."""
    return F.pandas_udf(_chi2_tail, "double")(stat, dof)


def long_numeric(df: DataFrame, side: Column, features: list[str]) -> DataFrame:
    """(feature, side, value) rows of the numeric features, NULLs dropped."""
    stacked = df.select(
        side.alias("side"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])).alias("_kv"),
    ).select(F.col("_kv.feature").alias("feature"), "side", F.col("_kv.value").alias("value"))
    return stacked.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def long_categorical(df: DataFrame, side: Column, features: list[str]) -> DataFrame:
    """(feature, side, level) rows of the categorical features, NULLs dropped."""
    stacked = df.select(
        side.alias("side"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("level")) for f in features])).alias("_kv"),
    ).select(F.col("_kv.feature").alias("feature"), "side", F.col("_kv.level").alias("level"))
    return stacked.filter(F.col("level").isNotNull())


def side_counts(long: DataFrame) -> DataFrame:
    return long.groupBy("feature").agg(
        F.count_if(F.col("side") == BASELINE).alias("baseline_count"),
        F.count_if(F.col("side") == CURRENT).alias("current_count"),
    )


def psi(long: DataFrame) -> DataFrame:
    """Population stability index per feature (6 places); 0 for an empty side or under two edges."""
    deciles = exact_percentiles(long.filter(F.col("side") == BASELINE), "feature", "value", DECILES)
    edges = deciles.select("feature", F.array_distinct("percentiles").alias("_edges"))
    counts = side_counts(long)
    e = F.col("_edges")
    k = F.size(e) - 1
    last = F.element_at(e, -1)
    below = F.size(F.filter(e, lambda x: x <= F.col("value")))
    bin_idx = F.when((F.col("value") < F.element_at(e, 1)) | (F.col("value") > last), None).when(
        F.col("value") == last, k - 1
    ).otherwise(below - 1)
    binned = long.join(F.broadcast(edges), "feature").withColumn("_bin", bin_idx)
    per_bin = binned.filter(F.col("_bin").isNotNull()).groupBy("feature", "_bin").agg(
        F.count_if(F.col("side") == BASELINE).alias("_b"),
        F.count_if(F.col("side") == CURRENT).alias("_c"),
    )
    spine = edges.filter(F.size("_edges") >= 2).select(
        "feature", F.explode(F.sequence(F.lit(0), F.size("_edges") - 2)).alias("_bin"), (F.size("_edges") - 1).alias("_k")
    )
    full = spine.join(per_bin, ["feature", "_bin"], "left").join(counts, "feature")
    eps = F.lit(EPSILON)
    b = (F.coalesce(F.col("_b"), F.lit(0)) + eps) / (F.col("baseline_count") + eps * F.col("_k"))
    c = (F.coalesce(F.col("_c"), F.lit(0)) + eps) / (F.col("current_count") + eps * F.col("_k"))
    terms = full.groupBy("feature").agg(F.sum((c - b) * F.log(c / b)).alias("_psi"))
    out = counts.join(terms, "feature", "left")
    value = F.when(
        (F.col("baseline_count") == 0) | (F.col("current_count") == 0) | F.col("_psi").isNull(), F.lit(0.0)
    ).otherwise(F.round(F.col("_psi"), 6))
    return out.select("feature", "baseline_count", "current_count", value.alias("psi"))


def ks(long: DataFrame) -> DataFrame:
    """Two-sample KS statistic and asymptotic p-value per feature; (0, 1) for an empty side."""
    counts = side_counts(long)
    per_value = long.groupBy("feature", "value").agg(
        F.count_if(F.col("side") == BASELINE).alias("_b"),
        F.count_if(F.col("side") == CURRENT).alias("_c"),
    )
    running = with_global_running_sums(
        per_value, [F.col("feature").asc(), F.col("value").asc()], ["_b", "_c"], ["_cb", "_cc"]
    )
    # Cumulative counts restart per feature: subtract the totals of the features sorted before it.
    w = Window.orderBy("feature").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "feature", "baseline_count", "current_count",
        F.coalesce(F.sum("baseline_count").over(w), F.lit(0)).alias("_ob"),
        F.coalesce(F.sum("current_count").over(w), F.lit(0)).alias("_oc"),
    )
    j = running.join(F.broadcast(offsets), "feature")
    gap = F.abs(
        (F.col("_cb") - F.col("_ob")) / F.col("baseline_count") - (F.col("_cc") - F.col("_oc")) / F.col("current_count")
    )
    stat = j.groupBy("feature").agg(F.max(gap).alias("_d"))
    out = counts.join(stat, "feature", "left")
    empty = (F.col("baseline_count") == 0) | (F.col("current_count") == 0)
    m = F.col("baseline_count") * F.col("current_count") / (F.col("baseline_count") + F.col("current_count"))
    d = F.when(empty, F.lit(0.0)).otherwise(F.col("_d"))
    with_d = out.withColumn("statistic", d).withColumn("_x", F.when(~empty, F.sqrt(m) * d))
    return with_d.select(
        "feature", "statistic", F.when(empty, F.lit(1.0)).otherwise(_ks_pvalue(F.col("_x"))).alias("p_value")
    )


def chi2(long_cat: DataFrame, yates_at_two: bool = True) -> DataFrame:
    """Pearson chi-square of side x level counts per feature; no row for an empty side or one level."""
    cells = long_cat.groupBy("feature", "level").agg(
        F.count_if(F.col("side") == BASELINE).alias("_b"), F.count_if(F.col("side") == CURRENT).alias("_c")
    )
    totals = cells.groupBy("feature").agg(
        F.sum("_b").alias("_nb"), F.sum("_c").alias("_nc"), F.count(F.lit(1)).alias("_k")
    )
    j = cells.join(totals, "feature")
    n = F.col("_nb") + F.col("_nc")
    col_total = F.col("_b") + F.col("_c")
    eb = F.col("_nb") * col_total / n
    ec = F.col("_nc") * col_total / n

    def term(o: Column, e: Column) -> Column:
        diff = F.abs(o - e)
        if yates_at_two:
            diff = F.when(F.col("_k") == 2, F.greatest(diff - 0.5, F.lit(0.0))).otherwise(diff)
        return diff * diff / e

    stat = j.groupBy("feature", "_k", "_nb", "_nc").agg(F.sum(term(F.col("_b"), eb) + term(F.col("_c"), ec)).alias("statistic"))
    kept = stat.filter((F.col("_nb") > 0) & (F.col("_nc") > 0) & (F.col("_k") >= 2))
    return kept.select(
        "feature", "statistic", (F.col("_k") - 1).cast("int").alias("dof"),
        _chi2_pvalue(F.col("statistic"), F.col("_k") - 1).alias("p_value"),
    )


def moments(long: DataFrame) -> DataFrame:
    return long.groupBy("feature").agg(
        F.avg(F.when(F.col("side") == BASELINE, F.col("value"))).alias("baseline_mean"),
        F.avg(F.when(F.col("side") == CURRENT, F.col("value"))).alias("current_mean"),
        F.stddev_samp(F.when(F.col("side") == BASELINE, F.col("value"))).alias("baseline_std"),
        F.stddev_samp(F.when(F.col("side") == CURRENT, F.col("value"))).alias("current_std"),
    )


def numeric_drift(long: DataFrame, p_threshold: float = 0.05, psi_threshold: float = 0.25) -> DataFrame:
    """PSI, KS and moments per numeric feature with the drift rule."""
    j = psi(long).join(ks(long), "feature").join(moments(long), "feature")
    return j.select(
        "feature",
        F.lit("numeric").alias("feature_type"),
        F.greatest("statistic", "psi").alias("drift_score"),
        "statistic",
        "p_value",
        "psi",
        ((F.col("p_value") < p_threshold) | (F.col("psi") >= psi_threshold)).alias("drift_detected"),
        "baseline_mean", "current_mean", "baseline_std", "current_std",
    )


def categorical_drift(long_cat: DataFrame, p_threshold: float = 0.05) -> DataFrame:
    c = chi2(long_cat)
    none = F.lit(None).cast("double")
    return c.select(
        "feature", F.lit("categorical").alias("feature_type"), F.col("statistic").alias("drift_score"),
        "statistic", "p_value", none.alias("psi"), (F.col("p_value") < p_threshold).alias("drift_detected"),
        none.alias("baseline_mean"), none.alias("current_mean"), none.alias("baseline_std"), none.alias("current_std"),
    )


def profile(matrix: DataFrame, name: str, key: str, top_k: int = 50) -> DataFrame:
    """Drift baseline of every non-key column: moments and nulls for numbers, top values for others."""
    numeric_types = ("int", "bigint", "double", "float", "smallint", "tinyint", "decimal")
    cols = [(f.name, f.dataType.simpleString()) for f in matrix.schema.fields if f.name != key]
    numeric = [c for c, t in cols if t.startswith(numeric_types)]
    other = [c for c, t in cols if c not in numeric]
    frames = []
    if numeric:
        longn = matrix.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in numeric])).alias("_kv")
        ).select("_kv.*")
        frames.append(longn.groupBy("column_name").agg(
            F.lit("numeric").alias("column_kind"),
            F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max"),
            F.count_if(F.col("v").isNull()).cast("long").alias("null_count"),
            F.lit(None).cast("array<struct<value:string,count:bigint>>").alias("top_values"),
        ))
    if other:
        longo = matrix.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in other])).alias("_kv")
        ).select("_kv.*")
        nulls = longo.groupBy("column_name").agg(F.count_if(F.col("v").isNull()).cast("long").alias("null_count"))
        counts = longo.filter(F.col("v").isNotNull()).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("_n"))
        # Distinct values of one column, ranked within that column only.
        w = Window.partitionBy("column_name").orderBy(F.col("_n").desc(), F.col("v").asc())
        top = (
            counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top_k)
            .groupBy("column_name")
            .agg(F.array_sort(F.collect_list(F.struct("_r", F.struct(F.col("v").alias("value"), F.col("_n").cast("long").alias("count")).alias("_e")))).alias("_t"))
            .select("column_name", F.transform("_t", lambda s: s["_e"]).alias("top_values"))
        )
        none = F.lit(None).cast("double")
        frames.append(nulls.join(top, "column_name", "left").select(
            "column_name", F.lit("other").alias("column_kind"), none.alias("mean"), none.alias("std"),
            none.alias("min"), none.alias("max"), "null_count",
            F.coalesce(F.col("top_values"), F.array().cast("array<struct<value:string,count:bigint>>")).alias("top_values"),
        ))
    out = frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])
    return out.select(F.lit(name).alias("matrix_name"), "column_name", "column_kind", "mean", "std", "min", "max",
                      "null_count", "top_values")
