"""Reporting tables over model outputs: forecast profiles, customer mix, correlations,
distributions, scorecards and per-run summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.frames import attach_scalars
from basketry.functions.percentiles import exact_percentiles
from basketry.sources.lake import cut_lineage

RISK_BANDS = ["High", "Medium", "Low"]


def forecast_profile(forecasts: DataFrame) -> DataFrame:
    """Mean, peak and its week, mean band width and the largest weekly move per SKU."""
    # Eight forecast weeks per SKU: the change window is bounded.
    w = Window.partitionBy("stock_code").orderBy("forecast_week")
    moves = forecasts.withColumn(
        "_move", F.coalesce(F.col("forecast_units") - F.lag("forecast_units").over(w), F.lit(0.0))
    )
    day = F.unix_date("forecast_week")
    return moves.groupBy("stock_code").agg(
        F.avg("forecast_units").alias("mean_forecast"),
        F.max("forecast_units").alias("peak_forecast"),
        F.max_by("forecast_week", F.struct(F.col("forecast_units"), -day)).alias("peak_week"),
        F.avg(F.col("upper_bound") - F.col("lower_bound")).alias("mean_band_width"),
        F.max_by("_move", F.struct(F.abs("_move"), -day)).alias("largest_move"),
    )


def customer_mix(segments: DataFrame, scores: DataFrame, matrix: DataFrame) -> DataFrame:
    """Customers per segment and per risk band, the high-risk share and the top spender."""
    spark = segments.sparkSession
    seg = segments.groupBy(F.col("segment_name").alias("value")).agg(F.count(F.lit(1)).alias("customers")).withColumn(
        "dimension", F.lit("segment")
    )
    bands = spark.createDataFrame([(b,) for b in RISK_BANDS], "value string")
    counted = scores.groupBy(F.col("risk_band").alias("value")).agg(F.count(F.lit(1)).alias("customers"))
    band = bands.join(counted, "value", "left").select(
        "value", F.coalesce(F.col("customers"), F.lit(0)).alias("customers"), F.lit("risk_band").alias("dimension")
    )
    share = scores.agg((F.count_if(F.col("risk_band") == "High") / F.count(F.lit(1))).alias("high_risk_share"))
    top = matrix.agg(F.min_by("customer_id", F.struct(-F.col("monetary"), F.col("customer_id"))).alias("top_spender"))
    rows = seg.unionByName(band)
    return attach_scalars(attach_scalars(rows, share), top).select(
        "dimension", "value", F.col("customers").cast("long").alias("customers"), "high_risk_share", "top_spender"
    )


def feature_correlation(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson correlation of every ordered pair (diagonal included); undefined is 0."""
    aggs = []
    for a in features:
        for b in features:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            both = x.isNotNull() & y.isNotNull()
            xs, ys = F.when(both, x), F.when(both, y)
            aggs += [
                F.regr_sxy(ys, xs).alias(f"sxy__{a}__{b}"),
                F.regr_sxx(ys, xs).alias(f"sxx__{a}__{b}"),
                F.regr_syy(ys, xs).alias(f"syy__{a}__{b}"),
                F.regr_count(ys, xs).alias(f"n__{a}__{b}"),
            ]
    one = matrix.agg(*aggs)
    pairs = []
    for a in features:
        for b in features:
            sxy, sxx, syy, n = (F.col(f"{p}__{a}__{b}") for p in ("sxy", "sxx", "syy", "n"))
            r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy)).otherwise(F.lit(0.0))
            pairs.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), r.alias("correlation")))
    return one.select(F.inline(F.array(*pairs)))


def feature_distribution(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Box-plot statistics per feature with linear-interpolation quartiles and 1.5 IQR whiskers."""
    longf = matrix.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in features])).alias("_kv")
    ).select("_kv.*")
    spark = matrix.sparkSession
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    valued = longf.filter(F.col("v").isNotNull())
    names_of = ("min", "q1", "median", "q3", "max")
    quart = cut_lineage(
        exact_percentiles(valued, "feature", "v", [0.0, 0.25, 0.5, 0.75, 1.0]).select(
            "feature", F.col("count").alias("n"), *[F.col("percentiles")[i].alias(name) for i, name in enumerate(names_of)]
        )
    )
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    whiskers = valued.join(F.broadcast(quart), "feature").groupBy("feature").agg(
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < lo_fence) | (F.col("v") > hi_fence)).alias("outliers"),
    )
    out = names.join(quart, "feature", "left").join(whiskers, "feature", "left")
    return out.select(
        "feature", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "min", "q1", "median", "q3", "max",
        "lower_whisker", "upper_whisker", F.col("outliers").cast("long").alias("outliers"),
    )


def summary_row(model: str, subjects: DataFrame, metrics: dict) -> DataFrame:
    """One summary row: model name, subjects scored and a map of headline metrics."""
    agg = subjects.agg(*[expr.cast("double").alias(name) for name, expr in metrics.items()], F.count(F.lit(1)).alias("_n"))
    return agg.select(
        F.lit(model).alias("model"),
        F.col("_n").cast("long").alias("subjects"),
        F.create_map(*[x for name in metrics for x in (F.lit(name), F.col(name))]).alias("metrics"),
    )
