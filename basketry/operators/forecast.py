"""Weekly demand history, lag features and per-SKU forecasts.

Line volume is reduced to one row per SKU and week before any per-SKU work,
so a SKU's group is bounded by its number of weeks however many lines it
has.  The seasonal naive forecast runs recursively inside the JVM as an
``aggregate`` over the forecast steps; the ridge models of hundreds of SKUs
are solved and stepped forward together in numpy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import monday_week
from basketry.sources.lake import cut_lineage

HORIZON = 8
FEATURES = ["lag_1", "lag_2", "lag_4", "lag_8", "roll_mean_4", "roll_std_4", "roll_mean_12", "month_sin", "month_cos"]


def weekly_history(lines: DataFrame) -> DataFrame:
    """Positive units and mean price per SKU and Monday week, gap-filled from first to last week."""
    pos = lines.filter(F.col("stock_code").isNotNull() & (F.col("quantity") > 0))
    weekly = pos.groupBy("stock_code", monday_week("invoice_date").alias("week_start")).agg(
        F.sum("quantity").cast("long").alias("_units"),
        F.avg("unit_price_gbp").alias("_price"),
        F.mode("category", True).alias("_wcat"),
        F.mode("brand", True).alias("_wbrand"),
    )
    per_sku = weekly.groupBy("stock_code").agg(
        F.min("week_start").alias("_first"),
        F.max("week_start").alias("_last"),
        F.mode("_wcat", True).alias("category"),
        F.mode("_wbrand", True).alias("brand"),
    )
    spine = per_sku.select(
        "stock_code", "category", "brand",
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 7 DAYS"))).alias("week_start"),
    )
    filled = spine.join(weekly.select("stock_code", "week_start", "_units", "_price"), ["stock_code", "week_start"], "left")
    carry = Window.partitionBy("stock_code").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    price = F.when(F.col("_units").isNotNull(), F.col("_price")).otherwise(F.last("_price", ignorenulls=True).over(carry))
    return filled.select(
        "stock_code",
        "week_start",
        F.coalesce(F.col("_units"), F.lit(0)).cast("long").alias("units"),
        price.alias("avg_price"),
        "category",
        "brand",
    )


def month_encoding(week: Column) -> tuple[Column, Column]:
    m = F.month(week)
    return F.sin(F.lit(2 * math.pi) * m / 12), F.cos(F.lit(2 * math.pi) * m / 12)


def lag_features(history: DataFrame) -> DataFrame:
    """Lags 1, 2, 4 and 8, prior 4-week mean and spread, prior 12-week mean, month encodings."""
    w = Window.partitionBy("stock_code").orderBy("week_start")
    prior4 = w.rowsBetween(-4, -1)
    prior12 = w.rowsBetween(-12, -1)
    sin, cos = month_encoding(F.col("week_start"))
    return history.select(
        "stock_code",
        "week_start",
        "units",
        *[F.lag("units", k).over(w).alias(f"lag_{k}") for k in (1, 2, 4, 8)],
        F.avg("units").over(prior4).alias("roll_mean_4"),
        F.stddev_samp("units").over(prior4).alias("roll_std_4"),
        F.avg("units").over(prior12).alias("roll_mean_12"),
        sin.alias("month_sin"),
        cos.alias("month_cos"),
    )


def _history_state(history: DataFrame) -> DataFrame:
    """Per SKU: the last week, the last 8 values, and sums and counts per month of year."""
    packed = history.groupBy("stock_code").agg(
        F.sort_array(F.collect_list(F.struct("week_start", F.col("units").cast("double").alias("u")))).alias("_h")
    )
    h = F.col("_h")
    n = F.size(h)
    values = F.transform(h, lambda x: x["u"])
    months = F.sequence(F.lit(1), F.lit(12))
    return packed.select(
        "stock_code",
        F.element_at(h, -1)["week_start"].alias("_last_week"),
        F.slice(values, F.greatest(n - 7, F.lit(1)), 8).alias("_l8"),
        F.transform(months, lambda m: F.aggregate(
            F.filter(h, lambda x: F.month(x["week_start"]) == m), F.lit(0.0), lambda a, x: a + x["u"])).alias("_ms"),
        F.transform(months, lambda m: F.size(F.filter(h, lambda x: F.month(x["week_start"]) == m)).cast("long")).alias("_mc"),
        F.aggregate(values, F.lit(0.0), lambda a, x: a + x).alias("_ts"),
        n.cast("long").alias("_tc"),
    )


def seasonal_naive_forecast(history: DataFrame, horizon: int = HORIZON, window: int = 8) -> DataFrame:
    """Recursive seasonal naive forecast per SKU: mean of the last 8 values x same-month factor.

    Every step appends its unrounded value to the history before the next
    step, which the ``aggregate`` state carries as the last values and the
    month-of-year sums and counts.
    """
    state = _history_state(history)
    init = F.struct(
        F.col("_l8").alias("l8"), F.col("_ms").alias("ms"), F.col("_mc").alias("mc"),
        F.col("_ts").alias("ts"), F.col("_tc").alias("tc"),
        F.array().cast("array<struct<step:int,forecast_week:date,value:double>>").alias("out"),
    )

    def step(acc: Column, s: Column) -> Column:
        week = F.date_add(F.col("_last_week"), s * 7)
        m = F.month(week)
        l8 = acc["l8"]
        base = F.aggregate(l8, F.lit(0.0), lambda a, x: a + x) / F.size(l8)
        overall = acc["ts"] / acc["tc"]
        cnt = F.element_at(acc["mc"], m)
        factor = F.when((cnt > 0) & (overall > 0), (F.element_at(acc["ms"], m) / cnt) / overall).otherwise(F.lit(1.0))
        v = F.greatest(F.lit(0.0), base * factor)
        grown = F.concat(l8, F.array(v))
        return F.struct(
            F.slice(grown, F.greatest(F.size(grown) - (window - 1), F.lit(1)), window).alias("l8"),
            F.transform(acc["ms"], lambda x, i: F.when(i == m - 1, x + v).otherwise(x)).alias("ms"),
            F.transform(acc["mc"], lambda x, i: F.when(i == m - 1, x + 1).otherwise(x)).alias("mc"),
            (acc["ts"] + v).alias("ts"),
            (acc["tc"] + 1).alias("tc"),
            F.concat(acc["out"], F.array(F.struct(s.cast("int").alias("step"), week.alias("forecast_week"), v.alias("value")))).alias("out"),
        )

    run = state.select("stock_code", F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step)["out"].alias("_out"))
    return run.select("stock_code", F.inline("_out")).select(
        "stock_code", "step", "forecast_week", F.col("value").alias("_value"),
        F.round("value", 2).alias("forecast_units"),
    )


def backtest_mape(history: DataFrame, weeks: int = 4, window: int = 8, min_rows: int = 5) -> DataFrame:
    """One-step-ahead seasonal naive backtest of each SKU's last ``weeks`` rows, scored by MAPE."""
    w = Window.partitionBy("stock_code").orderBy("week_start")
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    m = F.month("week_start")
    wm = Window.partitionBy("stock_code", m).orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    feats = history.select(
        "stock_code", "week_start", F.col("units").cast("double").alias("_a"),
        F.avg("units").over(w.rowsBetween(-window, -1)).alias("_base"),
        F.avg("units").over(prior).alias("_overall"),
        F.avg("units").over(wm).alias("_month"),
        F.row_number().over(Window.partitionBy("stock_code").orderBy(F.col("week_start").desc())).alias("_back"),
        F.count(F.lit(1)).over(Window.partitionBy("stock_code")).alias("_n"),
    )
    factor = F.when(F.col("_month").isNotNull() & (F.col("_overall") > 0), F.col("_month") / F.col("_overall")).otherwise(F.lit(1.0))
    pred = F.greatest(F.lit(0.0), F.col("_base") * factor)
    tested = feats.filter((F.col("_n") >= min_rows) & (F.col("_back") <= weeks)).withColumn("_p", pred)
    err = F.when(F.col("_a") != 0, F.abs(F.col("_a") - F.col("_p")) / F.col("_a"))
    return tested.groupBy("stock_code").agg(
        F.lit(weeks).cast("int").alias("backtest_weeks"), F.coalesce(F.avg(err), F.lit(0.0)).alias("mape")
    )


def band_width(history: DataFrame, last: int = 12) -> DataFrame:
    """max(population std of the last ``last`` weekly units, 1) per SKU."""
    w = Window.partitionBy("stock_code").orderBy(F.col("week_start").desc())
    recent = history.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= last)
    return recent.groupBy("stock_code").agg(
        F.greatest(F.coalesce(F.stddev_pop("units"), F.lit(0.0)), F.lit(1.0)).alias("_band")
    )


# -- ridge per SKU ------------------------------------------------------------

#: Weeks before the first one with all lag features, and last weeks that a model is validated on.
DROP_FIRST, HOLDOUT = 8, 4
#: SKUs whose models are solved together.
TOGETHER = 500

FITTED_SCHEMA = (
    "stock_code string, last_week date, history_weeks int, validation_mape double, coefficients array<double>, "
    "intercept double, forecast array<double>"
)


def _month_angles(weeks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    angle = 2 * np.pi * (weeks.astype("datetime64[M]").astype(np.int64) % 12 + 1) / 12
    return np.sin(angle), np.cos(angle)


def _stacked_features(units: np.ndarray, weeks: np.ndarray) -> np.ndarray:
    """The nine lag features of all weeks from the ninth on: (SKUs, weeks - 8, 9)."""
    width = units.shape[1]
    lag = lambda k: units[:, DROP_FIRST - k : width - k]
    four = np.stack([lag(k) for k in range(1, 5)])
    padded = np.pad(units, ((0, 0), (12, 0)))
    twelve = sum(padded[:, 12 + DROP_FIRST - k : 12 + width - k] for k in range(1, 13)) / np.minimum(np.arange(DROP_FIRST, width), 12)
    return np.stack(
        [lag(1), lag(2), lag(4), lag(8), four.mean(axis=0), four.std(axis=0, ddof=1), twelve, *_month_angles(weeks[:, DROP_FIRST:])], axis=-1
    )


def ridge_fit(x: np.ndarray, y: np.ndarray, alpha: float = 1.0, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ridge with a free (unpenalised) intercept: solve (Xc'Xc + alpha I) b = Xc'yc.

    ``x`` is (rows, features), or (models, rows, features) for many models at
    once; ``used`` marks the rows that count.
    """
    used = np.ones(y.shape) if used is None else used.astype(float)
    n = used.sum(axis=-1)
    mx = (x * used[..., None]).sum(axis=-2) / n[..., None]
    my = (y * used).sum(axis=-1) / n
    xc = (x - mx[..., None, :]) * used[..., None]
    yc = (y - my[..., None]) * used
    turned = np.swapaxes(xc, -1, -2)
    beta = np.linalg.solve(turned @ xc + alpha * np.eye(x.shape[-1]), turned @ yc[..., None])[..., 0]
    return beta, my - (mx * beta).sum(axis=-1)


def ridge_forecasts(units: np.ndarray, weeks: np.ndarray, sizes: np.ndarray, horizon: int = HORIZON, alpha: float = 1.0):
    """Fit, validate and recursively forecast many SKUs together.

    ``units`` and ``weeks`` hold one SKU per row, filled from the left with
    ``sizes`` weeks. Returns (validation MAPE, coefficients, intercepts, forecasts).
    """
    x, y = _stacked_features(units, weeks), units[:, DROP_FIRST:]
    place, rows = np.arange(y.shape[1]), (sizes - DROP_FIRST)[:, None]
    beta, b0 = ridge_fit(x, y, alpha, place < rows - HOLDOUT)
    predicted = np.maximum((x * beta[:, None, :]).sum(axis=-1) + b0[:, None], 0.0)
    tested = (place >= rows - HOLDOUT) & (place < rows) & (y != 0)
    errors = np.where(tested, np.abs(y - predicted) / np.where(tested, y, 1.0), 0.0)
    mape = errors.sum(axis=1) / np.maximum(tested.sum(axis=1), 1)

    beta, b0 = ridge_fit(x, y, alpha, place < rows)
    recent = np.take_along_axis(units, sizes[:, None] - 12 + np.arange(12), axis=1)
    last = np.take_along_axis(weeks, sizes[:, None] - 1, axis=1)[:, 0]
    steps = []
    for step in range(1, horizon + 1):
        four = recent[:, -4:]
        features = [recent[:, -k] for k in (1, 2, 4, 8)] + [four.mean(axis=1), four.std(axis=1), recent.mean(axis=1)]
        features = np.stack([*features, *_month_angles(last + np.timedelta64(7 * step))], axis=1)
        steps.append(np.maximum((features * beta).sum(axis=1) + b0, 0.0))
        recent = np.column_stack([recent[:, 1:], steps[-1]])
    return mape, beta, b0, np.column_stack(steps)


def fit_ridge(history: DataFrame, horizon: int = HORIZON, min_weeks: int = 16) -> DataFrame:
    """One fitted model per SKU with at least ``min_weeks`` weeks of features, with its forecasts.

    A SKU's history is one row of arrays, bounded by the weeks on record, so that
    a task solves the models of hundreds of SKUs in one call.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER):
                names, week, unit = batch.slice(start, TOGETHER).columns
                sizes = unit.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                filled = np.arange(sizes.max()) < sizes[:, None]
                units, weeks = np.zeros(filled.shape), np.zeros(filled.shape, "datetime64[D]")
                units[filled], weeks[filled] = unit.flatten().to_numpy(), week.flatten().to_numpy(zero_copy_only=False)
                mape, beta, b0, values = ridge_forecasts(units, weeks, sizes, horizon)
                last = weeks[np.arange(len(sizes)), sizes - 1]
                found = {
                    "stock_code": names, "last_week": pa.array(last), "history_weeks": pa.array((sizes - DROP_FIRST).astype(np.int32)),
                    "validation_mape": pa.array(mape), "coefficients": pa.array(list(beta)), "intercept": pa.array(b0), "forecast": pa.array(list(values)),
                }
                yield pa.RecordBatch.from_pydict(found)

    ordered = history.groupBy("stock_code").agg(
        F.sort_array(F.collect_list(F.struct("week_start", F.col("units").cast("double").alias("units")))).alias("_weeks")
    )
    enough = ordered.where(F.size("_weeks") - DROP_FIRST >= min_weeks)
    return enough.select("stock_code", "_weeks.week_start", "_weeks.units").mapInArrow(run, FITTED_SCHEMA)


def demand_forecast(history: DataFrame, horizon: int = HORIZON, min_weeks: int = 16) -> tuple[DataFrame, DataFrame]:
    """Ridge forecasts for SKUs with enough history, seasonal naive for the rest.

    Returns (forecasts, parameters): forecast rows with bands and validation
    error, and one row of fitted coefficients per ridge SKU. The models are fitted
    once, for both. The history is worked out once for the fit, the naive
    forecasts and the bands, which all read it.
    """
    history = cut_lineage(history)
    fitted = cut_lineage(fit_ridge(history, horizon, min_weeks))
    params = fitted.select("stock_code", "coefficients", "intercept", "history_weeks")
    ridge_rows = fitted.select("*", F.posexplode("forecast").alias("_step", "value")).select(
        "stock_code", F.date_add("last_week", 7 * (F.col("_step") + 1)).alias("forecast_week"), "value",
        F.lit("ridge").alias("method_used"), "history_weeks", "validation_mape",
    )
    naive_in = history.join(fitted.select("stock_code"), "stock_code", "left_anti")
    counts = naive_in.groupBy("stock_code").agg(F.count(F.lit(1)).alias("_n"))
    naive = seasonal_naive_forecast(naive_in, horizon).join(counts, "stock_code").select(
        "stock_code", "forecast_week", F.col("_value").alias("value"), F.lit("seasonal_naive").alias("method_used"),
        F.greatest(F.col("_n") - DROP_FIRST, F.lit(0)).cast("int").alias("history_weeks"),
        F.lit(None).cast("double").alias("validation_mape"),
    )
    both = ridge_rows.unionByName(naive).join(band_width(history), "stock_code")
    v = F.col("value")
    out = both.select(
        "stock_code",
        "forecast_week",
        F.round(v, 2).alias("forecast_units"),
        F.round(F.greatest(F.lit(0.0), v - F.col("_band")), 2).alias("lower_bound"),
        F.round(v + F.col("_band"), 2).alias("upper_bound"),
        "method_used",
        "history_weeks",
        "validation_mape",
    )
    return out, params
