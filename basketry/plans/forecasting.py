"""Forecasting queries: weekly history, lag features, seasonal naive, backtest and ridge forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import forecast as ops
from basketry.plans.inputs import LINES_SQL, lines
from basketry.sources.lake import run_dir


def weekly_history(spark: SparkSession, root: str) -> DataFrame:
    return ops.weekly_history(lines(spark, root))


HISTORY_SQL = f"""{LINES_SQL},
pw AS (SELECT stock_code, CAST(date_trunc('week', invoice_date) AS DATE) AS week_start, SUM(quantity) AS u,
              AVG(unit_price_gbp) AS p FROM l WHERE stock_code IS NOT NULL AND quantity > 0 GROUP BY 1, 2),
wc AS (SELECT stock_code, week_start, category AS c FROM (
         SELECT stock_code, CAST(date_trunc('week', invoice_date) AS DATE) AS week_start, category,
                row_number() OVER (PARTITION BY stock_code, CAST(date_trunc('week', invoice_date) AS DATE) ORDER BY COUNT(*) DESC, category) AS rn
         FROM l WHERE stock_code IS NOT NULL AND quantity > 0 AND category IS NOT NULL GROUP BY 1, 2, 3) WHERE rn = 1),
wb AS (SELECT stock_code, week_start, brand AS b FROM (
         SELECT stock_code, CAST(date_trunc('week', invoice_date) AS DATE) AS week_start, brand,
                row_number() OVER (PARTITION BY stock_code, CAST(date_trunc('week', invoice_date) AS DATE) ORDER BY COUNT(*) DESC, brand) AS rn
         FROM l WHERE stock_code IS NOT NULL AND quantity > 0 AND brand IS NOT NULL GROUP BY 1, 2, 3) WHERE rn = 1),
mc AS (SELECT stock_code, c AS category FROM (SELECT stock_code, c, row_number() OVER (PARTITION BY stock_code ORDER BY COUNT(*) DESC, c) AS rn
       FROM wc GROUP BY 1, 2) WHERE rn = 1),
mb AS (SELECT stock_code, b AS brand FROM (SELECT stock_code, b, row_number() OVER (PARTITION BY stock_code ORDER BY COUNT(*) DESC, b) AS rn
       FROM wb GROUP BY 1, 2) WHERE rn = 1),
sp AS (SELECT stock_code, CAST(unnest(generate_series(MIN(week_start), MAX(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start
       FROM pw GROUP BY 1),
hist AS (SELECT sp.stock_code, sp.week_start, CAST(COALESCE(pw.u, 0) AS BIGINT) AS units,
                CASE WHEN pw.u IS NOT NULL THEN pw.p
                     ELSE last_value(pw.p IGNORE NULLS) OVER (PARTITION BY sp.stock_code ORDER BY sp.week_start
                                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS avg_price,
                mc.category, mb.brand
         FROM sp LEFT JOIN pw USING (stock_code, week_start) LEFT JOIN mc USING (stock_code) LEFT JOIN mb USING (stock_code))
"""

WEEKLY_HISTORY_SQL = f"""
WITH {HISTORY_SQL}
SELECT * FROM hist
"""


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    return ops.lag_features(ops.weekly_history(lines(spark, root)))


LAG_FEATURES_SQL = f"""
WITH {HISTORY_SQL}
SELECT stock_code, week_start, units,
       lag(units, 1) OVER w AS lag_1, lag(units, 2) OVER w AS lag_2, lag(units, 4) OVER w AS lag_4, lag(units, 8) OVER w AS lag_8,
       AVG(units) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS roll_mean_4,
       STDDEV_SAMP(units) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS roll_std_4,
       AVG(units) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS roll_mean_12,
       sin(2 * pi() * month(week_start) / 12) AS month_sin, cos(2 * pi() * month(week_start) / 12) AS month_cos
FROM hist WINDOW w AS (PARTITION BY stock_code ORDER BY week_start)
"""


def seasonal_naive_forecast(spark: SparkSession, root: str) -> DataFrame:
    return ops.seasonal_naive_forecast(ops.weekly_history(lines(spark, root))).drop("_value")


def forecast_backtest_mape(spark: SparkSession, root: str) -> DataFrame:
    return ops.backtest_mape(ops.weekly_history(lines(spark, root)))


FORECAST_BACKTEST_MAPE_SQL = f"""
WITH {HISTORY_SQL},
f AS (SELECT stock_code, week_start, CAST(units AS DOUBLE) AS a,
             AVG(units) OVER (PARTITION BY stock_code ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS base,
             AVG(units) OVER (PARTITION BY stock_code ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS overall,
             AVG(units) OVER (PARTITION BY stock_code, month(week_start) ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mm,
             row_number() OVER (PARTITION BY stock_code ORDER BY week_start DESC) AS back,
             COUNT(*) OVER (PARTITION BY stock_code) AS n
      FROM hist),
p AS (SELECT *, GREATEST(0, base * CASE WHEN mm IS NOT NULL AND overall > 0 THEN mm / overall ELSE 1 END) AS pred
      FROM f WHERE n >= 5 AND back <= 4)
SELECT stock_code, 4 AS backtest_weeks, COALESCE(AVG(CASE WHEN a <> 0 THEN abs(a - pred) / a END), 0.0) AS mape
FROM p GROUP BY 1
"""


def forecasts(spark: SparkSession, root: str, ls: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    return ops.demand_forecast(ops.weekly_history(ls if ls is not None else lines(spark, root)))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast, persist the fitted parameters, the scored forecasts and a run summary."""
    out = run_dir(spark, "forecast")
    rows, params = forecasts(spark, root)
    rows.write.mode("overwrite").parquet(f"{out}/forecasts")
    written = spark.read.parquet(f"{out}/forecasts")
    params.write.mode("overwrite").parquet(f"{out}/parameters")
    summary = written.groupBy().agg(
        F.countDistinct("stock_code").alias("skus"),
        F.lit(ops.HORIZON).alias("horizon_weeks"),
        F.avg("validation_mape").alias("mean_validation_mape"),
        F.countDistinct(F.when(F.col("method_used") == "seasonal_naive", F.col("stock_code"))).alias("fallbacks"),
    )
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    return written
