"""Drift queries: order-line features before and after a cut-off, and matrix baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.calendar import ntz
from basketry.operators import drift as ops
from basketry.plans.inputs import LINES_SQL, lines_with_amounts
from basketry.plans.matrices import both_matrix_frames
from basketry.sources.lake import run_dir

CUTOFF = "2024-01-01 00:00:00"
NUMERIC_FEATURES = ["net_revenue_gbp", "unit_price_gbp", "quantity", "discount_pct"]
CATEGORICAL_FEATURES = ["channel", "category", "country"]


def _side(cutoff: str = CUTOFF) -> Column:
    return F.when(F.col("invoice_date") < ntz(cutoff), F.lit(ops.BASELINE)).otherwise(F.lit(ops.CURRENT))


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return lines_with_amounts(spark, root).withColumn("net_revenue_gbp", F.col("_net").cast("double"))


def drift_psi(spark: SparkSession, root: str) -> DataFrame:
    return ops.psi(ops.long_numeric(_samples(spark, root), _side(), ["net_revenue_gbp"]))


def drift_ks(spark: SparkSession, root: str) -> DataFrame:
    return ops.ks(ops.long_numeric(_samples(spark, root), _side(), ["net_revenue_gbp"]))


def drift_chi2(spark: SparkSession, root: str) -> DataFrame:
    return ops.chi2(ops.long_categorical(_samples(spark, root), _side(), ["channel"]))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    samples = _samples(spark, root)
    num = ops.numeric_drift(ops.long_numeric(samples, _side(), NUMERIC_FEATURES))
    cat = ops.categorical_drift(ops.long_categorical(samples, _side(), CATEGORICAL_FEATURES))
    return num.unionByName(cat)


def baseline_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile both feature matrices, persist the profile and a full snapshot of each matrix."""
    out = run_dir(spark, "drift_baselines")
    products, customers = both_matrix_frames(spark, root)
    matrices = {"product_features": (products, "stock_code"), "customer_features": (customers, "customer_id")}
    profiles = []
    for name, (df, key) in matrices.items():
        df.write.mode("overwrite").parquet(f"{out}/snapshot/{name}")
        snap = spark.read.parquet(f"{out}/snapshot/{name}")
        profiles.append(ops.profile(snap, name, key))
    profiles[0].unionByName(profiles[1]).write.mode("overwrite").parquet(f"{out}/profile")
    return spark.read.parquet(f"{out}/profile")


SAMPLES_SQL = f"""{LINES_SQL},
smp AS (SELECT CASE WHEN invoice_date < TIMESTAMP '{CUTOFF}' THEN 'baseline' ELSE 'current' END AS side,
               CAST(_net AS DOUBLE) AS v, channel FROM amt)
"""

DRIFT_PSI_SQL = f"""
WITH {SAMPLES_SQL},
n AS (SELECT COUNT(*) FILTER (WHERE side = 'baseline' AND v IS NOT NULL) AS nb,
             COUNT(*) FILTER (WHERE side = 'current' AND v IS NOT NULL) AS nc FROM smp),
q AS (SELECT list_distinct(quantile_cont(v, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])) AS e
      FROM smp WHERE side = 'baseline' AND v IS NOT NULL),
qs AS (SELECT list_sort(e) AS e, len(e) - 1 AS k FROM q),
b AS (SELECT i, e[i + 1] AS lo, e[i + 2] AS hi, k FROM qs, range(0, (SELECT k FROM qs)) t(i)),
c AS (SELECT b.i, b.k,
             COUNT(*) FILTER (WHERE side = 'baseline' AND v >= lo AND (v < hi OR (b.i = b.k - 1 AND v <= hi))) AS cb,
             COUNT(*) FILTER (WHERE side = 'current' AND v >= lo AND (v < hi OR (b.i = b.k - 1 AND v <= hi))) AS cc
      FROM b LEFT JOIN smp ON v IS NOT NULL GROUP BY 1, 2),
p AS (SELECT SUM(((cc + 1e-6) / (nc + 1e-6 * k) - (cb + 1e-6) / (nb + 1e-6 * k))
                 * ln(((cc + 1e-6) / (nc + 1e-6 * k)) / ((cb + 1e-6) / (nb + 1e-6 * k)))) AS s FROM c, n)
SELECT 'net_revenue_gbp' AS feature, nb AS baseline_count, nc AS current_count,
       CASE WHEN nb = 0 OR nc = 0 OR (SELECT k FROM qs) < 1 THEN 0.0 ELSE ROUND((SELECT s FROM p), 6) END AS psi
FROM n
"""

DRIFT_CHI2_SQL = f"""
WITH {SAMPLES_SQL},
c AS (SELECT channel, COUNT(*) FILTER (WHERE side = 'baseline') AS b, COUNT(*) FILTER (WHERE side = 'current') AS cu
      FROM smp WHERE channel IS NOT NULL GROUP BY 1),
t AS (SELECT SUM(b) AS nb, SUM(cu) AS nc, COUNT(*) AS k FROM c),
e AS (SELECT b, cu, nb * (b + cu) / (nb + nc) AS eb, nc * (b + cu) / (nb + nc) AS ec, k FROM c, t)
SELECT 'channel' AS feature,
       SUM(power(CASE WHEN k = 2 THEN GREATEST(abs(b - eb) - 0.5, 0) ELSE abs(b - eb) END, 2) / eb
           + power(CASE WHEN k = 2 THEN GREATEST(abs(cu - ec) - 0.5, 0) ELSE abs(cu - ec) END, 2) / ec) AS statistic,
       CAST(MAX(k) - 1 AS INTEGER) AS dof
FROM e
"""
