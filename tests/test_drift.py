"""Drift statistics: SQL statements, brute-force KS and known distribution tails."""

from __future__ import annotations

import math

import numpy as np
import pytest

from basketry.functions.stats import chi2_sf, kolmogorov_q, normal_cdf
from basketry.plans import drift
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_psi_matches_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same(drift.drift_psi(spark, root), duck(root), drift.DRIFT_PSI_SQL, ["feature"])


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_chi2_matches_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    got = drift.drift_chi2(spark, root)
    assert_same(got.drop("p_value"), duck(root), drift.DRIFT_CHI2_SQL, ["feature"])
    row = got.collect()[0]
    assert row.p_value == pytest.approx(chi2_sf(row.statistic, row.dof), rel=1e-9)


def test_ks_brute_force(spark, sf001):
    con = duck(sf001)
    rows = con.execute(f"WITH {drift.SAMPLES_SQL} SELECT side, v FROM smp WHERE v IS NOT NULL").fetchall()
    b = np.sort([v for s, v in rows if s == "baseline"])
    c = np.sort([v for s, v in rows if s == "current"])
    grid = np.concatenate([b, c])
    d = np.max(np.abs(np.searchsorted(b, grid, side="right") / len(b) - np.searchsorted(c, grid, side="right") / len(c)))
    got = drift.drift_ks(spark, sf001).collect()[0]
    assert got.statistic == pytest.approx(d, abs=1e-12)
    m = len(b) * len(c) / (len(b) + len(c))
    assert got.p_value == pytest.approx(kolmogorov_q(math.sqrt(m) * d), rel=1e-9)


def test_feature_drift_rows(spark, sf001):
    rows = {r.feature: r for r in drift.feature_drift(spark, sf001).collect()}
    assert set(rows) == set(drift.NUMERIC_FEATURES) | set(drift.CATEGORICAL_FEATURES)
    ks = drift.drift_ks(spark, sf001).collect()[0]
    psi = drift.drift_psi(spark, sf001).collect()[0]
    r = rows["net_revenue_gbp"]
    assert r.statistic == pytest.approx(ks.statistic) and r.psi == pytest.approx(psi.psi)
    assert r.drift_score == pytest.approx(max(ks.statistic, psi.psi))
    assert rows["channel"].psi is None and rows["channel"].feature_type == "categorical"


def test_distribution_tails():
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf(7.814727903251178, 3) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf(12.591587243743977, 6) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf(0.0, 4) == 1.0
    assert kolmogorov_q(1.3580986393225505) == pytest.approx(0.05, rel=1e-6)
    assert kolmogorov_q(0.0) == 1.0


def test_normal_cdf_accuracy(spark):
    xs = [-6.0, -2.5, -1.0, -0.1, 0.0, 0.3, 1.0, 1.959963984540054, 4.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    from pyspark.sql import functions as F

    got = [r.p for r in df.select(normal_cdf(F.col("x")).alias("p")).collect()]
    for x, p in zip(xs, got):
        assert p == pytest.approx(0.5 * math.erfc(-x / math.sqrt(2)), abs=1e-7)


def test_baseline_profile(spark, sf001):
    prof = drift.baseline_profile(spark, sf001)
    rows = {(r.matrix_name, r.column_name): r for r in prof.collect()}
    assert ("product_features", "stock_code") not in rows
    assert rows[("product_features", "units_sold_12m")].column_kind == "numeric"
    seasonal = rows[("product_features", "is_seasonal")]
    assert seasonal.column_kind == "other" and {v.value for v in seasonal.top_values} <= {"true", "false"}
    top = rows[("customer_features", "preferred_channel")].top_values
    assert [v["count"] for v in top] == sorted((v["count"] for v in top), reverse=True)
