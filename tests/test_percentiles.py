"""Exact percentiles against the built-in ones, and what a single task has to order."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from basketry.functions import percentiles
from basketry.functions.percentiles import exact_percentiles

SHARES = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]


def test_same_as_built_in(spark, monkeypatch):
    draw = F.rand(3)
    rows = spark.range(0, 30000, numPartitions=5).select(
        F.explode(F.array(
            F.struct(F.lit("even").alias("k"), draw.alias("v")),
            F.struct(F.lit("heavy").alias("k"), F.exp(draw * 50).alias("v")),
            F.struct(F.lit("ties").alias("k"), F.floor(draw * 4).cast("double").alias("v")),
            F.struct(F.lit("mostly one").alias("k"), F.when(draw < 0.97, 5.0).otherwise(draw).alias("v")),
            F.struct(F.lit("gaps").alias("k"), F.when(draw < 0.5, draw).alias("v")),
            F.struct(F.lit("empty").alias("k"), F.lit(None).cast("double").alias("v")),
            F.struct(F.lit(None).cast("string").alias("k"), (-draw).alias("v")),
        )).alias("x")
    ).select("x.*").union(spark.createDataFrame([("single", 3.0), ("pair", 1.0), ("pair", 2.0)], "k string, v double"))
    want = {r.k: (r.n, r.p) for r in rows.where("v IS NOT NULL").groupBy("k").agg(F.count("v").alias("n"), F.percentile("v", SHARES).alias("p")).collect()}
    # Brackets as narrow as usual, and so wide that all of a group falls into a few.
    for step in (percentiles.STEP, 0.2):
        monkeypatch.setattr(percentiles, "STEP", step)
        got = {r.k: (r["count"], r.p) for r in exact_percentiles(rows, "k", "v", SHARES, "p").collect()}
        assert set(got) == set(want) and "empty" not in got
        for k, (n, values) in want.items():
            assert got[k][0] == n and all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(got[k][1], values)), k
    assert exact_percentiles(rows.limit(0), "k", "v", SHARES).count() == 0


def test_only_brackets_are_ordered(spark):
    """The window that orders values gets a small part of the distinct values of a group."""
    rows = spark.range(0, 200_000, numPartitions=4).select(F.lit("a").alias("k"), F.rand(1).alias("v"))
    found = exact_percentiles(rows, "k", "v", [0.5])
    edges = [0.5 - 2 * percentiles.STEP, 0.5 + 2 * percentiles.STEP]
    low, high = rows.agg(F.percentile("v", edges).alias("e")).first().e
    assert rows.where((F.col("v") >= low) & (F.col("v") <= high)).count() < 200
    assert low <= found.first().percentiles[0] <= high
