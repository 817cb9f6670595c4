"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

* Sampling: every (row, tree) pair gets a hash priority; each tree keeps its
  ``sample_size`` smallest priorities.  A cheap pre-filter keeps only pairs
  whose priority falls in a generous quantile, so the exploded table stays
  near ``trees x sample_size`` rows instead of ``trees x rows``.
* Building: one tree per group with ``applyInPandas`` (each group holds one
  tree's sample, at most ``sample_size`` rows).
* Scoring: the forest (trees x at most 2^(depth+1) nodes) is broadcast and
  every partition is scored in vectorised batches with ``mapInPandas``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from basketry.functions.frames import attach_scalars
from basketry.operators.scaling import apply_scaling, fit_scaling
from basketry.sources.lake import cut_lineage

EULER = 0.5772156649015329
TREE_SCHEMA = "tree int, feature array<int>, threshold array<double>, left array<int>, right array<int>, rest array<double>"


def average_path(n: float) -> float:
    """c(n): the average path length of an unsuccessful search in a binary search tree of n points."""
    if n > 2:
        return 2.0 * (math.log(n - 1.0) + EULER) - 2.0 * (n - 1.0) / n
    if n == 2:
        return 1.0
    return 0.0


def build_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> dict[str, list]:
    """Grow one isolation tree on the rows of ``x``."""
    feature, threshold, left, right, rest = [], [], [], [], []

    def grow(rows: np.ndarray, depth: int) -> int:
        node = len(feature)
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        rest.append(average_path(len(rows)))
        if depth >= max_depth or len(rows) <= 1:
            return node
        lo, hi = x[rows].min(axis=0), x[rows].max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if candidates.size == 0:
            return node
        q = int(rng.choice(candidates))
        p = float(rng.uniform(lo[q], hi[q]))
        go_left = x[rows, q] < p
        feature[node] = q
        threshold[node] = p
        left[node] = grow(rows[go_left], depth + 1)
        right[node] = grow(rows[~go_left], depth + 1)
        return node

    grow(np.arange(len(x)), 0)
    return {"feature": feature, "threshold": threshold, "left": left, "right": right, "rest": rest}


def path_lengths(x: np.ndarray, tree: dict[str, np.ndarray]) -> np.ndarray:
    """Path length of every row of ``x`` in one tree, with the expected rest of the path below its leaf."""
    node = np.zeros(len(x), dtype=int)
    depth = np.zeros(len(x), dtype=float)
    feat, thr, lft, rgt = tree["feature"], tree["threshold"], tree["left"], tree["right"]
    active = feat[node] >= 0
    while active.any():
        idx = np.flatnonzero(active)
        f = feat[node[idx]]
        go_left = x[idx, f] < thr[node[idx]]
        node[idx] = np.where(go_left, lft[node[idx]], rgt[node[idx]])
        depth[idx] += 1.0
        active = feat[node] >= 0
    return depth + tree["rest"][node]


def isolation_scores(df: DataFrame, key: str, columns: Sequence[str], trees: int = 100, sample_size: int = 256,
                     max_depth: int = 8, seed: int = 42, forest_path: str | None = None) -> DataFrame:
    """Anomaly score 2^(-E[h] / c(sample)) per row, min-max scaled to [0, 1] (0 when all equal).

    With ``forest_path``, a new folder, the forest is saved there: its trees (one row each), scaling and bounds.
    """
    spark = df.sparkSession
    scaling = fit_scaling(df, columns)
    prepared = _prepared(df, key, columns, scaling)
    n = prepared.count()
    if n == 0:
        return spark.createDataFrame([], f"{key} string, anomaly_score double")
    psi = min(sample_size, n)
    keep = min(1.0, 8.0 * psi / n)
    tree_ids = F.sequence(F.lit(0), F.lit(trees - 1))
    prio = F.transform(tree_ids, lambda t: F.struct(t.alias("tree"), F.xxhash64(F.col(key), t, F.lit(seed)).alias("h")))
    hash_range = 1 << 40
    limit = F.lit(int(keep * hash_range)).cast("long")
    pairs = prepared.select("*", F.explode(F.filter(prio, lambda p: F.pmod(p["h"], F.lit(hash_range)) < limit)).alias("_p")).select(
        "*", F.col("_p.tree").alias("tree"), F.col("_p.h").alias("_h")
    ).drop("_p")
    # One tree's candidates only: the ranking window per tree is bounded by the pre-filter.
    w = Window.partitionBy("tree").orderBy("_h", key)
    sample = pairs.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= psi)
    xcols = [f"x{i}" for i in range(len(columns))]

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        built = build_tree(pdf[xcols].to_numpy(dtype=float), np.random.default_rng(seed * 1000 + t), max_depth)
        return pd.DataFrame([{"tree": t, **built}])

    trees_ = sample.select("tree", *xcols).groupBy("tree").applyInPandas(grow, TREE_SCHEMA).collect()
    # Scored once; the bounds and the result both read the written scores.
    raw = cut_lineage(_raw_scores(prepared, key, trees_, psi))
    bounds = raw.agg(F.min("_raw").alias("_lo"), F.max("_raw").alias("_hi"), F.lit(psi).cast("long").alias("sample_size"))
    if forest_path is not None:
        spark.createDataFrame(trees_, TREE_SCHEMA).write.parquet(f"{forest_path}/trees")
        scaling.write.parquet(f"{forest_path}/scaling")
        bounds.write.parquet(f"{forest_path}/bounds")
    return _scaled(raw, key, bounds)


def saved_forest_scores(df: DataFrame, key: str, columns: Sequence[str], forest_path: str) -> DataFrame:
    """Scores of ``df`` by a forest that ``isolation_scores`` saved for the same columns, on the scale of its training rows."""
    spark = df.sparkSession
    bounds = spark.read.parquet(f"{forest_path}/bounds")
    trees = spark.read.schema(TREE_SCHEMA).parquet(f"{forest_path}/trees").orderBy("tree").collect()
    prepared = _prepared(df, key, columns, spark.read.parquet(f"{forest_path}/scaling"))
    return _scaled(_raw_scores(prepared, key, trees, bounds.first().sample_size), key, bounds)


def _prepared(df: DataFrame, key: str, columns: Sequence[str], scaling: DataFrame) -> DataFrame:
    return apply_scaling(df, scaling).select(key, *[F.col(f"z_{c}").alias(f"x{i}") for i, c in enumerate(columns)])


def _raw_scores(prepared: DataFrame, key: str, trees: Sequence[Row], sample_size: int) -> DataFrame:
    """2^(-E[h] / c(sample)) of every row, by a forest of bounded size."""
    forest = [
        {k: np.asarray(r[k], dtype=float if k in ("threshold", "rest") else int) for k in ("feature", "threshold", "left", "right", "rest")}
        for r in trees
    ]
    shared = prepared.sparkSession.sparkContext.broadcast(forest)
    xcols = [c for c in prepared.columns if c != key]
    norm = average_path(float(sample_size))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees_ = shared.value
        for pdf in batches:
            x = pdf[xcols].to_numpy(dtype=float)
            mean_h = np.mean([path_lengths(x, t) for t in trees_], axis=0) if trees_ else np.zeros(len(x))
            raw = np.power(2.0, -mean_h / norm) if norm > 0 else np.full(len(x), 0.5)
            yield pd.DataFrame({key: pdf[key], "_raw": raw})

    return prepared.mapInPandas(score, f"{key} string, _raw double")


def _scaled(raw: DataFrame, key: str, bounds: DataFrame) -> DataFrame:
    """Scores between the lowest and the highest of the training rows as 0 to 1; 0 when those are all equal."""
    out = attach_scalars(raw, bounds)
    span = F.col("_hi") - F.col("_lo")
    share = F.least(F.greatest((F.col("_raw") - F.col("_lo")) / span, F.lit(0.0)), F.lit(1.0))
    return out.select(key, F.when(span > 0, share).otherwise(F.lit(0.0)).alias("anomaly_score"))
