"""Customer segmentation with MLlib k-means on scaled RFM and behaviour features."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.customers import segment_profiles
from basketry.operators.scaling import apply_scaling, fit_scaling
from basketry.sources.lake import cut_lineage

SEGMENT_FEATURES = [
    "recency_days", "frequency", "monetary", "avg_order_value", "avg_basket_size", "category_breadth",
    "avg_days_between_orders", "customer_lifetime_value_gbp", "total_orders",
]
ZERO_FILL = ["category_breadth"]


def _assembled(matrix: DataFrame, scaling: DataFrame) -> DataFrame:
    scaled = apply_scaling(matrix, scaling, ZERO_FILL)
    return VectorAssembler(inputCols=[f"z_{c}" for c in SEGMENT_FEATURES], outputCol="features").transform(scaled)


def fit_segments(matrix: DataFrame, k: int = 5, starts: int = 10, seed: int = 42, max_iter: int = 50,
                 parallel_starts: int = 4):
    """Fit k-means (k = min(k, rows)) keeping the best of ``starts`` seeds by within-cluster cost.

    Returns (assignments with cluster_id, fitted model, scaling table).
    """
    scaling = fit_scaling(matrix, SEGMENT_FEATURES, ZERO_FILL)
    assembled = cut_lineage(_assembled(matrix, scaling))
    n = assembled.count()
    k = max(1, min(k, n))

    def fit(i: int) -> KMeansModel:
        return KMeans(k=k, seed=seed + i, maxIter=max_iter, featuresCol="features", predictionCol="cluster_id").fit(assembled)

    # The starts are independent Spark jobs over the cached features; run them concurrently.
    with ThreadPoolExecutor(max_workers=min(parallel_starts, starts)) as pool:
        models = list(pool.map(fit, range(starts)))
    best = min(models, key=lambda m: (m.summary.trainingCost, models.index(m)))
    assigned = best.transform(assembled)
    return assigned, best, scaling


def name_segments(assigned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(customer rows with segment rank and name, per-segment profile) ranked by value."""
    profiles = segment_profiles(assigned, "cluster_id")
    named = assigned.select("customer_id", F.col("cluster_id").cast("int").alias("cluster_id")).join(
        F.broadcast(profiles.select("cluster_id", "segment_rank", "segment_name")), "cluster_id"
    )
    return named.select("customer_id", "segment_rank", "segment_name"), profiles


def save_segments(model: KMeansModel, scaling: DataFrame, profiles: DataFrame, path: str) -> None:
    """Write fitted segments with their names below ``path``, a new folder."""
    model.write().save(f"{path}/model")
    scaling.write.parquet(f"{path}/scaling")
    profiles.write.parquet(f"{path}/profile")


def saved_segments(matrix: DataFrame, path: str) -> DataFrame:
    """Segment of every customer by the nearest saved centroid: customer_id, segment_rank and segment_name."""
    spark = matrix.sparkSession
    assigned = KMeansModel.load(f"{path}/model").transform(_assembled(matrix, spark.read.parquet(f"{path}/scaling")))
    names = spark.read.parquet(f"{path}/profile").select("cluster_id", "segment_rank", "segment_name")
    return assigned.join(F.broadcast(names), "cluster_id").select("customer_id", "segment_rank", "segment_name")


def centroid_table(model: KMeansModel, spark) -> DataFrame:
    rows = [(i, SEGMENT_FEATURES, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "cluster_id int, features array<string>, centroid array<double>")
