"""Churn metrics and model helpers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.frames import attach_scalars
from basketry.functions.ordering import with_global_rank, with_global_running_sum
from basketry.operators.scaling import apply_scaling, fit_scaling
from basketry.sources.lake import cut_lineage


def classifier_metrics(scored: DataFrame, label: str, score: str, threshold: float = 0.5) -> DataFrame:
    """Count, positives, ROC-AUC (ties count one half) and accuracy at ``threshold``.

    The AUC is the Mann-Whitney statistic computed from label counts per
    distinct score: a running count of negatives over scores in ascending
    order gives, for every score, the negatives ranked below it.  Only one row
    per distinct score is ordered, with the range-partitioned running sum.
    """
    lab = F.col(label)
    by_score = scored.groupBy(score).agg(
        F.count_if(lab).alias("_pos"), F.count_if(~lab).alias("_neg")
    )
    running = with_global_running_sum(by_score, [F.col(score).asc()], "_neg", "_neg_upto")
    wins = running.agg(
        F.sum(F.col("_pos") * (F.col("_neg_upto") - F.col("_neg") + 0.5 * F.col("_neg"))).alias("_wins")
    )
    totals = scored.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(lab).alias("positives"),
        F.avg(((F.col(score) >= threshold) == lab).cast("double")).alias("accuracy"),
    )
    out = attach_scalars(totals, wins)
    p = F.col("positives")
    n = F.col("customers") - p
    auc = F.when((p == 0) | (n == 0), F.lit(0.5)).otherwise(F.col("_wins") / (p.cast("double") * n))
    return out.select(
        F.col("customers").cast("long").alias("customers"),
        p.cast("long").alias("positives"),
        auc.alias("roc_auc"),
        "accuracy",
    )


CHURN_NUMERIC = [
    "recency_days", "frequency", "monetary", "avg_order_value", "avg_basket_size", "category_breadth",
    "avg_days_between_orders", "customer_lifetime_value_gbp", "total_orders", "open_rate", "click_rate",
    "conversion_rate",
]
CHURN_CATEGORICAL = [
    "preferred_channel", "preferred_season", "frequency_trend", "age_band", "gender", "acquisition_channel",
    "loyalty_tier", "geo_region",
]


def risk_band(p: Column) -> Column:
    return F.when(p >= 0.7, "High").when(p >= 0.4, "Medium").otherwise("Low")


def holdout_split(labelled: DataFrame, label: str = "churned", share: float = 0.25, seed: int = 42) -> DataFrame:
    """Add ``in_holdout``: a deterministic hash-ranked split, stratified by label.

    Within each class the customers are ranked by a hash of their id (with the
    range-partitioned global rank) and the first ``share`` of each class is held
    out; when a class has fewer than two customers the split ignores the label.
    """
    counts = labelled.agg(F.count_if(F.col(label)).alias("_pos"), F.count(F.lit(1)).alias("_all"))
    keyed = labelled.withColumn("_h", F.xxhash64("customer_id", F.lit(seed)))
    c = counts.collect()[0]
    stratify = c["_pos"] >= 2 and c["_all"] - c["_pos"] >= 2
    group = F.col(label).cast("int") if stratify else F.lit(0)
    ranked = with_global_rank(keyed.withColumn("_g", group), [F.col("_g"), F.col("_h"), F.col("customer_id")], "_r")
    sizes = ranked.groupBy("_g").agg(F.count(F.lit(1)).alias("_gn"), F.min("_r").alias("_g0"))
    out = ranked.join(F.broadcast(sizes), "_g")
    take = F.round(F.col("_gn") * share)
    return out.withColumn("in_holdout", (F.col("_r") - F.col("_g0")) < take).drop("_h", "_g", "_r", "_gn", "_g0")


@dataclass
class ChurnModel:
    """A fitted churn classifier: the scaling of the numeric inputs, the MLlib pipeline and input names."""

    scaling: DataFrame
    pipeline: PipelineModel
    names: list[str]
    train_rows: int


#: The slot that the encoder keeps in each categorical input for levels absent from training.
UNSEEN = "(unseen)"


def _prepare(frame: DataFrame, scaling: DataFrame, label: str) -> DataFrame:
    prepared = apply_scaling(frame, scaling)
    for c in CHURN_CATEGORICAL:
        prepared = prepared.withColumn(f"c_{c}", F.coalesce(F.col(c).cast("string"), F.lit("Unknown")))
    return prepared.withColumn("label", F.col(label).cast("double")) if label in frame.columns else prepared


def _input_names(pipeline: PipelineModel) -> list[str]:
    levels = [f"{c}={level}" for i, c in enumerate(CHURN_CATEGORICAL) for level in [*pipeline.stages[i].labels, UNSEEN]]
    return [*CHURN_NUMERIC, *levels]


def save_churn(model: ChurnModel, path: str) -> None:
    """Write a fitted model below ``path``, a new folder."""
    model.pipeline.write().save(f"{path}/model")
    model.scaling.write.parquet(f"{path}/scaling")


def load_churn(spark: SparkSession, path: str) -> ChurnModel:
    """A saved model: it scores as it did when it was trained, and nothing is fitted."""
    pipeline = PipelineModel.load(f"{path}/model")
    scaling = spark.read.parquet(f"{path}/scaling")
    # The penalty is one over the number of training rows.
    return ChurnModel(scaling, pipeline, _input_names(pipeline), round(1 / pipeline.stages[-1].getRegParam()))


def fit_churn(frame: DataFrame, label: str = "churned"):
    """Fit the L2 logistic regression on the training rows; score every customer.

    Numeric inputs are median-imputed and z-scored with statistics of the
    training rows; categorical inputs are one-hot encoded over the training
    levels, with unseen levels all zero.  Returns (scores, ChurnModel).
    """
    train = frame.filter(~F.col("in_holdout"))
    scaling = fit_scaling(train, CHURN_NUMERIC)
    scaling = frame.sparkSession.createDataFrame(scaling.collect(), scaling.schema)
    prepared = _prepare(frame, scaling, label)
    indexers = [StringIndexer(inputCol=f"c_{c}", outputCol=f"i_{c}", handleInvalid="keep", stringOrderType="alphabetAsc")
                for c in CHURN_CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"i_{c}" for c in CHURN_CATEGORICAL],
                            outputCols=[f"o_{c}" for c in CHURN_CATEGORICAL], dropLast=True, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"z_{c}" for c in CHURN_NUMERIC] + [f"o_{c}" for c in CHURN_CATEGORICAL],
                                outputCol="features")
    train_rows = cut_lineage(prepared.filter(~F.col("in_holdout")))
    n_train = max(train_rows.count(), 1)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / n_train, elasticNetParam=0.0,
                            standardization=False, maxIter=200)
    pipeline = Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(train_rows)
    model = ChurnModel(scaling, pipeline, _input_names(pipeline), n_train)
    return score_with(model, frame, label), model


def score_with(model: ChurnModel, frame: DataFrame, label: str = "churned") -> DataFrame:
    """Churn probability of every row of ``frame`` under a fitted model."""
    scored = model.pipeline.transform(_prepare(frame, model.scaling, label))
    keep = [c for c in ("churned", "in_holdout") if c in frame.columns]
    return scored.select("customer_id", *keep, vector_to_array("probability")[1].alias("churn_probability"))


def coefficients(model: ChurnModel) -> list[tuple[str, float]]:
    """Each input's name and coefficient; names and coefficients must match one to one."""
    return list(zip(model.names, model.pipeline.stages[-1].coefficients.toArray().tolist(), strict=True))


def churn_drivers(model: ChurnModel, spark, k: int = 15) -> DataFrame:
    """The ``k`` coefficients of largest magnitude on the scaled inputs, ranked (ties by name)."""
    pairs = sorted(coefficients(model), key=lambda p: (-abs(p[1]), p[0]))[:k]
    rows = [(i + 1, name, value) for i, (name, value) in enumerate(pairs)]
    return spark.createDataFrame(rows, "rank int, feature string, coefficient double")


# Recommended action per risk factor (the input column behind a model feature).
ACTIONS = {
    "recency_days": "Send a win-back offer",
    "frequency": "Invite to the loyalty programme",
    "monetary": "Offer a spend-threshold reward",
    "avg_order_value": "Suggest bundles to lift basket value",
    "avg_basket_size": "Recommend complementary products",
    "category_breadth": "Cross-sell a new category",
    "avg_days_between_orders": "Schedule a replenishment reminder",
    "customer_lifetime_value_gbp": "Assign a retention specialist",
    "total_orders": "Thank-you voucher for loyal customers",
    "open_rate": "Refresh email subject lines",
    "click_rate": "Personalise campaign content",
    "conversion_rate": "Send a time-limited discount",
    "preferred_channel": "Reach out on the preferred channel",
    "preferred_season": "Time offers to the favourite season",
    "frequency_trend": "Re-engage with a reminder campaign",
    "age_band": "Tailor messaging to the age group",
    "gender": "Tailor product recommendations",
    "acquisition_channel": "Retarget through the acquisition channel",
    "loyalty_tier": "Offer a tier upgrade incentive",
    "geo_region": "Promote local store events",
}


def customer_actions(model: ChurnModel, frame: DataFrame, segments: DataFrame, top: int = 3) -> DataFrame:
    """Segment, RFM scores, churn band, the top risk factors and their recommended actions per customer.

    A factor's weight is its coefficient times the customer's scaled value (1
    for the customer's own category level); the largest weights rank first, so
    every customer has ``top`` factors, though the last may not raise the risk.
    """
    coefs = dict(coefficients(model))
    prepared = _prepare(frame, model.scaling, "churned")
    parts = [F.struct((F.col(f"z_{c}") * F.lit(coefs[c])).alias("w"), F.lit(c).alias("factor")) for c in CHURN_NUMERIC]
    for c in CHURN_CATEGORICAL:
        level_coefs = {n.split("=", 1)[1]: v for n, v in coefs.items() if n.startswith(c + "=")}
        lookup = F.create_map(*[x for k, v in level_coefs.items() for x in (F.lit(k), F.lit(v))]) if level_coefs else None
        w = F.coalesce(lookup[F.col(f"c_{c}")], F.lit(0.0)) if lookup is not None else F.lit(0.0)
        parts.append(F.struct(w.alias("w"), F.lit(c).alias("factor")))
    ranked = F.sort_array(F.array(*[F.struct((-p["w"]).alias("k"), p["factor"].alias("factor")) for p in parts]))
    factors = F.transform(F.slice(ranked, 1, top), lambda x: x["factor"])
    actions = F.create_map(*[x for k, v in ACTIONS.items() for x in (F.lit(k), F.lit(v))])
    scored = score_with(model, frame)
    out = (
        prepared.select("customer_id", "r_score", "f_score", "m_score", factors.alias("risk_factors"))
        .join(scored.select("customer_id", "churn_probability"), "customer_id")
        .join(segments.select("customer_id", "segment_name"), "customer_id", "left")
    )
    return out.select(
        "customer_id", "segment_name", "r_score", "f_score", "m_score", "churn_probability",
        risk_band(F.col("churn_probability")).alias("risk_band"), "risk_factors",
        F.transform("risk_factors", lambda f: actions[f]).alias("recommended_actions"),
    )
