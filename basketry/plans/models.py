"""Model queries: customer segments, churn, inventory anomaly and risk, and their reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from basketry.operators import anomaly, churn, inventory, products, reports, segments
from basketry.operators import customers as cust
from basketry.operators import drift as drift_ops
from basketry.operators.demand import sku_trends
from basketry.operators.lines import unique_lines, with_amounts
from basketry.plans.customers import MATRIX_SQL, customer_matrix_frame
from basketry.plans.forecasting import forecasts
from basketry.plans.inputs import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, prepared_lines, table
from basketry.plans.matrices import product_matrix_frame
from basketry.sources.lake import cut_lineage, kept_table, run_dir
from basketry.sources.models import model_of_run, newest_model, record_model

ANOMALY_COLUMNS = [
    "stock_on_hand", "lead_time_days", "reorder_point", "demand_mean", "demand_std", "days_cover",
    "stockout_probability", "unit_cost_gbp", "landed_cost_gbp", "gross_margin_gbp",
]
#: What the inventory features read of the order lines.
STOCK_COLUMNS = ["stock_code", "invoice_date", "quantity", "unit_price_gbp"]
CORRELATION_FEATURES = ["units_sold_12m", "revenue_12m", "avg_price", "days_cover", "stockout_probability"]
DISTRIBUTION_FEATURES = ["recency_days", "frequency", "monetary", "avg_order_value", "avg_days_between_orders"]


# -- customer segments ----------------------------------------------------------

def segment_frames(spark: SparkSession, root: str, matrix: DataFrame | None = None):
    matrix = matrix if matrix is not None else customer_matrix_frame(spark, root)
    assigned, model, scaling = segments.fit_segments(matrix)
    named, profiles = segments.name_segments(assigned)
    return named, profiles, model, scaling, matrix


def customer_segments(spark: SparkSession, root: str, matrix: DataFrame | None = None) -> DataFrame:
    """Segment customers; persist the segment profile, centroids and scaling; return assignments."""
    out = run_dir(spark, "segments")
    named, profiles, model, scaling, _ = segment_frames(spark, root, matrix)
    named.write.mode("overwrite").parquet(f"{out}/assignments")
    segments.centroid_table(model, spark).write.mode("overwrite").parquet(f"{out}/centroids")
    segments.save_segments(model, scaling, profiles, out)
    record_model(spark, "segments", out)
    return spark.read.parquet(f"{out}/assignments")


# -- churn ------------------------------------------------------------------------

def churn_frame(spark: SparkSession, root: str, matrix: DataFrame | None = None, sends: DataFrame | None = None) -> DataFrame:
    """Customer matrix with engagement rates and churn labels, split into train and holdout."""
    matrix = matrix if matrix is not None else customer_matrix_frame(spark, root)
    sends = sends if sends is not None else table(spark, root, "campaign_sends")
    engagement = cust.campaign_engagement(sends).drop("campaigns")
    labels = cust.churn_labels(matrix)
    frame = matrix.join(engagement, "customer_id", "left").join(labels, "customer_id")
    return churn.holdout_split(frame)


def churn_model(spark: SparkSession, root: str, matrix: DataFrame | None = None):
    return churn.fit_churn(churn_frame(spark, root, matrix))


def churn_scores(spark: SparkSession, root: str, matrix: DataFrame | None = None) -> DataFrame:
    """Score every customer; persist the fitted model and the holdout metrics."""
    out = run_dir(spark, "churn")
    scored, model = churn_model(spark, root, matrix)
    # The scores and both parts of the metrics read it.
    scored = cut_lineage(scored)
    result = scored.select(
        "customer_id", "churn_probability", churn.risk_band(F.col("churn_probability")).alias("risk_band"), "in_holdout"
    )
    result.write.mode("overwrite").parquet(f"{out}/scores")
    churn.save_churn(model, out)
    record_model(spark, "churn", out)
    holdout = scored.filter(F.col("in_holdout"))
    churn.classifier_metrics(holdout, "churned", "churn_probability").write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/scores")


def score_customers(spark: SparkSession, root: str, churn_run: str | None = None, segment_run: str | None = None) -> DataFrame:
    """Churn risk and segment of every customer by saved models; nothing is fitted.

    Takes the models of the given runs, by default the newest. A job that has
    saved none yet first trains on the same tables. The scores are written with
    the runs of the models that made them.
    """

    matrix = customer_matrix_frame(spark, root)

    def entry(job: str, run: str | None, train: Callable[[SparkSession, str, DataFrame], DataFrame]) -> Row:
        if run is not None:
            return model_of_run(spark, job, run)
        if newest_model(spark, job) is None:
            train(spark, root, matrix)
        return newest_model(spark, job)

    risk, segment = entry("churn", churn_run, churn_scores), entry("segments", segment_run, customer_segments)
    engagement = cust.campaign_engagement(table(spark, root, "campaign_sends")).drop("campaigns")
    scored = churn.score_with(churn.load_churn(spark, risk.path), matrix.join(engagement, "customer_id", "left"))
    out = run_dir(spark, "customer_scores")
    scored.join(segments.saved_segments(matrix, segment.path), "customer_id").select(
        "customer_id", "churn_probability", churn.risk_band(F.col("churn_probability")).alias("risk_band"),
        "segment_rank", "segment_name", F.lit(risk.run).alias("churn_run"), F.lit(segment.run).alias("segment_run"),
    ).write.parquet(out)
    return spark.read.parquet(out).drop("churn_run", "segment_run")


def churn_drivers(spark: SparkSession, root: str) -> DataFrame:
    _, model = churn_model(spark, root)
    return churn.churn_drivers(model, spark)


def prediction_drift(spark: SparkSession, root: str, cutoff: str = "2024-01-01") -> DataFrame:
    """Drift of churn scores: the model scores customers as of the cut-off (baseline run) and today.

    The baseline run knows only order lines, CRM versions and campaign sends from before the cut-off.
    """
    before = F.to_timestamp_ntz(F.lit(cutoff))
    current_frame = churn_frame(spark, root)
    current_scores, model = churn.fit_churn(current_frame)
    early_lines = table(spark, root, "retail_lines").filter(F.col("invoice_date") < before)
    crm = cust.current_customers(table(spark, root, "crm_customers").filter(F.col("updated_at") < before))
    early_sends = table(spark, root, "campaign_sends").filter(F.col("sent_date") < before)
    with kept_table(with_amounts(unique_lines(early_lines)).select(*CUSTOMER_COLUMNS)) as amounts:
        early_matrix = cut_lineage(cust.customer_matrix(
            cust.rfm_scores(cust.rfm(amounts)), cust.customer_behaviour(amounts), cust.frequency_trend(amounts), crm))
    baseline_scores = churn.score_with(model, churn_frame(spark, root, early_matrix, early_sends))
    both = baseline_scores.withColumn("_side", F.lit(drift_ops.BASELINE)).unionByName(
        current_scores.select(*baseline_scores.columns).withColumn("_side", F.lit(drift_ops.CURRENT)))
    longn = drift_ops.long_numeric(both, F.col("_side"), ["churn_probability"])
    return drift_ops.numeric_drift(longn)


# -- inventory --------------------------------------------------------------------

def inventory_feature_frame(spark: SparkSession, root: str, ls: DataFrame | None = None) -> DataFrame:
    """Inventory features, materialised once so that the anomaly model does not rebuild them from the order lines."""
    if ls is None:
        with prepared_lines(spark, root, *STOCK_COLUMNS) as prepared:
            return inventory_feature_frame(spark, root, prepared)
    return cut_lineage(inventory.inventory_features(table(spark, root, "stock_positions"), ls, products.abc_xyz_classes(ls)))


def anomaly_frame(spark: SparkSession, root: str, features: DataFrame, forest_path: str | None = None) -> DataFrame:
    costs = table(spark, root, "sku_costs")
    landed = inventory.landed_cost(costs).select("sku_id", "landed_cost_gbp", "gross_margin_gbp")
    inputs = features.join(costs.select("sku_id", "unit_cost_gbp"), "sku_id", "left").join(landed, "sku_id", "left")
    return anomaly.isolation_scores(inputs, "sku_id", ANOMALY_COLUMNS, forest_path=forest_path)


def inventory_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly score per stocked SKU; the fitted forest is persisted beside the run."""
    out = run_dir(spark, "inventory_anomaly")
    scores = anomaly_frame(spark, root, inventory_feature_frame(spark, root), forest_path=out)
    record_model(spark, "inventory_anomaly", out)
    return scores


def score_frames(spark: SparkSession, root: str, ls: DataFrame | None = None):
    features = inventory_feature_frame(spark, root, ls)
    scores = inventory.inventory_scores(features, anomaly_frame(spark, root, features))
    return features, scores


def inventory_scores(spark: SparkSession, root: str) -> DataFrame:
    return score_frames(spark, root)[1]


def inventory_watchlist(spark: SparkSession, root: str) -> DataFrame:
    return inventory.inventory_watchlist(inventory_scores(spark, root))


def abc_xyz_matrix(spark: SparkSession, root: str) -> DataFrame:
    features, scores = score_frames(spark, root)
    return inventory.abc_xyz_matrix(scores, features)


# -- reports ----------------------------------------------------------------------

def forecast_profile(spark: SparkSession, root: str) -> DataFrame:
    rows, _ = forecasts(spark, root)
    return reports.forecast_profile(rows)


def customer_mix(spark: SparkSession, root: str) -> DataFrame:
    named, _, _, _, matrix = segment_frames(spark, root)
    scored, _ = churn.fit_churn(churn_frame(spark, root, matrix))
    bands = scored.select("customer_id", churn.risk_band(F.col("churn_probability")).alias("risk_band"))
    return reports.customer_mix(named, bands, matrix)


def feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    return reports.feature_correlation(product_matrix_frame(spark, root), CORRELATION_FEATURES)


def feature_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.feature_distribution(customer_matrix_frame(spark, root), DISTRIBUTION_FEATURES)


def _distribution_sql(feature: str) -> str:
    return f"""SELECT '{feature}' AS feature, COUNT(v) AS n, MIN(v) AS min, q[1] AS q1, q[2] AS median, q[3] AS q3, MAX(v) AS max,
       MIN(v) FILTER (WHERE v >= q[1] - 1.5 * (q[3] - q[1])) AS lower_whisker,
       MAX(v) FILTER (WHERE v <= q[3] + 1.5 * (q[3] - q[1])) AS upper_whisker,
       CASE WHEN COUNT(v) = 0 THEN NULL ELSE COUNT(*) FILTER (WHERE v < q[1] - 1.5 * (q[3] - q[1]) OR v > q[3] + 1.5 * (q[3] - q[1])) END AS outliers
FROM (SELECT CAST({feature} AS DOUBLE) AS v FROM mx WHERE {feature} IS NOT NULL),
     (SELECT quantile_cont(CAST({feature} AS DOUBLE), [0.25, 0.5, 0.75]) AS q FROM mx WHERE {feature} IS NOT NULL)
GROUP BY q"""


FEATURE_DISTRIBUTION_SQL = f"""
WITH {MATRIX_SQL}
""" + "\nUNION ALL\n".join(_distribution_sql(f) for f in DISTRIBUTION_FEATURES)


def model_summaries(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per model: forecast, segments, churn, inventory and trends."""
    with prepared_lines(spark, root, *PRODUCT_COLUMNS, *CUSTOMER_COLUMNS) as ls:
        fc, _ = forecasts(spark, root, ls)
        matrix = customer_matrix_frame(spark, root, ls)
        _, inv = score_frames(spark, root, ls)
        trends = cut_lineage(sku_trends(ls))
    named, _, _, _, _ = segment_frames(spark, root, matrix)
    scored = cut_lineage(churn.fit_churn(churn_frame(spark, root, matrix))[0])
    holdout = churn.classifier_metrics(scored.filter(F.col("in_holdout")), "churned", "churn_probability").collect()[0]
    per_sku = fc.groupBy("stock_code").agg(
        F.first("validation_mape").alias("validation_mape"), F.first("method_used").alias("method_used")
    )
    seg_sizes = named.groupBy("segment_name").count()
    largest = seg_sizes.orderBy(F.col("count").desc(), "segment_name").first()
    frames = [
        reports.summary_row("demand_forecast", per_sku, {
            "horizon_weeks": F.lit(8), "mean_validation_mape": F.avg("validation_mape"),
            "fallbacks": F.count_if(F.col("method_used") == "seasonal_naive"),
        }),
        reports.summary_row("customer_segments", named, {
            "segments": F.countDistinct("segment_name"), "largest_segment_size": F.lit(largest["count"] if largest else 0),
        }),
        reports.summary_row("churn", scored, {
            "positive_rate": F.avg(F.col("churned").cast("double")),
            "holdout_roc_auc": F.lit(holdout["roc_auc"]), "holdout_accuracy": F.lit(holdout["accuracy"]),
        }),
        reports.summary_row("inventory", inv, {
            "reorders": F.count_if("reorder_flag"), "mean_stockout_risk": F.avg("stockout_risk"),
        }),
        reports.summary_row("trends", trends, {
            "accelerating": F.count_if(F.col("trend_label") == "accelerating"),
            "declining": F.count_if(F.col("trend_label") == "declining"),
        }),
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def customer_actions(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: segment, RFM scores, churn band, three ranked risk factors and actions."""
    named, _, _, _, matrix = segment_frames(spark, root)
    frame = churn_frame(spark, root, matrix)
    _, model = churn.fit_churn(frame)
    return churn.customer_actions(model, frame, named)


def product_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per SKU: forecast points, validation error, classes, risks and reorder advice in one record."""
    with prepared_lines(spark, root, *PRODUCT_COLUMNS) as ls:
        fc, _ = forecasts(spark, root, ls)
        features, scores = score_frames(spark, root, ls)
    points = fc.groupBy("stock_code").agg(
        F.sort_array(F.collect_list(F.struct("forecast_week", "forecast_units", "lower_bound", "upper_bound"))).alias("forecast"),
        F.first("validation_mape").alias("validation_mape"),
        F.first("method_used").alias("method_used"),
    )
    inv = scores.join(features.select("sku_id", "abc_class", "xyz_class"), "sku_id").withColumnRenamed("sku_id", "stock_code")
    j = points.join(inv, "stock_code", "full")
    return j.select(
        "stock_code",
        F.struct(
            "forecast", "validation_mape", "method_used",
            F.struct("abc_class", "xyz_class").alias("classes"),
            F.struct("stockout_risk", "dead_stock_risk", "anomaly_score").alias("risks"),
            F.struct("order_quantity", "reorder_flag", "days_cover").alias("reorder"),
        ).alias("scorecard"),
    )
