"""Customer operators: RFM, behaviour, CRM status, engagement and churn labels.

Per-customer features are grouped aggregates with partial aggregation.  The
two global orderings (frequency and monetary ranks) use the range-partitioned
rank helper, and the purchase-interval feature orders one row per customer and
day, so a customer account holding a large share of invoices does not land in a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import season_of, whole_days_between
from basketry.functions.frames import attach_scalars, first_per_key
from basketry.functions.keys import surrogate_key
from basketry.functions.ordering import with_global_rank
from basketry.functions.money import SUM
from basketry.sources.lake import cut_lineage


def latest_day(lines: DataFrame) -> DataFrame:
    """One-row frame with ``_ref``, the latest calendar date of invoice_date."""
    return lines.agg(F.to_date(F.max("invoice_date")).alias("_ref"))


def _rank_score(rank: Column, n: Column) -> Column:
    """max(1, ceil(5 (rank - 1) / (n - 1))) in integer arithmetic; 1 when n = 1."""
    num = F.lit(5) * (rank - 1)
    den = n - 1
    ceil_div = F.floor((num + den - 1) / den)
    return F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), ceil_div)).cast("int")


def rfm(lines: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Recency, frequency, monetary and order value per customer in the lookback window."""
    ref = latest_day(lines)
    sales = lines.filter(
        F.col("customer_id").isNotNull() & (F.col("quantity") > 0) & ~F.col("is_return")
    ).withColumn("_day", F.to_date("invoice_date"))
    windowed = attach_scalars(sales, ref).filter(
        (F.col("_day") >= F.date_sub(F.col("_ref"), lookback_days)) & (F.col("_day") <= F.col("_ref"))
    )
    agg = windowed.groupBy("customer_id").agg(
        F.first("_ref").alias("_ref"),
        F.max("_day").alias("_last"),
        F.countDistinct("_day").alias("frequency"),
        F.coalesce(F.sum("_net"), F.lit(0)).cast(SUM).alias("_monetary"),
    )
    return agg.select(
        "customer_id",
        F.datediff("_ref", "_last").cast("int").alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("_monetary").cast("double").alias("monetary"),
        (F.col("_monetary").cast("double") / F.col("frequency")).alias("avg_order_value"),
    )


def rfm_scores(r: DataFrame) -> DataFrame:
    """Quintile scores: r from recency percentiles, f and m from global ranks.

    Both read ``r``, which is materialised so that it is not built from the order lines twice.
    """
    r = cut_lineage(r)
    edges = r.agg(
        F.percentile("recency_days", [0.2, 0.4, 0.6, 0.8]).alias("_edges"),
        F.count(F.lit(1)).alias("_n"),
    )
    with_f = with_global_rank(r, [F.col("frequency").asc(), F.col("customer_id").asc()], "_f_rank")
    with_m = with_global_rank(with_f, [F.col("monetary").asc(), F.col("customer_id").asc()], "_m_rank")
    out = attach_scalars(with_m, edges)
    below = F.aggregate(
        F.col("_edges"), F.lit(0), lambda acc, e: acc + F.when(e < F.col("recency_days"), 1).otherwise(0)
    )
    out = (
        out.withColumn("r_score", (F.lit(5) - below).cast("int"))
        .withColumn("f_score", _rank_score(F.col("_f_rank"), F.col("_n")))
        .withColumn("m_score", _rank_score(F.col("_m_rank"), F.col("_n")))
        .withColumn("rfm_score", (100 * F.col("r_score") + 10 * F.col("f_score") + F.col("m_score")).cast("int"))
    )
    return out.select(
        "customer_id", "recency_days", "frequency", "monetary", "avg_order_value",
        "r_score", "f_score", "m_score", "rfm_score",
        F.col("rfm_score").cast("string").alias("rfm_segment"),
    )


def customer_behaviour(lines: DataFrame) -> DataFrame:
    """Basket size, breadth, channel, purchase interval and favourite season per known customer.

    Reads ``lines`` twice, so they should be materialised.
    """
    known = lines.filter(F.col("customer_id").isNotNull())
    # All but the breadth follow from the lines summed per invoice, time and channel.
    visits = cut_lineage(known.groupBy("customer_id", "invoice_no", "invoice_date", "channel").agg(
        F.sum("quantity").alias("_units"), F.sum("_net").alias("_net"), F.count(F.lit(1)).alias("_lines")
    ))
    baskets = (
        visits.groupBy("customer_id", "invoice_no")
        .agg(F.sum("_units").alias("_units"))
        .groupBy("customer_id")
        .agg(F.avg("_units").alias("avg_basket_size"))
    )
    breadth = known.select("customer_id", "category").distinct().groupBy("customer_id").agg(
        F.count("category").alias("category_breadth")
    )
    # The most frequent channel, the first by name among equals; NULL only if there is no other.
    usual = F.struct(F.col("channel").isNull(), -F.col("_lines"), F.col("channel"))
    channels = (
        visits.groupBy("customer_id", "channel").agg(F.sum("_lines").alias("_lines"))
        .groupBy("customer_id").agg(F.min_by("channel", usual).alias("preferred_channel"))
    )
    # Purchases of one day are never a whole day apart: each day needs only its first and last time and their number.
    days = (
        visits.filter(F.col("invoice_date").isNotNull()).select("customer_id", "invoice_date").distinct()
        .groupBy("customer_id", F.to_date("invoice_date").alias("_day"))
        .agg(F.min("invoice_date").alias("_first"), F.max("invoice_date").alias("_last"), F.count(F.lit(1)).alias("_times"))
    )
    before = F.lag("_last").over(Window.partitionBy("customer_id").orderBy("_day"))
    gaps = (
        days.withColumn("_gap", whole_days_between(before, F.col("_first")))
        .groupBy("customer_id")
        .agg((F.coalesce(F.sum("_gap"), F.lit(0)) / F.nullif(F.sum("_times") - 1, F.lit(0))).alias("avg_days_between_orders"))
    )
    seasons = visits.groupBy("customer_id", season_of("invoice_date").alias("_season")).agg(
        F.sum("_net").alias("_rev")
    )
    # At most four rows per customer: a per-customer window is bounded.
    best = Window.partitionBy("customer_id").orderBy(F.col("_rev").desc_nulls_last(), F.col("_season").asc())
    favourite = (
        seasons.withColumn("_rn", F.row_number().over(best))
        .filter(F.col("_rn") == 1)
        .select("customer_id", F.col("_season").alias("preferred_season"))
    )
    return (
        baskets.join(breadth, "customer_id")
        .join(channels, "customer_id")
        .join(gaps, "customer_id", "left")
        .join(favourite, "customer_id", "left")
        .select("customer_id", "avg_basket_size", "category_breadth", "preferred_channel",
                "avg_days_between_orders", "preferred_season")
    )


def frequency_trend(lines: DataFrame, recent_days: int = 90) -> DataFrame:
    """Invoices in the last 90 days against the 90 days before, per customer."""
    known = lines.filter(F.col("customer_id").isNotNull())
    ref = latest_day(lines)
    tagged = attach_scalars(known.withColumn("_day", F.to_date("invoice_date")), ref)
    recent = (F.col("_day") >= F.date_sub("_ref", recent_days)) & (F.col("_day") <= F.col("_ref"))
    prior = (F.col("_day") >= F.date_sub("_ref", 2 * recent_days)) & (
        F.col("_day") <= F.date_sub("_ref", recent_days + 1)
    )
    # Invoices before both periods count in neither: a customer's old lines become one row.
    dated = tagged.withColumn("invoice_no", F.when(recent | prior, F.col("invoice_no")))
    invoices = dated.groupBy("customer_id", "invoice_no").agg(F.max(recent).alias("_recent"), F.max(prior).alias("_prior"))
    numbered = F.col("invoice_no").isNotNull()
    agg = invoices.groupBy("customer_id").agg(
        F.count_if(numbered & F.col("_recent")).alias("recent_invoices"),
        F.count_if(numbered & F.col("_prior")).alias("prior_invoices"),
    )
    r, p = F.col("recent_invoices"), F.col("prior_invoices")
    label = F.when(r > 1.1 * p, "increasing").when(r < 0.9 * p, "declining").otherwise("stable")
    return agg.select("customer_id", r.cast("long").alias("recent_invoices"),
                      p.cast("long").alias("prior_invoices"), label.alias("frequency_trend"))


def current_customers(crm: DataFrame) -> DataFrame:
    """The CRM version with the greatest ``updated_at`` per customer."""
    return first_per_key(crm, ["customer_id"], "updated_at")


def loyalty_tier(value: Column) -> Column:
    return (
        F.when(value.isNull(), None)
        .when(value < 50, "Bronze")
        .when(value < 150, "Silver")
        .when(value < 350, "Gold")
        .otherwise("Platinum")
    )


def customer_status(current: DataFrame, as_of: str = "2024-08-31", active_days: int = 180) -> DataFrame:
    """Loyalty tier, recency-based activity and a pseudonymised email per customer."""
    days = F.datediff(F.to_date(F.lit(as_of)), F.to_date("last_purchase_date"))
    email = F.lower(F.trim(F.col("email")))
    return current.select(
        "customer_id",
        loyalty_tier(F.col("customer_lifetime_value_gbp")).alias("loyalty_tier"),
        F.when(days.isNotNull(), days <= active_days).alias("is_active_by_recency"),
        F.when(email.isNotNull(), F.sha2(email, 256)).alias("email_hash"),
    )


# UK regions by postcode area: six central London areas, then prefixes tested in order.
CENTRAL_LONDON = ("EC", "WC", "W1", "SW1", "SE1", "E1")
REGION_PREFIXES = (("LS", "Yorkshire"), ("L", "North West"), ("M", "Greater Manchester"), ("B", "West Midlands"))


def geo_region(postcode_area: Column) -> Column:
    expr = F.when(postcode_area.isin(*CENTRAL_LONDON), F.lit("Central London"))
    for prefix, region in REGION_PREFIXES:
        expr = expr.when(postcode_area.startswith(prefix), F.lit(region))
    return expr.otherwise(F.lit("Other UK"))


def customer_dimension(current: DataFrame, load_date: Column | None = None) -> DataFrame:
    """Current customer dimension rows with a derived UK region."""
    load = load_date if load_date is not None else F.current_date()
    email = F.col("email")
    return current.select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        "age_band",
        "gender",
        "acquisition_channel",
        F.to_date("first_purchase_date").alias("first_purchase_date"),
        F.to_date("registration_date").alias("registration_date"),
        F.when(email.isNotNull(), F.lower(F.trim(F.substring_index(email, "@", -1)))).alias("email_domain"),
        geo_region(F.col("postcode_area")).alias("geo_region"),
        load.alias("valid_from"),
        F.to_date(F.lit("9999-12-31")).alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def campaign_engagement(sends: DataFrame) -> DataFrame:
    """Open, click and conversion rates per customer over all campaigns."""
    unique = sends.dropDuplicates(["campaign_id", "customer_id"])

    def rate(flag: str) -> Column:
        return F.avg(F.col(flag).cast("int")).cast("double").alias(flag.replace("_flag", "_rate"))

    return unique.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("campaigns"),
        rate("open_flag"),
        rate("click_flag"),
        rate("conversion_flag"),
    )


CRM_COLUMNS = [
    "postcode_area", "age_band", "gender", "acquisition_channel", "first_purchase_date",
    "last_purchase_date", "customer_lifetime_value_gbp", "total_orders", "is_active", "preferred_category",
]


def customer_matrix(scores: DataFrame, behaviour: DataFrame, trend: DataFrame, current: DataFrame) -> DataFrame:
    """RFM scores joined to behaviour, frequency trend and current CRM attributes."""
    crm = current.select(
        "customer_id", *CRM_COLUMNS,
        loyalty_tier(F.col("customer_lifetime_value_gbp")).alias("loyalty_tier"),
        geo_region(F.col("postcode_area")).alias("geo_region"),
    )
    return (
        scores.join(behaviour, "customer_id", "left")
        .join(trend.select("customer_id", "frequency_trend"), "customer_id", "left")
        .join(crm, "customer_id", "left")
    )


def churn_labels(matrix: DataFrame, min_class: int = 10) -> DataFrame:
    """Churn label per customer with the activity flag, falling back to recency rules.

    The rule is chosen from one-row class counts, then applied to all rows.
    """
    flag_churn = ~F.coalesce(F.col("is_active"), F.lit(False))
    stats = matrix.agg(
        F.count_if(flag_churn).alias("_pos1"),
        F.count(F.lit(1)).alias("_n"),
        F.percentile("recency_days", 0.75).alias("_p75"),
        F.percentile("recency_days", 0.5).alias("_p50"),
    )
    rule2 = (F.col("recency_days") >= F.col("_p75")) | (F.coalesce(F.col("frequency_trend"), F.lit("")) == "declining")
    rule2 = F.coalesce(rule2, F.lit(False))
    rule3 = F.coalesce(F.col("recency_days") > F.col("_p50"), F.lit(False))
    with_stats = attach_scalars(matrix, stats)
    counts2 = with_stats.agg(F.count_if(rule2).alias("_pos2"))
    with_stats = attach_scalars(with_stats, counts2)
    minority1 = F.least(F.col("_pos1"), F.col("_n") - F.col("_pos1"))
    use1 = minority1 >= min_class
    use2 = ~use1 & (F.col("_pos2") > 0) & (F.col("_pos2") < F.col("_n"))
    rule = F.when(use1, "crm_flag").when(use2, "recency_or_trend").otherwise("recency_median")
    churned = F.when(use1, flag_churn).when(use2, rule2).otherwise(rule3)
    return with_stats.select("customer_id", churned.alias("churned"), rule.alias("label_rule"))


SEGMENT_NAMES = ["Champions", "Loyal", "Growth", "At Risk", "Dormant", "Reactivation"]


def segment_name(rank: Column) -> Column:
    expr = F.concat(F.lit("Segment "), rank.cast("string"))
    for i, name in reversed(list(enumerate(SEGMENT_NAMES, start=1))):
        expr = F.when(rank == i, F.lit(name)).otherwise(expr)
    return expr


def segment_profiles(assigned: DataFrame, cluster_col: str = "cluster_id") -> DataFrame:
    """Size and mean R, F, M per cluster; clusters ranked by value and named."""
    prof = assigned.groupBy(cluster_col).agg(
        F.count(F.lit(1)).alias("size"),
        F.avg("recency_days").alias("mean_recency"),
        F.avg("frequency").alias("mean_frequency"),
        F.avg("monetary").alias("mean_monetary"),
    )
    # One row per cluster (k rows): a global ranking window is bounded.
    w = Window.orderBy(F.col("mean_monetary").desc(), F.col("mean_frequency").desc(),
                       F.col("mean_recency").asc(), F.col(cluster_col).asc())
    ranked = prof.withColumn("segment_rank", F.row_number().over(w).cast("int"))
    return ranked.select(
        F.col(cluster_col).cast("int").alias("cluster_id"), "segment_rank",
        segment_name(F.col("segment_rank")).alias("segment_name"),
        F.col("size").cast("long").alias("size"), "mean_recency", "mean_frequency", "mean_monetary",
    )
