"""Customers over time: moves between loyalty tiers, and what was known of a recipient when a campaign was sent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import day
from basketry.functions.frames import attach_scalars
from basketry.functions.money import SUM
from basketry.operators.customers import loyalty_tier
from basketry.operators.lines import positive
from basketry.sources.lake import cut_lineage

#: Days without a purchase after which a customer is inactive, and days whose spending makes a tier.
INACTIVE_AFTER = 180
TIER_DAYS = 365
PROFILE = ["age_band", "acquisition_channel", "preferred_category"]


def _month_end(month: Column) -> Column:
    """Last day of a month that is numbered by year * 12 + month - 1."""
    return F.last_day(_month_date(month))


def _month_date(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def segment_migration(lines: DataFrame) -> DataFrame:
    """How many customers moved from one segment to another, for every month and pair of segments.

    Lines are reduced to a customer's days first. The ends of the months then
    stand between those days in one window, which sees only what came before,
    so later lines never change an earlier month. Takes lines with amounts.
    """
    bought = positive(lines).where("customer_id IS NOT NULL AND NOT is_return")
    days = cut_lineage(
        bought.groupBy("customer_id", day("invoice_date").alias("_date")).agg(F.coalesce(F.sum("_net"), F.lit(0)).cast(SUM).alias("_net"))
    )
    month = F.year("_date") * 12 + F.month("_date") - 1
    span = days.agg(F.min(month).alias("_from"), F.max(month).alias("_to"))
    # From the month before the first purchase on; before that a customer stays new.
    customers = attach_scalars(days.groupBy("customer_id").agg(F.min(month).alias("_first")), span)
    ends = customers.select(
        "customer_id", F.explode(F.sequence(F.greatest("_from", F.col("_first") - 1), F.col("_to"))).alias("_month")
    ).select("customer_id", _month_end(F.col("_month")).alias("_date"), F.lit(None).cast(SUM).alias("_net"), "_month")
    rows = days.select("*", F.lit(None).cast("int").alias("_month")).unionByName(ends).withColumn("_day", F.unix_date("_date"))
    until = Window.partitionBy("customer_id").orderBy("_day")
    latest = F.max(F.when(F.col("_month").isNull(), F.col("_day"))).over(until.rangeBetween(Window.unboundedPreceding, 0))
    spent = F.sum("_net").over(until.rangeBetween(-TIER_DAYS, 0))
    seen = rows.withColumn("_latest", latest).withColumn("_spent", spent).where("_month IS NOT NULL")
    segment = (
        F.when(F.col("_latest").isNull(), "New")
        .when(F.col("_day") - F.col("_latest") > INACTIVE_AFTER, "Inactive")
        .otherwise(loyalty_tier(F.col("_spent")))
    )
    before = F.lag("to_segment").over(Window.partitionBy("customer_id").orderBy("_month"))
    return (
        seen.withColumn("to_segment", segment)
        .withColumn("from_segment", before)
        .where("from_segment IS NOT NULL")
        .groupBy(_month_date(F.col("_month")).alias("month"), "from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def campaign_training_set(sends: DataFrame, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per campaign and recipient: what was known just before the send, and whether it converted.

    A line is known once it has both happened and landed. It is filed under the
    customer's first send after that, so a customer has at most one sum per day
    and send, however many lines there are. All of a customer's history meets
    in one row, and each send looks back over it. Takes lines with amounts.
    """
    others = ["sent_date", "open_flag", "conversion_flag"]
    unique = cut_lineage(sends.groupBy("campaign_id", "customer_id").agg(*[F.max(c).alias(c) for c in others]))
    received = cut_lineage(
        unique.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.collect_list(F.struct("sent_date", "open_flag")).alias("_sends"))
    )
    known = F.when(F.col("ingested_at").isNotNull() & F.col("invoice_date").isNotNull(), F.greatest("ingested_at", "invoice_date"))
    bought = (
        positive(lines)
        .where("customer_id IS NOT NULL AND NOT is_return")
        .groupBy("customer_id", day("invoice_date").alias("_date"), known.alias("_known"))
        .agg(F.coalesce(F.sum("_net"), F.lit(0)).cast(SUM).alias("_net"))
    )
    first_send = F.array_min(F.filter(F.transform("_sends", lambda s: s["sent_date"]), lambda t: t > F.col("_known")))
    days = (
        bought.join(received, "customer_id")
        .groupBy("customer_id", "_date", first_send.alias("_send"))
        .agg(F.sum("_net").cast(SUM).alias("_net"))
        .where("_send IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.collect_list(F.struct("_date", "_send", "_net")).alias("_days"))
    )
    versions = customers.where("customer_id IS NOT NULL AND updated_at IS NOT NULL").groupBy("customer_id").agg(
        F.collect_set(F.struct("updated_at", *PROFILE)).alias("_versions")
    )
    past = received.join(days, "customer_id", "left").join(versions, "customer_id", "left")
    sent, sent_day = F.col("sent_date"), F.to_date("sent_date")
    seen = F.filter("_days", lambda d: d["_send"] <= sent)
    recent = F.filter("_seen", lambda d: d["_date"] >= F.date_sub(sent_day, TIER_DAYS))
    earlier = F.filter("_sends", lambda s: s["sent_date"] < sent)
    opens = F.filter("_earlier", lambda s: s["open_flag"].isNotNull())
    # Structs compare by their first field: the latest version before the send.
    profile = F.array_max(F.filter("_versions", lambda v: v["updated_at"] < sent))
    spent = F.aggregate("_recent", F.lit(0).cast(SUM), lambda total, d: (total + d["_net"]).cast(SUM))
    return (
        unique.join(past, "customer_id", "left")
        .withColumn("_seen", seen)
        .withColumn("_recent", recent)
        .withColumn("_earlier", earlier)
        .withColumn("_opens", opens)
        .withColumn("_profile", profile)
        .select(
            "campaign_id",
            "customer_id",
            "sent_date",
            F.date_diff(sent_day, F.array_max(F.transform("_seen", lambda d: d["_date"]))).alias("recency_days"),
            F.coalesce(F.array_size(F.array_distinct(F.transform("_recent", lambda d: d["_date"]))), F.lit(0)).cast("long").alias("frequency_365d"),
            F.coalesce(spent.cast("double"), F.lit(0.0)).alias("monetary_365d"),
            F.coalesce(F.array_size("_earlier"), F.lit(0)).cast("long").alias("prior_sends"),
            F.when(F.array_size("_opens") > 0, F.array_size(F.filter("_opens", lambda s: s["open_flag"])) / F.array_size("_opens")).alias("prior_open_rate"),
            *[F.col("_profile")[c].alias(c) for c in PROFILE],
            F.col("conversion_flag").alias("converted"),
        )
    )
