"""Merchandising questions: profit per channel, stock-outs, competitors' prices, recommendations and unusual days."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import day, month_start
from basketry.functions.frames import attach_scalars
from basketry.functions.money import SUM
from basketry.functions.ordering import with_global_rank
from basketry.functions.percentiles import exact_percentiles
from basketry.operators.inventory import landed_cost
from basketry.operators.lines import positive
from basketry.operators.neighbours import Votes, nearest_items
from basketry.sources.lake import cut_lineage
from basketry.sources.payloads import flatten_variants

#: Neighbours of a SKU that count toward a recommendation, and products recommended to a customer.
NEIGHBOURS = 20
OFFERED = 5
#: Neighbours of SKUs up to this many, 16 bytes each, are sent to every task.
SENT_NEIGHBOURS = 10_000_000

#: What a sales day is judged by; each is compared with its usual range.
UNUSUAL_FEATURES = ["units", "weekday_ratio", "cv_7d", "cv_28d"]
#: Share of days marked as anomalies.
UNUSUAL_SHARE = 0.02


def channel_profit(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Net revenue, product cost, channel fees and profit per invoice month and channel.

    Lines are summed per month, channel and SKU before costs are joined, so the
    join has as many rows as there are such sums, however busy a SKU is.
    Revenue of SKUs without a landed cost is reported apart. Takes lines with amounts.
    """
    sold = lines.where("_net IS NOT NULL").groupBy(month_start("invoice_date").alias("month"), "channel", "stock_code").agg(
        F.sum("quantity").alias("_units"), F.sum("_net").cast(SUM).alias("_revenue")
    )
    extra = ["fulfilment_cost_gbp", "packaging_cost_gbp", "markdown_cost_gbp"]
    per_sku = landed_cost(costs).where("landed_cost_gbp IS NOT NULL").join(costs.select("sku_id", *extra), "sku_id")
    unit_cost = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in extra), F.col("landed_cost_gbp"))
    fee = (
        F.when(F.col("channel") == "amazon", F.col("amazon_fee_gbp"))
        .when(F.col("channel") == "ebay", F.col("ebay_fee_gbp"))
        .when(F.col("channel") == "web", F.col("shopify_fee_gbp"))
    )
    joined = sold.join(per_sku.withColumn("_unit_cost", unit_cost), F.col("stock_code") == F.col("sku_id"), "left")
    costed = F.col("sku_id").isNotNull()
    total = lambda value, of: F.coalesce(F.sum(F.when(of, value)).cast("double"), F.lit(0.0))
    sums = joined.groupBy("month", "channel").agg(
        total(F.col("_revenue"), costed).alias("net_revenue_gbp"),
        total(F.col("_units") * F.col("_unit_cost"), costed).alias("product_cost_gbp"),
        total(F.col("_units") * F.coalesce(fee, F.lit(0.0)), costed).alias("channel_fees_gbp"),
        total(F.col("_revenue"), ~costed).alias("uncosted_revenue_gbp"),
    )
    profit = F.col("net_revenue_gbp") - F.col("product_cost_gbp") - F.col("channel_fees_gbp")
    return sums.select(
        "month", "channel", "net_revenue_gbp", "product_cost_gbp", "channel_fees_gbp", profit.alias("profit_gbp"), "uncosted_revenue_gbp"
    )


def stockout_losses(snapshots: DataFrame, costs: DataFrame) -> DataFrame:
    """Every run of out-of-stock snapshots of a product in a warehouse, with the sales it probably cost.

    A pair has one snapshot a day, so its window stays small at any number of pairs.
    """
    pair = ["product_id", "warehouse_id"]
    days = snapshots.groupBy("snapshot_date", *pair).agg(
        (F.max("stock_on_hand") <= 0).alias("_out"), F.max("avg_daily_units_sold_30d").alias("_rate")
    )
    in_time = Window.partitionBy(*pair).orderBy("snapshot_date")
    # Snapshots with stock seen so far number the spells between them.
    numbered = days.select(
        "*",
        F.count(F.when(F.coalesce("_out", F.lit(False)), None).otherwise(1)).over(in_time).alias("_spell"),
        F.max("snapshot_date").over(Window.partitionBy(*pair)).alias("_latest"),
    )
    spells = numbered.where("_out").groupBy(*pair, "_spell").agg(
        F.min("snapshot_date").alias("start_date"),
        F.max("snapshot_date").alias("end_date"),
        F.avg("_rate").alias("_rate"),
        F.max("_latest").alias("_latest"),
    )
    length = F.date_diff("end_date", "start_date") + 1
    prices = costs.select(F.col("sku_id").alias("product_id"), "unit_price_gbp")
    return spells.join(prices, "product_id", "left").select(
        *pair,
        "start_date",
        "end_date",
        length.alias("days"),
        (F.col("end_date") == F.col("_latest")).alias("is_open"),
        (length * F.col("_rate")).alias("lost_units"),
        (length * F.col("_rate") * F.col("unit_price_gbp")).alias("lost_revenue_gbp"),
    )


def title_words(title: Column) -> Column:
    """The different words of a title, in order: runs of letters and digits, in lower case."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(title), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))))


def titles_within(titles: DataFrame, offered: DataFrame) -> DataFrame:
    """(_words, _offered): each title of ``titles`` with the titles of ``offered`` that have all its words.

    Both sides are different lists of words. A title is looked up by its two
    rarest words, and only where both are found the others are checked.
    """
    by_word = offered.select("_offered", F.explode("_offered").alias("_first"))
    counts = by_word.groupBy("_first").agg(F.count(F.lit(1)).alias("_n"))
    # A word that no offered title has drops out here, and with it each title that has it.
    rarest = (
        titles.select("_words", F.explode("_words").alias("_first"))
        .join(counts, "_first")
        .groupBy("_words")
        .agg(F.array_sort(F.collect_list(F.struct("_n", "_first"))).alias("_by"))
        .where(F.size("_by") == F.size("_words"))
        .select("_words", F.col("_by")[0]["_first"].alias("_first"), F.get("_by", F.least(F.size("_by") - 1, F.lit(1)))["_first"].alias("_second"))
    )
    found = by_word.join(rarest.select("_first", "_second").distinct(), "_first").where(F.array_contains("_offered", F.col("_second")))
    return found.join(rarest, ["_first", "_second"]).where(F.size(F.array_except("_words", "_offered")) == 0).select("_words", "_offered")


def competitor_prices(catalogue: DataFrame, pages: DataFrame) -> DataFrame:
    """Own price of each product against new marketplace listings whose titles have all words of its title.

    Titles with the same words are compared once, and equal prices under them
    are counted together. A listing found repeatedly counts as found last.
    """
    found = pages.select("page_id", F.posexplode("item_summaries").alias("_at", "i")).where("i.itemId IS NOT NULL")
    latest = found.groupBy("i.itemId").agg(
        F.max_by(
            F.struct("i.title", "i.condition", F.col("i.price.currency").alias("currency"), F.col("i.price.value").try_cast("double").alias("price")),
            F.struct("page_id", "_at"),
        ).alias("_last")
    )
    offers = cut_lineage(
        latest.select("_last.*")
        .where((F.col("currency") == "GBP") & (F.col("price") > 0) & F.col("condition").rlike(r"(?i)^\s*new\s*$"))
        .groupBy(title_words(F.col("title")).alias("_offered"), "price")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    own = cut_lineage(
        flatten_variants(catalogue)
        .where("price_gbp > 0")
        .groupBy("product_id")
        .agg(F.min("price_gbp").alias("own_price_gbp"), F.max(title_words(F.col("title"))).alias("_words"))
    )
    matched = titles_within(own.select("_words").distinct(), offers.select("_offered").distinct())
    asked = matched.join(offers, "_offered").groupBy("_words").agg(
        F.sum("_n").alias("offers"),
        F.min("price").alias("lowest_offer_gbp"),
        F.percentile("price", 0.5, F.col("_n")).alias("median_offer_gbp"),
    )
    median = F.col("median_offer_gbp")
    return own.join(asked, "_words").select(
        "product_id", "own_price_gbp", "offers", "lowest_offer_gbp", "median_offer_gbp",
        (100 * (F.col("own_price_gbp") - median) / median).alias("price_gap_pct"),
    )


def _offers_by_votes(owned: DataFrame, near: DataFrame, items: int, offered: int) -> DataFrame:
    """(person, rank, candidate, _score), with the neighbours of all items in every task."""
    found = near.select("item", "neighbour", "likeness").toArrow()
    votes = owned.sparkSession.sparkContext.broadcast(Votes(*[found[c].to_numpy() for c in ("item", "neighbour", "likeness")], items))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [votes.value.best(held.values.to_numpy(), offered) for held in batch["held"]]
            sizes = [len(candidates) for candidates, _ in best]
            yield pa.RecordBatch.from_pydict({
                "person": pa.array(np.repeat(batch["person"].to_numpy(), sizes)),
                "rank": pa.array(np.concatenate([np.arange(1, n + 1) for n in sizes] or [[]]).astype(np.int32)),
                "candidate": pa.array(np.concatenate([c for c, _ in best] or [[]]).astype(np.int64)),
                "_score": pa.array(np.concatenate([s for _, s in best] or [[]]).astype(np.int64)),
            })

    held = owned.groupBy("person").agg(F.collect_list("item").alias("held"))
    return held.mapInArrow(run, "person long, rank int, candidate long, _score long")


def _offers_by_join(owned: DataFrame, near: DataFrame, offered: int) -> DataFrame:
    """The same from joins, for catalogues whose neighbours don't fit into a task."""
    votes = near.select(F.col("neighbour").alias("item"), F.col("item").alias("candidate"), "likeness")
    # What is owned joins the sums as rows of their own, which tells candidates from possessions.
    scores = (
        owned.join(votes, "item").select("person", "candidate", "likeness", F.lit(False).alias("_owned"))
        .unionByName(owned.select("person", F.col("item").alias("candidate"), F.lit(0).cast("long").alias("likeness"), F.lit(True).alias("_owned")))
        .groupBy("person", "candidate")
        .agg(F.sum("likeness").alias("_score"), F.max("_owned").alias("_owned"))
        .where("NOT _owned")
    )
    best = Window.partitionBy("person").orderBy(F.desc("_score"), "candidate")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= offered).select("person", "rank", "candidate", "_score")


def product_recommendations(lines: DataFrame, neighbours: int = NEIGHBOURS, offered: int = OFFERED, sent: int = SENT_NEIGHBOURS) -> DataFrame:
    """The products to offer each customer next, from what customers with similar purchases own.

    Purchases are reduced to what each customer owns. Up to ``sent`` neighbours
    of SKUs are sent to every task, which then looks only at the SKUs that can be
    among a customer's best. Scores are summed in millionths, which makes ties exact.
    """
    kept = positive(lines).where("customer_id IS NOT NULL AND stock_code IS NOT NULL AND NOT is_return")
    named = cut_lineage(kept.select("customer_id", "stock_code").distinct())
    numbered = lambda df, by, name: cut_lineage(with_global_rank(df, [F.col(by)], name).withColumn(name, F.col(name) - 1))
    people = numbered(named.select("customer_id").distinct(), "customer_id", "person")
    items = numbered(named.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n")), "stock_code", "item")
    owned = cut_lineage(named.join(people, "customer_id").join(items, "stock_code").select("person", "item"))
    near = cut_lineage(nearest_items(owned, items.select("item", "n"), neighbours))
    top = _offers_by_votes(owned, near, items.count(), offered) if near.count() <= sent else _offers_by_join(owned, near, offered)
    return top.join(people, "person").join(items.withColumnRenamed("item", "candidate"), "candidate").select(
        "customer_id", "rank", "stock_code", (F.col("_score") / 1_000_000).alias("score")
    )


def sales_day_features(lines: DataFrame) -> DataFrame:
    """Units of each SKU and day with sales, against the same weekday and the days before; days without sales count as 0."""
    days = (
        positive(lines)
        .where("stock_code IS NOT NULL")
        .groupBy(day("invoice_date").alias("sale_date"), "stock_code")
        .agg(F.sum("quantity").alias("units"))
        .withColumn("_day", F.unix_date("sale_date"))
        .withColumn("_u", F.col("units").cast("double"))
    )
    before = lambda first, last: Window.partitionBy("stock_code").orderBy("_day").rangeBetween(-first, -last)
    total = lambda value, window: F.coalesce(F.sum(value).over(window), F.lit(0.0))
    weekdays = sum((total("_u", before(7 * k, 7 * k)) for k in range(1, 5)), F.lit(0.0))
    out = days.withColumn("_weekdays", weekdays)
    for n in (7, 28):
        out = out.withColumn(f"_s{n}", total("_u", before(n, 1))).withColumn(f"_q{n}", total(F.col("_u") * F.col("_u"), before(n, 1)))

    def variation(n: int) -> Column:
        held, squares = F.col(f"_s{n}"), F.col(f"_q{n}")
        spread = F.sqrt(F.greatest(squares - held * held / n, F.lit(0.0)) / (n - 1))
        return F.when(held != 0, spread / (held / n)).alias(f"cv_{n}d")

    ratio = F.when(F.col("_weekdays") != 0, F.col("_u") / (F.col("_weekdays") / 4))
    return out.select("sale_date", "stock_code", "units", ratio.alias("weekday_ratio"), variation(7), variation(28))


def fit_usual_ranges(features: DataFrame, share: float = UNUSUAL_SHARE) -> DataFrame:
    """What is usual, per feature: the median of its logarithm, and the distance from it that few rows exceed.

    Each feature may be exceeded by its part of ``share``, so the rows beyond
    any of the limits are no more than are marked.
    """
    long = features.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.log1p(F.col(c).cast("double")).alias("value")) for c in UNUSUAL_FEATURES])
        ).alias("_f")
    ).select("_f.*").where("value IS NOT NULL")
    centres = cut_lineage(exact_percentiles(long, "feature", "value", [0.5]).select("feature", F.col("percentiles")[0].alias("centre")))
    away = long.join(F.broadcast(centres), "feature").select("feature", F.abs(F.col("value") - F.col("centre")).alias("distance"))
    limits = exact_percentiles(away, "feature", "distance", [1 - share / len(UNUSUAL_FEATURES)])
    return centres.join(limits.select("feature", F.col("percentiles")[0].alias("reach")), "feature")


def sales_anomalies(features: DataFrame, ranges: DataFrame, share: float = UNUSUAL_SHARE) -> DataFrame:
    """Score each sales day by its most unusual feature and mark the ``share`` with the highest scores.

    A feature counts by its distance from the usual value, in units of the
    distance that few rows exceed; the score maps that to [0, 1).
    """
    known = ranges.agg(F.map_from_entries(F.collect_list(F.struct("feature", F.struct("centre", "reach")))).alias("_usual"))
    usual = lambda c: F.col("_usual")[c]
    distance = lambda c: F.abs(F.log1p(F.col(c).cast("double")) - usual(c)["centre"]) / F.greatest(usual(c)["reach"], F.lit(1e-9))
    furthest = F.greatest(*[F.coalesce(distance(c), F.lit(0.0)) for c in UNUSUAL_FEATURES])
    scored = attach_scalars(features, known).withColumn("_d", furthest).withColumn("anomaly_score", F.col("_d") / (1 + F.col("_d"))).drop("_usual", "_d")
    ranked = with_global_rank(scored, [F.desc("anomaly_score"), F.col("sale_date"), F.col("stock_code")], "_rank")
    marked = ranked.agg(F.round(share * F.count(F.lit(1))).alias("_marked"))
    return attach_scalars(ranked, marked).select(
        "sale_date", "stock_code", *UNUSUAL_FEATURES, "anomaly_score", (F.col("_rank") <= F.col("_marked")).alias("is_anomaly")
    )
