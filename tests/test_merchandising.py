"""Merchandising and loyalty queries against their DuckDB statements; laws of the anomaly scores."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators import merchandising as ops
from basketry.operators import neighbours
from basketry.plans import loyalty, merchandising
from basketry.plans.inputs import lines
from tests.oracle import assert_same, duck

CASES = [
    (merchandising.channel_profit, merchandising.CHANNEL_PROFIT_SQL, ["month", "channel"]),
    (merchandising.stockout_losses, merchandising.STOCKOUT_LOSSES_SQL, ["product_id", "warehouse_id", "start_date"]),
    (merchandising.competitor_prices, merchandising.COMPETITOR_PRICES_SQL, ["product_id"]),
    (merchandising.product_recommendations, merchandising.PRODUCT_RECOMMENDATIONS_SQL, ["customer_id", "rank"]),
    (loyalty.segment_migration, loyalty.SEGMENT_MIGRATION_SQL, ["month", "from_segment", "to_segment"]),
    (loyalty.campaign_training_set, loyalty.CAMPAIGN_TRAINING_SET_SQL, ["campaign_id", "customer_id"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_sql(spark, request, data, query, sql, key):
    root = request.getfixturevalue(data)
    got = query(spark, root)
    assert got.count() > 0
    assert_same(got, duck(root), sql, key)


def test_days_of_sales_are_compared_with_the_days_before(spark):
    # Made-up sales: 10 units on day 0, 20 on day 7, 30 on day 8.
    sold = [("a", "2024-01-01", 10), ("a", "2024-01-08", 20), ("a", "2024-01-09", 30)]
    rows = spark.createDataFrame(sold, "stock_code string, invoice_date string, quantity long")
    got = {str(r.sale_date)[-2:]: r for r in ops.sales_day_features(rows).collect()}
    assert (got["01"].weekday_ratio, got["01"].cv_7d, got["01"].cv_28d) == (None, None, None)
    assert got["08"].weekday_ratio == 20 / (10 / 4) and got["09"].weekday_ratio is None
    assert got["08"].cv_7d == pytest.approx(7**0.5) and got["08"].cv_28d == pytest.approx(28**0.5)
    # One day of 20 units and six without: mean 20/7.
    assert got["09"].cv_7d == pytest.approx(7**0.5)


def test_unusual_days_are_marked(spark, sf001):
    kept = lines(spark, sf001).select("stock_code", "invoice_date", "quantity")
    most = kept.agg(F.max("quantity")).first()[0]
    # One made-up day with a thousand times the largest units.
    spike = spark.createDataFrame([("spiked", "2023-03-03", 1000 * most)], "stock_code string, invoice_date string, quantity long")
    features = ops.sales_day_features(kept.unionByName(spike.withColumn("invoice_date", F.to_timestamp_ntz("invoice_date"))))
    rows = ops.sales_anomalies(features, ops.fit_usual_ranges(features)).collect()
    marked = [r for r in rows if r.is_anomaly]
    assert len(marked) == round(0.02 * len(rows))
    assert min(r.anomaly_score for r in marked) >= max(r.anomaly_score for r in rows if not r.is_anomaly)
    assert all(0 <= r.anomaly_score <= 1 for r in rows) and "spiked" in {r.stock_code for r in marked}


def test_sales_anomalies_are_repeatable(spark, sf0001):
    first, again = (merchandising.sales_anomalies(spark, sf0001) for _ in range(2))
    assert first.count() > 0 and first.exceptAll(again).count() == again.exceptAll(first).count() == 0


def test_titles_are_found_in_titles_that_have_all_their_words(spark):
    # Made-up titles of few words, so that each word is in many of them.
    words = "a b c d e f g".split()
    short = [list(w) for n in (1, 2, 3) for w in combinations(words, n)] + [["a", "x"], []]
    long = [list(w) for n in (1, 4, 5) for w in combinations(words, n)] + [[]]
    found = ops.titles_within(spark.createDataFrame([(w,) for w in short], "_words array<string>"), spark.createDataFrame([(w,) for w in long], "_offered array<string>"))
    expected = [("".join(s), "".join(x)) for s in short for x in long if s and set(s) <= set(x)]
    assert sorted(("".join(r._words), "".join(r._offered)) for r in found.collect()) == sorted(expected)


def test_nearest_items_over_all_pairs(spark, monkeypatch):
    # Made-up owners: one has everything, the others a few items each.
    monkeypatch.setattr(neighbours, "BLOCK_ITEMS", 7)
    draw = random.Random(3)
    holds = [set(range(90))] + [set(draw.choices(range(90), k=draw.randrange(1, 12))) for _ in range(3000)]
    owned = spark.createDataFrame([(p, i) for p, held in enumerate(holds) for i in held], "person long, item long")
    n = Counter(i for held in holds for i in held)
    both = Counter(pair for held in holds for pair in permutations(held, 2))
    expected = []
    for a in range(90):
        like = lambda b: math.floor(1e6 * both[a, b] / math.sqrt(n[a] * n[b]) + 0.5)
        expected += [(a, b, like(b)) for b in sorted(set(range(90)) - {a}, key=lambda b: (-like(b), b))[:5]]
    found = neighbours.nearest_items(owned, spark.createDataFrame(list(n.items()), "item long, n long"), 5)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_recommendations_do_not_depend_on_where_scores_are_summed(spark):
    # Made-up purchases of 60 SKUs by 300 customers.
    draw = random.Random(6)
    rows = [(f"c{draw.randrange(300)}", f"s{int(60 * draw.random() ** 2)}", 1, False) for _ in range(2000)]
    bought = spark.createDataFrame(rows, "customer_id string, stock_code string, quantity long, is_return boolean")
    sent, joined = (ops.product_recommendations(bought, sent=n) for n in (10**6, 0))
    assert sent.count() > 0 and sent.exceptAll(joined).count() == joined.exceptAll(sent).count() == 0


def test_best_votes_are_found_without_looking_at_all():
    draw = np.random.default_rng(4)
    near = {(i, int(j)): int(draw.integers(1, 50)) for i in range(400) for j in draw.zipf(1.3, 12) % 400 if i != j}
    item, neighbour = np.array(list(near)).T
    votes = neighbours.Votes(item, neighbour, np.array(list(near.values())), 400)
    for size in (1, 3, 30, 390, 400):
        held = draw.permutation(400)[:size]
        scores = Counter()
        for (i, j), likeness in near.items():
            scores[i] += likeness * (j in held and i not in held)
        expected = sorted(((-n, i) for i, n in scores.items() if n))[:5]
        assert [(-s, i) for i, s in zip(*votes.best(held, 5, looked_at=1))] == expected
