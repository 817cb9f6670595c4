"""Approximate queries against exact computations over the same lines."""

from __future__ import annotations

import math
from collections import defaultdict

from basketry.operators.products import approx_customer_reach
from basketry.plans import products
from tests.oracle import duck


def test_price_quantiles_within_rank_tolerance(spark, sf001):
    got = {r.stock_code: r for r in products.approx_price_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    rows = con.execute("""
        SELECT stock_code, max(unit_price_gbp) AS p FROM retail_lines
        GROUP BY invoice_no, line_no, stock_code HAVING stock_code IS NOT NULL AND max(unit_price_gbp) IS NOT NULL""").fetchall()
    prices = defaultdict(list)
    for sku, p in rows:
        prices[sku].append(p)
    assert set(got) == set(prices)
    for sku, ps in prices.items():
        ps.sort()
        n = len(ps)
        r = got[sku]
        assert r.n == n and r.p10 <= r.p50 <= r.p90
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(ps) if x == v]
            assert ranks, (sku, v)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n), (sku, q)


def test_customer_reach_accuracy(spark, sf001):
    got = {(r.stock_code, r.month_start): r.approx_customers for r in products.approx_customer_reach(spark, sf001).collect()}
    con = duck(sf001)
    exact = dict(((s, m), c) for s, m, c in con.execute("""
        WITH l AS (SELECT invoice_no, line_no, max(stock_code) AS s, max(customer_id) AS c, max(quantity) AS q,
                          max(invoice_date) AS d FROM retail_lines GROUP BY 1, 2)
        SELECT s, CAST(date_trunc('month', d) AS DATE) AS m, COUNT(DISTINCT c) FROM l
        WHERE s IS NOT NULL AND c IS NOT NULL AND q > 0 GROUP BY 1, 2""").fetchall())
    assert set(got) == set(exact)
    for k, c in exact.items():
        if c < 100:
            assert got[k] == c
        else:
            assert abs(got[k] - c) <= 0.05 * c


def test_reach_is_exact_for_groups_with_few_lines_and_close_for_busy_ones(spark):
    # Made-up sales: 40 SKUs, each bought by 1,000 customers of its own in one month.
    rows = spark.range(40_000).selectExpr(
        "concat('s', id % 40) AS stock_code", "concat('c', id) AS customer_id", "TIMESTAMP_NTZ'2024-05-06 07:08:09' AS invoice_date", "1L AS quantity"
    )
    assert {r.approx_customers for r in approx_customer_reach(rows).collect()} == {1000}
    sketched = [r.approx_customers for r in approx_customer_reach(rows, sketch_from=1000).collect()]
    assert len(sketched) == 40 and all(abs(n - 1000) <= 50 for n in sketched)
