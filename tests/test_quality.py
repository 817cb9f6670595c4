"""Quality checks against DuckDB statements of their deterministic columns."""

from __future__ import annotations

import pytest

from basketry.plans import quality
from tests.oracle import assert_same, duck

FREE = ("message", "checked_at")

CASES = [
    (quality.dq_row_count, quality.DQ_ROW_COUNT_SQL, ["table_name"]),
    (quality.dq_nulls, quality.DQ_NULLS_SQL, ["table_name"]),
    (quality.dq_duplicates, quality.DQ_DUPLICATES_SQL, ["table_name"]),
    (quality.dq_price, quality.DQ_PRICE_SQL, ["table_name"]),
    (quality.dq_referential, quality.DQ_REFERENTIAL_SQL, ["table_name", "target"]),
    (quality.dq_range, quality.DQ_RANGE_SQL, ["table_name", "target"]),
    (quality.dq_continuity, quality.DQ_CONTINUITY_SQL, ["table_name", "target"]),
    (quality.dq_gtin, quality.DQ_GTIN_SQL, ["table_name"]),
    (quality.dq_freshness, quality.DQ_FRESHNESS_SQL, ["table_name"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, query, sql, key):
    root = request.getfixturevalue(scale)
    df = query(spark, root)
    assert_same(df.drop(*[c for c in FREE if c in df.columns]), duck(root), sql, key)


def test_standard_suite_is_the_union(spark, sf001):
    std = {(r.table_name, r.check_name): (r.status, r.rows_checked, r.rows_failed)
           for r in quality.dq_standard(spark, sf001).collect()}
    assert len(std) == 10
    parts = quality.dq_row_count(spark, sf001).unionByName(quality.dq_nulls(spark, sf001)).unionByName(
        quality.dq_duplicates(spark, sf001)).unionByName(quality.dq_price(spark, sf001))
    for r in parts.collect():
        assert std[(r.table_name, r.check_name)] == (r.status, r.rows_checked, r.rows_failed)


def test_lake_and_rollup(spark, sf001):
    lake = quality.dq_lake(spark, sf001).collect()
    names = {(r.table_name, r.check_name, r.target) for r in lake}
    assert ("catalogue_products", "date_continuity", "updated_at") in names
    assert ("crm_customers", "date_continuity", "registration_date") in names
    assert sum(1 for r in lake if r.check_name == "row_count") == 12
    roll = {r.table_name: r for r in quality.dq_rollup(spark, sf001).collect()}
    assert roll["*"].checks == len(lake)
    assert sum(r.checks for t, r in roll.items() if t != "*") == len(lake)


def test_output_contract(spark, sf001):
    rows = {r.output_name: r for r in quality.dq_output_contract(spark, sf001).collect()}
    assert set(rows) == {"product_matrix", "customer_matrix"}
    for r in rows.values():
        assert r.missing_columns == [] and r.row_count > 0
