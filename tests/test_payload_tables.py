"""Payloads and documents turned into tables."""

from __future__ import annotations

from collections import defaultdict

from basketry.plans import payloads
from basketry.plans.inputs import table
from basketry.sources.documents import load_documents
from tests.oracle import assert_same, duck


def test_observations_match_sql(spark, sf001):
    assert_same(payloads.flatten_observations(spark, sf001), duck(sf001), payloads.FLATTEN_OBSERVATIONS_SQL)


def test_catalogue_has_every_product_once(spark, sf001):
    flat = payloads.flatten_catalogue(spark, sf001)
    ids = {p["_id"] for page in table(spark, sf001, "product_pages").collect() for p in page.products if p and p["_id"]}
    found = [r.product_id for r in flat.select("product_id").collect()]
    assert len(flat.columns) == 12 and len(found) == len(set(found)) and ids and ids <= set(found)


def test_listings_and_trade_keep_every_record(spark, sf001):
    pages = table(spark, sf001, "listing_pages").collect()
    assert payloads.flatten_listings(spark, sf001).count() == sum(len([i for i in p.item_summaries if i]) for p in pages) > 0
    latest = {}
    for p in table(spark, sf001, "statistics_payloads").orderBy("fetched_at").collect():
        latest[p.source, p.month_id] = len(p.value)
    assert payloads.conform_trade(spark, sf001).count() == sum(latest.values()) > 0


def test_documents_of_every_shape(spark, tmp_path):
    # Made-up documents, one for each shape and two that can't be read.
    bodies = {
        "array": '[{"a": 1.50, "b": {"c": null}}, {}, 7]',
        "listed": '{"total": 1, "data": [{"name": "caf\\u00e9", "tags": [1, "x", {"y": 2.0}]}]}',
        "regions": '{"north": [{"n": 1}, true], "when": "now"}',
        "scalar": ' "x" ',
        "cut": '{"a": [1, 2',
        "empty": "",
    }
    docs = spark.createDataFrame([(name, "shop", body) for name, body in bodies.items()], "file_name string, source_system string, body string")
    found = defaultdict(set)
    for r in load_documents(spark, docs, f"{tmp_path}/out").collect():
        found[r.file_name].add((r.record_no, r.field, r.field_value))
    assert found == {
        "array": {(1, "a", "1.50"), (1, "b.c", None), (3, "value", "7")},
        "listed": {(1, "name", "café"), (1, "tags", '[1,"x",{"y":2.0}]')},
        "regions": {
            (1, "n", "1"), (1, "_region", "north"), (2, "value", "true"), (2, "_region", "north"), (3, "_key", "when"), (3, "_value", "now"),
        },
        "scalar": {(1, "value", "x")},
    }
    quarantine = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert {r.file_name for r in quarantine} == {"cut", "empty"} and all(r.reason for r in quarantine)


def test_conformed_inputs_keep_their_rows(spark, odd):
    report = {r.table_name: r for r in payloads.conform_inputs(spark, odd).collect()}
    assert report["transactions"].column_names[-3:] == ["sku", "category_l1", "invoice_id"]
    assert report["costs"].column_names[0] == "stock_code" and report["costs"].column_names[-1] == "sku"
    for name, source in payloads.CORE_INPUTS.items():
        assert report[name].row_count == table(spark, odd, source).count()
