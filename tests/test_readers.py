"""Generic readers and sinks: exact round trips through each format."""

from __future__ import annotations

import json
import os
import tempfile

from basketry.sources import readers
from basketry.sources.landed import SCHEMAS, read_landed


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_csv_ndjson_and_parquet_round_trip(spark, sf001):
    costs = read_landed(spark, sf001, "sku_costs")
    out = tempfile.mkdtemp(prefix="readers-")
    costs.write.mode("overwrite").option("header", "true").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(f"{out}/csv")
    readers.sink_raw(costs, f"{out}/ndjson")
    readers.sink_table(costs, f"{out}/parquet")
    schema = SCHEMAS["sku_costs"]
    assert _rows(readers.scan_csv(spark, f"{out}/csv", schema)) == _rows(costs)
    assert _rows(readers.scan_ndjson(spark, f"{out}/ndjson", schema)) == _rows(costs)
    assert _rows(readers.scan_parquet(spark, f"{out}/parquet", schema)) == _rows(costs)


def test_json_documents_and_directory(spark):
    folder = tempfile.mkdtemp(prefix="docs-")
    # Made-up records for the test: one array document, one keyed document and one broken file.
    with open(os.path.join(folder, "a.json"), "w") as f:
        json.dump([{"k": "x", "v": 1}, {"k": "y", "v": 2}], f, indent=2)
    with open(os.path.join(folder, "b.json"), "w") as f:
        json.dump({"meta": {"page": 1}, "data": [{"k": "z", "v": 3}]}, f, indent=2)
    with open(os.path.join(folder, "c.txt"), "w") as f:
        f.write("not json")
    docs = readers.scan_json_document(spark, os.path.join(folder, "*.json"), "k string, v bigint")
    assert _rows(docs) == [("x", 1), ("y", 2), ("z", 3)]
    lines = tempfile.mkdtemp(prefix="ndjson-")
    with open(os.path.join(lines, "1.json"), "w") as f:
        f.write('{"k": "p", "v": 5}\n{"k": "q", "v": 6}\n')
    with open(os.path.join(lines, "2.json"), "w") as f:
        f.write('{"k": "r", "v": 7}\n')
    assert _rows(readers.scan_directory(spark, lines, "k string, v bigint")) == [("p", 5), ("q", 6), ("r", 7)]


def test_partitioned_sink_replaces_only_present_partitions(spark):
    path = tempfile.mkdtemp(prefix="parts-") + "/t"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "v int, p string")
    readers.sink_partitioned(first, path, ["p"])
    readers.sink_partitioned(spark.createDataFrame([(3, "b")], "v int, p string"), path, ["p"])
    got = _rows(spark.read.parquet(path).select("v", "p"))
    assert got == [(1, "a"), (3, "b")]
