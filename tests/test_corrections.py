"""Hand-computed cases that a SQL statement of the same formula would share the fault of."""

from __future__ import annotations

import math
import os
import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketry.functions.keys import row_hash
from basketry.functions.stats import normal_cdf
from basketry.operators import churn, inventory, quality, warehouse
from basketry.plans import market, streaming
from basketry.plans import warehouse as plans
from basketry.sources import readers
from basketry.streaming import sinks


def test_freight_is_null_without_a_weight(spark):
    schema = (
        "sku_id string, hs_code string, unit_cost_gbp double, unit_price_gbp double, weight_grams long,"
        " fulfilment_cost_gbp double, packaging_cost_gbp double, markdown_cost_gbp double"
    )
    rows = [("a", None, 2.0, 10.0, None, 1.0, 0.5, 0.0), ("b", None, 2.0, 10.0, 100, 1.0, 0.5, 0.0)]
    got = {r.sku_id: r for r in inventory.landed_cost(spark.createDataFrame(rows, schema)).collect()}
    assert got["a"].landed_cost_gbp is None and got["a"].gross_margin_gbp is None
    assert got["b"].landed_cost_gbp == pytest.approx(2.0 + 0.5 + 0.4)


def test_channel_fees(spark):
    fees = {r.channel_name: (r.fee_pct, r.is_direct) for r in warehouse.dim_channel(spark).collect()}
    assert fees["ebay"] == (12.80, False) and fees["amazon"] == (15.45, False) and fees["wholesale"][1]


def test_row_hash_tells_microseconds_apart(spark):
    times = [(datetime(2024, 1, 1, 0, 0, 0, 1000),), (datetime(2024, 1, 1, 0, 0, 0, 1500),)]
    for kind in ("timestamp", "timestamp_ntz"):
        df = spark.createDataFrame(times, f"t {kind}")
        assert df.select(row_hash("t")).distinct().count() == 2


def test_barcode_with_a_line_break_is_invalid(spark):
    df = spark.createDataFrame([("12345678",), ("12345678\n",)], "barcode string")
    assert df.where(F.col("barcode").rlike(quality.GTIN_PATTERN)).count() == 1


def test_broken_file_in_a_folder_is_skipped(spark, tmp_path):
    (tmp_path / "good.json").write_text('{"a": 1, "b": "x"}\n')
    (tmp_path / "broken.json").write_text('{"a": 1, "b')
    assert [tuple(r) for r in readers.scan_directory(spark, str(tmp_path), "a long, b string").collect()] == [(1, "x")]


def test_normal_distribution_function(spark):
    points = [i / 8 for i in range(-48, 49)] + [-40.0, 40.0]
    got = spark.createDataFrame([(x,) for x in points], "x double").select("x", normal_cdf(F.col("x")).alias("p")).collect()
    for x, p in got:
        assert p == pytest.approx(math.erfc(-x / math.sqrt(2)) / 2, rel=1e-12, abs=1e-290)


def test_churn_coefficients_carry_their_own_names(spark):
    # Made-up customers: only the last categorical input, the region, decides who leaves.
    rows = [
        (f"c{i}", *[float(i * (k + 3) % 7) for k in range(len(churn.CHURN_NUMERIC))],
         *["North" if c == churn.CHURN_CATEGORICAL[-1] and i % 3 == 0 else f"v{i * (k + 1) % 4}" for k, c in enumerate(churn.CHURN_CATEGORICAL)],
         int(i % 3 == 0), i % 5 == 4)
        for i in range(240)
    ]
    names = ["customer_id", *churn.CHURN_NUMERIC, *churn.CHURN_CATEGORICAL, "churned", "in_holdout"]
    frame = spark.createDataFrame(rows, names)
    _, model = churn.fit_churn(frame)
    first = churn.churn_drivers(model, spark).orderBy("rank").first()
    assert first.feature == f"{churn.CHURN_CATEGORICAL[-1]}=North" and first.coefficient > 0


def test_dimensions_keep_unchanged_rows(spark, odd, tmp_path):
    first = plans.dim_customer(spark, odd)
    old = str(tmp_path / "customers")
    first.withColumn("valid_from", F.lit("2020-01-01").cast("date")).write.parquet(old)
    again = plans.dim_customer(spark, odd, existing=old)
    assert again.count() == first.count() and again.where("valid_from <> DATE '2020-01-01'").count() == 0
    products = str(tmp_path / "products")
    now = plans.dim_product(spark, odd)
    now.limit(5).write.parquet(products)
    assert sorted(map(str, plans.dim_product(spark, odd, existing=products).collect())) == sorted(map(str, now.collect()))


def test_weather_load_takes_up_an_existing_table(spark, sf0001, tmp_path):
    target = str(tmp_path / "weather")
    first = market.weather_incremental_load(spark, sf0001, target).count()
    files = sorted(tmp_path.rglob("*.parquet"))
    assert market.weather_incremental_load(spark, sf0001, target).count() == first > 0
    assert sorted(tmp_path.rglob("*.parquet")) == files


def test_streams_read_tables_of_many_files_and_resume(spark, odd, tmp_path):
    folder = tmp_path / "in" / "run_log.parquet"
    folder.mkdir(parents=True)
    rows = pq.read_table(os.path.join(odd, "run_log.parquet"))
    half = rows.num_rows // 2
    pq.write_table(rows.slice(0, half), folder / "part-0.parquet")
    places = {"target": str(tmp_path / "out"), "checkpoint": str(tmp_path / "checkpoint")}
    streaming.streaming_failed_run_alerts(spark, str(tmp_path / "in"), **places)
    pq.write_table(rows.slice(half), folder / "part-1.parquet")
    got = streaming.streaming_failed_run_alerts(spark, str(tmp_path / "in"), **places)
    want = streaming.streaming_failed_run_alerts(spark, odd)
    assert sorted(r.run_id for r in got.collect()) == sorted(r.run_id for r in want.collect())


def test_a_lost_version_is_rebuilt_from_earlier_ones(spark, tmp_path):
    path = str(tmp_path / "table")
    reduce = sinks.keep_last(["k"], "t")
    batch = lambda rows: spark.createDataFrame(rows, "k long, t long, part int")
    sinks.merge_into(batch([(1, 1, 0), (2, 1, 1)]), path, ["part"], reduce, 0)
    sinks.merge_into(batch([(3, 2, 0)]), path, ["part"], reduce, 1)
    shutil.rmtree(f"{path}/_version=1/part=0")  # as if the job had stopped while it wrote
    sinks.merge_into(batch([(3, 2, 0)]), path, ["part"], reduce, 1)
    assert sorted(r.k for r in sinks.read_current(spark, path, ["part"]).collect()) == [1, 2, 3]
