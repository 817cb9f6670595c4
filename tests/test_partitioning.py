"""Partition invariance: the same results whatever the input partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.operators import customers, products
from basketry.operators.lines import unique_lines, with_amounts
from basketry.sources.landed import read_lines
from basketry.sources.readers import few_partitions_per_task, sink_partitioned
from tests.oracle import _norm


def _rows(df):
    return sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=str)


@pytest.mark.parametrize("build", [
    lambda ls: customers.rfm_scores(customers.rfm(ls)),
    lambda ls: products.abc_xyz_classes(ls),
    lambda ls: products.price_elasticity(ls),
    lambda ls: customers.customer_behaviour(ls),
], ids=["rfm_scores", "abc_xyz_classes", "price_elasticity", "customer_behaviour"])
def test_same_result_for_one_and_seven_partitions(spark, sf001, build):
    lines = with_amounts(unique_lines(read_lines(spark, sf001)))
    one = _rows(build(lines.repartition(1)))
    seven = _rows(build(lines.repartition(7)))
    assert one == seven


def test_partitioned_writes_need_no_sort(spark, tmp_path):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, None)
    with few_partitions_per_task(spark):
        # More partitions than files that may be open: the rest is still written.
        rows = spark.range(3000).select("id", (F.col("id") % 150).cast("int").alias("part"))
        sink_partitioned(rows.coalesce(1), str(tmp_path / "t"), ["part"])
        assert int(spark.conf.get(key)) > 0
    assert spark.conf.get(key, None) == before
    assert spark.read.parquet(str(tmp_path / "t")).select("id", "part").exceptAll(rows).count() == 0
    assert spark.read.parquet(str(tmp_path / "t")).count() == 3000
