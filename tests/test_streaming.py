"""Streams: the final tables equal the batch results, across stops, restarts and re-deliveries."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketry.operators import customers as cust
from basketry.operators.lines import unique_lines
from basketry.operators.runs import failed_run_alerts
from basketry.plans import streaming
from basketry.sources.landed import read_landed
from basketry.streaming import streams
from basketry.streaming.sinks import read_current, write_version
from tests.oracle import _norm


def _rows(df, key):
    return sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=lambda r: tuple(str(x) for x in r[: len(key)]))


def _split_landing(src: str, table: str, order: str, parts: int, shuffle: bool = False) -> tuple[str, list[str]]:
    """Write the table as several arrival files (sorted by ``order``) into a fresh folder."""
    data = pq.read_table(src)
    data = data.sort_by([(order, "descending" if shuffle else "ascending")])
    folder = tempfile.mkdtemp(prefix="landing-")
    size = (data.num_rows + parts - 1) // parts
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"{table}-{i:03d}.parquet")
        names.append(name)
        pq.write_table(data.slice(i * size, size), name)
    return folder, names


def test_line_ingest_resumes_without_loss_or_repeats(spark, odd):
    folder, names = _split_landing(os.path.join(odd, "retail_lines.parquet"), "retail_lines", "ingested_at", 4)
    staged = tempfile.mkdtemp(prefix="staged-")
    hidden = names[2:]
    for n in hidden:
        os.rename(n, os.path.join(staged, os.path.basename(n)))
    target = tempfile.mkdtemp(prefix="stream-")
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    streams.ingest_lines(spark, folder, target, ckpt, files_per_batch=1, with_daily=True)
    for n in hidden:
        os.rename(os.path.join(staged, os.path.basename(n)), n)
    streams.ingest_lines(spark, folder, target, ckpt, files_per_batch=1, with_daily=True)
    streams.ingest_lines(spark, folder, target, ckpt, files_per_batch=1, with_daily=True)
    got = streams.read_ingested_lines(spark, target)
    want = unique_lines(read_landed(spark, odd, "retail_lines")).select(*got.columns)
    assert _rows(got, ["invoice_no", "line_no"]) == _rows(want, ["invoice_no", "line_no"])
    daily = {(r.invoice_day, r.channel): (r.units, r.lines) for r in streams.read_daily(spark, target).collect()}
    pos = want.filter(F.col("quantity") > 0).groupBy(F.to_date("invoice_date").alias("d"), "channel").agg(
        F.sum("quantity").alias("u"), F.count(F.lit(1)).alias("n"))
    assert daily == {(r.d, r.channel): (r.u, r.n) for r in pos.collect()}


def test_stream_queries_match_batch(spark, sf001):
    lines = streaming.retail_lines_stream_ingest(spark, sf001)
    assert lines.count() == lines.select("invoice_no", "line_no").distinct().count()
    alerts = streaming.streaming_failed_run_alerts(spark, sf001)
    runs = read_landed(spark, sf001, "run_log")
    assert alerts.count() == failed_run_alerts(runs).select("run_id").distinct().count()


def test_crm_upsert_any_order(spark, odd):
    folder, _ = _split_landing(os.path.join(odd, "crm_customers.parquet"), "crm_customers", "updated_at", 3, shuffle=True)
    target = tempfile.mkdtemp(prefix="crm-") + "/current"
    streams.stream_crm(spark, folder, target, tempfile.mkdtemp(prefix="ckpt-"), files_per_batch=1)
    got = streams.read_customer_dimension(spark, target).drop("valid_from")
    want = cust.customer_dimension(cust.current_customers(read_landed(spark, odd, "crm_customers"))).drop("valid_from")
    assert _rows(got, ["customer_key"]) == _rows(want.select(*got.columns), ["customer_key"])


def test_streams_resume_with_the_target_alone(spark, odd):
    """Runs that name only the target land every row, also when both line streams share it."""
    folder, names = _split_landing(os.path.join(odd, "crm_customers.parquet"), "crm_customers", "updated_at", 3)
    staged, root = tempfile.mkdtemp(prefix="staged-"), tempfile.mkdtemp(prefix="root-")
    for target in (f"{root}/crm/current", f"{root}/crm/current/"):
        for name in names[:2]:
            os.rename(name, os.path.join(staged, os.path.basename(name)))
        names = names[2:]
        got = streaming.crm_change_stream_upsert(spark, staged, target=target)
    want = cust.current_customers(spark.read.parquet(staged)).select("customer_id").distinct().count()
    assert got.count() == want > 0
    whole = read_landed(spark, odd, "crm_customers").select("customer_id").distinct().count()
    assert want == whole

    lines = streaming.retail_lines_stream_ingest(spark, odd, target=f"{root}/lines")
    daily = streaming.streaming_revenue_by_day(spark, odd, target=f"{root}/lines")
    assert daily.agg(F.sum("lines")).first()[0] == lines.where("quantity > 0").count()


def test_foreign_checkpoints_are_refused(spark, odd):
    folder, _ = _split_landing(os.path.join(odd, "crm_customers.parquet"), "crm_customers", "updated_at", 3)
    target = tempfile.mkdtemp(prefix="crm-") + "/current"
    streams.stream_crm(spark, folder, target, tempfile.mkdtemp(prefix="ckpt-"), files_per_batch=1)
    with pytest.raises(Exception, match="resume it with its own checkpoint"):
        streams.stream_crm(spark, folder, target, tempfile.mkdtemp(prefix="ckpt-"), files_per_batch=1)


def test_a_partition_is_written_by_one_task(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(0, 400, 1, 8).selectExpr("id", "id % 3 AS part")
    write_version(rows, path, ["part"], 0)
    assert len(list(tmp_path.rglob("part-*.parquet"))) == 3
    assert read_current(spark, path, ["part"]).count() == 400


def test_current_rows_are_found_without_moving_the_table(spark, tmp_path):
    path = str(tmp_path / "table")
    for version in (0, 1):
        write_version(spark.range(10).selectExpr("id + %d AS id" % version, "id %% %d AS part" % (2 - version)), path, ["part"], version)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        current = read_current(spark, path, ["part"])
        assert "SortMergeJoin" not in current._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.id for r in current.where("part = 0").collect()) == list(range(1, 11))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
