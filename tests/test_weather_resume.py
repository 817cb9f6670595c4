"""Incremental weather load: partial runs and reruns end equal to one full load."""

from __future__ import annotations

import tempfile

from basketry.sources.landed import read_landed
from basketry.sources.landing import landed_partitions, load_weather, missing_months, read_weather
from tests.oracle import _norm


def _rows(df):
    return sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=str)


def test_partial_then_rerun_equals_full_load(spark, sf001):
    payloads = read_landed(spark, sf001, "weather_payloads")
    full = tempfile.mkdtemp(prefix="wx-full-") + "/t"
    load_weather(spark, payloads, full)
    part = tempfile.mkdtemp(prefix="wx-part-") + "/t"
    first = load_weather(spark, payloads, part, max_months=7).count()
    assert first == 7
    load_weather(spark, payloads, part, max_months=20)
    load_weather(spark, payloads, part)
    assert _rows(read_weather(spark, part)) == _rows(read_weather(spark, full))
    still = missing_months(payloads, landed_partitions(spark, part))
    landed = {(r.location, r.month) for r in payloads.select("location", "month").distinct().collect()}
    assert all((r.location, r.month) not in landed for r in still.collect())
