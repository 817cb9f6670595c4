"""Skip sampling takes each member with the same chance, and never nobody."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from basketry.operators import audience
from basketry.operators.audience import sample_audiences, sampled_places


def test_places_are_drawn_evenly():
    taken = np.zeros(50)
    for seed in range(4000):
        places = sampled_places(100, 50, 0.3, seed)
        assert len(set(places.tolist())) == len(places) and all(100 <= p < 150 for p in places)
        taken[places - 100] += 1
    assert np.all(np.abs(taken / 4000 - 0.3) < 0.04)
    assert sampled_places(5, 3, 1.0, 1).tolist() == [5, 6, 7]


def test_audiences(spark, monkeypatch):
    monkeypatch.setattr(audience, "BLOCK", 700)
    members = spark.range(5000).select(F.explode(F.array(F.lit("all"), F.when(F.col("id") < 3, "few").otherwise("most"))).alias("segment"), F.concat(F.lit("c"), "id").alias("customer_id"))
    campaigns = spark.createDataFrame([("a", "all"), ("b", "all"), ("c", "few"), ("d", "nobody"), ("e", "most")], "campaign_id string, segment string")
    chosen = sample_audiences(members, campaigns, 0.1)
    rows = {}
    for r in chosen.collect():
        rows.setdefault(r.campaign_id, []).append(r.customer_id)
    belongs = {(r.segment, r.customer_id) for r in members.collect()}
    for campaign, segment in (("a", "all"), ("b", "all"), ("c", "few"), ("e", "most")):
        assert len(set(rows[campaign])) == len(rows[campaign]) and all((segment, k) in belongs for k in rows[campaign])
    assert 400 < len(rows["a"]) < 600 and 1 <= len(rows["c"]) <= 3 and "d" not in rows
    # Samples of one segment are independent of each other.
    assert 20 < len(set(rows["a"]) & set(rows["b"])) < 90
    assert sorted(map(tuple, sample_audiences(members, campaigns, 0.1).collect())) == sorted((k, c) for k, v in rows.items() for c in v)
