"""Random samples of campaign audiences, at a cost that grows with the sample.

Members stand in random order in their segment and are numbered. A campaign jumps
from one sampled place to the next; the gaps of independent draws are geometric, so
those in between are never looked at. Long segments are jumped through in blocks,
which changes nothing, since a draw doesn't depend on those before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.ordering import with_global_rank
from basketry.sources.lake import cut_lineage

#: Places that one row of the sampling jumps through.
BLOCK = 1 << 20


def sampled_places(first: int, size: int, fraction: float, seed: int) -> np.ndarray:
    """Places from ``first`` on, each of the ``size`` following ones taken with probability ``fraction``."""
    if fraction >= 1:
        return np.arange(first, first + size)
    draw, at, found = np.random.default_rng(seed), -1, []
    while at < size:
        # Enough jumps to cover what is left, most of the time.
        jumps = at + np.cumsum(draw.geometric(fraction, int((size - at) * fraction * 1.1) + 10))
        found.append(jumps)
        at = int(jumps[-1])
    places = np.concatenate(found)
    return first + places[places < size]


def sample_audiences(members: DataFrame, campaigns: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """(campaign_id, customer_id): a sample of each campaign's segment, at least one customer if it has any.

    ``members`` has distinct (segment, customer_id), ``campaigns`` distinct
    (campaign_id, segment). The same tables give the same sample.
    """
    ranked = with_global_rank(members, [F.col("segment"), F.xxhash64("customer_id", F.lit(seed)), F.col("customer_id")], "_rank")
    segments = cut_lineage(ranked.groupBy("segment").agg(F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("_size")))
    asked = campaigns.join(segments, "segment")
    blocks = asked.select(
        "campaign_id", "_first", "_size", F.explode(F.sequence(F.lit(0), F.floor((F.col("_size") - 1) / BLOCK))).alias("_block")
    ).select(
        "campaign_id",
        (F.col("_first") + F.col("_block") * BLOCK).alias("first"),
        F.least(F.lit(BLOCK), F.col("_size") - F.col("_block") * BLOCK).alias("size"),
        F.abs(F.xxhash64("campaign_id", "_block", F.lit(seed)) % (1 << 62)).alias("seed"),
    )

    def jump(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                places = sampled_places(row["first"], row["size"], fraction, row["seed"])
                yield pa.RecordBatch.from_pydict({"campaign_id": pa.array([row["campaign_id"]] * len(places), pa.string()), "_rank": pa.array(places, pa.int64())})

    places = cut_lineage(blocks.mapInArrow(jump, "campaign_id string, _rank long"))
    alone = asked.join(places.select("campaign_id").distinct(), "campaign_id", "left_anti").select(
        "campaign_id", (F.col("_first") + F.pmod(F.xxhash64("campaign_id", F.lit(seed)), F.col("_size"))).alias("_rank")
    )
    return places.unionByName(alone).join(ranked.select("_rank", "customer_id"), "_rank").select("campaign_id", "customer_id")
