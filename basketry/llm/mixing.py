"""Mixing sources to target weights by balanced sampling (the cube method).

Each source gets a target size. Every document of a source is to be taken
``target / source size`` times: the whole part for sure, the fraction with that
inclusion probability. Drawing each document by itself would miss the totals, so
the probabilities are moved together: in steps within the null space of the
balancing constraints, which keep both the expected number of documents and the
expected number of words, until each probability but a few is 0 or 1. The few
that remain are a small landing problem, solved by the best choice.

The flight runs in blocks of a source on all executors. What a block leaves
open goes on to the next round with the open rest of other blocks, so a source
of any size ends in one small block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.ordering import with_global_rank
from basketry.llm.tables import WORD, broadcast_below, numbered, read_table, stored

#: Documents that one task balances together.
BLOCK_ROWS = 5_000
#: Smallest documents that a block hands on untouched, to even out the landing.
RESERVE = 48
#: A source's target, and so each document, is taken at most this often.
MOST_COPIES = 3


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target per source from (source, source_size): weights 1, 2, 3 in turn by code point, NULL last.

    Targets add up to the size of all sources. None exceeds three times its
    source; what is cut off there is shared out again by weight.
    """
    ranked = stored(
        with_global_rank(sizes, [F.col("source").asc_nulls_last()], "place")
        .withColumn("weight", ((F.col("place") - 1) % 3 + 1).cast("double"))
        .withColumn("most", F.col("source_size") * float(MOST_COPIES)),
        "source-weights",
    )
    total = float(ranked.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        at_most = F.col("weight") * level > F.col("most")
        row = ranked.agg(
            F.count(F.when(at_most, 1)), F.sum(F.when(at_most, F.col("most"))), F.sum(F.when(~at_most, F.col("weight")))
        ).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], (total - (row[1] or 0.0)) / row[2]
    return ranked.select("source", "place", "source_size", F.least(F.col("weight") * level, F.col("most")).alias("target"))


def flight(p: np.ndarray, size: np.ndarray, seed: list[int], keep: int) -> np.ndarray:
    """Move probabilities until all but two, and the last ``keep``, are 0 or 1.

    Expected count and size stay as they were. Three open documents span one
    direction that changes neither; each step ends at least one of them.
    """
    p, sizes = p.tolist(), size.tolist()
    draws = np.random.default_rng(seed).random(len(p) + 8).tolist()
    last, used, window = len(p) - keep, 0, []
    upcoming = iter(range(last))
    while True:
        while len(window) < 3 and (k := next(upcoming, None)) is not None:
            if 0.0 < p[k] < 1.0:
                window.append(k)
        if len(window) < 3:
            return np.array(p)
        a, b, c = (sizes[k] for k in window)
        way = (b - c, c - a, a - b) if a != b or b != c else (1.0, -1.0, 0.0)
        up = min((1 - p[k]) / w if w > 0 else p[k] / -w for k, w in zip(window, way) if w)
        down = min(p[k] / w if w > 0 else (1 - p[k]) / -w for k, w in zip(window, way) if w)
        step = up if draws[used % len(draws)] * (up + down) < down else -down
        used += 1
        for k, w in zip(window, way):
            moved = p[k] + step * w
            p[k] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        window = [k for k in window if 0.0 < p[k] < 1.0]


def landing(p: np.ndarray, size: np.ndarray, want: float) -> np.ndarray:
    """Round what is open, then flip single documents while that brings the total size closer to ``want``."""
    taken = np.where(p >= 0.5, 1.0, 0.0)
    while True:
        off = want - float(taken @ size)
        after = np.abs(off - np.where(taken == 0, size, -size))
        best = int(after.argmin())
        if after[best] >= abs(off) - 1e-6:
            return taken
        taken[best] = 1 - taken[best]


def _balanced(open_: DataFrame, round_: int, block_rows: int) -> DataFrame:
    """One round over all blocks of (row, order, place, size, p); sources that fit in one block end here."""

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "order", "row"], ascending=[False, True, True], kind="stable")
        p, size = rows["p"].to_numpy(float), rows["size"].to_numpy(float)
        ends = rows["blocks"].iat[0] == 1
        seed = [round_, int(rows["place"].iat[0]), int(rows["block"].iat[0])]
        moved = flight(p, size, seed, 0 if ends else min(RESERVE, len(p)))
        if ends:
            moved = landing(moved, size, float(p @ size))
        return rows.assign(p=moved)[["row", "order", "place", "size", "p"]]

    blocks = stored(
        open_.groupBy("place").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("long").alias("blocks")), "mix-blocks"
    )
    dealt = open_.join(broadcast_below(blocks, 1_000_000), "place").withColumn("block", F.pmod("order", "blocks"))
    return dealt.groupBy("place", "block").applyInPandas(block, "row long, order long, place long, size long, p double")


def mix_sources(docs: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How often each document is taken so that sources meet their targets.

    Returns one row per input row: doc_id, size (words), source_size, target
    and copies (0 to 3). NULL texts and texts without words have size 0 and
    count as documents only. A source without words has target 0. NULL is a
    source of its own. Repeated rows are separate documents, other columns are
    ignored, and an empty table gives an empty result. The same table gives the
    same mix each time.
    """
    return _planned(docs.select("doc_id", "source", "text", F.monotonically_increasing_id().alias("row")), block_rows).drop("row")


def _planned(docs: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The mix of ``mix_sources`` for (doc_id, source, text, row), with the row number."""
    sized = stored(
        docs.select(
            "doc_id", "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            "row",
        ),
        "document-sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sources), "source-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = (
        sized.withColumnRenamed("source", "_of")
        .join(broadcast_below(targets, 1_000_000), F.col("_of").eqNullSafe(F.col("source")))
        .select("doc_id", "row", "place", "size", "source_size", "target", rate.alias("rate"))
        .withColumn("whole", F.floor("rate"))
    )
    open_ = planned.where("rate > whole").select(
        "row", F.xxhash64("doc_id", "size").alias("order"), "place", "size", (F.col("rate") - F.col("whole")).alias("p")
    )
    done, round_ = [], 0
    while True:
        moved = stored(_balanced(open_, round_, block_rows), "mix-round")
        done.append(moved.where("p = 1").select("row"))
        open_ = moved.where("p > 0 AND p < 1")
        round_ += 1
        if open_.isEmpty():
            break
    extra = done[0]
    for more in done[1:]:
        extra = extra.union(more)
    return planned.join(extra.withColumn("extra", F.lit(1)), "row", "left").select(
        "row", "doc_id", "size", "source_size", "target", (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("int").alias("copies")
    )


def take_mix(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each row repeated as often as it is taken, with all columns."""
    rows = numbered(docs)
    planned = _planned(rows.select("doc.doc_id", "doc.source", "doc.text", "row"))
    copies = stored(planned.where("copies > 0").select("row", "copies"), "copies")
    return (
        rows.join(broadcast_below(copies, 5_000_000), "row")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("doc.*")
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents: the words that each contributes, repeats counted."""
    return mix_sources(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
