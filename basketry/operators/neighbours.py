"""Items that the same people own: the nearest neighbours of each item, over all pairs of items.

People who own much make nearly every pair of items occur, so pairs are never
written out. Items are dealt into blocks; a task takes two blocks with their
owners, counts in a matrix how many own both items, and returns only the best
of each row and column.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.sources.lake import cut_lineage

#: Most items in a block, and fewest blocks, so that no task sees more than a part of all owners.
BLOCK_ITEMS = 8_192
BLOCKS = 8
#: People whose items travel in one row.
TOGETHER = 1_024
#: Pairs that are counted, and matrix rows that are searched, at a time.
PAIRS_AT_ONCE = 1 << 21
ROWS_AT_ONCE = 256


def _count_shared(both: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Add to ``both`` each pair of items with the same owner; inputs are sorted owner * width + place."""
    width = len(both)
    (p, x), (q, y) = np.divmod(one, width), np.divmod(other, width)
    start = np.searchsorted(q, p, "left")
    held = np.searchsorted(q, p, "right") - start
    ends = np.cumsum(held)
    cuts = np.searchsorted(ends, np.arange(PAIRS_AT_ONCE, ends[-1], PAIRS_AT_ONCE)) + 1
    flat = both.reshape(-1)
    for part in np.split(np.arange(len(one)), cuts):
        n = held[part]
        at = np.repeat(start[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
        np.add.at(flat, np.repeat(x[part].astype(np.int64) * width, n) + y[at], np.int32(1))


def _best(both: np.ndarray, owners: np.ndarray, others: np.ndarray, top: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, column and likeness in millionths of the ``top`` best columns of each row; equal ones by column."""
    top = min(top, len(others))
    for first in range(0, len(owners), ROWS_AT_ONCE):
        n = owners[first : first + ROWS_AT_ONCE]
        counts = both[first : first + len(n), : len(others)]
        # A quick estimate leaves out what is surely not among the best.
        about = counts * (1 / np.sqrt(others)).astype(np.float32)
        least = np.partition(about, len(others) - top, axis=1)[:, len(others) - top]
        row, column = np.nonzero((about >= (least * (1 - 1e-5) - 2e-6 * np.sqrt(n))[:, None]) & (counts > 0))
        exact = 1_000_000 * counts[row, column].astype(np.int64) / np.sqrt(n[row] * others[column])
        likeness = np.floor(exact).astype(np.int64)
        likeness += exact - likeness >= 0.5
        order = np.lexsort((column, -likeness, row))
        row, column, likeness = row[order], column[order], likeness[order]
        kept = (np.arange(len(row)) - np.searchsorted(row, row) < top) & (likeness > 0)
        yield row[kept] + first, column[kept], likeness[kept]


def nearest_items(owned: DataFrame, items: DataFrame, neighbours: int) -> DataFrame:
    """(item, neighbour, likeness): the ``neighbours`` most alike of each item, equal ones by number.

    Likeness is the people owning both over the square root of the product of
    both numbers of owners, in millionths. ``owned`` has different (person, item);
    ``items`` has each item, numbered from 0, with ``n``, its number of owners.
    """
    count, entries = items.count(), owned.count()
    blocks = max(BLOCKS, math.ceil(count / BLOCK_ITEMS), math.ceil(math.sqrt(entries / 1_000_000)))
    width = count // blocks + 1
    place = F.expr(f"item div {blocks}").cast("int")
    block = (F.col("item") % blocks).cast("int")
    held = owned.groupBy(F.expr(f"person div {TOGETHER}").alias("group"), block.alias("block")).agg(
        F.array_sort(F.collect_list((F.col("person") % TOGETHER * width + place).cast("int"))).alias("held")
    )
    # The numbers of owners come as one more group.
    owners = items.groupBy(block.alias("block")).agg(F.array_sort(F.collect_list(F.struct(place.alias("at"), F.col("n").cast("int").alias("n")))).alias("_n"))
    rows = cut_lineage(held.unionByName(owners.select(F.lit(-1).cast("long").alias("group"), "block", F.col("_n.n").alias("held"))))
    pairs = rows.select("group", F.col("block").alias("a"), F.col("held").alias("one")).join(
        rows.select("group", F.col("block").alias("b"), F.col("held").alias("other")), "group"
    ).where("a <= b")

    def compare(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = (k.as_py() for k in key)
        both, sizes = np.zeros((width, width), np.int32), None
        for batch in batches:
            for group, one, other in zip(batch["group"].to_pylist(), batch["one"], batch["other"]):
                one, other = one.values.to_numpy(), other.values.to_numpy()
                if group < 0:
                    sizes = one.astype(np.int64), other.astype(np.int64)
                else:
                    _count_shared(both, one, other)
        if a == b:
            np.fill_diagonal(both, 0)
        for counts, x, y, n, m in [(both, a, b, *sizes)] + [(both.T, b, a, *sizes[::-1])] * (a != b):
            for row, column, likeness in _best(counts, n, m, neighbours):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, pa.int64()) for v in (row * blocks + x, column * blocks + y, likeness)], ["item", "neighbour", "likeness"]
                )

    nearest = Window.partitionBy("item").orderBy(F.desc("likeness"), "neighbour")
    best = pairs.groupBy("a", "b").applyInArrow(compare, "item long, neighbour long, likeness long")
    return best.withColumn("_rank", F.row_number().over(nearest)).where(F.col("_rank") <= neighbours).drop("_rank")


class Votes:
    """The neighbours of each item, and for each item the ones it is a neighbour of, most alike first.

    An item's score for a person is the likeness of those of its neighbours that
    the person owns. Takes different (item, neighbour) with their likeness.
    """

    def __init__(self, item: np.ndarray, neighbour: np.ndarray, likeness: np.ndarray, count: int) -> None:
        order = np.lexsort((neighbour, item))
        at = np.arange(len(item)) - np.searchsorted(item[order], item[order])
        self.most = int(at.max(initial=0)) + 1
        self.near, self.likeness = np.zeros((count, self.most), np.int32), np.zeros((count, self.most), np.int32)
        self.near[item[order], at], self.likeness[item[order], at] = neighbour[order], likeness[order]
        order = np.lexsort((item, -likeness, neighbour))
        self.voted, self.weight = item[order].astype(np.int32), np.append(likeness[order], 0).astype(np.int32)
        self.start = np.searchsorted(neighbour[order], np.arange(count + 1))
        self.owned = np.zeros(count, bool)

    def best(self, held: np.ndarray, top: int, looked_at: int = 32) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` items of highest score above 0 that are not ``held``, and their scores; equal ones by number.

        Looks at the items most like each held one, and at more of them until no
        other item can have a score as high as those found.
        """
        first, size = self.start[held], self.start[held + 1] - self.start[held]
        self.owned[held] = True
        while True:
            n = np.minimum(size, looked_at)
            found = np.unique(self.voted[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())])
            found = found[~self.owned[found]]
            scores = np.where(self.owned[self.near[found]], self.likeness[found], 0).sum(axis=1, dtype=np.int64)
            order = np.lexsort((found, -scores))[:top]
            # Any other item comes later in every list, and has at most ``most`` votes.
            others = np.sort(np.where(size > looked_at, self.weight[np.minimum(first + looked_at, len(self.voted))], 0))[-self.most :].sum(dtype=np.int64)
            if others == 0 or len(order) == top and scores[order[-1]] > others:
                self.owned[held] = False
                return found[order], scores[order]
            looked_at *= 4
