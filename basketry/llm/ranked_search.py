"""The best documents for each of many query texts, ranked by their terms (BM25 in whole numbers).

Every text is read once and reduced to the query terms it holds. Documents are then
searched in shards. In a shard, the documents that hold a term form its posting
list, cut into blocks of similar documents: each document of the list goes to the
nearest of some evenly chosen ones, by a random projection of its terms. A block
keeps the largest value of each term among its documents. No document of the block
can score higher than these values together, so a block is skipped if that sum stays
below the lowest score that still counts for the query.
Lists are read from the most telling term to the most common one, and end as soon as
all terms that are left couldn't lift a new document high enough.

The ranking is exact: a bound only ever skips documents that can't be in the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.ordering import with_global_rank
from basketry.llm.tables import read_table, stored

#: Results for each query.
TOP = 10
#: Queries answered in one pass over the documents; the driver holds the texts of that many.
QUERIES_TOGETHER = 5_000
#: Documents in a shard, and on average in a block of a posting list. Lists of up to one block are read without a summary.
SHARD, BLOCK = 8_192, 128
#: Dimensions in which documents are compared to form blocks.
AXES = 64
#: Stands for a NULL id, behind all others.
LAST_ID = (1 << 63) - 1

#: Letters, digits and everything beyond ASCII belong to terms; only A-Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def held_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all terms of the text), and those of ``numbers`` in it (term) with their occurrences (times)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                held = Counter(map(numbers.get, words))
                held.pop(None, None)
                sizes.append(len(words))
                found.append(held)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array([list(x) for x in found], pa.list_(pa.int32())),
                    pa.array([list(x.values()) for x in found], pa.list_(pa.int64())),
                ],
                ["doc_id", "n", "term", "times"],
            )

    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id")
    return docs.select(ids, F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, n long, term array<int>, times array<long>"
    )


class Shard:
    """Some documents with the values of their terms, their posting lists, and summaries of the lists' blocks."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, term: np.ndarray, value: np.ndarray, axes: np.ndarray):
        self.ids, self.term, self.value = ids, term, value
        self.ends = np.cumsum(sizes)
        self.begins = self.ends - sizes
        owner = np.repeat(np.arange(len(ids)), sizes)
        self.place = np.stack([np.bincount(owner, value * axis[term], len(ids)) for axis in axes.T], axis=1)
        self.place /= np.maximum(np.linalg.norm(self.place, axis=1, keepdims=True), 1e-300)
        order = np.argsort(term, kind="stable")
        self.holders = owner[order]
        self.lists = np.searchsorted(term[order], np.arange(len(axes) + 1))
        self.highest = np.zeros(len(axes), np.int64)
        np.maximum.at(self.highest, term, value)
        self.summaries: dict[int, tuple] = {}

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the terms of ``docs``, one document after the other, and where each document starts."""
        sizes = self.ends[docs] - self.begins[docs]
        starts = np.cumsum(sizes) - sizes
        return np.arange(int(sizes.sum())) + np.repeat(self.begins[docs] - starts, sizes), starts

    def scores(self, docs: np.ndarray, asked: np.ndarray) -> np.ndarray:
        at, starts = self.entries(docs)
        return np.add.reduceat(asked[self.term[at]] * self.value[at], starts)

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A term's list in blocks of similar documents.

        Returns the documents, the size of each block, the terms and largest values of all blocks, and where each block starts among these.
        """
        if term not in self.summaries:
            docs = self.holders[self.lists[term] : self.lists[term + 1]]
            nearest = (self.place[docs] @ self.place[docs[::BLOCK]].T).argmax(axis=1)
            order = np.argsort(nearest, kind="stable")
            docs, (_, block, sizes) = docs[order], np.unique(nearest[order], return_inverse=True, return_counts=True)
            at, _ = self.entries(docs)
            most = np.zeros(len(sizes) * len(self.highest), np.int64)
            np.maximum.at(most, np.repeat(block, self.ends[docs] - self.begins[docs]) * len(self.highest) + self.term[at], self.value[at])
            held = np.flatnonzero(most)
            starts = np.searchsorted(held, np.arange(len(sizes)) * len(self.highest))
            self.summaries[term] = docs, sizes, held % len(self.highest), most[held], starts
        return self.summaries[term]

    def hopeful(self, term: int, asked: np.ndarray, least: int) -> np.ndarray:
        """The documents of a term's list, without the blocks that can't reach the score ``least``."""
        size = self.lists[term + 1] - self.lists[term]
        if size <= BLOCK or least <= 1:
            return self.holders[self.lists[term] : self.lists[term + 1]]
        docs, sizes, within, most, starts = self.blocks(term)
        return docs[np.repeat(np.add.reduceat(asked[within] * most, starts) >= least, sizes)]


def search_shard(shard: Shard, query: dict[int, int], best: list[tuple[int, int]], top: int) -> list[tuple[int, int]]:
    """The ``top`` best (-score, id) among ``best`` and the shard, for a query given as term: occurrences."""
    asked = np.zeros(len(shard.highest), np.int64)
    for term, times in query.items():
        asked[term] = times
    rest = asked * shard.highest
    seen = np.zeros(len(shard.ids), bool)
    left = int(rest.sum())
    for term in sorted(query, key=lambda t: -int(rest[t])):
        least = -best[-1][0] if len(best) == top else 1
        if left < least:
            break
        docs = shard.hopeful(term, asked, least)
        docs = docs[~seen[docs]]
        # New documents hold none of the terms before this one, so what is left bounds them as well.
        left -= int(rest[term])
        if len(docs):
            seen[docs] = True
            scores = shard.scores(docs, asked)
            good = scores >= least
            best = sorted(best + list(zip((-scores[good]).tolist(), shard.ids[docs[good]].tolist())))[:top]
    return best


def _answered(held: DataFrame, weights: np.ndarray, queries: list[dict[int, int]], top: int) -> DataFrame:
    """(query, score, doc_id): each task's best documents for each query, from (doc_id, m, term, times)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes = np.random.default_rng(7).standard_normal((len(weights), AXES))
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for batch in batches:
            for start in range(0, batch.num_rows, SHARD):
                ids, m, term, times = (column for column in batch.slice(start, SHARD).columns)
                sizes = term.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                term, times = term.flatten().to_numpy().astype(np.int64), times.flatten().to_numpy()
                value = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(m.to_numpy(), sizes)))
                shard = Shard(ids.to_numpy(), sizes, term, value, axes)
                best = [search_shard(shard, query, found, top) for query, found in zip(queries, best)]
        rows = [(k, -score, doc_id) for k, found in enumerate(best) for score, doc_id in found]
        columns = [pa.array(list(x), pa.int64()) for x in zip(*rows)] or [pa.array([], pa.int64())] * 3
        yield pa.RecordBatch.from_arrays(columns, ["query", "score", "doc_id"])

    return held.select("doc_id", "m", "term", "times").mapInArrow(run, "query long, score long, doc_id long")


def _search_some(docs: DataFrame, items: list[Row], kind: str, top: int) -> DataFrame:
    asked = [Counter(terms(item.text)) for item in items]
    numbers = {term: k for k, term in enumerate(sorted(set().union(*asked)))}
    queries = [{numbers[term]: times for term, times in words.items()} for words in asked]
    held = stored(held_terms(docs, numbers), "held-terms")
    n_docs, n_terms = held.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, holders in held.select(F.explode("term").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
    lengths = held.where(F.size("term") > 0).withColumn("m", F.expr(f"25 + (75 * n * {n_docs}L) div {max(n_terms, 1)}L"))
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    ranked = _answered(lengths, weights, queries, top).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = docs.sparkSession.createDataFrame([(k, item.item_id) for k, item in enumerate(items)], f"query long, item_id {kind}")
    return ranked.join(F.broadcast(names), "query").select(
        "item_id", "rank", F.expr(f"nullif(doc_id, {LAST_ID}L)").alias("doc_id"), "score"
    )


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents for each item: item_id, rank (from 1), doc_id and score.

    Items and documents are compared by terms: longest stretches of letters,
    digits and characters beyond ASCII. Equal scores rank by doc_id, NULL last.
    Only scores above 0 count, so a NULL or empty text finds nothing and is not
    found. Each row of ``items`` has a ranking of its own and each row of ``docs``
    a place of its own, also if ids are NULL or repeat. Other columns are ignored.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    texts = items.select("item_id", F.col("text").cast("string").alias("text"))
    numbered = stored(with_global_rank(texts, [F.col("item_id"), F.col("text")], "number"), "search-items")
    found = docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for start in range(0, numbered.count(), QUERIES_TOGETHER):
        some = numbered.where(F.col("number").between(start + 1, start + QUERIES_TOGETHER)).orderBy("number").collect()
        found = found.union(_search_some(docs, some, kind, top))
    return found


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for each benchmark item, out of all documents."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
