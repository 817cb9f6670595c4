"""Removal of passages that repeat across documents, line by line.

Every line is hashed. A passage is a run of lines with at least ``min_words``
words; from each line on, the shortest such run gives a key. So does each single
line that is long enough not to be written twice by chance, or so rare that just
two documents hold it. Documents that share a key overlap for certain. Each later document is paired with the first one that holds the key:
as many pairs as there are repeats, not as many as there are pairs of copies.

The lines of a pair are aligned by patience diff: lines that occur once on each
side are matched in their longest common order and the matches are extended over
equal neighbours. Aligned blocks are deleted from the later document. What is
left is aligned again, so that passages in another order go too. Passages whose
lines all repeat have no such line; they are extended from where their key lies.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import WORD, broadcast_below, read_table, stored

#: Words that a common block needs to count as a repeated passage.
MIN_WORDS = 25
#: Words from which a single equal line is a repeat; a shorter one is if just two documents hold it.
LINE_WORDS = 8


def patience_matches(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Positions of the lines that occur once in ``a`` and once in ``b``, in their longest common order."""
    counts_a, counts_b = Counter(a), Counter(b)
    at = {line: i for i, line in enumerate(a) if counts_a[line] == 1}
    pairs = [(at[line], j) for j, line in enumerate(b) if counts_b[line] == 1 and line in at]
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for k, (i, _) in enumerate(pairs):
        pile = bisect_left(tops, i)
        before.append(piles[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(i)
            piles.append(k)
        else:
            tops[pile], piles[pile] = i, k
    chain, k = [], piles[-1] if piles else -1
    while k >= 0:
        chain.append(pairs[k])
        k = before[k]
    return chain[::-1]


def common_blocks(
    first: list[int], later: list[int], words: list[int], min_words: int, shared: list[tuple[int, int, int]] = ()
) -> list[tuple[int, int]]:
    """Blocks (from, to) of ``later`` that align with equal lines of ``first`` and hold enough words or a telling line.

    ``shared`` has the passages known to be in both: their lines in ``first``
    and ``later`` and their number of lines; single lines are telling. Lines that repeat within a document
    can't anchor a match by themselves, so what the alignment leaves of these
    passages is extended from their own places.
    """
    words = list(words)
    for _, j, size in shared:
        if size == 1:
            words[j] = max(words[j], min_words)  # enough by itself
    gone = bytearray(len(later))
    left = list(later)
    while blocks := _extended(first, left, patience_matches(first, left), words, min_words):
        for start, end in blocks:
            for j in range(start, end):
                left[j] = -1 - j  # matches nothing any more
                gone[j] = 1
    for i, j, size in sorted(shared, key=lambda passage: passage[1]):
        if gone.find(0, j, j + size) >= 0:
            for start, end in _extended(first, later, [(i, j)], words, min_words):
                gone[start:end] = b"\1" * (end - start)
    return [block.span() for block in re.finditer(b"\1+", gone)]


def _extended(
    first: list[int], later: list[int], anchors: list[tuple[int, int]], words: list[int], min_words: int
) -> list[tuple[int, int]]:
    """Blocks of ``later`` around the anchors, extended over equal neighbours, that are long enough."""
    blocks, done = [], 0
    for i, j in anchors:
        if j < done:
            continue
        start, end = j, j + 1
        while start > done and i - (j - start) > 0 and first[i - (j - start) - 1] == later[start - 1]:
            start -= 1
        while end < len(later) and i + end - j < len(first) and first[i + end - j] == later[end]:
            end += 1
        if sum(words[start:end]) >= min_words:
            blocks.append((start, end))
            done = end
    return blocks


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines to delete: doc_id and ``gone``, an array of (start, end) line numbers; documents without any are left out."""
    lines = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", F.split("text", "\n").alias("lines")
    ).select(
        "doc_id",
        F.transform("lines", lambda line: F.xxhash64(line).bitwiseAND((1 << 63) - 1)).alias("hashes"),
        F.transform("lines", lambda line: F.regexp_count(line, F.lit(WORD)).cast("int")).alias("words"),
    )
    lines = stored(lines.dropDuplicates(["doc_id"]), "lines")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, starts, sizes, holders = [], [], [], [], []
            for row, (hashes, words) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                seen = set()
                for start, (line, held) in enumerate(zip(hashes, words)):
                    if 0 < held < min_words:
                        rows.append(row)
                        found.append(hash((line,)))
                        starts.append(start)
                        sizes.append(1)
                        holders.append(int(held < LINE_WORDS and line not in seen))
                        seen.add(line)
                end = held = 0
                for start in range(len(hashes)):
                    while end < len(hashes) and held < min_words:
                        held += words[end]
                        end += 1
                    if held < min_words:
                        break
                    if words[start]:
                        rows.append(row)
                        found.append(hash(tuple(hashes[start:end])))
                        starts.append(start)
                        sizes.append(end - start)
                        holders.append(0)
                    held -= words[start]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(found, pa.int64()),
                    pa.array(starts, pa.int32()),
                    pa.array(sizes, pa.int32()),
                    pa.array(holders, pa.int32()),
                ],
                ["doc_id", "key", "start", "size", "holders"],
            )

    # Documents are counted in ``holders`` for short lines only; the other keys count at any number.
    runs = stored(lines.mapInArrow(keys, f"doc_id {kind}, key long, start int, size int, holders int"), "passage-keys")
    shared = stored(
        runs.groupBy("key")
        .agg(F.min(F.struct("doc_id", "start")).alias("held"), F.max("doc_id").alias("last"), F.sum("holders").alias("holders"))
        .where("held.doc_id < last AND holders <= 2")
        .select("key", F.col("held.doc_id").alias("first"), F.col("held.start").alias("at")),
        "shared-passages",
    )
    pairs = (
        runs.join(broadcast_below(shared, 2_000_000), "key")
        .where("doc_id > first")
        .groupBy("doc_id", "first")
        .agg(F.collect_list(F.struct("at", "start", "size")).alias("shared"))
    )
    both = pairs.join(lines, "doc_id").join(
        lines.select(F.col("doc_id").alias("first"), F.col("hashes").alias("first_hashes")), "first"
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, ends = [], [], []
            for row in range(batch.num_rows):
                first, later, words = (batch.column(i)[row].as_py() for i in (1, 2, 3))
                at, start, size = (batch.column(4)[row].values.field(i).to_pylist() for i in range(3))
                for start, end in common_blocks(first, later, words, min_words, list(zip(at, start, size))):
                    rows.append(row)
                    starts.append(start)
                    ends.append(end)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                ["doc_id", "start", "end"],
            )

    blocks = both.select("doc_id", "first_hashes", "hashes", "words", "shared").mapInArrow(align, f"doc_id {kind}, start int, end int")
    return blocks.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("gone"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents without the passages that an earlier document, by doc_id, already holds.

    Keeps all rows and columns; adds ``lines_removed``. A document that only
    repeats others ends up empty. NULL texts and rows without doc_id are left
    alone, and rows that share a doc_id count as one document. Repeats within
    one document stay.
    """
    gone = stored(repeated_lines(docs, min_words), "repeated-lines").withColumnRenamed("doc_id", "_id")
    # Documents travel in a struct, so that their columns may have any names.
    packed = docs.select(F.struct("*").alias("doc"))
    joined = packed.join(broadcast_below(gone, 2_000_000), F.col("doc.doc_id") == F.col("_id"), "left")
    text = F.col("doc.text")
    lines = F.split(text, "\n")
    hit = lambda i: F.exists("gone", lambda block: (i >= block["start"]) & (i < block["end"]))
    left = F.filter(lines, lambda line, i: ~hit(i))
    kept = F.when(F.col("gone").isNull(), text).otherwise(F.array_join(left, "\n"))
    removed = F.when(F.col("gone").isNull(), 0).otherwise(F.size(lines) - F.size(left))
    cut = joined.select("doc", kept.alias("kept"), removed.cast("long").alias("removed"))
    columns = [(cut["kept"] if c == "text" else cut["doc"][c]).alias(c) for c in docs.columns]
    return cut.select(*columns, cut["removed"].alias("lines_removed"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that repeat from earlier ones."""
    return drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
