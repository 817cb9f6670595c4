"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is mapped to the number of set bits in each of its segments of
three bits. Two fingerprints that differ in k bits are at most k apart
in that space under Manhattan distance, so this distance is a lower bound. The
range join runs on the grid of whole numbers: two points at most 2 apart have a
grid point at most 1 from both. Each fingerprint visits its own grid point and
the 42 next to it; one that meets no other fingerprint has no partner and is
done.

The rest are verified exactly, in the same way on the fingerprints themselves:
two differ in at most two bits if and only if some bit pattern differs from
both in at most one. At most 65 fingerprints meet at a pattern, all of them
within two bits of each other, and one link each ties them together. So the
links grow with the number of fingerprints, never with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.components import components
from basketry.llm.tables import numbered, read_table, stored, without_rows

SEED = 42
#: Segments of three bits, the last one of four. Finer segments tell more fingerprints apart, for more grid points each.
SEGMENTS = 21
#: Shingles hashed at once; bounds the memory of one very long text.
CHUNK = 1 << 16


def fingerprint(text: str | None, words: int) -> int:
    """Unsigned 64-bit SimHash of a text's shingles of ``words`` words."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)]
    width = min(words, len(parts)) - 1
    n = len(parts) - width
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        to = min(n, at + CHUNK)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:to], ends[at + width : to + width])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every document."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x.as_py(), words) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {kind}, print long")


def segment_counts(print_: Column) -> Column:
    """Set bits of each segment, each count in its own three bits; the last segment also has the highest bit."""
    lowest = [F.shiftrightunsigned(print_, i).bitwiseAND(sum(1 << 3 * k for k in range(SEGMENTS))) for i in range(3)]
    return lowest[0] + lowest[1] + lowest[2] + F.shiftrightunsigned(print_, 63) * (1 << 3 * (SEGMENTS - 1))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` (1 or 2) bits apart."""
    steps = [0] + [s << 3 * i for i in range(SEGMENTS) for s in (1, -1)]
    flips = [0] + [_signed(1 << i) for i in range(64)]
    long_array = lambda xs: F.array(*[F.lit(x).cast("long") for x in xs])
    visits = prints.withColumn("at", segment_counts(F.col("print"))).select(
        "print", F.explode(F.transform(long_array(steps), lambda s: F.col("at") + s)).alias("cell")
    )
    met = visits.groupBy("cell").agg(F.min("print").alias("low"), F.max("print").alias("high")).where("low <> high")
    partnered = visits.join(met.select("cell"), "cell", "left_semi").select("print").distinct()
    patterns = partnered.select(
        "print", F.explode(F.transform(long_array(flips), lambda f: F.col("print").bitwiseXOR(f))).alias("pattern")
    )
    together = patterns.groupBy("pattern").agg(F.collect_set("print").alias("prints")).where("size(prints) > 1")
    if max_bits == 1:
        together = together.where(F.array_contains("prints", F.col("pattern"))).withColumn("hub", F.col("pattern"))
    else:
        together = together.withColumn("hub", F.array_min("prints"))
    return together.select(F.col("hub").alias("a"), F.explode("prints").alias("b")).where("a <> b")


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints are linked by at most ``max_bits`` (0 to 2) differing bits.

    Returns one row per input row: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id that can be reached over links. Texts are
    lower-cased in A-Z. A text with fewer words than a shingle is one shingle;
    a NULL text or one without words has fingerprint zero and is linked like
    any other. Rows without doc_id get a fingerprint and may link others.
    Repeated rows share a group; other columns are ignored.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    marked = stored(fingerprints(docs, words), "fingerprints")
    prints = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = prints.withColumn("component_id", F.col("first"))
    if max_bits:
        tied = components(near_links(prints.select("print"), max_bits))
        members = tied.union(tied.select("root", "root").distinct()).toDF("print", "root").join(prints, "print")
        smallest = members.groupBy("root").agg(F.min("first").alias("smallest"))
        tied = stored(members.join(smallest, "root").select("print", "smallest"), "near-groups")
        groups = prints.join(tied, "print", "left").withColumn("component_id", F.coalesce("smallest", "first"))
    return marked.join(groups.select("print", "component_id"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each group: the one with the smallest doc_id; ids may be NULL, which comes last, or repeat."""
    rows = numbered(docs)
    # The row number tells equal ids apart, and the flag puts NULL behind all ids.
    id_ = F.struct(F.col("doc.doc_id").isNull().alias("nameless"), F.col("doc.doc_id").alias("doc_id"), "row")
    groups = near_duplicates(rows.select(id_.alias("doc_id"), F.col("doc.text").alias("text")), words, max_bits)
    return without_rows(rows, groups.where("doc_id.row <> component_id.row").select("doc_id.row"))


def near_document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over all documents: three-word shingles, at most two differing bits."""
    return near_duplicates(read_table(spark, root, "documents"), words=3, max_bits=2)
