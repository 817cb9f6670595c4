"""Exact de-duplication of texts with an extendible-hash index on shared files.

Every text is reduced to its body (all blanks deleted) and written once, with
its 64-bit key, to index files on shared storage. The directory starts with one
bucket and doubles wherever a bucket holds more keys than one owner should
take, so buckets are key ranges of bounded size. Keys that occur once need no
more work. For the others, the owner of the key range chains the bodies below
each key and compares their bytes, so that two texts with equal keys but
different bytes stay apart.

Copies are folded together before each shuffle, so a text that makes up a third
of the corpus costs each task one row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import BLANKS, broadcast_below, numbered, read_table, stored, without_rows

#: Distinct keys that one bucket may hold before it is split.
BUCKET_KEYS = 1 << 17
#: Repeated keys that may be broadcast (24 bytes each); more are joined by a shuffle.
BROADCAST_KEYS = 2_000_000


def without_blanks(text: Column) -> Column:
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def directory(keys: DataFrame, bucket_keys: int = BUCKET_KEYS) -> tuple[DataFrame, int]:
    """Buckets of the index: (cell, bucket) and the number of leading key bits in a cell.

    A bucket is named by its depth and its leading key bits. It is the
    shallowest one around its cell that holds at most ``bucket_keys`` keys.
    Doubling ends four levels below the depth that even keys would need.
    """
    deepest = max(1, math.ceil(math.log2(max(1, keys.count()) / bucket_keys))) + 4 if bucket_keys > 0 else 1
    deepest = max(4, min(deepest, 40))
    cells = keys.groupBy(F.shiftrightunsigned("key", 64 - deepest).alias("cell")).agg(F.count(F.lit(1)).alias("keys"))
    around = cells.select(
        "cell", "keys", F.explode(F.sequence(F.lit(0), F.lit(deepest))).alias("depth")
    ).withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {deepest} - depth)"))
    fitting = around.groupBy("depth", "prefix").agg(F.sum("keys").alias("held")).where(
        (F.col("held") <= bucket_keys) | (F.col("depth") == deepest)
    )
    buckets = (
        around.join(fitting, ["depth", "prefix"])
        .groupBy("cell")
        .agg(F.min(F.struct("depth", "prefix")).alias("bucket"))
    )
    return buckets, deepest


def _grouped(docs: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """The groups of ``exact_duplicates`` for (doc_id, text, row), with the row number."""
    text = F.coalesce(F.col("text"), F.lit(""))
    bodies = docs.select("doc_id", "row", F.char_length(text).cast("long").alias("points"), without_blanks(text).alias("body"))
    index = stored(
        bodies.select(
            "doc_id", "row", "points", F.xxhash64("body").alias("key"), F.sha2(F.col("body").cast("binary"), 256).alias("digest"), "body"
        ),
        "exact-index",
    )
    keys = stored(index.groupBy("key").agg(F.count(F.lit(1)).alias("rows")), "exact-keys")
    buckets, bits = directory(keys, bucket_keys)
    repeated = stored(
        keys.where("rows > 1").withColumn("cell", F.shiftrightunsigned("key", 64 - bits)).join(buckets, "cell").select("bucket", "key"),
        "exact-repeated",
    )
    # More characters first, then the smaller id, NULL last: all in one exact number. Rows alike in both are equal choices.
    rank = F.col("points").cast("decimal(38,0)") * F.lit("20000000000000000000").cast("decimal(20,0)") - F.coalesce(
        F.col("doc_id").cast("decimal(20,0)"), F.lit("9999999999999999999").cast("decimal(20,0)")
    )
    chains = (
        index.join(broadcast_below(repeated, BROADCAST_KEYS), "key")
        .groupBy("bucket", "key", "digest", "body")
        .agg(F.count(F.lit(1)).alias("copies"), F.max_by("doc_id", rank).alias("stays"), F.max_by("row", rank).alias("stays_row"))
        .select("key", "digest", "copies", "stays", "stays_row")
    )
    return index.select("doc_id", "row", "key", "digest").join(chains, ["key", "digest"], "left").select(
        "row",
        "doc_id",
        F.coalesce("stays", "doc_id").alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("stays_row"), F.lit(True)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def exact_duplicates(docs: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Group documents with equal texts and choose the one that stays.

    Returns one row per input row: doc_id, keep_id, group_size, kept and
    text_sha256. Texts are equal if they are identical once all blanks are
    deleted; a NULL text counts as empty, and empty texts are equal. The row
    with the most characters in its original text stays, then the smallest
    doc_id; ids may be NULL, which comes last, or repeat. ``kept`` is true for
    exactly one row of each group. Other columns are ignored; an empty table
    gives an empty result.
    """
    return _grouped(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), bucket_keys).drop("row")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with all its columns; ids may be NULL or repeat."""
    rows = numbered(docs)
    return without_rows(rows, _grouped(rows.select("doc.doc_id", "doc.text", "row")).where("NOT kept"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return exact_duplicates(read_table(spark, root, "documents"))


#: The same groups in DuckDB SQL.
DOCUMENT_COPIES_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS points,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY points DESC, doc_id) = 1 AS kept,
       text_sha256
FROM d
"""
