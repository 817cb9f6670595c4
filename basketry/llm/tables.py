"""Reading the corpus tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.lake import checkpoint_root

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
#: One word, as a Java regular expression.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


_noted: ContextVar[list[str] | None] = ContextVar("noted", default=None)


@contextmanager
def work_folders() -> Iterator[list[str]]:
    """The work folders that are made within the block, so that they can be deleted once nothing reads them."""
    made: list[str] = []
    token = _noted.set(made)
    try:
        yield made
    finally:
        _noted.reset(token)


def work_folder(spark: SparkSession, label: str) -> str:
    """A new folder on the storage that the driver and all executors share."""
    path = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
    if (made := _noted.get()) is not None:
        made.append(path)
    return path


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to shared storage and read back.

    Later uses read only the columns they need, nothing is computed twice, and
    a lost executor costs no more than reading the files again.
    """
    path = work_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_below(df: DataFrame, rows: int) -> DataFrame:
    """Hint a broadcast of a stored table if it has at most ``rows`` rows; else leave the join to shuffle."""
    return F.broadcast(df) if df.count() <= rows else df


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``; NULL for a NULL id."""
    return F.crc32(doc_id.cast("string")) % folds


def spread(column: Column) -> Column:
    """A number in [0, 1) that depends on the value only, for repeatable sampling."""
    return F.pmod(F.xxhash64(column, F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` written once as (doc, row): all columns in a struct, and a number that no other row has.

    Ids may be NULL or repeat, so what decides on single rows goes by this number.
    """
    return stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")


def without_rows(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents of a numbered table without the rows whose number is in ``gone``.

    Few numbers are broadcast, so that the texts are only read; more are joined by a shuffle.
    """
    numbers = stored(gone.select("row"), "dropped-rows")
    return rows.join(broadcast_below(numbers, 5_000_000), "row", "left_anti").select("doc.*")
