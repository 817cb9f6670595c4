"""Generic landed-file readers and sinks.

Readers always take a declared schema, so no job infers types from data; the
lineage columns of :func:`basketry.sources.landing.with_lineage` can be added
to any of them.  Sinks overwrite whole tables, replace only the partitions
present (dynamic partition overwrite), or write raw NDJSON keeping NULL fields.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Keys under which a JSON document may hold its list of records, tried in order.
RECORD_KEYS = ("results", "data", "records", "items")
#: Files that a task of a partitioned write may keep open.
OPEN_FILES = 100


def scan_parquet(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def scan_csv(spark: SparkSession, path: str, schema: str | StructType, **options: str) -> DataFrame:
    """CSV with a header by default; reader options pass through."""
    opts = {"header": "true", "mode": "PERMISSIVE", **options}
    return spark.read.schema(schema).options(**opts).csv(path)


def scan_ndjson(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """One JSON object per line."""
    return spark.read.schema(schema).json(path)


def scan_directory(spark: SparkSession, folder: str, schema: str | StructType, pattern: str = "*.json") -> DataFrame:
    """Every matching file of a folder as one table; unreadable files, and lines that aren't JSON, are skipped."""
    return (
        spark.read.schema(schema)
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .option("ignoreCorruptFiles", "true")
        .option("mode", "DROPMALFORMED")
        .json(folder)
    )


def scan_json_document(spark: SparkSession, path: str, record_schema: str | StructType) -> DataFrame:
    """Rows of whole-file JSON documents: a top-level array, or the first record list under a known key.

    Each file is read whole (``wholetext``) and parsed once; documents are
    exploded in the tasks that read them.
    """
    schema = StructType.fromDDL(record_schema) if isinstance(record_schema, str) else record_schema
    docs = spark.read.text(path, wholetext=True).select(F.col("value").alias("_doc"))
    as_array = F.from_json("_doc", ArrayType(schema))
    keyed = F.from_json("_doc", StructType.fromDDL(", ".join(f"{k} array<{schema.simpleString()}>" for k in RECORD_KEYS)))
    records = F.coalesce(
        F.when(F.trim("_doc").startswith("["), as_array),
        *[keyed[k] for k in RECORD_KEYS],
    )
    return docs.select(F.explode(records).alias("_r")).select("_r.*")


def sink_table(df: DataFrame, path: str) -> None:
    """Full overwrite of one table."""
    df.write.mode("overwrite").parquet(path)


@contextmanager
def few_partitions_per_task(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes in this block keep a file open per partition instead of sorting each task's rows first.

    For tasks with up to ``OPEN_FILES`` partitions; rows of a task beyond these are sorted.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, None)
    spark.conf.set(key, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def sink_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write partitioned by ``partition_cols``, replacing only the partitions present; others stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def sink_raw(df: DataFrame, path: str) -> None:
    """Raw NDJSON with NULL fields kept and full microsecond times, for payloads that later jobs re-read."""
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(path)
    )
