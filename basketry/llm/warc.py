"""Web archives (WARC) on shared storage, with a two-level capture index.

Spark writes the records as text files whose line separator is the end of a
WARC record, so the archives are plain WARC files on any storage that Spark can
reach. Pages with equal payloads are stored once; the others become revisits.

The index sorts the captures by URL with the host reversed, so that a site's
pages lie together, and keeps them in compressed blocks. A directory with the
first key of each block is searched by bisection; then one block is opened, and
its entries give the byte ranges to read from the archives.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import broadcast_below, read_table, stored, work_folder

BREAK = "\r\n"
RECORD_ID = "urn:page:"
#: Bytes that an archive holds on average; a task reads an archive as one piece.
ARCHIVE_BYTES = 32 << 20
#: Captures in one compressed block of the index.
BLOCK_CAPTURES = 3_000


def sha1_base32(payload: Column) -> Column:
    """SHA-1 digest in upper-case base 32: forty bits become eight characters at a time."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: Column) -> Column:
    """Sort key of a URL: the host's labels reversed, then path and query; empty for NULL."""
    parts = lambda group: F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?#]*)([^#]*)", group)
    return F.when(url.isNull(), "").otherwise(
        F.concat(F.array_join(F.reverse(F.split(F.lower(parts(1)), r"\.")), ","), F.lit(")"), parts(2))
    )


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a WARC record for every row of page_id, url and html to a new folder.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one
    with the smallest page_id is stored as a response and the others as
    revisits of it. A NULL html is an empty payload. Rows without page_id can
    revisit but not be revisited; rows that repeat the smallest page_id are all
    responses. Line breaks in a URL are escaped, and a NULL URL has no header.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    size = F.octet_length(payload).cast("long")
    sized = stored(pages.select("page_id", size.alias("bytes"), F.sha2(payload.cast("binary"), 256).alias("same")), "payloads")
    total = sized.agg(F.count(F.lit(1)), F.sum("bytes")).first()
    repeated = stored(
        sized.where(F.col("bytes") >= revisit_from)
        .groupBy("same")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("rows"))
        .where("rows > 1 AND first IS NOT NULL")
        .select("same", "first"),
        "repeated-payloads",
    )
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    http = F.concat(
        F.lit(BREAK.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])), size.cast("string"),
        F.lit(BREAK * 2),
    )
    body = F.when(revisit, http).otherwise(F.concat(http, payload))
    header = F.concat_ws(
        BREAK,
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit(f"WARC-Record-ID: <{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        F.date_format(F.current_timestamp(), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), sha1_base32(payload.cast("binary"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{RECORD_ID}"), F.col("first").cast("string"), F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("body").cast("string")),
    )
    records = (
        pages.select("page_id", "url", "html", F.sha2(payload.cast("binary"), 256).alias("same"))
        .join(broadcast_below(repeated, 1_000_000), "same", "left")
        .withColumn("body", body)
        .select(F.concat(header, F.lit(BREAK * 2), F.col("body")).alias("value"))
    )
    each = max(1, int(archive_bytes * total[0] / (total[1] + 600 * total[0]))) if total[0] else 1
    records.write.option("lineSep", BREAK * 2).option("maxRecordsPerFile", each).text(folder)


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode("utf-8", "replace").split(BREAK)[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _record(data: memoryview, at: int) -> tuple[int, dict[str, str], memoryview]:
    """End of the record at a position, its header fields and its payload."""
    end = at
    while True:  # a header is short; look a little further each time
        end += 2048
        found = bytes(data[at:end]).find(b"\r\n\r\n")
        if found >= 0:
            break
        if end > len(data):
            raise ValueError(f"no WARC record at byte {at}")
    fields = _fields(bytes(data[at : at + found]))
    body = at + found + 4
    stop = body + int(fields["content-length"])
    http = bytes(data[body : min(stop, body + 4096)]).find(b"\r\n\r\n")
    fields |= {f"http-{k}": v for k, v in _fields(bytes(data[body : body + http])).items()}
    return stop + 4, fields, data[body + http + 4 : stop]


def _page_id(reference: str | None) -> int | None:
    found = (reference or "").strip("<>").removeprefix(RECORD_ID)
    return int(found) if found else None


def captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in a folder: url, archive, offset and length in bytes."""
    files = spark.read.format("binaryFile").load(folder).select("path", "content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                data, at, rows = memoryview(content.as_buffer()), 0, []
                while at < len(data):
                    end, fields, _ = _record(data, at)
                    rows.append((fields.get("warc-target-uri"), path.as_py(), at, end - at))
                    at = end
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) if i else pa.array(c, pa.string()) for i, c in enumerate(zip(*rows))], ["url", "archive", "offset", "length"])

    return files.mapInArrow(run, "url string, archive string, offset long, length long")


def write_index(found: DataFrame, folder: str, block_captures: int = BLOCK_CAPTURES) -> None:
    """Write captures in key order as compressed blocks: block, first_key, last_key and entries."""
    ordered = found.select(url_key(F.col("url")).alias("key"), "archive", "offset", "length").orderBy("key", "archive", "offset")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(rows: list[dict]) -> pa.RecordBatch:
            packed = zlib.compress(json.dumps([list(r.values()) for r in rows]).encode())
            values = [[rows[0]["key"]], [rows[-1]["key"]], [len(rows)], [packed]]
            return pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["first_key", "last_key", "captures", "entries"])

        waiting: list[dict] = []
        for batch in batches:
            waiting += batch.to_pylist()
            while len(waiting) >= block_captures:
                yield block(waiting[:block_captures])
                waiting = waiting[block_captures:]
        if waiting:
            yield block(waiting)

    blocks = ordered.mapInArrow(run, "first_key string, last_key string, captures long, entries binary")
    blocks.withColumn("block", F.monotonically_increasing_id()).write.parquet(folder)


def _entries(blocks: DataFrame, wanted: list[str] | None = None) -> DataFrame:
    """Captures in some blocks: archive, offset and length; of the wanted keys only, if there are any given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column(0):
                rows = json.loads(zlib.decompress(packed.as_py()))
                if wanted is not None:
                    keys = [row[0] for row in rows]
                    rows = [row for key in wanted for row in rows[bisect_left(keys, key) : bisect_right(keys, key)]]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in list(zip(*rows))[1:]], ["archive", "offset", "length"])

    return blocks.select("entries").mapInArrow(run, "archive string, offset long, length long")


def all_entries(spark: SparkSession, index: str) -> DataFrame:
    """Every capture in the index: archive, offset and length."""
    return _entries(spark.read.parquet(index))


def find(spark: SparkSession, index: str, urls: list[str]) -> DataFrame:
    """Captures of some URLs: archive, offset and length.

    The directory, one key for thousands of captures, is bisected for each URL;
    only the blocks that can hold one are opened.
    """
    keys = sorted({r[0] for r in spark.createDataFrame([(u,) for u in urls], "url string").select(url_key(F.col("url"))).collect()})
    blocks = spark.read.parquet(index)
    directory = blocks.select("last_key", "first_key", "block").orderBy("first_key", "last_key", "block").collect()
    firsts, lasts = [r.first_key for r in directory], [r.last_key for r in directory]
    hit = {r.block for key in keys for r in directory[bisect_left(lasts, key) : bisect_right(firsts, key)]}
    return _entries(blocks.where(F.col("block").isin(hit)), keys)


def read_records(spark: SparkSession, entries: DataFrame) -> DataFrame:
    """The records at some byte ranges of the archives.

    Returns page_id, url, record_type, payload_bytes, payload_digest, refers_to
    and html, which is NULL for revisits. Digest and size are those of the full
    payload. A response whose payload doesn't match its digest raises an error.
    """
    ranges = stored(entries.groupBy("archive").agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("ranges")), "ranges")
    paths = [r.archive for r in ranges.select("archive").collect()]
    schema = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, html string"
    if not paths:
        return spark.createDataFrame([], schema)
    files = spark.read.format("binaryFile").load(paths).select(F.col("path").alias("archive"), "content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import base64
        import hashlib

        for batch in batches:
            for content, ranges_ in zip(batch.column(0), batch.column(1)):
                data, rows = memoryview(content.as_buffer()), []
                for place in ranges_.as_py():
                    _, fields, payload = _record(data[place["offset"] : place["offset"] + place["length"]], 0)
                    kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
                    size = int(fields["http-content-length"])
                    whole = kind == "response"
                    if whole and (size != len(payload) or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
                        raise ValueError(f"damaged payload of {fields['warc-record-id']}")
                    rows.append((
                        _page_id(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, size, digest,
                        _page_id(fields.get("warc-refers-to")), str(payload, "utf-8", "replace") if whole else None,
                    ))
                types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [c.split()[0] for c in schema.split(", ")])

    return files.join(broadcast_below(ranges, 10_000), "archive").select("content", "ranges").mapInArrow(run, schema)


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives, index them, and read every record back through the index."""
    archives, index = work_folder(spark, "archives"), work_folder(spark, "capture-index")
    write_archives(read_table(spark, root, "pages"), archives)
    write_index(captures(spark, archives), index)
    return read_records(spark, all_entries(spark, index)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
