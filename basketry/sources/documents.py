"""Loading of JSON documents of any shape into one table of fields.

A document's records are found by its shape, and every record becomes one row
per leaf field. Documents that aren't valid JSON are set aside with the reason,
so that none is lost silently.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.keys import row_hash
from basketry.sources.lake import cut_lineage
from basketry.sources.readers import RECORD_KEYS

FIELDS = ["file_name", "record_no", "field", "field_value"]


class Written(str):
    """A number as it is written in the document."""


def _unknown(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def records(document: object) -> Iterator[dict]:
    """The records of a parsed document, in order."""

    def record(item: object) -> dict:
        return item if isinstance(item, dict) else {"value": item}

    if not isinstance(document, dict):
        yield from map(record, document if isinstance(document, list) else [document])
        return
    listed = next((document[k] for k in RECORD_KEYS if isinstance(document.get(k), list)), None)
    if listed is not None:
        yield from map(record, listed)
        return
    for key, value in document.items():
        if isinstance(value, list):
            yield from ({**record(item), "_region": key} for item in value)
        else:
            yield {"_key": key, "_value": value}


def _compact(value: object) -> str:
    if isinstance(value, Written):
        return value
    if isinstance(value, dict):
        return "{" + ",".join(f"{_compact(k)}:{_compact(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def leaves(record: dict, prefix: str = "") -> Iterator[tuple[str, str | None]]:
    """Leaf fields with their nested keys joined by dots; text as it is, arrays as compact JSON."""
    for key, value in record.items():
        if isinstance(value, dict):
            yield from leaves(value, f"{prefix}{key}.")
        else:
            yield prefix + key, value if value is None or isinstance(value, str) else _compact(value)


def parse_documents(docs: DataFrame) -> DataFrame:
    """Fields of all documents: file_name, source_system, record_no, field, field_value and, if unreadable, the reason."""
    schema = "file_name string, source_system string, record_no long, field string, field_value string, reason string"
    names = [column.split()[0] for column in schema.split(", ")]
    types = [pa.int64() if name == "record_no" else pa.string() for name in names]

    def text(value: str | None) -> str | None:
        # Half of an escaped surrogate pair has no place in a table.
        return None if value is None else value.encode("utf-8", "replace").decode()

    def fields(body: str | None) -> list[tuple]:
        try:
            document = json.loads(body or "", parse_int=Written, parse_float=Written, parse_constant=_unknown)
            return [(n, text(k), text(v), None) for n, r in enumerate(records(document), 1) for k, v in dict(leaves(r)).items()]
        except (ValueError, RecursionError) as error:
            return [(None, None, None, str(error))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, system, body in zip(*(column.to_pylist() for column in batch.columns)):
                if rows := [(name, system, *row) for row in fields(body)]:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select("file_name", "source_system", "body").mapInArrow(run, schema)


def load_documents(spark: SparkSession, docs: DataFrame, target: str) -> DataFrame:
    """Write the fields to ``target``/bronze, with lineage, and unreadable documents to ``target``/quarantine; returns the fields."""
    parsed = cut_lineage(parse_documents(docs))
    parsed.where("reason IS NOT NULL").select("file_name", "source_system", "reason").write.parquet(f"{target}/quarantine")
    parsed.where("reason IS NULL").select(
        *FIELDS,
        F.current_timestamp().alias("_ingested_at"),
        F.col("file_name").alias("_source_file"),
        F.col("source_system").alias("_source_system"),
        row_hash(*FIELDS).alias("_row_hash"),
    ).write.parquet(f"{target}/bronze")
    return spark.read.parquet(f"{target}/bronze").select(*FIELDS)
