"""Deterministic keys and row digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARK = "␀"


def surrogate_key(*cols: Column | str) -> Column:
    """Hex MD5 of the natural-key columns joined by '-', with NULL marked."""
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_MARK))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))


def row_hash(*cols: str) -> Column:
    """Hex SHA-256 of all values of a row in column order.

    The values are encoded as JSON with NULL fields kept, so NULL and empty
    text differ and nested values are covered; times keep their microseconds.
    """
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), options), 256)
