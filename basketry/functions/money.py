"""Exact money arithmetic.

Amounts are computed in decimals and cast to double only at the end, so a
value such as 1.005 rounds the same way on every engine (half up, away from
zero) instead of depending on its binary representation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE = DecimalType(18, 4)
RATE = DecimalType(12, 6)
UNITS = DecimalType(18, 0)
AMOUNT = DecimalType(30, 2)
SUM = DecimalType(38, 2)
FINE = DecimalType(38, 10)


def dec(col: Column | str, kind: DecimalType = PRICE) -> Column:
    """Cast a double (or integer) column to a decimal of the given kind."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(kind)


def round_to(col: Column, places: int, kind: DecimalType | None = None) -> Column:
    """Round half up (away from zero) to ``places``; optionally fix the type."""
    out = F.round(col, places)
    return out.cast(kind) if kind is not None else out


def as_double(col: Column) -> Column:
    return col.cast("double")


def round_double(col: Column, places: int) -> Column:
    """Round a double half up at ``places`` through its decimal text."""
    return F.round(col.cast(FINE), places).cast("double")
