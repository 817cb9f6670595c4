"""Small made-up documents with the oddities that real tables have."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row long, key string, first long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULLs in every column, empty and long texts, ties, repeated rows, and extra columns whose names operators use too."""
    prose = "the cat sat on the mat and looked at the old dog by the door "
    rows = [
        (1, prose * 3, "en", "a", 1),
        (2, " " + prose * 3, "en", "a", 1),
        (3, (prose * 3).replace(" ", "\t"), None, "b", None),
        (4, None, None, None, None),
        (5, "", "en", "b", 0),
        (6, " \n\t ", "de", "c", 3),
        (7, "Straße über Σίσυφος ١٢ \U0001f600 İ", "de", "c", 9),
        (8, prose * 3000, "en", "a", None),
        (8, prose * 3000, "en", "a", None),
        (None, prose * 3, "en", None, 1),
        (9, "12 34 !!", "fr", "d", 8),
        (10, "one two", "fr", "d", 7),
        (11, "\n".join([prose, "short", prose + "again", prose]), "en", "b", 5),
    ]
    return spark.createDataFrame([(*r, 0, "k", 7) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
