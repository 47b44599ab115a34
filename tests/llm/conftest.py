"""Rows that every corpus operator must cope with."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, source string, size int, fingerprint string, bucket int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with columns whose names the operators use themselves."""

    def make(rows):
        full = [(row[0], row[1], row[2] if len(row) > 2 else "web", 7, "own", 3) for row in rows]
        return spark.createDataFrame(full, DOCS)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, short, non-ASCII and very long texts, and copies."""
    base = " ".join(f"word{i}" for i in range(60))
    return [
        (1, None), (2, ""), (3, " \t\n "), (4, "one"), (5, "Größe für   alle"), (6, base), (7, base), (8, base.upper()),
        (9, "start " + base + " end"), (10, "again and again " * 20_000), (11, base.replace("word30", "changed")), (12, "a b c"),
    ]
