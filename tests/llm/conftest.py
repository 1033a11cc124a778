"""Small tables with the odd rows that every text operator must handle."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty and blank texts, copies, a repeated row, a long text, and columns that operators use inside."""
    plain = " ".join(f"word{i}" for i in range(40))
    rows = [
        (1, plain, "en", "a", 1),
        (2, plain.replace(" ", "\t \n"), "en", "a", 1),
        (3, None, "en", "a", None),
        (4, "", None, "b", 0),
        (5, " \t\n", "en", None, 3),
        (6, "one two", "en", "b", 7),
        (6, "one two", "en", "b", 7),
        (None, "a text without id " * 9, None, None, 1),
        (7, "long " + " ".join(str(i * i) for i in range(30_000)), "de", "b", 1),
        (8, " é 日本 😀 ▁x  y", "en", "a", 1),
    ]
    clashing = "size long, kept boolean, target string, doc string, measures int, node int, copies int, head string"
    return spark.createDataFrame([(*row, 1, True, "t", "d", 2, 3, 4, "h") for row in rows], f"{DOCUMENTS}, {clashing}")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
