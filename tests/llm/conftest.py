"""Small tables for the text operators, built here and made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _key string, block long"

PROSE = " ".join(f"word{i % 83}x{i * 7 % 61} and" for i in range(90))
TEXTS = [
    None, "", " \t\n", "One", PROSE, PROSE, PROSE.replace(" ", "\n"), PROSE + " end", "# " * 80, "again and again " * 60,
    "x" * 70_000, "Ünïcode 漢字 😀 <|endoftext|> it's 12  3\r\n", "a b c d e f g",
]


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """Ids, texts, and columns whose names the operators use themselves; with nulls and a repeated row."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, None, "own", 7) for i, t in enumerate(TEXTS)]
    return [*rows, rows[4], (None, "no id", "en", "s0", 1, None, None), (None, PROSE, "en", "s0", 1, None, None)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
