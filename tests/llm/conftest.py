"""Small made-up tables for the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture()
def docs(spark):
    """Build a table of documents from (doc_id, text) pairs."""
    def build(rows, schema="doc_id long, text string"):
        return spark.createDataFrame(rows, schema)
    return build


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Texts made up for the tests: null, blank, wide white space, no white space, symbols."""
    return [None, "", " ", "\n\n", "one", "a b", "A b  c\n\nd\t e", "x" * 40_000, "é ü  　 漢字 😀",
            "don't | stop #1 <|endoftext|>!!", "word " * 9_000, "\x00\x1c a", "tail  "]
