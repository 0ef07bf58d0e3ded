"""Small documents built for the tests, odd ones among them."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, page int, row string, digest string, key string"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Documents with the given texts, ids from 1, and extra columns whose names the operators use inside."""
    def make(texts, first=1):
        rows = [(i, text, None, "s", i, "r", "d", "k") for i, text in enumerate(texts, first)]
        return spark.createDataFrame(rows, SCHEMA)

    return make
