"""Rows for tests of corpus operators; their texts are made up."""

import pytest

SCHEMA = "doc_id long, text string, row long, position string, piece string, length string, runs string"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Makes a table of texts with clashing extra columns, then a repeated row, a null text and a null id."""

    def make(texts):
        rows = [(k, text, 0, "x", "x", "x", "x") for k, text in enumerate(texts)]
        odd = [rows[0], (len(rows), None, *[None] * 5), (None, texts[0], *[None] * 5)] if rows else []
        return spark.createDataFrame([*rows, *odd], SCHEMA)

    return make
