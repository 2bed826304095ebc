"""Helpers of the operator tests: small tables from rows the test writes."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """A documents table from texts or (text, lang, source) tuples, numbered from 0."""

    def build(rows, first: int = 0):
        full = []
        for i, r in enumerate(rows, first):
            text, lang, source = r if isinstance(r, tuple) else (r, "en", "web")
            full.append((i, text, lang, source, len(text) if text is not None else None))
        return spark.createDataFrame(full, DOCUMENTS)

    return build
