"""Small document tables for the tests."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from texts or (doc_id, text) pairs."""

    def make(texts, lang="en"):
        pairs = [x if isinstance(x, tuple) else (i, x) for i, x in enumerate(texts)]
        return spark.createDataFrame([(i, t, lang, "made", None if t is None else len(t)) for i, t in pairs], DOCUMENT)

    return make
