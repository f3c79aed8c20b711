"""Small document tables for the text operators, odd rows included."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts (ids 0, 1, ...) or from (doc_id, text) pairs."""

    def build(texts, source="a", parts=3):
        pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        rows = [(i, t, "en", source, None if t is None else len(t)) for i, t in pairs]
        return spark.createDataFrame(rows, DOCUMENTS).repartition(parts)

    return build
