"""Helpers for the corpus-job tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """A frame of documents from (doc_id, text) pairs, with a language, a source and a column that clashes with results."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "web", "x") for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_words string")
    return make
