"""Shared fixtures for the corpus operator tests."""

import os

import pytest

from tests.llm.corpora import make_edge_case_rows
from tests.support.tables import read_rows


@pytest.fixture(scope="session")
def corpus_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def rows(corpus_dir):
    """Return ``(doc_id, text)`` rows from the smallest generated corpus, plus edge cases."""
    return [
        (row["doc_id"], row["text"]) for row in read_rows(corpus_dir, "documents")
    ] + make_edge_case_rows()
