"""Shared rows for the corpus tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def frame(spark):
    """Build a small documents table from (doc_id, text) pairs."""

    def make(rows, schema="doc_id long, text string"):
        return spark.createDataFrame(rows, schema)

    return make
