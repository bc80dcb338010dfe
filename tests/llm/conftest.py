"""Helpers of the document operators' tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Make a documents table from (doc_id, text) pairs, with columns the operators also use inside."""

    def make(rows, **extra):
        full = [(i, t, "en", "src0", len(t or ""), "clash", "clash") for i, t in rows]
        return spark.createDataFrame(
            full, "doc_id long, text string, lang string, source string, n_chars long, start string, family string"
        )

    return make
