from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """A table of invented documents from (doc_id, text) pairs, with an extra column."""

    def build(rows):
        return spark.createDataFrame([(i, t, "s", 0) for i, t in rows], "doc_id long, text string, source string, size int")

    return build
