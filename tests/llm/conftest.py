from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Make a table of documents from texts; ids count from 0."""

    def make(rows):
        rows = list(rows)
        return spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")

    return make
