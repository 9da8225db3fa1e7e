"""Fixtures that exercise large-input code paths with small datasets."""

import pytest

from tests.support import settings


@pytest.fixture
def tiny_batches(spark):
    """Reduce the Arrow batch size so that groups and records span multiple batches."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        yield
