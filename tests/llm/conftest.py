"""Fixtures for the corpus operators."""

import pytest


@pytest.fixture(scope="session")
def choppy(spark):
    """Return a session with tiny Arrow batches, so groups of sorted rows often span batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session
