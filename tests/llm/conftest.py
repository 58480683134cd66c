"""Shared fixtures for the corpus tests."""

from collections.abc import Iterator

import pytest

from tests.builders import session_settings


@pytest.fixture
def without_broadcasts(spark) -> Iterator[None]:
    """Disable automatic broadcast joins, so that joins shuffle as they do on large data."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
