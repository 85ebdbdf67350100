"""Fixtures for the corpus tests."""

import pytest


@pytest.fixture
def session(spark):
    """Return a new session whose config is isolated from concurrently running jobs."""
    return spark.newSession()
