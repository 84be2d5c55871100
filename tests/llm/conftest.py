"""Fixtures for the corpus data directory and query plan scalability checks."""

import os
from pathlib import Path

import pytest

from tests.support import scalable_plans_only


@pytest.fixture(scope="module", autouse=True)
def checked_plans():
    with scalable_plans_only():
        yield


@pytest.fixture(scope="session")
def corpus() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
