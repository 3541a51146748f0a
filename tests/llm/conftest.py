"""Hypothesis settings and fixtures specific to the corpus tests."""

import os
from pathlib import Path

import pytest
from hypothesis import settings

settings.register_profile("steady", settings.get_profile("ci"), max_examples=200)
settings.load_profile("steady")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
