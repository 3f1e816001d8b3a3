"""Fixtures for the corpus operators."""

import os

import pytest


@pytest.fixture(scope="session")
def corpus_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
