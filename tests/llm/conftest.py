import os
from pathlib import Path

import pytest

from tracegrade.llm import joins


@pytest.fixture
def without_broadcast(monkeypatch):
    """Force the large-table code path: disable broadcast joins and lower the threshold for salting hot keys."""
    monkeypatch.setattr(joins, "fits_broadcast", lambda df: False)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
