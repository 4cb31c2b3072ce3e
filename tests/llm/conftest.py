from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def no_broadcasts(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force the salted shuffle joins used for tables that are too large to broadcast."""
    monkeypatch.setattr("tidegate.execution.MAX_BROADCAST_BYTES", -1)
