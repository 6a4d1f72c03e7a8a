"""Fixtures that lower size thresholds so small inputs exercise the large-input code paths."""

import pytest

from sheetfold.llm import batches, frames
from sheetfold.operators import joins


@pytest.fixture(autouse=True)
def small_chunks(monkeypatch):
    """Lower the chunk size so that even small text batches are split into several chunks."""
    monkeypatch.setattr(batches, "_CHUNK_BYTES", 10_000)


@pytest.fixture
def tiny_broadcasts(monkeypatch, many_partitions):
    """Limit broadcasts to two keys, forcing a shuffle join for the rest."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
    monkeypatch.setattr(frames, "BROADCAST_IDS", 2)
