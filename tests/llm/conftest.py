"""Fixtures that force small tables through the large-table code paths."""

import pytest

from daybook.llm.support import joins


@pytest.fixture
def as_if_large(monkeypatch) -> None:
    """Disable broadcast joins and treat join keys with only a few rows as skewed."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 0.9)
    monkeypatch.setattr(joins, "SAMPLED_ROWS_PER_SALT", 3)
