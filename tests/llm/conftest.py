"""Fixtures for controlling and inspecting the execution of the corpus operators."""

import pytest

from panelkit.llm import steps
from panelkit.operators import joins


@pytest.fixture
def nothing_fits(monkeypatch):
    """Disable broadcasting in size-aware joins and lower the threshold for skewed keys."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SHARE", 20)


@pytest.fixture
def stored_steps(monkeypatch):
    """Record each materialized step as an (input DataFrame, materialized DataFrame) pair."""
    calls = []
    original_materialize = steps.materialize

    def materialize_spy(df):
        calls.append((df, original_materialize(df)))
        return calls[-1][1]

    monkeypatch.setattr(steps, "materialize", materialize_spy)
    return calls
