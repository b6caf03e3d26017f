"""Shared fixtures for the corpus operator tests."""

import pytest

from kerbwatch.operators import joins


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch):
    """Run a test twice: with size-based broadcast joins enabled, then disabled."""
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    return request.param
