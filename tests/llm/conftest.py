import pytest

from churnlake.operators import lookup


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Force every lookup to use the code path for tables that are too large to broadcast."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
