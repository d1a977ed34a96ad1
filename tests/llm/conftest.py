import pytest

from hearthwatt.llm import parcels


@pytest.fixture
def without_parcels(monkeypatch):
    """Shuffle records as individual rows, as happens when a corpus has a very large number of buckets."""
    monkeypatch.setattr(parcels, "MAX_PARCELLED_BUCKETS", 0)
