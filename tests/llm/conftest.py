import pytest

from spinledger.llm import batches, buckets, linking, words


@pytest.fixture
def small_units(monkeypatch):
    """Lower the size limits so that small inputs span multiple batches, buckets and tiles."""
    monkeypatch.setattr(batches, "LOT_SIZE", 2000)
    monkeypatch.setattr(buckets, "BUCKET_TEXT_BYTES", 10_000)
    monkeypatch.setattr(buckets, "FAN_OUT", 5)
    monkeypatch.setattr(buckets, "task_count", lambda _: 3)
    monkeypatch.setattr(linking, "task_count", lambda _: 3)
    monkeypatch.setattr(linking, "SLICE_ITEMS", 32)
    monkeypatch.setattr(words, "REMEMBERED_WORDS", 500)
