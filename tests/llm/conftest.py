import pytest

from starload.llm import frames


@pytest.fixture
def no_broadcasts(monkeypatch, settings):
    """Disable broadcast joins to force the salted join used for large lookup tables."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
