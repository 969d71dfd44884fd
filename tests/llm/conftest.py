import random

import pytest

from footfall.llm import frames


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def without_broadcasts(at_scale, monkeypatch):
    """Disable broadcast joins so that every join uses the large-table code path."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
