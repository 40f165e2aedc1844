"""Fixtures for the corpus tests."""

import pytest

from reelrank.operators import skew
from tests.support import settings


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Force large-table query plans on small tables: shuffle joins with hot keys split."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "LOOKUP_SLICE_ROWS", 20)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
