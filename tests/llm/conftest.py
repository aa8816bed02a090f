import pytest

from lapsewatch.operators import joins
from tests.support import configured


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Force the join strategy used for large tables: shuffle joins with salted hot keys."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "_ROWS_PER_SALT", 20)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
