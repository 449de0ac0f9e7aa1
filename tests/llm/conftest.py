"""Shared fixtures for the corpus operator tests."""

import pytest
from pyspark.sql.udf import UserDefinedFunction

from quillprint.operators import joins


@pytest.fixture
def forbid_python_in_tasks(monkeypatch):
    """Fail the test if a Python UDF is created, which includes all pandas and Arrow operators."""
    monkeypatch.setattr(
        UserDefinedFunction,
        "__init__",
        lambda *_, **__: pytest.fail("a Python function was used"),
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join_plan(request, monkeypatch):
    """Run the test with broadcast joins, then with the shuffle joins used when lookup tables are too large to broadcast."""
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 1)
        monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
