"""Fixtures that force large-data code paths on small inputs and capture their physical plans."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from flowsieve import runtime
from flowsieve.llm import frames
from tests.comparison import get_physical_plan


@pytest.fixture
def nothing_is_small(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Force a shuffle join instead of a broadcast wherever the small side can grow with the data."""
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def settled_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plans of the intermediate results that operators materialize."""
    plans = []

    def spool_spy(df):
        plans.append(get_physical_plan(df))
        return runtime.spool(df)

    monkeypatch.setattr(frames, "spool", spool_spy)
    return plans
