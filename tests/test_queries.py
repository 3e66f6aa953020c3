"""Tests for every query against its reference SQL on sample, edge case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import ContextVar
from typing import NamedTuple
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from flowsieve.queries.catalog import QUERIES
from flowsieve.queries.statements import has_statement, load_statement
from tests.comparison import get_physical_plan

DATA_DIR_FIXTURES = ("sample_dir", "awkward_dir", "empty_dir")
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_statement(name)]

# Apart from unknown labels, only leaf node splits and an AUC with a missing class can be null.
NULLABLE_COLUMNS = {
    "iforest_fit": {"feature", "threshold"},
    "iforest_parameter_search": {"roc_auc"},
}

# Query planning dominates the run time on small tables, so run several queries concurrently.
MAX_CONCURRENT_QUERIES = 4


# Physical plans for every step of the current query, or None if capture is disabled. Streaming
# micro-batches run on Spark-managed threads, so all streams share the default list.
STREAM_PLANS: list[str] = []
plans_seen: ContextVar[list[str] | None] = ContextVar(
    "plans_seen", default=STREAM_PLANS
)


class QueryResult(NamedTuple):
    rows: pa.Table
    plans: list[str]


def run(spark: SparkSession, name: str, data_dir: str, with_plans: bool) -> QueryResult:
    plans_seen.set([] if with_plans else None)
    result_df = QUERIES[name](spark, data_dir)
    return QueryResult(
        result_df.toArrow(), [*(plans_seen.get() or []), get_physical_plan(result_df)]
    )


@pytest.fixture(scope="module")
def watched_steps(spark) -> Iterator[None]:
    """Capture the physical plan of every Parquet write and checkpoint."""

    def patch_with_plan_capture(target_class, method_name, get_df):
        original = getattr(target_class, method_name)

        def capture_and_call(self, *args, **kwargs):
            if (plans := plans_seen.get()) is not None:
                plans.append(get_df(self)._jdf.queryExecution().sparkPlan().toString())
            return original(self, *args, **kwargs)

        return mock.patch.object(target_class, method_name, capture_and_call)

    with (
        patch_with_plan_capture(DataFrameWriter, "parquet", lambda writer: writer._df),
        patch_with_plan_capture(type(spark.range(0)), "checkpoint", lambda df: df),
    ):
        yield


@pytest.fixture(scope="module")
def outcomes(request, spark, watched_steps) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the queries needed by this module's selected tests and yield their futures."""
    tests = request.session.items
    selected_params = (
        test.callspec.params for test in tests if test.parent is request.node
    )
    query_cases = dict.fromkeys(
        (params["name"], params["folder"]) for params in selected_params
    )
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        yield {
            (name, folder): pool.submit(
                run,
                spark,
                name,
                request.getfixturevalue(folder),
                folder == "awkward_dir",
            )
            for name, folder in query_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["awkward_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_plans_have_no_cross_joins_or_row_at_a_time_python_udfs(outcomes, name, folder):
    plans = outcomes[name, folder].result().plans + STREAM_PLANS * name.startswith(
        "stream_"
    )
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert not [plan for plan in plans if operator in plan]
