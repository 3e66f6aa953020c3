"""Tests for running totals and exact quantiles on inputs spanning multiple blocks and value ranges."""

import numpy as np
import pyarrow as pa
import pytest

from flowsieve.operators.ordering import (
    BLOCK,
    split_into_ordered_blocks,
    with_running_totals,
)
from flowsieve.operators.quantiles import exact_quantiles
from flowsieve.runtime import checkpoint

QUANTILE_PROBABILITIES = [0, 0.0001, 0.05, 0.0502, 0.5, 0.99, 1]


def test_running_totals_carry_across_blocks_within_each_group(spark):
    group_expr = "if(id % 3 = 0, -1, id % 5) AS kind"
    df = spark.range(200_000).selectExpr(group_expr, "id", "id % 7 AS n")
    totals_df = with_running_totals(checkpoint(df), ["id"], {"so_far": "n"}, ["kind"])
    actual = totals_df.toPandas().sort_values("id")
    assert (actual["so_far"] == actual.groupby("kind")["n"].cumsum()).all()
    assert len(actual) == 200_000


def test_large_group_is_split_into_balanced_blocks(spark):
    blocks_df, num_blocks = split_into_ordered_blocks(
        checkpoint(spark.range(200_000)), ["id"]
    )
    sizes = [row["count"] for row in blocks_df.groupBy(BLOCK).count().collect()]
    assert len(sizes) == num_blocks > 1
    assert max(sizes) < 2 * 200_000 / num_blocks


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(3)
    return {
        "smooth": rng.normal(size=150_001),
        "sorted": np.arange(60_000.0),
        "few values": rng.integers(0, 4, 50_000).astype(float),
        "hot value": np.where(
            rng.random(90_000) < 1 / 3, 0.0, rng.standard_cauchy(90_000)
        ),
        "small": rng.normal(size=21),
        "single": np.array([7.0]),
    }


@pytest.fixture(scope="module")
def grouped_rows(spark, groups):
    names = np.repeat(list(groups), [len(values) for values in groups.values()])
    table = pa.table({"name": names, "x": np.concatenate(list(groups.values()))})
    return spark.createDataFrame(table).repartition(13).checkpoint()


@pytest.mark.parametrize(
    ("interpolate", "method"), [(True, "linear"), (False, "inverted_cdf")]
)
def test_exact_quantiles_match_numpy(groups, grouped_rows, interpolate, method):
    actual = exact_quantiles(
        grouped_rows, "x", QUANTILE_PROBABILITIES, ["name"], interpolate
    ).collect()
    assert {row.name: row.value_count for row in actual} == {
        n: len(v) for n, v in groups.items()
    }
    for row in actual:
        expected = np.quantile(groups[row.name], QUANTILE_PROBABILITIES, method=method)
        np.testing.assert_allclose(
            row.quantiles, expected, rtol=1e-12, err_msg=row.name
        )


def test_quantile_at_integer_rank_returns_exact_value(spark):
    (row,) = exact_quantiles(spark.range(101), "id", [0.07]).collect()
    assert row.quantiles == [7.0]


def test_empty_input_returns_no_quantiles(spark):
    assert exact_quantiles(spark.range(0), "id", [0.5]).isEmpty()


def test_rejects_unsorted_probabilities(spark):
    with pytest.raises(ValueError, match="ascend"):
        exact_quantiles(spark.range(1), "id", [0.5, 0.1])
