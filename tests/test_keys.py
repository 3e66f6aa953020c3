"""Tests that KeySet filters rows exactly for every key representation and join strategy."""

import pytest

from flowsieve import runtime
from flowsieve.keys import KeySet
from tests.builders import collect_column

IDS = [-(2**63), -513, -512, -1, 0, 63, 64, 511, 512, 2**63 - 1, *range(1000, 1600, 3)]


@pytest.mark.parametrize(
    ("bound", "is_packed", "is_small"),
    [(1000, False, True), (20, True, True), (2, False, False)],
)
def test_key_set_handles_duplicate_null_and_extreme_ids(
    spark, monkeypatch, bound, is_packed, is_small
):
    def make_ids_df(values):
        return spark.createDataFrame([(value,) for value in values], "row_id long")

    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", bound)
    unmatched_ids = sorted({*range(-600, 1700), 2**63 - 2} - {*IDS})
    keys = KeySet.of(runtime.checkpoint(make_ids_df([None, *IDS, *IDS])), ["row_id"])
    df = make_ids_df([None, *IDS, *IDS, *unmatched_ids])

    assert (keys.is_packed, keys.is_small) == (is_packed, is_small)
    assert collect_column(keys.keep(df), "row_id") == sorted(IDS * 2)
    assert collect_column(keys.drop(df), "row_id") == [None, *unmatched_ids]
