"""Tests for the operators' array helpers and small models, checked against plain Python."""

from bisect import bisect_right

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowsieve.llm.arrays import rechunk_by_key
from flowsieve.llm.boosting import BoostedTrees
from flowsieve.llm.calibration import Isotonic, Logistic, sigmoid
from flowsieve.llm.columns import range_index
from flowsieve.llm.words import Words

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "é", "\0", " ", "\n", "\v", "\u2003", "x" * 8, "y" * 63]
)
TEXTS = st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map("".join), min_size=1)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_match_bytes_split_and_hash_without_collisions(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string()).slice(1))
    expected = [(text or "").encode().split() for text in texts]
    actual_tokens = [
        words.raw[start:end] for start, end in zip(words.starts, words.ends)
    ]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert actual_tokens == [token for tokens in expected for token in tokens]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(actual_tokens, hashes)))
        == len(set(actual_tokens))
        == len(set(hashes))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 4))
def test_rechunk_by_key_never_splits_a_group(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    chunks = [table["key"].to_pylist() for table in rechunk_by_key(batches, "key")]
    assert [key for chunk in chunks for key in chunk] == keys
    assert sum(len(set(chunk)) for chunk in chunks) == len(set(keys))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 1), min_size=1, max_size=25))
def test_isotonic_calibration_matches_max_min_formula(labels):
    indices, labels = range(len(labels)), np.array(labels)
    expected = [
        max(
            min(labels[low : high + 1].mean() for high in indices[i:])
            for low in indices[: i + 1]
        )
        for i in indices
    ]
    model = Isotonic.fit(np.array(indices, float), labels)
    assert model.probabilities(np.array(indices, float)) == pytest.approx(
        expected, abs=1.1e-3
    )


def test_logistic_calibration_recovers_true_coefficients():
    rng = np.random.default_rng(19)
    margins = rng.normal(size=20_000)
    model = Logistic.fit(rng.random(20_000) < sigmoid(2 * margins - 1), margins)
    assert (model.intercept, *model.slopes) == pytest.approx((-1, 2), abs=0.1)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(20).random((4000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    model = BoostedTrees.fit(features[:3000], labels[:3000])
    assert ((model.margins(features[3000:]) > 0) == labels[3000:]).mean() > 0.96


@pytest.mark.parametrize("borders", [[], [3], [-2, 0, 0, 5], list(range(-3, 5))])
def test_range_index_matches_bisect_right(spark, borders):
    rows = spark.range(-5, 8).select("id", range_index(F.col("id"), borders)).collect()
    assert dict(rows) == {key: bisect_right(borders, key) for key in range(-5, 8)}
