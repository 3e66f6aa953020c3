"""Test that settings that would produce incorrect results are rejected before any data is read."""

import math

import numpy as np
import pyarrow as pa
import pytest

from flowsieve.errors import ConfigurationError
from flowsieve.llm.language import LanguagePriorConfig
from flowsieve.llm.minhash import (
    JaccardSettings,
    filter_candidate_pairs,
    hash_shingles,
    compute_signatures,
)
from flowsieve.llm.mixing import Mixture, mix_documents, plan_mix
from flowsieve.llm.quality import CoTrainingConfig
from flowsieve.llm.search import top_matches
from flowsieve.llm.sharding import ShardingConfig
from flowsieve.llm.substrings import remove_repeated_passages

INVALID_SETTINGS = {
    "bands too wide for the threshold": lambda: JaccardSettings(threshold=0.5),
    "threshold above 1": lambda: JaccardSettings(threshold=80),
    "threshold of 0": lambda: JaccardSettings.for_threshold(0),
    "empty shingles": lambda: JaccardSettings(shingle_words=0),
    "negative weight": lambda: Mixture({"web": 2, "books": -1}),
    "weight that is no number": lambda: Mixture((1, math.nan)),
    "no weight": lambda: Mixture(()),
    "no repeat": lambda: Mixture((1,), max_repeats=0),
    "no budget": lambda: plan_mix(None, Mixture((1,))),
    "budget given twice": lambda: plan_mix(None, Mixture((1,)), 0.5, 0.5),
    "negative budget": lambda: mix_documents(None, Mixture((1,)), -1),
    "no shard": lambda: ShardingConfig(shards=0),
    "negative tolerance": lambda: ShardingConfig(shards=4, tolerance=-0.1),
    "confidence of a guess": lambda: CoTrainingConfig(confidence=0.5),
    "no smoothing": lambda: LanguagePriorConfig(smoothing=0),
    "blind trust": lambda: LanguagePriorConfig(suffix_trust=1),
    "empty window": lambda: remove_repeated_passages(None, window=0),
    "no match": lambda: top_matches(None, None, 0),
}


@pytest.mark.parametrize("case", INVALID_SETTINGS)
def test_invalid_setting_raises_configuration_error(case):
    with pytest.raises(ConfigurationError):
        INVALID_SETTINGS[case]()


@pytest.mark.parametrize("shared", [20, 50, 70, 80, 96])
def test_derived_lsh_bands_retain_pairs_at_threshold(shared):
    settings = JaccardSettings.for_threshold(shared / 100, shingle_words=1)
    n_pairs = 300
    n_unshared = (100 - shared) // 2
    texts = [
        " ".join(f"{pair_id}-{word}" for word in words)
        for words in (range(100 - n_unshared), range(n_unshared, 100))
        for pair_id in range(n_pairs)
    ]
    signatures = compute_signatures(*hash_shingles(pa.array(texts), 1), settings)
    same_bucket = (
        (signatures[:n_pairs] == signatures[n_pairs:])
        .reshape(n_pairs, settings.bands, -1)
        .all(2)
    )
    candidates_by_band = [
        filter_candidate_pairs(signatures, left, left + n_pairs, band, settings)[0]
        for band, left in enumerate(map(np.flatnonzero, same_bucket.T))
    ]
    assert sorted(np.concatenate(candidates_by_band)) == list(range(n_pairs))
