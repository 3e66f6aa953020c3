"""Shingling, MinHash signatures and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing
for Fast Similarity Search" (2012).
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowsieve.errors import ConfigurationError
from flowsieve.llm.arrays import concat_ranges
from flowsieve.llm.words import Words, ngram_hashes

# Signatures store 16 bits per MinHash value, giving a collision probability of 1 in 65,536.
SIGNATURE_DTYPE = np.dtype(np.uint16)

# Maximum allowed probability that LSH banding misses a pair exactly at the threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-3

# `for_threshold` targets this false negative rate, using the widest bands that the target band
# count allows.
TARGET_FALSE_NEGATIVE_RATE = 1e-5
TARGET_BANDS = 64

_POSTERIOR_GRID = (np.arange(4000) + 0.5) / 4000
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity threshold and MinHash LSH parameters.

    Two texts match if their sets of shingles (`shingle_words` consecutive lowercased words) have a
    Jaccard similarity of at least `threshold`. A pair is a candidate if its signatures match on a
    full band of `band_values` values. Candidates are tested every `values_per_test` values and
    pruned once the posterior probability of reaching the threshold falls below `tolerance`.

    With the defaults, the false negative rate is about 1e-5 at the threshold and below 1e-12 at a
    similarity of 0.9. Lower thresholds need more or narrower bands; use `for_threshold` to choose
    them. Settings that exceed `MAX_FALSE_NEGATIVE_RATE` at the threshold are rejected.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_values: int = 5
    values_per_test: int = 32
    tolerance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_values, self.values_per_test)
            < 1
        ):
            raise ConfigurationError(
                "shingles, bands and tests must have a size of at least 1"
            )
        if not (0 < self.threshold <= 1 and 0 <= self.tolerance < 1):
            raise ConfigurationError(
                "threshold must lie in (0, 1] and tolerance in [0, 1)"
            )
        if (
            false_negative_rate := (1 - self.threshold**self.band_values) ** self.bands
        ) > MAX_FALSE_NEGATIVE_RATE:
            raise ConfigurationError(
                f"these bands miss {false_negative_rate:.1%} of the pairs at a similarity of {self.threshold}; "
                "JaccardSettings.for_threshold chooses fitting ones"
            )

    @classmethod
    def for_threshold(
        cls, threshold: float, shingle_words: int = 5
    ) -> "JaccardSettings":
        """Build settings with the band count and width tuned for a threshold in (0, 1)."""
        if not 0 < threshold < 1:
            raise ConfigurationError("the threshold must lie between 0 and 1")
        band_match_prob = 1 - TARGET_FALSE_NEGATIVE_RATE ** (1 / TARGET_BANDS)
        band_width = max(
            1, min(cls.band_values, int(math.log(band_match_prob, threshold)))
        )
        bands = math.ceil(
            math.log(TARGET_FALSE_NEGATIVE_RATE, 1 - threshold**band_width)
        )
        return cls(shingle_words, threshold, bands, band_width)

    @property
    def values(self) -> int:
        """Number of MinHash values in a signature."""
        return self.bands * self.band_values

    @cached_property
    def tests(self) -> list[tuple[slice, int]]:
        """Signature slice and minimum cumulative match count for each pruning test."""
        bounds = [*range(0, self.values, self.values_per_test), self.values]
        return [
            (slice(start, end), self._fewest_matches(end))
            for start, end in pairwise(bounds)
        ]

    def _fewest_matches(self, num_compared: int) -> int:
        """Return the minimum match count needed to pass after comparing `num_compared` values.

        With a uniform prior, m matches in n values give the posterior Beta(m + 1, n - m + 1).
        """
        matches = np.arange(num_compared + 1)[:, None]
        log_density = matches * np.log(_POSTERIOR_GRID) + (
            num_compared - matches
        ) * np.log1p(-_POSTERIOR_GRID)
        density = np.exp(log_density - log_density.max(axis=1, keepdims=True))
        tail_probs = density[:, _POSTERIOR_GRID >= self.threshold].sum(
            axis=1
        ) / density.sum(axis=1)
        return min(num_compared, int(np.searchsorted(tail_probs, self.tolerance)))


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and the shingle count for each text.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    words = Words.of(pc.utf8_lower(texts))
    padding = np.arange(len(texts)) * (width - 1)
    padded_hashes = np.zeros(len(words.owners) + len(texts) * (width - 1), np.uint64)
    padded_hashes[np.arange(len(words.owners)) + padding[words.owners]] = words.hashes()
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return (
        ngram_hashes(padded_hashes, width)[
            concat_ranges(words.firsts + padding, shingle_counts)
        ],
        shingle_counts,
    )


def compute_signatures(
    hashes: np.ndarray, shingle_counts: np.ndarray, settings: JaccardSettings
) -> np.ndarray:
    """Compute a MinHash signature per text, using odd multipliers to permute the 32-bit hashes."""
    multipliers = (
        np.random.default_rng(settings.seed).integers(2**32, size=settings.values) | 1
    )
    hashes32 = hashes.astype(np.uint32)
    starts = (np.cumsum(shingle_counts) - shingle_counts)[shingle_counts > 0]
    signatures = np.zeros((len(shingle_counts), settings.values), SIGNATURE_DTYPE)
    for column, multiplier in enumerate(multipliers.astype(np.uint32)):
        signatures[shingle_counts > 0, column] = np.minimum.reduceat(
            hashes32 * multiplier, starts
        )
    return signatures


def filter_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    band: int,
    settings: JaccardSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that pass every pruning test and whose first matching band is `band`."""
    matches = np.zeros(len(left), int)
    for test_slice, min_matches in settings.tests:
        segment = signatures[:, test_slice]
        matches += np.count_nonzero(segment[left] == segment[right], axis=1)
        passed = matches >= min_matches
        left = left[passed]
        right = right[passed]
        matches = matches[passed]
        if not len(left):
            return left, right
    earlier_bands = signatures[:, : band * settings.band_values]
    earlier_matches = (earlier_bands[left] == earlier_bands[right]).reshape(
        len(left), band, settings.band_values
    )
    is_first_match = ~earlier_matches.all(axis=2).any(axis=1)
    return left[is_first_match], right[is_first_match]


def exact_jaccard(
    hashes: np.ndarray, shingle_counts: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each text pair, given as a column of `pairs`.

    Builds a binary text-by-shingle matrix of the shingles that occur in more than one text, then
    multiplies it by its transpose to get the pairwise intersection sizes.
    """
    num_texts = len(shingle_counts)
    _, shingle_ids = np.unique(hashes, return_inverse=True)
    shingle_ids, text_indices = np.divmod(
        np.unique(
            shingle_ids * num_texts + np.arange(num_texts).repeat(shingle_counts)
        ),
        num_texts,
    )
    set_sizes = np.bincount(text_indices, minlength=num_texts)
    is_shared = np.bincount(shingle_ids) > 1
    shingle_ids, text_indices = (
        shingle_ids[is_shared[shingle_ids]],
        text_indices[is_shared[shingle_ids]],
    )
    columns = np.cumsum(is_shared)[shingle_ids] - 1

    intersection_sizes = np.zeros(pairs.shape[1])
    chunk_width = max(1, _MATRIX_CELLS // num_texts)
    for start in range(0, is_shared.sum(), chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        matrix = np.zeros((num_texts, columns[chunk][-1] - start + 1), np.float32)
        matrix[text_indices[chunk], columns[chunk] - start] = 1
        intersection_sizes += (matrix @ matrix.T)[pairs[0], pairs[1]]
    return intersection_sizes / (set_sizes[pairs].sum(axis=0) - intersection_sizes)
