"""Naive Bayes language classifier over hashed byte trigrams of words."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.errors import ConfigurationError
from flowsieve.functions.numbers import seeded_hash
from flowsieve.llm.columns import sanitize_text
from flowsieve.llm.model_files import load_arrays, save_arrays
from flowsieve.llm.words import concat_texts, chunk_text_batches

MAX_LANGUAGES = 256
TRIGRAM_BITS = 16
SMOOTHING = 0.1

_NON_LETTERS = bytes(set(range(128)) - set(string.ascii_letters.encode()))
_LETTERS_ONLY = bytes.maketrans(_NON_LETTERS, bytes(len(_NON_LETTERS)))


class TrigramModel(NamedTuple):
    """Trigram log probabilities per language, with languages sorted alphabetically."""

    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, examples: int = 5_000, seed: int = 0
    ) -> "TrigramModel":
        """Train on about `examples` full texts per language from `documents` (text, lang).

        Rows with a null language are ignored. Languages with fewer texts use all of them.
        Texts are deduplicated so that a heavily duplicated text cannot dominate its language.
        """
        labelled = documents.select(
            F.lower("lang").alias("lang"), sanitize_text()
        ).dropna()
        language_counts = (
            labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
        )
        if len(language_counts) > MAX_LANGUAGES:
            raise ConfigurationError(
                f"the examples name more than {MAX_LANGUAGES} languages"
            )
        counts = np.full((len(language_counts), 2**TRIGRAM_BITS), SMOOTHING)
        if language_counts:
            language_index = (
                F.array_position(
                    F.lit([lang for lang, _ in language_counts]), F.col("lang")
                )
                - 1
            )
            sample_thresholds = F.lit(
                [
                    min(1.0, examples / num_texts) * 2**32
                    for _, num_texts in language_counts
                ]
            )
            sample_hash = F.shiftrightunsigned(seeded_hash(seed, "text"), 32)
            sparse_counts = (
                labelled.select(language_index.cast("int").alias("language"), "text")
                .where(sample_hash < F.get(sample_thresholds, "language"))
                .distinct()
                .mapInArrow(_count_trigrams, "cell long, count long")
                .groupBy("cell")
                .agg(F.sum("count").alias("count"))
                .toArrow()
            )
            counts.ravel()[sparse_counts["cell"].to_numpy()] += sparse_counts[
                "count"
            ].to_numpy()
        log_probs = np.log(counts / counts.sum(axis=1, keepdims=True))
        log_probs[:, (counts == SMOOTHING).all(axis=0)] = 0
        return cls([lang for lang, _ in language_counts], log_probs.astype(np.float32))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a single file."""
        save_arrays(spark, path, dict(zip(self.languages, self.log_probabilities)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrigramModel":
        """Load a model written by `save`."""
        arrays = load_arrays(spark, path)
        return cls(
            list(arrays), np.reshape(list(arrays.values()), (-1, 2**TRIGRAM_BITS))
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a (texts, languages) log-likelihood matrix; texts without letters get all zeros.

        Scores are divided by 3 because each byte appears in three trigrams. Trigrams unseen in
        every language contribute nothing.
        """
        trigrams, text_indices = _hash_trigrams(texts)
        scores = [
            np.bincount(text_indices, log_probs[trigrams], len(texts))
            for log_probs in self.log_probabilities
        ]
        return np.column_stack(scores) / 3


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each trigram whose middle byte is a letter."""
    raw, offsets = concat_texts(pc.utf8_lower(texts))
    data = np.frombuffer(bytes(1) + raw.translate(_LETTERS_ONLY), np.uint8).astype(
        np.uint32
    )
    letter_positions = np.flatnonzero(data[1:])
    trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[letter_positions]
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(letter_positions, offsets))
    )
    return trigrams * np.uint32(0x9E3779B1) >> 32 - TRIGRAM_BITS, text_indices


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches):
        trigrams, text_indices = _hash_trigrams(chunk["text"])
        language_offsets = chunk["language"].to_numpy().astype(np.int64) << TRIGRAM_BITS
        flat_indices, counts = np.unique(
            language_offsets[text_indices] + trigrams, return_counts=True
        )
        yield pa.record_batch({"cell": flat_indices, "count": counts})
