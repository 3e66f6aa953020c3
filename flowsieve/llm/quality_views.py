"""Feature extraction for the two disjoint views used by the quality classifiers.

The content view uses word and character statistics. The metadata view uses the page's origin and
layout, but not the words themselves.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsieve.llm.columns import sanitize_text
from flowsieve.llm.words import Words, is_one_of, ngram_hashes

# Number of hash buckets used to one-hot encode source and language.
SOURCE_SLOTS = 16
LANGUAGE_SLOTS = 8

CONTENT_FEATURES = 14
METADATA_FEATURES = 9 + SOURCE_SLOTS + LANGUAGE_SLOTS

SHORT_WORD_BYTES = 3
SHORT_LINE_BYTES = 30

_LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))
_SENTENCE_ENDS = b".!?\"'"
_SYMBOLS = bytes(set(string.punctuation.encode()) - set(b".,!?\"'-"))
_TEXT_INDEX_SHIFT = np.uint64(40)


def metadata_columns() -> list[Column]:
    """Return the metadata view's non-layout inputs. A null source or language is its own category."""
    return [
        F.pmod(F.hash("source"), F.lit(SOURCE_SLOTS)).alias("source_slot"),
        F.pmod(F.hash("lang"), F.lit(LANGUAGE_SLOTS)).alias("language_slot"),
        F.greatest(F.coalesce("n_chars", F.length(sanitize_text())), F.lit(0)).alias(
            "n_chars"
        ),
    ]


def extract_content_features(words: Words) -> np.ndarray:
    """Compute word-shape, repetition and character-class features for each text."""
    lengths = words.ends - words.starts
    hashes = words.hashes()
    is_letter = is_one_of(words.raw, _LETTERS)
    word_counts = [
        words.total(lengths),
        words.count((lengths <= SHORT_WORD_BYTES) & is_letter[words.starts]),
        words.count(is_letter[words.starts]),
        words.count(is_letter[words.ends - 1]),
        words.count(
            np.flatnonzero((hashes[1:] == hashes[:-1]) & (np.diff(words.owners) == 0))
        ),
        _count_repeated_ngrams(words, hashes, 1),
        _count_repeated_ngrams(words, hashes, 3),
    ]
    byte_counts = words.byte_counts()
    char_classes = (
        _LETTERS,
        string.ascii_uppercase.encode(),
        string.digits.encode(),
        b".,",
        b"!?",
    )
    class_counts = [
        byte_counts[:, list(chars)].sum(axis=1) for chars in (*char_classes, _SYMBOLS)
    ]
    columns = [
        np.log1p(words.counts),
        *(np.array(word_counts) / np.maximum(words.counts, 1)),
        *(np.array(class_counts) / np.maximum(byte_counts.sum(axis=1), 1)),
    ]
    return np.column_stack(columns).astype(np.float32)


def extract_metadata_features(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    """Compute source, language, reported-length and line-layout features for each row."""
    lines = Words(words.raw, words.borders, b"\n\r")
    widths = lines.ends - lines.starts
    inv_line_counts = 1 / np.maximum(lines.counts, 1)
    mean_width = lines.total(widths) * inv_line_counts
    byte_lengths = np.diff(words.borders)
    columns = [
        np.log1p(batch["n_chars"].to_numpy()),
        byte_lengths / (batch["n_chars"].to_numpy() + 1),
        words.counts / byte_lengths,
        np.log1p(lines.counts),
        np.log1p(mean_width),
        np.log1p(lines.largest(widths)),
        lines.count(widths <= SHORT_LINE_BYTES) * inv_line_counts,
        lines.count(is_one_of(lines.raw, _SENTENCE_ENDS)[lines.ends - 1])
        * inv_line_counts,
        lines.count(is_one_of(lines.raw, string.ascii_lowercase.encode())[lines.starts])
        * inv_line_counts,
        np.eye(SOURCE_SLOTS)[batch["source_slot"].to_numpy()],
        np.eye(LANGUAGE_SLOTS)[batch["language_slot"].to_numpy()],
    ]
    return np.column_stack(columns).astype(np.float32)


def _count_repeated_ngrams(
    words: Words, hashes: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the word n-grams in each text that repeat an earlier n-gram of the same text."""
    ngrams = ngram_hashes(hashes, ngram_size)
    text_indices = words.owners[: len(ngrams)]
    within_text = text_indices == words.owners[ngram_size - 1 :]
    keys = np.sort(
        text_indices[within_text].astype(np.uint64) << _TEXT_INDEX_SHIFT
        | ngrams[within_text] >> np.uint64(24)
    )
    repeat_text_indices = keys[1:][keys[1:] == keys[:-1]] >> _TEXT_INDEX_SHIFT
    return np.bincount(repeat_text_indices.astype(int), minlength=len(words.counts))
