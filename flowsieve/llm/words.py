"""Vectorized tokenization and hashing of text batches with NumPy, avoiding per-word loops."""

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowsieve.llm.arrays import find_run_bounds

WHITESPACE_BYTES = b" \t\n\v\f\r"

# Texts are processed in chunks of about this size to bound memory usage per task.
CHUNK_BYTES = 1 << 20

# Hashing is vectorized in 8-byte blocks up to this length; rare longer words are hashed one by one.
_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunk_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `CHUNK_BYTES` of `text` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in find_run_bounds(np.cumsum(sizes) // CHUNK_BYTES):
            yield batch.slice(start, end - start)


def is_one_of(raw: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `raw` that are in `byte_set`."""
    lookup_table = np.zeros(256, bool)
    lookup_table[list(byte_set)] = True
    return np.frombuffer(raw.translate(lookup_table.tobytes()), bool)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every input bit affects all 64 output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes by repeatedly doubling the n-gram length."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
        current_width += step
    return hashes


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts, each followed by a newline, and return the bytes and text offsets."""
    binary_type = pa.large_binary()
    terminated = pc.binary_join_element_wise(
        texts.fill_null("").cast(binary_type),
        pa.scalar(b"", binary_type),
        pa.scalar(b"\n", binary_type),
    )
    _, offsets_buffer, data = terminated.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(terminated) + 1)
    return data.slice(0, offsets[-1]).to_pybytes(), offsets


class Words:
    """Word offsets for a batch of texts, flattened into one sequence in text order."""

    def __init__(
        self, raw: bytes, offsets: np.ndarray, separators: bytes = WHITESPACE_BYTES
    ) -> None:
        word_bounds = np.flatnonzero(np.diff(is_one_of(raw, separators), prepend=True))
        self.raw, self.borders = raw, offsets
        self.starts = word_bounds[0::2].copy()
        self.ends = word_bounds[1::2].copy()
        first_word_indices = np.searchsorted(self.starts, offsets)
        self.firsts = first_word_indices[:-1]
        self.counts = np.diff(first_word_indices)
        self.owners = np.repeat(np.arange(len(self.counts)), self.counts)

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE_BYTES) -> "Words":
        """Tokenize texts on `separators`, which must include newline. Null texts have no words."""
        return cls(*concat_texts(texts), separators)

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self.owners)) - self.firsts[self.owners]

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_bytes` bytes."""
        lengths = (self.ends - self.starts).clip(0, max_bytes)
        uint64_view = np.ndarray(
            len(self.raw), "<u8", self.raw + bytes(7), strides=(1,)
        )
        hashes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(hashes + lengths.astype(np.uint64) * _HASH_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            block = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for index in pending:
            word_bytes = self.raw[
                self.starts[index] : self.starts[index] + lengths[index]
            ]
            hashes[index] = int.from_bytes(blake2b(word_bytes, digest_size=8).digest())
        return hashes

    def count(self, selection: np.ndarray) -> np.ndarray:
        """Count the words per text selected by a boolean mask or an index array."""
        return np.bincount(self.owners[selection], minlength=len(self.counts))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word values for each text."""
        return np.bincount(self.owners, values, len(self.counts))

    def largest(
        self, values: np.ndarray, selection: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the maximum value among each text's selected words, with a floor of 0."""
        max_values = np.zeros(len(self.counts), values.dtype)
        np.maximum.at(max_values, self.owners[selection], values)
        return max_values

    def byte_counts(self) -> np.ndarray:
        """Return a histogram of the 256 byte values for each text."""
        row_offsets = np.repeat(
            np.arange(len(self.counts)) * 256, np.diff(self.borders)
        )
        bin_indices = row_offsets + np.frombuffer(self.raw, np.uint8)
        counts = np.bincount(bin_indices, minlength=256 * len(self.counts)).reshape(
            -1, 256
        )
        counts[:, ord("\n")] -= 1
        return counts
