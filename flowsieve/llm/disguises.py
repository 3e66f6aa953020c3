"""Normalise text that has been obfuscated to evade word filters.

All functions operate on a batch of texts as lowercased UTF-8 bytes, as returned by `concat_texts`.
"""

import string
import unicodedata

import numpy as np

from flowsieve.llm.arrays import concat_ranges
from flowsieve.llm.words import is_one_of

# Leetspeak characters used to evade filters, and the letters they represent.
LEET_CHARS = b"013457@$!"
LEET_REPLACEMENTS = b"oieastasi"

# Cyrillic and Greek letters mapped to their Latin look-alikes.
HOMOGLYPHS = dict(zip("аеорсухѕіј", "aeopcyxsij")) | dict(zip("αικνορυ", "aikvopu"))

LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))

_UNCHANGED, _INVISIBLE = -1, -2
_UTF8_BYTE_OFFSETS = np.arange(4)


def deobfuscate(
    raw: bytes, offsets: np.ndarray
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the normalised texts, their new offsets, and the obfuscation count for each text."""
    raw, new_offsets, unicode_positions = _normalise_non_ascii(raw, offsets)
    raw, leet_positions = _decode_leetspeak(raw)
    cumulative_counts = np.searchsorted(unicode_positions, offsets) + np.searchsorted(
        leet_positions, new_offsets
    )
    return raw, new_offsets, np.diff(cumulative_counts)


def _to_ascii_code(char: str) -> int:
    """Map a non-ASCII character to an ASCII code, `_INVISIBLE` or `_UNCHANGED`."""
    category = unicodedata.category(char)
    if category == "Cf":
        return _INVISIBLE
    normalised = HOMOGLYPHS.get(char) or unicodedata.normalize("NFKC", char).lower()
    if len(normalised) == 1 and normalised.isascii() and normalised.isalnum():
        return ord(normalised)
    return _UNCHANGED if category[0] in "LMN" else ord(" ")


def _normalise_non_ascii(
    raw: bytes, offsets: np.ndarray
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Drop invisible characters, map styled letters and homoglyphs to ASCII, and symbols to spaces.

    Also returns the new offsets and the original positions of obfuscations next to a Latin letter.
    """
    data = np.frombuffer(raw, np.uint8).copy()
    starts = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[starts] >= 0xE0) + (data[starts] >= 0xF0)
    char_bytes = data.take(starts[:, None] + _UTF8_BYTE_OFFSETS, mode="clip") * (
        _UTF8_BYTE_OFFSETS < sizes[:, None]
    )
    unique_chars, inverse = np.unique(
        char_bytes.view(np.uint32).ravel(), return_inverse=True
    )
    replacements = np.array(
        [_to_ascii_code(char.decode()) for char in unique_chars.view("S4")], int
    )[inverse]
    starts, sizes, replacements = np.array([starts, sizes, replacements])[
        :, replacements != _UNCHANGED
    ]

    neighbours = data.take([starts - 1, starts + sizes], mode="clip")
    has_latin_neighbour = ((neighbours >= ord("a")) & (neighbours <= ord("z"))).any(
        axis=0
    )
    is_visible = replacements != _INVISIBLE
    data[starts[is_visible]] = replacements[is_visible]
    dropped_positions = concat_ranges(starts + is_visible, sizes - is_visible)
    return (
        np.delete(data, dropped_positions).tobytes(),
        offsets - np.searchsorted(dropped_positions, offsets),
        starts[has_latin_neighbour & (replacements != ord(" "))],
    )


def _decode_leetspeak(raw: bytes) -> tuple[bytes, np.ndarray]:
    """Decode leetspeak within words. Also returns its positions and those of masking asterisks."""
    is_letter = is_one_of(raw, LETTERS)
    positions = np.flatnonzero(is_one_of(raw, LEET_CHARS + b"*"))
    data = np.frombuffer(raw, np.uint8).copy()
    is_digit = (data[positions] >= ord("0")) & (data[positions] <= ord("9"))
    leet_positions = positions[
        is_letter[positions + 1] | (is_digit & is_letter[positions - 1])
    ]
    decoded = (
        data[leet_positions]
        .tobytes()
        .translate(bytes.maketrans(LEET_CHARS, LEET_REPLACEMENTS))
    )
    data[leet_positions] = np.frombuffer(decoded, np.uint8)
    return data.tobytes(), leet_positions
