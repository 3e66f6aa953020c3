"""Dense text features and lexicon term extraction for the toxicity model."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowsieve.llm.disguises import LETTERS, deobfuscate
from flowsieve.llm.words import Words, is_one_of, concat_texts

# Lexicon terms are whole words (None) or word prefixes of these lengths in bytes.
TERM_BYTES = (None, 4, 6)

# Minimum weights for a lexicon entry to count as a mild, strong or definite toxicity signal.
WEIGHT_TIERS = (0.15, 0.4, 0.7)

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself yourselves u ur "
    "du dich dir dein deine euch euer "
    "tu toi ton tes vous votre vos "
    "tú tus usted ustedes vosotros"
)

# A lexicon match within this many words of such a pronoun is treated as targeting the reader.
PROXIMITY_WINDOW = 4

FEATURES = 2 * (2 * len(WEIGHT_TIERS) + 1) + 11

_SEPARATORS = bytes(set(range(256)) - set(LETTERS + string.digits.encode()))
_PREFILTER_SLOTS = 1 << 20


class Lexicon(NamedTuple):
    """Hashes of terms associated with toxicity, sorted ascending, with weights from 0 to 1."""

    terms: np.ndarray
    weights: np.ndarray

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matches in `terms` and their indices in the lexicon."""
        prefilter = np.zeros(_PREFILTER_SLOTS, bool)
        prefilter[self.terms & (_PREFILTER_SLOTS - 1)] = True
        positions = np.flatnonzero(prefilter[terms & (_PREFILTER_SLOTS - 1)])
        entry_indices = np.searchsorted(self.terms, terms[positions]).clip(
            0, max(0, len(self.terms) - 1)
        )
        is_match = self.terms[entry_indices] == terms[positions]
        return positions[is_match], entry_indices[is_match]


def tokenize_deobfuscated(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the lowercased, deobfuscated words and the number of obfuscations per text."""
    raw, offsets, obfuscation_counts = deobfuscate(*concat_texts(pc.utf8_lower(texts)))
    return Words(raw, offsets, _SEPARATORS), obfuscation_counts


def extract_terms(words: Words) -> list[np.ndarray]:
    """Return an array of per-word term hashes for each prefix length in `TERM_BYTES`."""
    return [
        words.hashes(size).view(np.int64) + term_type
        for term_type, size in enumerate(TERM_BYTES)
    ]


def toxicity_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return a feature vector of length `FEATURES` per text; all zeros for an empty text."""
    words, obfuscation_counts = tokenize_deobfuscated(texts)
    word_matches, *prefix_matches = (
        lexicon.find(terms) for terms in extract_terms(words)
    )
    columns = [
        *_lexicon_densities(words, lexicon, *word_matches),
        *_lexicon_densities(words, lexicon, *map(np.concatenate, zip(*prefix_matches))),
        *_second_person_features(words, lexicon, *word_matches),
        *_emphasis_features(Words.of(texts)),
        obfuscation_counts / np.maximum(words.counts, 1),
        np.log1p(words.counts),
    ]
    return np.column_stack(columns).astype(np.float32)


def _lexicon_densities(
    words: Words, lexicon: Lexicon, positions: np.ndarray, entry_indices: np.ndarray
) -> list[np.ndarray]:
    """Return the maximum match weight, plus each tier's match rate and distinct entry count."""
    weights = lexicon.weights[entry_indices]
    _, dedup_indices = np.unique(
        words.owners[positions] * len(lexicon.terms) + entry_indices, return_index=True
    )
    columns = [words.largest(weights, positions)]
    for min_weight in WEIGHT_TIERS:
        columns.append(
            words.count(positions[weights >= min_weight]) / np.maximum(words.counts, 1)
        )
        columns.append(
            words.count(positions[dedup_indices][weights[dedup_indices] >= min_weight])
        )
    return columns


def _second_person_features(
    words: Words, lexicon: Lexicon, positions: np.ndarray, entry_indices: np.ndarray
) -> list[np.ndarray]:
    """Return the pronoun rate, match count near pronouns, and maximum weight-to-distance ratio."""
    pronoun_positions = np.flatnonzero(
        np.isin(words.hashes(), Words.of(pa.array([SECOND_PERSON])).hashes())
    )
    distances = np.full(len(positions), np.inf)
    if len(pronoun_positions):
        next_indices = np.searchsorted(pronoun_positions, positions)
        for neighbour in pronoun_positions.take(
            [next_indices - 1, next_indices], mode="clip"
        ):
            in_same_text = words.owners[neighbour] == words.owners[positions]
            neighbour_distances = np.where(
                in_same_text, np.abs(neighbour - positions), np.inf
            )
            distances = np.minimum(distances, neighbour_distances)
    return [
        words.count(pronoun_positions) / np.maximum(words.counts, 1),
        words.count(positions[distances <= PROXIMITY_WINDOW]),
        words.largest(
            lexicon.weights[entry_indices] / np.maximum(distances, 1), positions
        ),
    ]


def _emphasis_features(words: Words) -> list[np.ndarray]:
    """Return the rates of capitalization, punctuation marks and elongated words."""
    counts = words.byte_counts()
    inv_word_counts = 1 / np.maximum(words.counts, 1)

    def count_chars(chars: str) -> np.ndarray:
        return counts[:, list(chars.encode())].sum(axis=1)

    is_upper = is_one_of(words.raw, string.ascii_uppercase.encode())
    data = np.frombuffer(words.raw, np.uint8)
    triple_starts = np.flatnonzero((data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]))
    triple_starts = triple_starts[is_one_of(data[triple_starts].tobytes(), LETTERS)]
    elongated_words = np.unique(
        np.searchsorted(words.starts, triple_starts, "right") - 1
    )
    return [
        count_chars(string.ascii_uppercase)
        / np.maximum(count_chars(string.ascii_letters), 1),
        words.count(is_upper[words.starts] & is_upper[words.starts + 1])
        * inv_word_counts,
        count_chars("!") * inv_word_counts,
        count_chars("?") * inv_word_counts,
        count_chars(string.punctuation) * inv_word_counts,
        words.count(elongated_words) * inv_word_counts,
    ]
