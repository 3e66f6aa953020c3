"""Test repeated passage removal against a brute-force count of all word n-grams."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flowsieve.llm.columns import WORD
from flowsieve.llm.substrings import (
    DIFFERENCE_COVERS,
    _salt_repeated_anchors,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    collect_by_key,
    make_documents,
    generate_words,
    with_conflicting_columns,
)


def compute_reference_kept_words(texts, window):
    tokenized = [re.findall(WORD, text or "") for text in texts]
    ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for words, doc_ngrams in zip(tokenized, ngrams):
        removed = {
            i + offset
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield len(words), [word for i, word in enumerate(words) if i not in removed]


def assert_matches_reference(spark, texts, window):
    actual = collect_by_key(
        remove_repeated_passages(make_documents(spark, texts), window)
    )
    for doc_id, (n_words, expected_words) in enumerate(
        compute_reference_kept_words(texts, window)
    ):
        row = actual[doc_id]
        assert re.findall(WORD, row.text or "") == expected_words
        assert (row.n_words, row.n_removed) == (n_words, n_words - len(expected_words))
        assert sum(span.end - span.start for span in row.removed_spans) == row.n_removed


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_full_window_at_all_offset_pairs_and_ignores_shorter_matches(spark):
    rng, texts = random.Random(1), []
    for first_offset in range(21):
        for second_offset in range(21):
            shared_words = generate_words(
                rng, 35 if (first_offset + second_offset) % 10 else 34
            )
            for offset in (first_offset, second_offset):
                prefix = [f"a{len(texts)}"] * offset
                suffix = [f"z{len(texts)}"] * rng.randint(0, 2)
                texts.append(" ".join(prefix + shared_words + suffix))
    assert_matches_reference(spark, texts, 35)


@pytest.mark.parametrize("window", [1, 5, 12])
def test_small_vocabulary_texts_match_brute_force(spark, nothing_is_small, window):
    rng = random.Random(window)
    vocabulary = {1: range(900), 5: "abcd", 12: "ab"}[window]
    separators = [" ", "\n", " \t"]
    texts = [
        "".join(
            f"{rng.choice(vocabulary)}{rng.choice(separators)}" for _ in range(n_words)
        )
        for n_words in range(50)
    ]
    assert_matches_reference(spark, texts, window)


def test_long_periodic_and_heavily_duplicated_texts_match_brute_force(spark):
    rng = random.Random(2)
    shared_words = generate_words(rng, 60)
    long_doc = generate_words(rng, 200_000)
    texts = [" ".join(generate_words(rng, i % 30) + shared_words) for i in range(300)]
    texts += [" ".join(long_doc + long_doc[5000:5040]), "la " * 35, "da " * 36]
    texts += ["x" * 100_000, "ab\u00a0c d"]
    assert_matches_reference(spark, texts, 35)


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["keep  this\na b c\tand this ", "a b c", "Also\n\nA b c"]
    actual = collect_by_key(remove_repeated_passages(make_documents(spark, texts), 3))
    assert [actual[doc_id].text for doc_id in range(3)] == [
        "keep  this\nand this ",
        "",
        texts[2],
    ]
    assert actual[0].removed_spans == [(2, 5)]


def test_handles_edge_case_rows(spark):
    texts = [None, "", " \n", "a b c d", "a b c d", "e f g x", "y e f g", "h i j"]
    documents = with_conflicting_columns(
        make_documents(spark, texts, [1, 2, 3, 4, 4, None, None, 4])
    )
    actual = (
        remove_repeated_passages(documents, 3)
        .select("doc_id", "text", "n_words")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        [(1, None, 0), (2, "", 0), (3, " \n", 0), (4, "", 4), (4, "", 4)]
        + [(None, "x", 4), (None, "y ", 4), (4, "h i j", 3)]
    )


def test_salting_leaves_only_two_rows_of_a_hot_hash_unsalted():
    batch = pa.record_batch({"hash": np.array([7, 3, 7, 7, 5, 3, 7])})
    (salted,) = _salt_repeated_anchors([batch])
    assert salted["salt"].to_pylist() == [0, 0, 0, 1, 0, 0, 2]
