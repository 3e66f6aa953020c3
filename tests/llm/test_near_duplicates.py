"""Test the similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from flowsieve.llm import near_duplicates
from flowsieve.llm.minhash import (
    JaccardSettings,
    filter_candidate_pairs,
    hash_shingles,
    compute_signatures,
)
from flowsieve.llm.near_duplicates import (
    drop_near_duplicates,
    duplicate_classes,
    similarity_classes,
)
from tests.llm.corpora import (
    collect_by_key,
    make_documents,
    generate_words,
    with_conflicting_columns,
)


def apply_random_edits(rng, words, n_edits):
    edited_words = list(words)
    for _ in range(n_edits):
        edited_words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return edited_words


@pytest.fixture(scope="module")
def texts():
    """Generate near-threshold clusters, a transitive chain, a large cluster and texts sharing a passage."""
    rng, texts = random.Random(3), []
    for _ in range(25):
        words = generate_words(rng, rng.randint(60, 300))
        texts += [
            apply_random_edits(rng, words, rng.randint(0, 5))
            for _ in range(rng.randint(1, 5))
        ]
    texts.append(generate_words(rng, 200))
    for _ in range(15):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    base_words = generate_words(rng, 150)
    passage = generate_words(rng, 60)
    texts += [
        apply_random_edits(rng, base_words, rng.randint(0, 2)) for _ in range(120)
    ]
    texts += [passage + generate_words(rng, rng.randint(5, 40)) for _ in range(60)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def compute_reference_classes(texts):
    shingle_sets = [
        set(zip(*(text.lower().split()[offset:] for offset in range(5))))
        for text in texts
    ]
    class_ids, link_counts = list(range(len(texts))), Counter()
    for a, b in combinations(range(len(texts)), 2):
        if 5 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            link_counts.update([a, b])
            merged_ids = (class_ids[a], class_ids[b])
            class_ids = [
                min(merged_ids) if class_id in merged_ids else class_id
                for class_id in class_ids
            ]
    return {
        doc_id: (class_id, link_counts[doc_id])
        for doc_id, class_id in enumerate(class_ids)
    }


def collect_duplicate_classes(documents, **options):
    rows = collect_by_key(similarity_classes(documents, **options))
    return {doc_id: (row.class_id, row.n_links) for doc_id, row in rows.items()}


def test_classes_and_links_match_brute_force(spark, texts):
    assert collect_duplicate_classes(
        make_documents(spark, texts)
    ) == compute_reference_classes(texts)


def test_cluster_spanning_many_tiles_counts_each_link_once(
    spark, nothing_is_small, texts
):
    assert collect_duplicate_classes(
        make_documents(spark, texts), block_texts=7
    ) == compute_reference_classes(texts)


def test_skipping_connected_texts_preserves_classes(spark, texts):
    actual = collect_by_key(
        duplicate_classes(make_documents(spark, texts), block_texts=2)
    )
    assert {doc_id: row.class_id for doc_id, row in actual.items()} == {
        doc_id: class_id
        for doc_id, (class_id, _) in compute_reference_classes(texts).items()
    }


def test_work_scales_linearly_for_large_near_duplicate_cluster(spark, monkeypatch):
    def spy_by_tile(tile_assignments, rows):
        assignment_counts.append(rows)
        return original_by_tile(tile_assignments, rows)

    assignment_counts = []
    original_by_tile = near_duplicates._by_tile
    rng = random.Random(6)
    monkeypatch.setattr(near_duplicates, "_by_tile", spy_by_tile)
    words = generate_words(rng, 150)
    documents = make_documents(
        spark, (" ".join(apply_random_edits(rng, words, 1)) for _ in range(1000))
    )
    classes = duplicate_classes(documents, block_texts=20)
    assert {row.class_id for row in classes.collect()} == {0}
    assert max(assignment_counts) < 2 * 1000 * JaccardSettings().bands


def test_deduplication_keeps_one_document_per_class(spark, texts):
    deduplicated = collect_by_key(drop_near_duplicates(make_documents(spark, texts)))
    assert set(deduplicated) == {
        class_id for class_id, _ in compute_reference_classes(texts).values()
    }


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(4)
    words = generate_words(rng, 104)
    long_doc = generate_words(rng, 150_000)
    texts = [
        words,
        words[:84],
        words[21:],
        long_doc,
        long_doc[:100_000],
        long_doc[:-1] + ["end"],
    ]
    assert collect_duplicate_classes(
        make_documents(spark, map(" ".join, texts))
    ) == dict(enumerate([(0, 1), (0, 1), (2, 0), (3, 1), (4, 0), (3, 1)]))


def test_handles_edge_case_rows(spark):
    texts = [None, None, "", "a b", "A  b", "a b c", "a b c", "a b", "d", "d", "e", "e"]
    ids = [0, 1, 2, 3, 4, 5, 5, None, 6, 8, 8, 7]
    documents = with_conflicting_columns(make_documents(spark, texts, ids))
    actual = (
        similarity_classes(documents).select("doc_id", "class_id", "n_links").collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        [(0, 0, 0), (1, 1, 0), (2, 2, 0), (3, 3, 1), (4, 3, 1), (5, 5, 1), (5, 5, 1)]
        + [(None, None, 0), (6, 6, 1), (8, 6, 1), (8, 6, 1), (7, 6, 1)]
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [0, 1, 2, 3, 5, None, 6]
    )


@pytest.mark.parametrize(("shared", "survivors"), [(164, 300), (114, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survivors):
    rng = random.Random(5)
    settings = JaccardSettings()
    texts = []
    for _ in range(300):
        shared_words = generate_words(rng, shared)
        texts += [
            " ".join(shared_words + generate_words(rng, 184 - shared)) for _ in range(2)
        ]
    signatures = compute_signatures(*hash_shingles(pa.array(texts), 5), settings)
    left, _ = filter_candidate_pairs(
        signatures, np.arange(0, 600, 2), np.arange(1, 600, 2), 0, settings
    )
    assert len(left) == survivors
    similarity = (shared - 4) / (364 - shared)
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        similarity, abs=0.01
    )
