"""Tests for benchmark decontamination, checked against brute-force sliding-window matching."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from flowsieve.errors import ConfigurationError
from flowsieve.llm import decontamination
from flowsieve.llm.decontamination import (
    OverlapConfig,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from tests.llm.corpora import (
    collect_by_key,
    make_documents,
    generate_words,
    with_conflicting_columns,
)


def make_benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def find_contaminated_pairs(spark, texts, items):
    documents_df = make_documents(spark, map(" ".join, texts))
    overlaps_df = find_overlaps(
        documents_df, make_benchmark(spark, map(" ".join, items))
    )
    return {(row.doc_id, row.item_id) for row in overlaps_df.collect()}


def test_matches_with_two_substitutions_but_not_three(spark):
    item = [f"w{i}" for i in range(13)]
    substitutions = [
        positions for count in (2, 3) for positions in combinations(range(13), count)
    ]
    texts = [
        ["x" if i in positions else word for i, word in enumerate(item)]
        for positions in substitutions
    ]
    expected = {
        (doc_id, 0)
        for doc_id, positions in enumerate(substitutions)
        if len(positions) == 2
    }
    assert find_contaminated_pairs(spark, texts, [item]) == expected


def test_matches_brute_force_on_small_vocabulary(spark, nothing_is_small):
    rng = random.Random(6)
    texts = [rng.choices("abc", k=rng.randint(13, 40)) for _ in range(120)]
    items = [rng.choices("abc", k=size) for size in (13, 14, 76, 77, 200)]

    def min_hamming_distance(text, item):
        text_windows, item_windows = (
            sliding_window_view(np.array(words), 13) for words in (text, item)
        )
        return (text_windows[:, None] != item_windows).sum(axis=2).min()

    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if min_hamming_distance(text, item) <= 2
    }
    assert 50 < len(expected) < 300
    assert find_contaminated_pairs(spark, texts, items) == expected


def test_seed_shuffle_excludes_text_columns_for_large_benchmark(
    spark, nothing_is_small, settled_plans, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 2)
    rng = random.Random(8)
    item = generate_words(rng, 40)
    texts = [generate_words(rng, 20_000) + item, generate_words(rng, 20_000)]
    assert find_contaminated_pairs(spark, texts, [item]) == {(0, 0)}
    shuffle_inputs = re.findall(r"\) Exchange\n(.*seed#.*)", "".join(settled_plans))
    assert shuffle_inputs
    assert not [
        columns for columns in shuffle_inputs if re.search("tokens#|text#", columns)
    ]


def test_report_locates_reworded_passage_at_end_of_long_document(spark):
    rng = random.Random(7)
    item = [f"q{i}" for i in range(30)]
    reworded = ", ".join(
        word.upper() if i % 8 != 4 else "other" for i, word in enumerate(item)
    )
    texts = [
        " ".join([*generate_words(rng, 150_000), reworded]),
        " ".join(item[:10] + generate_words(rng, 50)),
    ]
    report_df = contamination_report(
        make_documents(spark, texts), make_benchmark(spark, [" ".join(item)])
    )
    assert collect_by_key(report_df) == {
        0: (0, True, 1, 0, 150_000, 150_030, 26),
        1: (1, False, 0, None, None, None, None),
    }


def test_finds_cjk_passage_in_text_without_spaces(spark):
    rng = random.Random(9)
    prefix, item, suffix = (
        "".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(size))
        for size in (50, 30, 50)
    )
    texts = [
        f"{prefix}é1x{item[:15]}\U00020000{item[16:]}{suffix}",
        prefix + item[:8] + suffix,
    ]
    report_df = contamination_report(
        make_documents(spark, texts), make_benchmark(spark, [item])
    )
    assert collect_by_key(report_df) == {
        0: (0, True, 1, 0, 51, 81, 29),
        1: (1, False, 0, None, None, None, None),
    }


def test_handles_null_short_and_duplicate_rows(spark):
    short_item = "one two three four five six seven eight"
    benchmark_df = with_conflicting_columns(
        make_benchmark(spark, [None, "", "too short", short_item])
    )
    texts = [
        None,
        "",
        "too short",
        *[f"so {short_item}"] * 2,
        short_item.replace("eight", "nine"),
        short_item,
    ]
    documents_df = with_conflicting_columns(
        make_documents(spark, texts, [0, 1, 2, 3, 3, 4, None])
    )
    report_df = contamination_report(documents_df, benchmark_df.union(benchmark_df))
    assert sorted(
        (row.doc_id or 0, row.n_items) for row in report_df.collect()
    ) == sorted([(0, 0), (1, 0), (2, 0), (3, 1), (3, 1), (4, 0), (0, 1)])
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns
    assert set(collect_by_key(clean_df)) == {0, 1, 2, 4}


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ConfigurationError):
        OverlapConfig(masks=("1111111",))
