"""Test source mixing against a reference that allocates targets iteratively and sorts by sampling key."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flowsieve.llm import mixing
from flowsieve.llm.mixing import Mixture, mix_documents, plan_mix
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(8)
    sources = ["hot"] * 20 + [
        "B",
        "a",
        "a",
        "é",
        "\U0001d538",
        "\uff21",
        None,
        None,
        "",
    ]
    rows = [
        (doc_id, "word\t" * rng.randint(0, 60), rng.choice(sources))
        for doc_id in range(6000)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def compute_reference_targets(sizes, budget):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets, remaining = {}, budget * sum(sizes.values())
    while weights:
        allocations = {
            source: remaining * weights[source] / sum(weights.values())
            for source in weights
        }
        capped_sources = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining -= targets[source]
            del weights[source]
    return targets


def assert_matches_reference_plan(plan, budget):
    rows_by_source = defaultdict(list)
    for row in (
        plan.where(F.col("budget") == budget)
        .orderBy(mixing._sampling_keys(0)["draw"])
        .collect()
    ):
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_reference_targets(sizes, budget).items():
        rows = [row for row in rows_by_source[source] if row.size]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert rows[0].target == pytest.approx(target)
        expected_taken, total = Counter(), 0
        for row in rows * 2:
            if total + row.size / 2 > rows[0].target:
                break
            expected_taken[row.doc_id] += row.size
            total += row.size
        assert Counter({row.doc_id: row.taken for row in rows}) == expected_taken


def test_nested_budgets_match_reference_plan(documents):
    plan = plan_mix(documents, Mixture((3, 1, 2)), 0.1, 1.5, 3.0)
    for budget in (0.1, 1.5, 3.0):
        assert_matches_reference_plan(plan, budget)
    copies = (
        plan.groupBy("doc_id").pivot("budget", [0.1, 1.5, 3.0]).sum("copies").collect()
    )
    assert all(small <= medium <= large == 2 for _, small, medium, large in copies)


def test_many_refinement_passes_match_reference_plan(
    documents, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    assert_matches_reference_plan(
        plan_mix(documents.repartition(5), Mixture((3, 1, 2)), 0.7), 0.7
    )


def test_mix_repeats_rows_as_planned_and_excludes_unlisted_sources(documents):
    mixture = Mixture({"hot": 1, None: 5})
    planned_copies = {
        row.doc_id: row.copies for row in plan_mix(documents, mixture, 0.3).collect()
    }
    mixed_rows = mix_documents(documents, mixture, 0.3).collect()
    assert Counter(row.doc_id for row in mixed_rows) == Counter(planned_copies)
    assert {row.source for row in mixed_rows} == {"hot", None}


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "x " * 200_000, "b"),
        *[(None, "x y", None)] * 2,
    ]
    documents = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    plan = plan_mix(documents, Mixture((3, 1, 2)), 1.5).select(
        "doc_id", "size", "target", "taken"
    )
    assert Counter(map(tuple, plan.collect())) == Counter(
        [
            (1, 0, 0, 0),
            (2, 0, 0, 0),
            (3, 200_000, 299_998, 200_000),
            *[(None, 2, 8, 4)] * 2,
        ]
    )
    mixed_df = mix_documents(documents, Mixture((3, 1, 2)), 1.5)
    assert mixed_df.columns == documents.columns
    assert mixed_df.count() == 5
