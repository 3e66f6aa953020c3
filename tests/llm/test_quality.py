"""The co-trained quality classifier, by held-out accuracy. The junk is made up for the test."""

import random
import re
from collections import Counter

import pytest

from flowsieve.llm.quality import (
    CoTrainingConfig,
    QualityModel,
    drop_low_quality,
    score_quality,
)
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    collect_by_key,
    generate_sentences,
    with_conflicting_columns,
)

LABELLED_COUNT = 400


@pytest.fixture(scope="module")
def documents(spark):
    """Build a corpus with 25% spam from one source: uppercase if labelled, else uppercase or garbled.

    Spam has the same layout as prose, so the views are independent given the label, as co-training requires.
    """
    rng, rows = random.Random(14), []
    for doc_id in range(2000):
        text = generate_sentences(rng, rng.randint(10, 150))
        source = f"site{doc_id % 3}"
        if doc_id % 4 == 0:
            is_uppercase = doc_id < LABELLED_COUNT or doc_id % 8 == 0
            source = "farm"
            text = text.upper() if is_uppercase else re.sub("[aeiou]", "#", text)
        rows.append((doc_id, text, "en", source, len(text)))
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame(
        [(n, int(n % 4 > 0), None) for n in range(LABELLED_COUNT)], LABELS_SCHEMA
    )


def compute_accuracy(scores, column):
    unlabelled = [row for doc_id, row in scores.items() if doc_id >= LABELLED_COUNT]
    return sum(
        (row[column] >= 0.5) == (row.doc_id % 4 > 0) for row in unlabelled
    ) / len(unlabelled)


def test_co_training_improves_content_view_on_unlabelled_spam_patterns(
    documents, labels
):
    baseline_scores = collect_by_key(
        score_quality(documents, labels, CoTrainingConfig(rounds=0))
    )
    co_trained_scores = collect_by_key(score_quality(documents, labels))
    assert compute_accuracy(baseline_scores, "content_score") < 0.9
    assert compute_accuracy(co_trained_scores, "content_score") > 0.98
    assert compute_accuracy(co_trained_scores, "score") > 0.98


def test_fitted_and_reloaded_models_reproduce_training_scores(
    spark, documents, labels, tmp_path
):
    model, scores = QualityModel.fit(documents, labels, CoTrainingConfig(rounds=0))
    assert collect_by_key(model.score(documents.repartition(3))) == collect_by_key(
        scores
    )
    path = str(tmp_path / "quality.json")
    model.save(spark, path)
    assert collect_by_key(
        QualityModel.load(spark, path).score(documents)
    ) == collect_by_key(scores)


def test_filters_corpus_with_capped_training_sample(
    documents, labels, nothing_is_small
):
    filtered_df = drop_low_quality(
        documents, labels, CoTrainingConfig(max_examples=300)
    )
    assert set(collect_by_key(filtered_df)) == {
        doc_id for doc_id in range(2000) if doc_id % 4
    }


def test_filter_scores_rows_independently_without_shuffle(
    documents, labels, nothing_is_small
):
    model, scores = QualityModel.fit(documents, labels, CoTrainingConfig(rounds=0))
    same_id_df = documents.selectExpr(
        "doc_id AS number", "0 AS doc_id", "* EXCEPT (doc_id)"
    )
    filtered_df = model.filter(same_id_df)
    assert set(collect_by_key(filtered_df, "number")) == set(
        collect_by_key(scores.where("keep"))
    )
    assert not re.search(
        "Exchange|Join|BatchEvalPython", get_physical_plan(filtered_df)
    )
    assert model.filter(documents.where("doc_id < 0")).isEmpty()


def test_handles_edge_case_rows(spark, documents, labels):
    prose = generate_sentences(random.Random(15), 100_000)
    edge_case_rows = [(-1, None, None, None, None), (-2, " ", "en", "", -5)]
    edge_case_rows += [
        (None, prose[:500], None, None, None),
        *[(-3, prose, "en", "site1", len(prose))] * 2,
    ]
    combined_df = with_conflicting_columns(
        documents.union(spark.createDataFrame(edge_case_rows, DOCUMENTS_SCHEMA))
    )
    edge_case_labels = [(-1, 1, 0), (None, 0, 0), (1, None, 0), (2, 0, 0)]
    noisy_labels = labels.union(spark.createDataFrame(edge_case_labels, LABELS_SCHEMA))
    filtered_df = drop_low_quality(combined_df, with_conflicting_columns(noisy_labels))
    assert filtered_df.columns == combined_df.columns
    edge_case_ids = [
        row.doc_id
        for row in filtered_df.where("doc_id IS NULL OR doc_id < 0").collect()
    ]
    assert Counter(edge_case_ids) == Counter([None, -3, -3])


def test_keeps_all_non_blank_texts_without_labels(documents, labels):
    assert (
        score_quality(documents, labels.limit(0))
        .where("NOT keep OR score != 0.5")
        .isEmpty()
    )
