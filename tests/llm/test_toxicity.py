"""The toxicity model, by held-out accuracy. The insults are nonsense words made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pytest

from flowsieve.errors import MissingInputError
from flowsieve.llm.toxicity import ToxicityModel
from flowsieve.llm.toxicity_features import (
    Lexicon,
    extract_terms,
    toxicity_features,
    tokenize_deobfuscated,
)
from tests.llm.corpora import (
    LABELS_SCHEMA,
    collect_by_key,
    make_documents,
    generate_words,
    with_conflicting_columns,
)

TOXIC_WORDS = ["zorbik", "kvazzo", "mipsuk", "gonkix"]


@pytest.fixture(scope="module")
def texts():
    """Generate texts where one in five insults the reader and one in ten only mentions an insult."""
    rng, texts = random.Random(12), []
    for doc_id in range(1500):
        words = generate_words(rng, rng.randint(20, 120))
        insult = rng.choice(TOXIC_WORDS)
        words.insert(0, f"you {insult}" if doc_id % 5 == 0 else "you" * (doc_id % 2))
        texts.append(" ".join(words + [insult] * (doc_id % 10 == 1)))
    return texts


def make_labels(spark, count):
    return spark.createDataFrame(
        [(n, None, int(n % 5 == 0)) for n in range(count)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark, texts):
    return ToxicityModel.fit(
        make_documents(spark, texts), make_labels(spark, 1000), max_examples=800
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, texts, model):
    predictions = collect_by_key(model.score(make_documents(spark, texts)))
    scores = np.array([predictions[doc_id].score for doc_id in range(1000, 1500)])
    is_toxic = np.arange(1000, 1500) % 5 == 0
    assert ((scores >= 0.5) == is_toxic).mean() > 0.98
    assert scores.mean() == pytest.approx(is_toxic.mean(), abs=0.02)


def test_load_reproduces_scores_and_rejects_truncated_file(
    spark, texts, model, tmp_path
):
    path = tmp_path / "toxicity.json"
    documents = make_documents(spark, texts[:100])
    model.save(spark, str(path))
    reloaded = ToxicityModel.load(spark, str(path))
    assert collect_by_key(reloaded.score(documents)) == collect_by_key(
        model.score(documents)
    )
    (tmp_path / "half.json").write_text(path.read_text()[:500])
    with pytest.raises(MissingInputError):
        ToxicityModel.load(spark, str(tmp_path / "half.json"))


def test_detects_obfuscated_insults_and_insults_at_end_of_long_text(spark, model):
    filler = " ".join(generate_words(random.Random(13), 60))
    texts = [
        f"{filler} You Z0RB1K!!!",
        f"you kv@zzo {filler}",
        f"{filler} " * 4000 + "you mipsuk",
    ]
    assert all(
        row.score > 0.5 for row in model.score(make_documents(spark, texts)).collect()
    )


def test_fit_is_independent_of_row_order(spark, texts, model, nothing_is_small):
    shuffled_df = make_documents(spark, texts).repartition(3)
    refitted = ToxicityModel.fit(
        shuffled_df.union(shuffled_df), make_labels(spark, 1000), max_examples=800
    )
    assert np.array_equal(refitted.trees.leaves, model.trees.leaves)


def test_handles_edge_case_rows(spark, model):
    documents = make_documents(
        spark, [None, "", "same", "same", "same"], [1, 2, 3, 3, None]
    )
    rows = model.score(with_conflicting_columns(documents)).collect()
    scores = dict(rows)
    assert len(rows) == 5
    assert 0 <= scores[1] == scores[2] < 0.5
    assert scores[3] == scores[None]


@pytest.mark.parametrize(
    "labels", [[], [(0, 1, 0), (1, 1, None), (2, 0, 1), (2, 0, 0), (9, 1, 1)]]
)
def test_predicts_non_toxic_without_valid_positive_labels(spark, labels):
    documents = with_conflicting_columns(make_documents(spark, [None, "a b", "c"]))
    labels_df = with_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA))
    model = ToxicityModel.fit(documents, labels_df)
    assert max(row.score for row in model.score(documents).collect()) < 0.01


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["so you", "zorbik!!! NO", "", "7", "you gonkix zorbik", "$"]
    terms = np.unique(extract_terms(tokenize_deobfuscated(pa.array(TOXIC_WORDS))[0]))
    lexicon = Lexicon(terms, np.full(len(terms), 0.9))
    unbatched_features = [
        toxicity_features(pa.array([text]), lexicon)[0] for text in texts
    ]
    assert np.array_equal(
        toxicity_features(pa.array(texts), lexicon), unbatched_features
    )
    assert not unbatched_features[2].any()
