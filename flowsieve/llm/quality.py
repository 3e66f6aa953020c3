"""Document quality scoring by co-training, based on Blum and Mitchell, "Combining Labeled and
Unlabeled Data with Co-Training" (1998).

One classifier is trained on text content and another on page metadata. In each round, both score
all unlabelled documents, and each adds a sample of its high-confidence predictions to the other's
training set as pseudo-labels. The text is read once; co-training and final scoring use only the
extracted features. Filtering reads the text again and scores it map-side, so it is never shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.errors import ConfigurationError
from flowsieve.llm.arrays import as_list_column, as_matrix
from flowsieve.llm.boosting import (
    FOLDS,
    NO_FOLD,
    BoostedTrees,
    predict_out_of_fold_margins,
)
from flowsieve.llm.calibration import Logistic, sigmoid
from flowsieve.llm.columns import sanitize_text
from flowsieve.llm.frames import binary_labels, materialize_and_release_shuffle
from flowsieve.llm.model_files import load_arrays, save_arrays
from flowsieve.llm.quality_views import (
    CONTENT_FEATURES,
    METADATA_FEATURES,
    extract_content_features,
    metadata_columns,
    extract_metadata_features,
)
from flowsieve.llm.words import Words, chunk_text_batches
from flowsieve.operators.sampling import exact_sample
from flowsieve.runtime import spread

VIEWS = {"content": CONTENT_FEATURES, "metadata": METADATA_FEATURES}

MIN_QUALITY_SCORE = 0.5

_EXAMPLE_COLUMNS = ["row_key", "fold", "label", *VIEWS]


@dataclass(frozen=True)
class CoTrainingConfig:
    """Hyperparameters for co-training the two classifiers.

    Training starts from a uniform sample of at most `max_examples` labelled documents. In each of
    `rounds` rounds, each classifier pseudo-labels at most `pseudo_labels` documents for the other.
    These are sampled uniformly from its predictions with a probability of at least `confidence`,
    stratified to match the ground-truth class distribution. The sample size is also capped at the
    number of ground-truth labels, so that pseudo-labels do not dominate.
    """

    max_examples: int = 20_000
    rounds: int = 2
    pseudo_labels: int = 2_000
    confidence: float = 0.95
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_examples < 1 or min(self.rounds, self.pseudo_labels) < 0:
            raise ConfigurationError(
                "max_examples must be at least 1, and no count negative"
            )
        if not 0.5 < self.confidence <= 1:
            raise ConfigurationError("confidence must be above 0.5 and at most 1")


class _CalibratedView(NamedTuple):
    trees: BoostedTrees
    calibration: Logistic

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.calibration.log_odds(self.trees.margins(features))


class QualityModel(NamedTuple):
    """Two calibrated classifiers and the ensemble weights that combine their predictions."""

    views: dict[str, _CalibratedView]
    weights: Logistic

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        config: CoTrainingConfig = CoTrainingConfig(),
    ) -> tuple["QualityModel", DataFrame]:
        """Co-train on a corpus and return the model and the corpus scores (see `score_quality`)."""
        known_labels = materialize_and_release_shuffle(binary_labels(labels, "quality"))
        features = materialize_and_release_shuffle(
            _extract_features(documents).join(known_labels.lookup, "doc_id", "left")
        ).frame
        labelled = materialize_and_release_shuffle(
            features.where("has_words AND label IS NOT NULL").distinct()
        )
        sampled = exact_sample(
            labelled.frame, config.max_examples, config.seed, ["row_key"], labelled.rows
        )
        ground_truth = sampled.select(_EXAMPLE_COLUMNS).toArrow().sort_by("row_key")

        examples = dict.fromkeys(VIEWS, ground_truth)
        unlabelled = features.where("has_words AND label IS NULL").drop("label")
        for round_index in range(config.rounds if ground_truth.num_rows else 0):
            examples = _exchange_pseudo_labels(
                unlabelled, examples, ground_truth, config, round_index
            )
        model = cls(*_calibrate(examples, ground_truth["label"].to_numpy()))
        return model, _score_documents(features, *model)

    def score(self, documents: DataFrame) -> DataFrame:
        """Score new documents map-side, without labels or a shuffle."""
        return _score_documents(_extract_features(documents), *self)

    def filter(self, documents: DataFrame) -> DataFrame:
        """Return the rows that `score` marks `keep`, with all columns and no join or broadcast."""
        views, weights = self

        @F.arrow_udf("boolean")
        def meets_threshold(rows: pa.Array) -> pa.Array:
            chunks = chunk_text_batches([pa.RecordBatch.from_struct_array(rows)])
            scores = (
                _predict_probabilities(_compute_feature_views(chunk), views, weights)[
                    -1
                ]
                for chunk in chunks
            )
            return pa.array(np.concatenate([[], *scores]) >= MIN_QUALITY_SCORE)

        return documents.where(
            meets_threshold(F.struct(sanitize_text(), *metadata_columns()))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a single file so that other corpora can be scored consistently."""
        components = [
            (view, component)
            for view, model in self.views.items()
            for component in model
        ]
        arrays = {
            f"{prefix}.{name}": np.asarray(values)
            for prefix, component in [*components, ("weights", self.weights)]
            for name, values in component._asdict().items()
        }
        save_arrays(spark, path, arrays)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by `save`."""
        arrays = load_arrays(spark, path)

        def load_component(prefix: str, component_cls: type) -> BoostedTrees | Logistic:
            return component_cls(
                *(arrays[f"{prefix}.{name}"] for name in component_cls._fields)
            )

        views = {
            view: _CalibratedView(
                load_component(view, BoostedTrees), load_component(view, Logistic)
            )
            for view in VIEWS
        }
        return cls(views, load_component("weights", Logistic))


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Train on `labels` (doc_id, quality) and score `documents` (doc_id, text, lang, source, n_chars).

    Returns for each row: `doc_id`; `content_score` and `metadata_score`, each view's calibrated
    probability of good quality; `score`, the combined probability; and `keep`, true if score >= 0.5.

    Text that is null or has no words scores 0. A null source or language is treated as its own
    category, and a null `n_chars` defaults to the text length. Null and duplicate ids pass through,
    and other columns are ignored. Labels that are null, conflicting or have no matching document
    are ignored. If there are no labels, every text with words scores 0.5 and is kept.
    """
    return QualityModel.fit(documents, labels, config)[1]


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return the documents that `score_quality` marks `keep`, with all their columns.

    Each row is scored independently, even if its id is duplicated or null.
    """
    return QualityModel.fit(documents, labels, config)[0].filter(documents)


def _compute_feature_views(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    words = Words.of(batch["text"])
    return {
        "has_words": pa.array(words.counts > 0),
        "content": as_list_column(extract_content_features(words)),
        "metadata": as_list_column(extract_metadata_features(batch, words)),
    }


def _extract_features(documents: DataFrame) -> DataFrame:
    """Extract both feature views for each row. Duplicate texts share a fold to prevent leakage."""

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            keys = {name: chunk[name] for name in ("doc_id", "row_key", "fold")}
            yield pa.record_batch(keys | _compute_feature_views(chunk))

    prepared = spread(
        documents.select("doc_id", sanitize_text(), "lang", "source", "n_chars")
    ).select(
        F.col("doc_id").cast("long"),
        F.xxhash64("doc_id", "text").alias("row_key"),
        F.pmod(F.hash("text"), F.lit(FOLDS)).alias("fold"),
        "text",
        *metadata_columns(),
    )
    views_schema = "content array<float>, metadata array<float>"
    return prepared.mapInArrow(
        featurize_batches,
        f"doc_id long, row_key long, fold int, has_words boolean, {views_schema}",
    )


def _feature_matrix(
    table: pa.Table | pa.RecordBatch | dict[str, pa.Array], view: str
) -> np.ndarray:
    return as_matrix(table[view], VIEWS[view])


def _fit_view(examples: pa.Table, view: str) -> BoostedTrees:
    return BoostedTrees.fit(
        _feature_matrix(examples, view), examples["label"].to_numpy()
    )


def _exchange_pseudo_labels(
    unlabelled: DataFrame,
    examples: dict[str, pa.Table],
    ground_truth: pa.Table,
    config: CoTrainingConfig,
    round_index: int,
) -> dict[str, pa.Table]:
    """Run one co-training round: extend each view's examples with the other's pseudo-labels."""
    candidates = materialize_and_release_shuffle(
        _select_confident_labels(unlabelled, examples, config.confidence)
    ).frame
    positive_rate = pc.mean(ground_truth["label"]).as_py()
    quota = min(config.pseudo_labels, ground_truth.num_rows)
    samples = [
        exact_sample(
            candidates.where((F.col("pupil") == student) & (F.col("label") == label)),
            round(quota * (positive_rate if label else 1 - positive_rate)),
            config.seed + round_index,
            ["row_key"],
            count,
        )
        for student, label, count in candidates.groupBy("pupil", "label")
        .count()
        .collect()
    ]
    if not samples:
        return examples
    pseudo_labelled = (
        unlabelled.join(F.broadcast(reduce(DataFrame.union, samples)), "row_key")
        .withColumn("fold", F.lit(NO_FOLD))
        .select(*_EXAMPLE_COLUMNS, "pupil")
        .distinct()
        .toArrow()
        .sort_by("row_key")
    )
    return {
        view: pa.concat_tables(
            [
                table,
                pseudo_labelled.filter(pc.field("pupil") == view)
                .drop("pupil")
                .cast(table.schema),
            ]
        )
        for view, table in examples.items()
    }


def _select_confident_labels(
    unlabelled: DataFrame, examples: dict[str, pa.Table], min_confidence: float
) -> DataFrame:
    """Return each view's high-confidence labels for documents not in the other's training set."""
    view_pairs = [
        (
            teacher,
            _fit_view(examples[teacher], teacher),
            student,
            examples[student]["row_key"].to_numpy(),
        )
        for teacher, student in zip(VIEWS, reversed(VIEWS))
    ]

    def pseudo_label_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["row_key"].to_numpy()
            for teacher, trees, student, seen_keys in view_pairs:
                probs = sigmoid(trees.margins(_feature_matrix(batch, teacher)))
                is_candidate = (
                    np.maximum(probs, 1 - probs) >= min_confidence
                ) & ~np.isin(keys, seen_keys)
                labels = (probs[is_candidate] > 0.5).astype(np.int32)
                students = pa.repeat(student, is_candidate.sum())
                yield pa.record_batch(
                    {"row_key": keys[is_candidate], "pupil": students, "label": labels}
                )

    features = unlabelled.select("row_key", *VIEWS)
    return features.mapInArrow(
        pseudo_label_batches, "row_key long, pupil string, label int"
    )


def _calibrate(
    examples: dict[str, pa.Table], true_labels: np.ndarray
) -> tuple[dict[str, _CalibratedView], Logistic]:
    """Fit per-view calibration and ensemble weights on out-of-fold margins and the true labels."""
    views, log_odds = {}, []
    for view, table in examples.items():
        labels = table["label"].to_numpy()
        folds = table["fold"].to_numpy()
        margins = predict_out_of_fold_margins(
            _feature_matrix(table, view), labels, folds
        )
        views[view] = _CalibratedView(
            _fit_view(table, view), Logistic.fit(true_labels, margins)
        )
        log_odds.append(views[view].calibration.log_odds(margins))
    return views, Logistic.fit(true_labels, *log_odds)


def _predict_probabilities(
    features: pa.RecordBatch | dict[str, pa.Array],
    views: dict[str, _CalibratedView],
    weights: Logistic,
) -> list[np.ndarray]:
    """Return each view's probabilities of good quality, followed by the ensemble's."""
    view_log_odds = [
        model.log_odds(_feature_matrix(features, view)) for view, model in views.items()
    ]
    has_words = features["has_words"].to_numpy(zero_copy_only=False)
    return [
        sigmoid(log_odds) * has_words
        for log_odds in (*view_log_odds, weights.log_odds(*view_log_odds))
    ]


def _score_documents(
    features: DataFrame, views: dict[str, _CalibratedView], weights: Logistic
) -> DataFrame:
    score_cols = [*(f"{view}_score" for view in views), "score"]

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _predict_probabilities(batch, views, weights)
            yield pa.record_batch([batch["doc_id"], *scores], ["doc_id", *score_cols])

    schema = ", ".join(["doc_id long", *(f"{name} double" for name in score_cols)])
    scored = features.mapInArrow(score_batches, schema)
    return scored.withColumn("keep", F.col("score") >= MIN_QUALITY_SCORE)
