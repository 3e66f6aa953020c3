"""Toxicity scoring: gradient-boosted trees over dense features, with isotonic calibration.

The lexicon used for the features is also learned, so the model works in any language with labels.
Training features use an out-of-fold lexicon to prevent target leakage; otherwise every rare word in
a toxic example would look like a perfect predictor, and the trees would overfit to such words.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.arrays import as_list_column, as_matrix, find_run_bounds
from flowsieve.llm.boosting import FOLDS, BoostedTrees, predict_out_of_fold_margins
from flowsieve.llm.calibration import Isotonic
from flowsieve.llm.columns import sanitize_text
from flowsieve.llm.frames import binary_labels, materialize_and_release_shuffle
from flowsieve.llm.model_files import load_arrays, save_arrays
from flowsieve.llm.toxicity_features import (
    FEATURES,
    WEIGHT_TIERS,
    Lexicon,
    extract_terms,
    toxicity_features,
    tokenize_deobfuscated,
)
from flowsieve.llm.words import mix64, chunk_text_batches
from flowsieve.operators.sampling import exact_sample
from flowsieve.runtime import spread

# Z-score for the Wilson lower bound on a term's toxic document rate, which determines its weight.
_WILSON_Z = 2.0


class ToxicityModel(NamedTuple):
    """A fitted toxicity model. Its size is bounded by the `fit` parameters, not by the corpus."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Isotonic

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 30_000,
        max_terms: int = 50_000,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Train on `documents` (doc_id, text) and their `labels` (doc_id, toxic).

        Uses a uniform sample of at most `max_examples` labelled documents and limits the lexicon
        to `max_terms` entries. Documents are deduplicated by ID.
        Labels that are null, conflicting or have no matching document are ignored. If there are no
        toxic examples, every score is close to 0.
        """
        examples = _sample_examples(documents, labels, max_examples, seed)
        lexicon, *out_of_fold_lexicons = _learn_lexicons(examples, max_terms)
        table = (
            _extract_features(examples, out_of_fold_lexicons).toArrow().sort_by("draw")
        )
        features = as_matrix(table["features"], FEATURES)
        targets = table["label"].to_numpy()
        margins = predict_out_of_fold_margins(
            features, targets, table["fold"].to_numpy()
        )
        return cls(
            lexicon, BoostedTrees.fit(features, targets), Isotonic.fit(margins, targets)
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the probability that its text is toxic.

        The score depends only on the full text. Null text is scored as an empty string, null and
        duplicate IDs pass through, and other columns are ignored.
        """
        lexicon, trees, calibration = self

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunk_text_batches(batches):
                margins = trees.margins(toxicity_features(chunk["text"], lexicon))
                scores = calibration.probabilities(margins)
                yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

        texts = spread(documents.select(F.col("doc_id").cast("long"), sanitize_text()))
        return texts.mapInArrow(score_batches, "doc_id long, score double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a single file so it can score other, unlabelled corpora."""
        arrays = {
            name: array
            for component in self
            for name, array in component._asdict().items()
        }
        save_arrays(spark, path, arrays)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by `save`."""
        arrays = load_arrays(spark, path)
        components = (Lexicon, BoostedTrees, Isotonic)
        return cls(
            *(
                component(*(arrays[name] for name in component._fields))
                for component in components
            )
        )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample labelled training texts. Identical texts share a fold to prevent leakage."""
    doc_ids = documents.select("doc_id")
    matched_labels = materialize_and_release_shuffle(
        binary_labels(labels, "toxic").join(doc_ids, "doc_id", "semi")
    )
    sampled_labels = exact_sample(
        matched_labels.frame, sample_size, seed, ["doc_id"], matched_labels.rows
    )
    return materialize_and_release_shuffle(
        documents.select("doc_id", sanitize_text())
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("label", "text", F.pmod(F.hash("text"), F.lit(FOLDS)).alias("fold"))
        .sortWithinPartitions("fold", "label")
    ).frame


def _group_by_fold_and_label(
    chunk: pa.RecordBatch,
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Yield (fold, label, examples) for each run of rows with the same fold and label."""
    group_keys = 2 * chunk["fold"].to_numpy() + chunk["label"].to_numpy()
    for start, end in find_run_bounds(group_keys):
        yield *divmod(int(group_keys[start]), 2), chunk.slice(start, end - start)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency by fold and label, as partial counts per chunk."""
    for chunk in chunk_text_batches(batches):
        for fold, label, examples in _group_by_fold_and_label(chunk):
            words, _ = tokenize_deobfuscated(examples["text"])
            row_hashes = mix64(words.owners.astype(np.uint64)).view(np.int64)
            for terms in extract_terms(words):
                _, dedup_indices = np.unique(terms ^ row_hashes, return_index=True)
                unique_terms, doc_counts = np.unique(
                    terms[dedup_indices], return_counts=True
                )
                group_keys = np.full(len(unique_terms), 2 * fold + label, np.int32)
                yield pa.record_batch(
                    {"term": unique_terms, "cell": group_keys, "texts": doc_counts}
                )


def _learn_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return the lexicon fitted on all examples, followed by one out-of-fold lexicon per fold."""
    base_rate = examples.agg(F.avg("label")).first()[0] or 0.0
    group_counts = [
        F.expr(f"sum(if(cell = {group_key}, texts, 0))")
        for group_key in range(2 * FOLDS)
    ]
    toxic_count = F.expr("sum(texts * (cell % 2))")
    doc_count = F.sum("texts")
    term_stats = (
        examples.mapInArrow(_count_terms, "term long, cell int, texts long")
        .groupBy("term")
        .agg(
            F.array(*group_counts).alias("cells"),
            toxic_count.alias("toxic"),
            ((toxic_count - base_rate * doc_count) / F.sqrt(doc_count)).alias("excess"),
        )
        .where("toxic >= 2 AND excess > 0")
        .orderBy(F.desc("excess"), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )
    fold_counts = as_matrix(term_stats["cells"], 2 * FOLDS).reshape(-1, FOLDS, 2)
    total_counts = fold_counts.sum(axis=1)
    return [
        _compute_term_weights(term_stats["term"].to_numpy(), *counts.T, base_rate)
        for counts in [
            total_counts,
            *(total_counts - fold_counts[:, fold] for fold in range(FOLDS)),
        ]
    ]


def _compute_term_weights(
    terms: np.ndarray, n_clean: np.ndarray, n_toxic: np.ndarray, base_rate: float
) -> Lexicon:
    """Weight terms by how far the Wilson lower bound of their toxic rate exceeds the base rate."""
    n_docs = np.maximum(n_clean + n_toxic, 1)
    error_margin = _WILSON_Z * np.sqrt(n_clean * n_toxic / n_docs + _WILSON_Z**2 / 4)
    lower_bound = (n_toxic + _WILSON_Z**2 / 2 - error_margin) / (n_docs + _WILSON_Z**2)
    weights = (lower_bound - base_rate) / (1 - base_rate)
    keep_mask = (weights >= WEIGHT_TIERS[0]) & (n_toxic >= 2)
    return Lexicon(terms[keep_mask], weights[keep_mask])


def _extract_features(
    examples: DataFrame, out_of_fold_lexicons: list[Lexicon]
) -> DataFrame:
    """Compute out-of-fold features, with a `draw` sort key that is independent of document IDs."""

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            for fold, _, group in _group_by_fold_and_label(chunk):
                features = toxicity_features(group["text"], out_of_fold_lexicons[fold])
                metadata = group.select(["draw", "fold", "label"])
                yield metadata.append_column("features", as_list_column(features))

    return examples.withColumn("draw", F.xxhash64("text", "label")).mapInArrow(
        featurize_batches, "draw long, fold int, label int, features array<float>"
    )
