"""Mix sources to target weights using hash-based sampling, without sorting documents.

Each document has a deterministic sample hash of its id (`draw`). A source is repeated in full as
many times as fits in its target, and the remainder is filled with documents whose hash is below a
threshold. To find that threshold, word counts are aggregated by source and hash prefix. Only the
boundary bucket, where the target is reached, is refined with more bits until it holds one document.
A larger budget only raises the thresholds, so a smaller mix is always a subset of a larger one.

Per-source state stays in DataFrames, so the number of sources is unbounded, and a source's
documents are never collected into one task. All logic uses native DataFrame expressions.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.errors import ConfigurationError
from flowsieve.functions.numbers import seeded_hash
from flowsieve.llm.columns import word_count
from flowsieve.llm.frames import pack_rows, materialize_and_release_shuffle, unpack_rows
from flowsieve.operators.ordering import with_running_totals
from flowsieve.runtime import Saved, broadcast_if_small, checkpoint, spread

SAMPLE_HASH_BITS = 60
BUCKET_BITS = 12

# Sources are keyed by two hashes of their name to bound the size of per-source tables.
_SOURCE_KEY = ["source_hash", "source_check"]
_QUOTA_KEY = [*_SOURCE_KEY, "budget"]


@dataclass(frozen=True)
class Mixture:
    """Source weights and sampling settings for a data mix.

    `weights` is either a mapping from source name to weight (unlisted sources get 0) or a sequence
    that is cycled over the sources in code point order, nulls last. The budget is allocated by
    weight, with each target capped at `max_repeats` times the source's size. Any excess is
    redistributed until no target exceeds its cap.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    max_repeats: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not (any(weights) and all(0 <= weight < math.inf for weight in weights)):
            raise ConfigurationError(
                "weights must be finite, not negative and not all 0"
            )
        if self.max_repeats < 1:
            raise ConfigurationError("max_repeats must be at least 1")


def plan_mix(documents: DataFrame, mixture: Mixture, *budgets: float) -> DataFrame:
    """Compute how many times each row of `documents` (doc_id, text, source) is sampled per budget.

    A budget is a multiple of the total word count. Returns one row per input row and budget:
    `doc_id`, its `size` in words, its source's `source_size` and `target`, the words `taken`, the
    number of `copies`, the `source` and the `budget`. Documents are never split, and each source
    is within half a document of its target.

    Null text counts as zero words, a null source is treated as a separate source, and a source with
    no words has a target of 0. Rows with the same source and id (including null) are sampled
    together. Other columns are ignored. The result is independent of row order and partitioning.
    """
    _validate_budgets(budgets)
    doc_sizes = _compute_document_sizes(documents, mixture.seed)
    return doc_sizes.join(
        _compute_sampling_thresholds(doc_sizes, mixture, budgets).lookup, _SOURCE_KEY
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * _copy_count()).alias("taken"),
        _copy_count().alias("copies"),
        "source",
        "budget",
    )


def mix_documents(documents: DataFrame, mixture: Mixture, budget: float) -> DataFrame:
    """Return each row, with all its columns, as many times as `plan_mix` specifies."""
    _validate_budgets([budget])
    thresholds = _compute_sampling_thresholds(
        _compute_document_sizes(documents, mixture.seed), mixture, [budget]
    )
    packed_rows = pack_rows(documents, **_sampling_keys(mixture.seed)).join(
        thresholds.lookup, _SOURCE_KEY
    )
    return unpack_rows(
        packed_rows.withColumn(
            "copy", F.explode(F.array_repeat(F.lit(0), _copy_count()))
        )
    )


def _validate_budgets(budgets: Sequence[float]) -> None:
    valid_budgets = {budget for budget in budgets if 0 <= budget < math.inf}
    if not budgets or len(valid_budgets) < len(budgets):
        raise ConfigurationError(
            "budgets must be given, distinct, finite and not negative"
        )


def _sampling_keys(seed: int) -> dict[str, Column]:
    return {
        "source_hash": F.xxhash64("source"),
        "source_check": F.hash("source"),
        "draw": F.shiftrightunsigned(
            seeded_hash(seed, "doc_id"), 64 - SAMPLE_HASH_BITS
        ),
    }


def _copy_count() -> Column:
    return (F.col("passes") + (F.col("draw") < F.col("threshold")).cast("int")).cast(
        "int"
    )


def _compute_document_sizes(documents: DataFrame, seed: int) -> DataFrame:
    """Add word counts and sampling keys, then drop the text. No other planning step reads it."""
    df = spread(documents.select("doc_id", "source", "text"))
    return materialize_and_release_shuffle(
        df.withColumns(_sampling_keys(seed) | {"size": word_count()}).drop("text")
    ).frame


def _add_source_weights(
    sources: Saved, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), weights[name]) for name in weights
        )
        return sources.frame.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    rank_input = sources.frame.withColumns(
        {"unnamed": F.isnull("source"), "one": F.lit(1)}
    )
    ranked = with_running_totals(
        Saved(rank_input, sources.rows), ["unnamed", "source"], {"rank": "one"}
    )
    weight_cycle = F.lit([float(weight) for weight in weights])
    return ranked.withColumn(
        "weight", weight_cycle[((F.col("rank") - 1) % len(weights)).cast("int")]
    )


def _compute_source_targets(
    doc_sizes: DataFrame, mixture: Mixture, budgets: Sequence[float]
) -> Saved:
    """Compute each source's target per budget by water-filling: min(cap, weight * level).

    Sources saturate in order of cap / weight. Each source gives a candidate level by assuming that
    all earlier sources are capped, and the actual level is the maximum of these candidates.
    """
    sources = checkpoint(
        doc_sizes.groupBy("source", *_SOURCE_KEY).agg(
            F.sum("size").alias("source_size")
        )
    )
    source_caps = _add_source_weights(sources, mixture.weights).selectExpr(
        *_SOURCE_KEY,
        "source_size",
        "weight",
        f"if(weight > 0, source_size * {mixture.max_repeats}, 0) AS cap",
        "try_divide(cap, weight) AS full_at",
    )
    sort_keys = ["full_at", *_SOURCE_KEY]
    sum_columns = {"caps": "cap", "weights": "weight"}
    running_totals = checkpoint(
        with_running_totals(Saved(source_caps, sources.rows), sort_keys, sum_columns)
    ).frame
    total_words, total_weight = (
        running_totals.agg(F.sum("source_size"), F.max("weights")).fillna(0).first()
    )

    def compute_level(budget: float) -> Column:
        remaining_words = budget * total_words - F.col("caps") + F.col("cap")
        return F.max(
            F.try_divide(
                remaining_words, total_weight - F.col("weights") + F.col("weight")
            )
        )

    levels = running_totals.agg(*map(compute_level, budgets)).first()
    stack_args = (
        F.lit(float(value or 0)) for pair in zip(budgets, levels) for value in pair
    )
    budget_levels = F.stack(F.lit(len(budgets)), *stack_args).alias("budget", "level")
    return checkpoint(
        running_totals.select("*", budget_levels).selectExpr(
            *_QUOTA_KEY,
            "source_size",
            "least(double(cap), level * weight) AS target",
            "coalesce(floor(try_divide(target, source_size)), 0) AS passes",
            "target - passes * source_size AS missing",
        )
    )


def _compute_sampling_thresholds(
    doc_sizes: DataFrame, mixture: Mixture, budgets: Sequence[float]
) -> Saved:
    """Compute the full `passes` and the partial pass's hash `threshold` per source and budget."""
    targets = _compute_source_targets(doc_sizes, mixture, budgets)
    unmet_targets = targets.frame.where("missing > 0").select(
        *_QUOTA_KEY, "missing", F.lit(0).alias("prefix")
    )
    boundaries = Saved(unmet_targets, targets.rows)
    shift = SAMPLE_HASH_BITS
    candidates = doc_sizes.where("size > 0").select(*_SOURCE_KEY, "draw", "size")
    resolved_buckets = []
    while True:
        prefixed = candidates.withColumn("prefix", F.shiftright("draw", shift))
        if resolved_buckets:
            candidates = materialize_and_release_shuffle(
                prefixed.join(boundaries.lookup, [*_SOURCE_KEY, "prefix"], "semi")
            ).frame
            prefixed = candidates
        shift -= BUCKET_BITS
        buckets = _refine_boundary_buckets(prefixed, boundaries, shift)
        resolved_buckets.append(buckets.frame.where("lowest = highest"))
        boundaries = buckets.where("lowest < highest")
        if boundaries.frame.isEmpty():
            break

    # Include the boundary document if the total is then at least as close to the target.
    thresholds = reduce(DataFrame.union, resolved_buckets).selectExpr(
        *_QUOTA_KEY, "lowest + if(2 * missing >= words, 1, 0) AS threshold"
    )
    joined = targets.frame.join(
        broadcast_if_small(thresholds, targets.rows), _QUOTA_KEY, "left"
    )
    return checkpoint(joined.fillna(0, "threshold").drop("missing"))


def _refine_boundary_buckets(
    documents: DataFrame, boundaries: Saved, shift: int
) -> Saved:
    """Split each boundary bucket on more hash bits; keep the sub-bucket that reaches the target."""
    sub_bucket = F.shiftright("draw", shift).alias("part")
    histogram = documents.groupBy(*_SOURCE_KEY, "prefix", sub_bucket).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    unmet_targets = boundaries.lookup.select(*_QUOTA_KEY, "prefix", "missing")
    preceding_words = F.sum("words").over(
        Window.partitionBy(*_QUOTA_KEY).orderBy("part")
    ) - F.col("words")
    return checkpoint(
        histogram.join(unmet_targets, [*_SOURCE_KEY, "prefix"])
        .withColumns(
            {"missing": F.col("missing") - preceding_words, "prefix": F.col("part")}
        )
        .where("missing > 0 AND missing <= words")
    )
