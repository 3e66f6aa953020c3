"""A supervised alternative to the isolation forest: logistic regression on labelled flows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.flows import is_labelled
from flowsieve.functions.metrics import label_counts
from flowsieve.functions.numbers import finite_or_zero
from flowsieve.runtime import spool, spread
from flowsieve.schemas import VOLUME_MEASURES

# Partial gradients are summed in task completion order, so the last digits of the weights are
# nondeterministic. Round them so that two fits on the same rows produce the same model.
WEIGHT_DECIMALS = 5


@dataclass(frozen=True)
class FlowClassifier:
    """A fitted model: one weight per term from `_expand_features`, plus the intercept."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(
        cls,
        flows: DataFrame,
        features: Sequence[str] = VOLUME_MEASURES,
        reg_param: float = 1e-3,
    ) -> "FlowClassifier":
        """Train on all labelled `flows`. If either class is missing, fit only the intercept."""
        labelled_flows = spool(
            spread(flows.where(is_labelled()).select("is_anomaly", *features))
        ).frame
        smoothed_log_odds = F.expr("ln((positives + 1) / (negatives + 1))")
        ((minority_count, log_odds),) = (
            labelled_flows.agg(*label_counts())
            .select(F.least("positives", "negatives"), smoothed_log_odds)
            .collect()
        )
        if not minority_count:
            return cls((), (), log_odds)

        examples = labelled_flows.select(
            F.col("is_anomaly").alias("label"),
            array_to_vector(F.array(*_expand_features(features))).alias("features"),
        )
        model = LogisticRegression(regParam=reg_param, tol=1e-4).fit(examples)
        weights = model.coefficients.toArray().round(WEIGHT_DECIMALS)
        intercept = round(model.intercept, WEIGHT_DECIMALS)
        return cls(tuple(features), tuple(weights.tolist()), intercept)

    def predict(self, flows: DataFrame) -> DataFrame:
        """Add `anomaly_probability` and `predicted_label` (1 if the probability is >= 0.5)."""
        weighted_terms = (
            term * weight
            for term, weight in zip(_expand_features(self.features), self.weights)
        )
        log_odds = sum(weighted_terms, F.lit(self.intercept))
        return flows.withColumn(
            "anomaly_probability", 1 / (1 + F.exp(-log_odds))
        ).withColumn("predicted_label", F.expr("int(anomaly_probability >= 0.5)"))


def _expand_features(features: Sequence[str]) -> list[Column]:
    """Apply asinh to compress large transfers, and add squares as either tail can be anomalous."""
    scaled = [F.asinh(finite_or_zero(name)) for name in features]
    return scaled + [value * value for value in scaled]
