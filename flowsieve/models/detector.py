"""An isolation forest paired with the threshold that turns raw scores into predictions."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve import files
from flowsieve.errors import MissingInputError
from flowsieve.functions.flows import ANOMALOUS, NORMAL
from flowsieve.models.forest import Forest
from flowsieve.operators.quantiles import exact_quantiles
from flowsieve.runtime import Saved, join_summary, checkpoint, run_concurrently, spool
from flowsieve.settings import DEFAULT_FOREST, ForestSettings


@dataclass(frozen=True)
class Detector:
    """A fitted forest with each group's `training_rows` count and `score_offset` threshold."""

    forest: Forest
    offsets: Saved

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        settings: ForestSettings = DEFAULT_FOREST,
        key: Sequence[str] = ("row_id",),
        groups: Sequence[str] = (),
    ) -> tuple["Detector", DataFrame]:
        """Fit and calibrate a forest on `df`. Labels are not used."""
        forest = Forest.grow(df, settings, key, groups)
        return cls.calibrate(forest, df, settings.contamination)

    @classmethod
    def calibrate(
        cls,
        forest: Forest,
        df: DataFrame,
        contamination: float = DEFAULT_FOREST.contamination,
    ) -> tuple["Detector", DataFrame]:
        """Set the threshold to the exact `contamination` quantile of the scores of `df`.

        Returns the detector and its predictions for `df`. The rows are scored once and spooled, so
        pass only the columns that are needed downstream.
        """
        scored_df = spool(forest.score(df).drop("mean_path")).frame
        detector = cls.from_scores(forest, scored_df, contamination)
        return detector, detector.judge(scored_df)

    @classmethod
    def from_scores(
        cls, forest: Forest, scored_df: DataFrame, contamination: float
    ) -> "Detector":
        """Calibrate a detector from materialised rows that `forest` has already scored."""
        offsets = exact_quantiles(
            scored_df, "raw_score", [contamination], forest.groups
        ).selectExpr(
            *forest.groups,
            "value_count AS training_rows",
            "quantiles[0] AS score_offset",
        )
        return cls(forest, checkpoint(offsets))

    def predict(self, df: DataFrame) -> DataFrame:
        """Score `df` and classify each row as normal or anomalous."""
        return self.judge(self.forest.score(df).drop("mean_path"))

    def judge(self, scored_df: DataFrame) -> DataFrame:
        """Add `anomaly_score` (raw score minus threshold) and `prediction` (-1 if it is negative).

        Rows whose group had no training rows cannot be classified and are dropped.
        """
        return (
            join_summary(scored_df, self.offsets, self.forest.groups)
            .withColumn("anomaly_score", F.expr("raw_score - score_offset"))
            .withColumn(
                "prediction", F.expr(f"if(anomaly_score < 0, {ANOMALOUS}, {NORMAL})")
            )
        )

    def save(self, path: str) -> None:
        """Write the nodes, thresholds and feature names. An incomplete save cannot be loaded.

        Any existing detector is archived under `_superseded` and can still be loaded from there.
        """
        spark = self.forest.trees.sparkSession
        files.move_to_superseded(spark, path, "detector.json", "nodes", "offsets")
        run_concurrently(
            spark,
            lambda: self.forest.nodes().write.parquet(f"{path}/nodes"),
            lambda: self.offsets.frame.write.parquet(f"{path}/offsets"),
        )
        metadata = {"features": self.forest.features, "groups": self.forest.groups}
        files.write_text(spark, f"{path}/detector.json", json.dumps(metadata))

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether `path` contains a completely saved detector."""
        return bool(files.read_text(spark, f"{path}/detector.json"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Detector":
        """Load the detector saved at `path`. Later saves to that path do not affect it."""
        if not cls.is_saved(spark, path):
            raise MissingInputError(
                f"no complete detector in {path}; run 'detect' first"
            )
        metadata = json.loads(files.read_text(spark, f"{path}/detector.json"))
        nodes = spark.read.parquet(f"{path}/nodes")
        forest = Forest.from_nodes(nodes, metadata["features"], metadata["groups"])
        return cls(forest, checkpoint(spark.read.parquet(f"{path}/offsets")))
