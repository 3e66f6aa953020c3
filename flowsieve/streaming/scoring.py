"""Streaming anomaly scoring with a static detector or one that adapts to traffic drift."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flowsieve import files
from flowsieve.models.detector import Detector
from flowsieve.models.forest import Forest
from flowsieve.operators.cleaning import filter_valid_flows
from flowsieve.operators.features import with_packet_size
from flowsieve.operators.feed import deduplicate_deliveries
from flowsieve.runtime import checkpoint
from flowsieve.schemas import DELIVERIES, DOUBLE, INT, LONG, TIME, schema
from flowsieve.settings import (
    DEFAULT_FOREST,
    DEFAULT_RULES,
    ForestSettings,
    TrafficRules,
)
from flowsieve.sources.tables import Table
from flowsieve.sources.warehouse import Warehouse
from flowsieve.streaming.once import (
    DELIVERY_KEY,
    append_new_deliveries,
    filter_new_deliveries,
)
from flowsieve.streaming.runner import create_batch_writer

LIVE_ALERTS = Table(
    "live_alerts",
    schema(
        delivery_id=LONG,
        row_id=LONG,
        flow_time=TIME,
        source_ip=DOUBLE,
        destination_ip=DOUBLE,
        packet_size=DOUBLE,
        duration=DOUBLE,
        anomaly_score=DOUBLE,
    ),
    DELIVERY_KEY,
    "stream alerts",
    "flow_time",
)
ADAPTIVE_SCORES = Table(
    "adaptive_scores",
    schema(
        DELIVERIES,
        packet_size=DOUBLE,
        generation=INT,
        anomaly_score=DOUBLE,
        prediction=INT,
    ),
    DELIVERY_KEY,
    "stream adaptive",
    "arrived_at",
)

TREES_TO_REPLACE = 25


def raise_alerts(
    feed: DataFrame,
    warehouse: Warehouse,
    detector: Detector,
    rules: TrafficRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Append an alert exactly once for each valid delivery that `detector` flags as anomalous.

    Scoring needs no shuffle; only the few resulting alerts are shuffled for deduplication.
    """

    def write_alerts(batch_df: DataFrame, _: int) -> None:
        alerts_df = (
            detector.predict(batch_df)
            .where("anomaly_score < 0")
            .select(LIVE_ALERTS.columns)
        )
        append_new_deliveries(
            warehouse, LIVE_ALERTS, checkpoint(deduplicate_deliveries(alerts_df))
        )

    return create_batch_writer(
        with_packet_size(filter_valid_flows(feed, rules)),
        warehouse,
        "alerts",
        write_alerts,
    )


def score_adaptively(
    feed: DataFrame,
    warehouse: Warehouse,
    history_df: DataFrame,
    rules: TrafficRules = DEFAULT_RULES,
    settings: ForestSettings = DEFAULT_FOREST,
    renewed_trees: int = TREES_TO_REPLACE,
) -> DataStreamWriter:
    """Score each valid delivery once, partially retraining the detector every arrival period.

    Generation 0 is fitted on `history_df`. When the first delivery of a new warehouse period
    arrives, the oldest trees are replaced with trees trained on the deliveries since the last
    retraining, however few there are, and the threshold is recalibrated on the same data. No
    delivery is scored by a model that was trained on it.
    """
    detector_store = _DetectorStore(
        warehouse, settings, min(renewed_trees, settings.trees)
    )
    detector_store.found(with_packet_size(filter_valid_flows(history_df, rules)))

    def score_batch(batch_df: DataFrame, _: int) -> None:
        deliveries = checkpoint(deduplicate_deliveries(batch_df))
        for period in warehouse.periods_of(ADAPTIVE_SCORES, deliveries.frame):
            generation, detector = detector_store.in_force(period)
            period_deliveries = deliveries.where(
                warehouse.period_of("arrived_at") == period
            )
            scored_df = detector.predict(
                filter_new_deliveries(warehouse, ADAPTIVE_SCORES, period_deliveries)
            )
            warehouse.append(
                ADAPTIVE_SCORES, scored_df.withColumn("generation", F.lit(generation))
            )

    return create_batch_writer(
        with_packet_size(filter_valid_flows(feed, rules)),
        warehouse,
        "adaptive",
        score_batch,
    )


@dataclass
class _DetectorStore:
    """Persists detector generations, each in a directory named after its first period."""

    warehouse: Warehouse
    settings: ForestSettings
    renewed_trees: int

    def __post_init__(self) -> None:
        spark = self.warehouse.spark
        saved_dirs = files.matching(spark, self._folder("from=*"))
        complete_dirs = (path for path in saved_dirs if Detector.is_saved(spark, path))
        self._renewals = sorted(int(path.rpartition("=")[2]) for path in complete_dirs)
        self._in_memory: dict[int, Detector] = {}

    def found(self, history_df: DataFrame) -> None:
        """Fit and save generation 0 if it does not already exist."""
        if not Detector.is_saved(self.warehouse.spark, self._folder_of(0)):
            training_df = history_df.select("row_id", *self.settings.features)
            self._adopt(0, Detector.fit(training_df, self.settings)[0])

    def in_force(self, period: int) -> tuple[int, Detector]:
        """Return the active generation and its detector for `period`, retraining first if due."""
        if not self._renewals or period > self._renewals[-1]:
            self._renew(period)
        generation = sum(start <= period for start in self._renewals)
        return generation, self._detector(generation)

    def _renew(self, period: int) -> None:
        last_retrain_period = self._renewals[-1] if self._renewals else None
        training_periods = [
            stored_period
            for stored_period in self.warehouse.periods(ADAPTIVE_SCORES)
            if stored_period < period
            and (last_retrain_period is None or stored_period >= last_retrain_period)
        ]
        if not training_periods:
            return

        training_df = self.warehouse.current(ADAPTIVE_SCORES, training_periods)
        training_df = training_df.select("delivery_id", *self.settings.features)
        generation = len(self._renewals)
        retired_count = (generation + 1) * self.renewed_trees
        retained_trees_df = self._detector(generation).forest.trees.where(
            F.col("tree_id") >= retired_count
        )
        new_forest = Forest.grow(
            training_df,
            replace(self.settings, trees=self.renewed_trees),
            key=DELIVERY_KEY,
            first_tree_id=self.settings.trees + retired_count - self.renewed_trees,
        )
        merged_forest = Forest.from_trees(
            retained_trees_df.unionByName(new_forest.trees), new_forest.features
        )
        self._renewals.append(period)
        detector, _ = Detector.calibrate(
            merged_forest, training_df, self.settings.contamination
        )
        self._adopt(generation + 1, detector)

    def _adopt(self, generation: int, detector: Detector) -> None:
        detector.save(self._folder_of(generation))
        self._in_memory = {generation: detector}

    def _detector(self, generation: int) -> Detector:
        if generation not in self._in_memory:
            detector = Detector.load(self.warehouse.spark, self._folder_of(generation))
            self._in_memory = {generation: detector}
        return self._in_memory[generation]

    def _folder_of(self, generation: int) -> str:
        return self._folder(
            f"from={self._renewals[generation - 1]}" if generation else "history"
        )

    def _folder(self, name: str) -> str:
        return f"{self.warehouse.root}/adaptive_detectors/{name}"
