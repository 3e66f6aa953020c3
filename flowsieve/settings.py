"""Settings and defaults for ingestion, feature engineering and anomaly detection."""

from dataclasses import dataclass, field
from typing import Any, TypeVar

from flowsieve.errors import ConfigurationError


def _setting_field(default: Any, help_text: str) -> Any:
    return field(default=default, metadata={"help": help_text})


@dataclass(frozen=True)
class LoadClock:
    """Synthetic timestamp settings for ingested CSV rows, which have no event time."""

    first_time: str = _setting_field("2024-01-01 00:00:00", "time of the first row")
    step_seconds: int = _setting_field(1, "time from one row to the next")

    def __post_init__(self) -> None:
        if self.step_seconds < 1:
            raise ConfigurationError("step_seconds must be at least 1")


@dataclass(frozen=True)
class TrafficRules:
    """Settings for flow validation, cell aggregation and the heavy-hitter threshold."""

    protocol_bound: float = _setting_field(
        3.0, "a protocol further than this from 0 is an outlier"
    )
    bin_decimals: int = _setting_field(1, "decimals of the source that make up its bin")
    window_minutes: int = _setting_field(5, "length of a time window")
    sigma: float = _setting_field(
        2.0, "standard deviations above the mean that make a cell heavy"
    )

    def __post_init__(self) -> None:
        if self.window_minutes < 1:
            raise ConfigurationError("window_minutes must be at least 1")
        if min(self.protocol_bound, self.bin_decimals, self.sigma) < 0:
            raise ConfigurationError(
                "protocol_bound, bin_decimals and sigma must not be negative"
            )


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest hyperparameters, including the fraction of training rows to flag."""

    features: tuple[str, ...] = _setting_field(
        ("packet_size", "duration"), "columns to learn from"
    )
    trees: int = _setting_field(100, "number of trees")
    max_samples: int = _setting_field(
        50_000, "rows that each tree is grown on, at most"
    )
    contamination: float = _setting_field(
        0.05, "share of the training rows to judge anomalous"
    )
    seed: int = _setting_field(42, "source of all randomness")

    def __post_init__(self) -> None:
        if not self.features:
            raise ConfigurationError("a forest needs at least one feature")
        if self.trees < 1 or self.max_samples < 1:
            raise ConfigurationError("trees and max_samples must be at least 1")
        if not 0 < self.contamination <= 0.5:
            raise ConfigurationError("contamination must be above 0 and at most 0.5")
        if self.seed < 0:
            raise ConfigurationError("seed must not be negative")


@dataclass(frozen=True)
class LoadSource:
    """The base directory that ingested file names are relative to."""

    folder: str = ""


Settings = TypeVar("Settings", LoadClock, LoadSource, TrafficRules, ForestSettings)

DEFAULT_CLOCK = LoadClock()
DEFAULT_RULES = TrafficRules()
DEFAULT_FOREST = ForestSettings()
