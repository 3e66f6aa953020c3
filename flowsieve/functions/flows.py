"""Column expressions for flow validation, alerts, anomaly labels and derived features."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsieve.functions.numbers import is_finite, round_half_away
from flowsieve.functions.times import floor_time
from flowsieve.schemas import REQUIRED_MEASURES
from flowsieve.settings import DEFAULT_RULES, TrafficRules

# The two values of the prediction column.
ANOMALOUS, NORMAL = -1, 1


def is_complete() -> Column:
    """Return true if every required measure is a finite number; otherwise false or null."""
    return F.expr(
        " AND ".join(f"abs({name}) < double('inf')" for name in REQUIRED_MEASURES)
    )


def has_missing_measure() -> Column:
    """Return true if any required measure is null, NaN or infinite; never null."""
    return ~is_complete().eqNullSafe(True)


def is_protocol_outlier(rules: TrafficRules = DEFAULT_RULES) -> Column:
    """Return true if the protocol is finite and its absolute value exceeds the bound."""
    return is_finite("protocol") & (F.abs("protocol") > rules.protocol_bound)


def is_valid(rules: TrafficRules = DEFAULT_RULES) -> Column:
    """Return true if a flow passes cleaning. Uses `between` for Parquet predicate pushdown."""
    return (
        F.col("protocol").between(-rules.protocol_bound, rules.protocol_bound)
        & is_complete()
    )


def cleaning_outcome(rules: TrafficRules = DEFAULT_RULES) -> Column:
    """Classify a flow as the first match of 'missing_value', 'protocol_outlier' or 'clean'."""
    return (
        F.when(has_missing_measure(), "missing_value")
        .when(is_protocol_outlier(rules), "protocol_outlier")
        .otherwise("clean")
    )


def packet_size() -> Column:
    """Return a flow's total bytes sent and received."""
    return F.expr("bytes_sent + bytes_received")


def source_bin(rules: TrafficRules = DEFAULT_RULES) -> Column:
    """Return the bin of a flow's source. Hosts are z-scores, so they are binned by rounding."""
    return round_half_away("source_ip", rules.bin_decimals)


def window_start(rules: TrafficRules = DEFAULT_RULES) -> Column:
    """Return the start of the tumbling window in which a flow began."""
    return floor_time("flow_time", rules.window_minutes * 60)


def is_alert() -> Column:
    """Return true if the detector classified a flow as anomalous, regardless of its score."""
    return F.col("prediction") == ANOMALOUS


def is_labelled() -> Column:
    """Return true if a flow has a ground-truth label, either normal or anomalous."""
    return F.expr("is_anomaly IN (0, 1)")


def is_true_anomaly() -> Column:
    """Return true if a flow is labelled anomalous; never null."""
    return F.expr("is_anomaly <=> 1")


def is_true_normal() -> Column:
    """Return true if a flow is labelled normal; never null."""
    return F.expr("is_anomaly <=> 0")
