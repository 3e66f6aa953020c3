"""Filter out flows with missing measures or an outlier protocol, and audit the removed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.flows import has_missing_measure, is_protocol_outlier, is_valid
from flowsieve.settings import DEFAULT_RULES, TrafficRules


def filter_valid_flows(
    flows: DataFrame, rules: TrafficRules = DEFAULT_RULES
) -> DataFrame:
    """Return the valid flows. Null ports, null labels and negative measures are allowed."""
    return flows.where(is_valid(rules))


def audit_cleaning(flows: DataFrame, rules: TrafficRules = DEFAULT_RULES) -> DataFrame:
    """Return one row counting the flows that fail each rule; a flow can fail both."""
    return flows.agg(*cleaning_counts(rules))


def cleaning_counts(rules: TrafficRules = DEFAULT_RULES) -> list[Column]:
    """Return the `audit_cleaning` aggregates, also usable as observed metrics during cleaning."""
    total_count = F.count("*")
    valid_count = F.count_if(is_valid(rules))
    return [
        total_count.alias("rows_before"),
        F.count_if(has_missing_measure()).alias("rows_with_missing"),
        F.count_if(is_protocol_outlier(rules)).alias("protocol_outliers"),
        (total_count - valid_count).alias("rows_removed"),
        valid_count.alias("rows_left"),
    ]
