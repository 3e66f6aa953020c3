"""Reduce scored flows for plotting, by deterministic sampling or grid aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve import schemas
from flowsieve.functions.flows import is_alert, is_true_anomaly, packet_size
from flowsieve.functions.numbers import floor_to_multiple
from flowsieve.operators.features import with_packet_size
from flowsieve.operators.sampling import exact_sample

SAMPLE_SIZE, SAMPLE_SEED = 20_000, 42


def plot_sample(
    scored: DataFrame,
    size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
    row_count: int | None = None,
) -> DataFrame:
    """Sample points for the result chart. Pass the size of `scored` as `row_count` if known."""
    points = with_packet_size(scored).select(schemas.PLOT_POINTS.fieldNames())
    return exact_sample(points, size, seed, ["row_id"], row_count)


def class_counts(scored: DataFrame, sample: DataFrame) -> DataFrame:
    """Count the flows predicted 'Anomaly' and 'Normal' in the full table and in its sample."""

    def select_predictions(df: DataFrame, is_sample: bool) -> DataFrame:
        return df.select(is_alert().alias("alert"), F.lit(is_sample).alias("sampled"))

    def build_counts_sql(class_name: str, predicate: str) -> str:
        return f"""struct(
            '{class_name}' AS class_name,
            count_if({predicate} AND NOT sampled) AS table_count,
            count_if({predicate} AND sampled) AS sample_count
        )"""

    predictions = select_predictions(scored, False).union(
        select_predictions(sample, True)
    )
    classes_sql = f"array({build_counts_sql('Anomaly', 'alert')}, {build_counts_sql('Normal', 'NOT alert')}) AS classes"
    return predictions.selectExpr(classes_sql).select(F.inline("classes"))


def grid_summary(scored: DataFrame, step: float = 0.25) -> DataFrame:
    """Aggregate counts and scores for each non-empty 2D bin of packet size and duration."""
    return scored.groupBy(
        floor_to_multiple(packet_size(), step).alias("size_from"),
        floor_to_multiple("duration", step).alias("duration_from"),
    ).agg(
        F.count("*").alias("flow_count"),
        F.count_if(is_alert()).alias("alert_count"),
        F.count_if(is_true_anomaly()).alias("anomaly_count"),
        F.avg("anomaly_score").alias("mean_score"),
        F.min("anomaly_score").alias("min_score"),
    )
