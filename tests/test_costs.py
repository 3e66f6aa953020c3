"""Tests for counting the rows that jobs shuffle and write."""

from tests.costs import JobMetrics, measure_job

# Number of stages a Spark session retains by default.
RETAINED_STAGES = 1000


def test_job_metrics_are_exact_after_stage_eviction(spark):
    single_row_df = spark.range(0, 1, 1, 1)
    for _ in range(RETAINED_STAGES):
        single_row_df.collect()

    def run_shuffles():
        for _ in range(60):
            spark.range(0, 10, 1, 1).repartition(2).collect()

    assert measure_job(spark, run_shuffles) == JobMetrics(
        shuffled_rows=600, written_rows=0
    )
