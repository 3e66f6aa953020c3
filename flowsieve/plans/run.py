"""Run the three pipeline stages, from CSV files to alerts. Stages share data only via tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.errors import ConfigurationError, StageError
from flowsieve.plans.detect import detect
from flowsieve.plans.ingest import ingest
from flowsieve.plans.reporting import Report
from flowsieve.plans.transform import transform
from flowsieve.settings import (
    DEFAULT_CLOCK,
    DEFAULT_FOREST,
    DEFAULT_RULES,
    ForestSettings,
    LoadClock,
    TrafficRules,
)
from flowsieve.sources import tables
from flowsieve.sources.warehouse import Warehouse

STAGES = ("ingest", "transform", "detect")

_COUNTED_TABLES = {
    "rows_ingested": tables.INGESTED_TRAFFIC,
    "aggregate_rows": tables.WINDOW_AGGREGATES,
    "heavy_hitter_rows": tables.HEAVY_HITTERS,
    "processed_rows": tables.PROCESSED_TRAFFIC,
    "alert_rows": tables.ALERTS,
}


def run_stages(
    warehouse: Warehouse,
    source: str | None = None,
    first: str = STAGES[0],
    last: str = STAGES[-1],
    clock: LoadClock = DEFAULT_CLOCK,
    rules: TrafficRules = DEFAULT_RULES,
    settings: ForestSettings = DEFAULT_FOREST,
) -> dict[str, Report]:
    """Run the stages from `first` to `last` and return their reports, keyed by stage name.

    To resume an interrupted run, start at the incomplete stage. `source` is only required for the
    ingest stage. Fails fast with a StageError that identifies the failed stage.
    """
    selected_stages = STAGES[STAGES.index(first) : STAGES.index(last) + 1]
    if "ingest" in selected_stages and source is None:
        raise ConfigurationError("the ingest stage needs a source")
    jobs = {
        "ingest": lambda: ingest(warehouse, source, clock),
        "transform": lambda: transform(warehouse, rules=rules),
        "detect": lambda: detect(warehouse, settings).report,
    }
    reports = {}
    for stage in selected_stages:
        try:
            reports[stage] = jobs[stage]()
        except Exception as error:
            raise StageError(stage, error) from error
    return reports


def summarise_run(warehouse: Warehouse) -> DataFrame:
    """Return a single-row summary of table row counts, read from Parquet footer metadata."""
    row_counts = (
        warehouse.read(table).agg(F.count("*")).scalar().alias(name)
        for name, table in _COUNTED_TABLES.items()
    )
    ingested_column, *other_columns = _COUNTED_TABLES
    return (
        warehouse.spark.range(1, numPartitions=1)
        .select(*row_counts)
        .selectExpr(
            ingested_column,
            "rows_ingested - processed_rows AS rows_removed",
            *other_columns
        )
    )
