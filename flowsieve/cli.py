"""The command line: one command for each job. It ends with status 1 if the job fails."""

import argparse
import dataclasses
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from flowsieve import schemas
from flowsieve.errors import FlowsieveError, StageError
from flowsieve.models.detector import Detector
from flowsieve.plans import daily, ingest, publish, refresh, repair
from flowsieve.plans.archive import archive_flows
from flowsieve.plans.detect import detect, detector_folder, rescore
from flowsieve.plans.reporting import as_records
from flowsieve.plans.run import STAGES, run_stages, summarise_run
from flowsieve.plans.transform import transform
from flowsieve.queries.catalog import QUERIES
from flowsieve.runtime import build_session
from flowsieve.settings import ForestSettings, LoadClock, Settings, TrafficRules
from flowsieve.sources import tables
from flowsieve.sources.database import Database
from flowsieve.sources.inputs import read_parquet
from flowsieve.sources.warehouse import (
    DEFAULT_BLOCK_IDS,
    DEFAULT_PERIOD_HOURS,
    Warehouse,
)
from flowsieve.streaming import cells, landing, scoring, sessions
from flowsieve.streaming.runner import (
    MAX_FILE_AGE_DAYS,
    csv_stream,
    run_available_now,
    feed_stream,
)

logger = logging.getLogger("flowsieve")

Arguments = argparse.Namespace

STREAM_JOBS = (
    "csv",
    "clean",
    "upsert",
    "aggregates",
    "corrected",
    "heavy-hitters",
    "features",
    "sessions",
    "alerts",
    "adaptive",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print its report as JSON."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO if args.verbose else logging.WARNING)
    try:
        report = args.job(SparkSession.getActiveSession() or build_session(), args)
    except FlowsieveError as error:
        cause = error.__cause__ if isinstance(error, StageError) else error
        unexpected = not isinstance(cause, FlowsieveError)
        logger.error("%s", error, exc_info=unexpected)
        return 1
    if report is not None:
        print(json.dumps(report, indent=2))
    return 0


def _run(spark: SparkSession, args: Arguments) -> Any:
    """Run ingest, transform and detect in order, or resume at one of them."""
    warehouse = _build_warehouse(spark, args)
    reports = run_stages(
        warehouse,
        args.source,
        args.start_at,
        clock=_build_settings(LoadClock, args),
        rules=_build_settings(TrafficRules, args),
        settings=_build_settings(ForestSettings, args),
    )
    return {**reports, "summary": as_records(summarise_run(warehouse))[0]}


def _ingest(spark: SparkSession, args: Arguments) -> Any:
    """Load CSV files into the typed flow table."""
    load = ingest.ingest_new if args.new_files else ingest.ingest
    return load(
        _build_warehouse(spark, args), args.source, _build_settings(LoadClock, args)
    )


def _load(spark: SparkSession, args: Arguments) -> Any:
    """Load Parquet flows, which have ids and times of their own, instead of CSV files."""
    flows = read_parquet(spark, args.flows, schemas.FLOWS)
    return ingest.ingest_typed(_build_warehouse(spark, args), flows)


def _audit(spark: SparkSession, args: Arguments) -> Any:
    """Check CSV files without loading them, and set faulty lines aside."""
    return ingest.audit(_build_warehouse(spark, args), args.source)


def _transform(spark: SparkSession, args: Arguments) -> Any:
    """Clean the flows and build the aggregates, heavy hitters and feature table."""
    flows = read_parquet(spark, args.flows, schemas.FLOWS) if args.flows else None
    return transform(
        _build_warehouse(spark, args), flows, _build_settings(TrafficRules, args)
    )


def _detect(spark: SparkSession, args: Arguments) -> Any:
    """Fit the isolation forest on the feature table and store the alerts."""
    return detect(
        _build_warehouse(spark, args), _build_settings(ForestSettings, args)
    ).report


def _rescore(spark: SparkSession, args: Arguments) -> Any:
    """Store the alerts of the saved detector, without fitting it again."""
    return rescore(_build_warehouse(spark, args)).report


def _publish(spark: SparkSession, args: Arguments) -> Any:
    """Copy result tables into a SQL database."""
    database = Database.from_session(spark, args.url)
    published = publish.publish(
        _build_warehouse(spark, args), database, args.mode, args.tables
    )
    outcomes = as_records(published)
    return {
        "tables": outcomes,
        "rows_written": sum(row["rows_written"] for row in outcomes),
    }


def _export(spark: SparkSession, args: Arguments) -> Any:
    """Write result tables as CSV files for a bulk loader."""
    return publish.export(_build_warehouse(spark, args), args.folder, args.tables)


def _refresh(spark: SparkSession, args: Arguments) -> Any:
    """Apply new and corrected flows from the feed to the stored tables."""
    feed = read_parquet(spark, args.feed, schemas.DELIVERIES)
    return refresh.refresh(_build_warehouse(spark, args), feed)


def _daily(spark: SparkSession, args: Arguments) -> Any:
    """Carry each day's deliveries through to the alerts, and log the alerts that change."""
    warehouse = _build_warehouse(spark, args)
    feed = read_parquet(spark, args.feed, schemas.DELIVERIES)
    detector = Detector.load(spark, detector_folder(warehouse))
    days = [args.day] if args.day else daily.list_arrival_days(feed)
    return [daily.apply_daily_update(warehouse, detector, feed, day) for day in days]


def _archive(spark: SparkSession, args: Arguments) -> Any:
    """Move the ingested flows of expired days to an archive."""
    live = _build_warehouse(spark, args)
    archive = Warehouse(spark, args.archive or live.root, live.period_hours)
    return archive_flows(live, archive, args.before)


def _repair(spark: SparkSession, args: Arguments) -> Any:
    """Make the stored copy of the exported flows equal the ingested flows."""
    warehouse = _build_warehouse(spark, args)
    flows = warehouse.read(tables.INGESTED_TRAFFIC)
    if args.copy:
        warehouse.replace(
            tables.EXPORTED_FLOWS, read_parquet(spark, args.copy, schemas.FLOWS)
        )
    return as_records(repair.repair(warehouse, flows).groupBy("repair_action").count())


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job, until it has caught up or for good."""
    writer = _build_stream_writer(spark, args)
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Answer a ready-made query about a folder of input tables."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_stream_writer(spark: SparkSession, args: Arguments) -> DataStreamWriter:
    warehouse = _build_warehouse(spark, args)
    rules = _build_settings(TrafficRules, args)
    read = csv_stream if args.name == "csv" else feed_stream
    source = read(spark, args.source, args.files_per_batch, args.max_file_age_days)
    match args.name:
        case "csv":
            return landing.load_csv_files(source, warehouse)
        case "clean":
            return landing.validate_and_route_deliveries(source, warehouse, rules)
        case "upsert":
            return landing.keep_latest_flows(source, warehouse)
        case "aggregates":
            return cells.aggregate_on_time(source, warehouse, rules)
        case "corrected":
            return cells.aggregate_latest_versions(source, warehouse, rules)
        case "heavy-hitters":
            history = warehouse.read(tables.WINDOW_AGGREGATES)
            return cells.flag_live_cells(source, warehouse, history, rules)
        case "features":
            return cells.attach_live_features(source, warehouse, rules)
        case "sessions":
            return sessions.track_sessions(source, warehouse, rules)
        case "alerts":
            detector = Detector.load(spark, detector_folder(warehouse))
            return scoring.raise_alerts(source, warehouse, detector, rules)
        case _:
            history = warehouse.read(tables.RAW_TRAFFIC)
            forest = _build_settings(ForestSettings, args)
            return scoring.score_adaptively(
                source, warehouse, history, rules, forest, args.renewed_trees
            )


def _build_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.period_hours, args.block_ids)


def _build_settings(kind: type[Settings], args: Arguments) -> Settings:
    return kind(
        **{field.name: getattr(args, field.name) for field in dataclasses.fields(kind)}
    )


def _names(text: str) -> tuple[str, ...]:
    return tuple(name.strip() for name in text.split(",") if name.strip())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "flowsieve", description="Network-flow analytics on Spark."
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log the progress of the job"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__.lstrip("_"),
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        added.set_defaults(job=job)
        return added

    def on_warehouse(
        job: Callable, *settings: type, period_hours: int = DEFAULT_PERIOD_HOURS
    ) -> argparse.ArgumentParser:
        added = command(job)
        added.add_argument(
            "--warehouse", required=True, help="folder of the stored tables"
        )
        added.add_argument(
            "--period-hours",
            type=int,
            default=period_hours,
            help="time span of a period, if the warehouse is new",
        )
        added.add_argument(
            "--block-ids",
            type=int,
            default=DEFAULT_BLOCK_IDS,
            help="ids in a block, the least that an update rewrites, if the warehouse is new",
        )
        for kind in settings:
            group = added.add_argument_group(kind.__name__, kind.__doc__)
            for field in dataclasses.fields(kind):
                group.add_argument(
                    f"--{field.name.replace('_', '-')}",
                    type=(
                        _names
                        if isinstance(field.default, tuple)
                        else type(field.default)
                    ),
                    default=field.default,
                    help=field.metadata["help"],
                )
        return added

    csv_source = "CSV file, folder or glob, or a .parquet table of CSV lines"
    clock_period = ingest.CLOCK_PERIOD_HOURS

    added = on_warehouse(
        _run, LoadClock, TrafficRules, ForestSettings, period_hours=clock_period
    )
    added.add_argument("--source", help=csv_source)
    added.add_argument(
        "--start-at", choices=STAGES, default=STAGES[0], help="first stage to run"
    )

    added = on_warehouse(_ingest, LoadClock, period_hours=clock_period)
    added.add_argument("--source", required=True, help=csv_source)
    added.add_argument(
        "--new-files", action="store_true", help="append the files not loaded yet"
    )

    added = on_warehouse(_load)
    added.add_argument("--flows", required=True, help="Parquet flows")

    added = on_warehouse(_audit, period_hours=clock_period)
    added.add_argument("--source", required=True, help=csv_source)

    added = on_warehouse(_transform, TrafficRules)
    added.add_argument(
        "--flows", help="Parquet flows to use instead of the ingested ones"
    )

    on_warehouse(_detect, ForestSettings)
    on_warehouse(_rescore)

    chosen_tables = {
        "type": _names,
        "default": publish.TABLE_NAMES,
        "help": "names, with commas",
    }
    added = on_warehouse(_publish)
    added.add_argument("--url", help="JDBC URL, if not set in spark.flowsieve.jdbc.url")
    added.add_argument(
        "--mode", choices=publish.MODES, default="replace", help="what to do"
    )
    added.add_argument("--tables", **chosen_tables)

    added = on_warehouse(_export)
    added.add_argument(
        "--folder", required=True, help="gets a subfolder for each table"
    )
    added.add_argument("--tables", **chosen_tables)

    added = on_warehouse(_refresh)
    added.add_argument("--feed", required=True, help="Parquet deliveries")

    added = on_warehouse(_daily)
    added.add_argument("--feed", required=True, help="Parquet deliveries")
    added.add_argument(
        "--day", type=date.fromisoformat, help="day of arrival; else all, in order"
    )

    added = on_warehouse(_archive)
    added.add_argument(
        "--before", required=True, type=date.fromisoformat, help="first day to keep"
    )
    added.add_argument(
        "--archive", help="folder of the archive, if not in the warehouse"
    )

    added = on_warehouse(_repair)
    added.add_argument("--copy", help="Parquet flows to store as the copy first")

    added = on_warehouse(_stream, TrafficRules, ForestSettings)
    added.add_argument("name", choices=STREAM_JOBS)
    added.add_argument("--source", required=True, help="folder in which the files land")
    added.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    added.add_argument(
        "--files-per-batch", type=int, help="most files to read in one batch"
    )
    added.add_argument(
        "--max-file-age-days",
        type=int,
        default=MAX_FILE_AGE_DAYS,
        help="forget, and ignore, files that are this much older than the newest",
    )
    added.add_argument(
        "--renewed-trees",
        type=int,
        default=scoring.TREES_TO_REPLACE,
        help="trees that the adaptive job replaces every period",
    )

    added = command(_query)
    added.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    added.add_argument("--data", required=True, help="folder of the input tables")
    added.add_argument(
        "--output", help="new folder for the result; else its first rows are shown"
    )
    return parser
