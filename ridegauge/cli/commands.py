"""CLI command handlers. If a handler returns a DataFrame, its first rows are printed."""

import inspect
import os
from argparse import Namespace
from collections.abc import Callable
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ridegauge.network.planning import Preferences
from ridegauge.plans import (
    journeys,
    live_tables,
    marts,
    schedule_refresh,
    serving_database,
)
from ridegauge.plans.incremental import IncrementalTable
from ridegauge.queries.catalog import get_all_queries, get_query_parameters
from ridegauge.schemas import (
    ARRIVAL_MESSAGE_SCHEMA,
    FEED_MESSAGE_SCHEMA,
    FEED_PAYLOAD_SCHEMA,
    JOURNEY_REQUEST_SCHEMA,
)
from ridegauge.sources.archives import read_archive_folder
from ridegauge.sources.feed_folders import read_feed_timetable
from ridegauge.sources.streams import read_folder_stream, read_kafka_payloads
from ridegauge.sources.tables import read_raw_timetable, read_services, read_timetable
from ridegauge.storage.database import Database
from ridegauge.storage.warehouse import (
    ROUTE_EXPLANATIONS,
    ROUTE_RELIABILITY,
    ROUTE_WINDOWS,
    STOP_WINDOWS,
    Warehouse,
)
from ridegauge.streaming import feed_tables, final_windows, reliability
from ridegauge.streaming.requests import log_outcomes

type Command = Callable[[SparkSession, Namespace], DataFrame | None]

# JDBC credentials are read from environment variables to keep them off the command line.
DB_CREDENTIAL_ENV_VARS = {
    "user": "RIDEGAUGE_DB_USER",
    "password": "RIDEGAUGE_DB_PASSWORD",
}

# Jobs available to the stream command: name -> (job function, input schema).
STREAM_JOBS = {
    "drift": (reliability.serve_drift, ARRIVAL_MESSAGE_SCHEMA),
    "signals": (reliability.log_signals, ARRIVAL_MESSAGE_SCHEMA),
    "final-windows": (final_windows.final_route_windows, ARRIVAL_MESSAGE_SCHEMA),
    "snapshots": (feed_tables.land_new_snapshots, FEED_MESSAGE_SCHEMA),
    "feed-activity": (feed_tables.monitor_feeds, ARRIVAL_MESSAGE_SCHEMA),
    "trip-sessions": (feed_tables.track_trip_sessions, ARRIVAL_MESSAGE_SCHEMA),
    "schedule-delay": (feed_tables.serve_schedule_delay, ARRIVAL_MESSAGE_SCHEMA),
    "requests": (log_outcomes, JOURNEY_REQUEST_SCHEMA),
}


def refresh_schedule(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load downloaded timetable archives and rebuild all route scores."""
    return schedule_refresh.refresh_schedule(
        spark, options.archives, options.warehouse, options.run_id
    )


def merge_feeds(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally update one raw table from a folder of runs, extracting only the feeds that changed."""
    table = IncrementalTable(Warehouse(spark, options.warehouse), options.table)
    table.merge_runs(read_archive_folder(spark, options.archives))
    return table.ledger.read().drop("load_id")


def build_marts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild all route scores from raw tables or from unpacked feeds."""
    raw = (
        read_feed_timetable(spark, options.feeds)
        if options.feeds
        else read_raw_timetable(spark, options.tables)
    )
    return marts.build_marts(Warehouse(spark, options.warehouse), raw, options.strict)


def live(spark: SparkSession, options: Namespace) -> None:
    """Stream feed payloads into the stop and route drift windows."""
    payloads = _read_payload_stream(spark, options)
    writer = reliability.live_reliability(
        Warehouse(spark, options.warehouse),
        payloads,
        options.checkpoint,
        options.window_minutes,
        options.memory_hours,
    )
    _run_stream(writer, options)


def land(spark: SparkSession, options: Namespace) -> None:
    """Decode streamed feed payloads and store the full messages for downstream streams, backfills and queries."""
    warehouse = Warehouse(spark, options.warehouse)
    _run_stream(
        feed_tables.land_messages(
            warehouse, _read_payload_stream(spark, options), options.checkpoint
        ),
        options,
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run one of the other streaming jobs on decoded messages or on journey requests."""
    job, schema = STREAM_JOBS[options.job]
    if options.memory_hours is not None:
        if "memory_hours" not in inspect.signature(job).parameters:
            raise SystemExit(f"ridegauge: {options.job} takes no --memory-hours")
        job = partial(job, memory_hours=options.memory_hours)
    input_stream = read_folder_stream(spark, options.folder, schema)
    _run_stream(
        job(Warehouse(spark, options.warehouse), input_stream, options.checkpoint),
        options,
    )


def backfill(spark: SparkSession, options: Namespace) -> DataFrame:
    """Recompute route drift windows from recorded messages."""
    messages = spark.read.schema(ARRIVAL_MESSAGE_SCHEMA).parquet(options.messages)
    return live_tables.backfill_route_windows(
        Warehouse(spark, options.warehouse), messages, options.window_minutes
    )


def clean_up(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update the hourly history, then delete windows past the retention period."""
    warehouse = Warehouse(spark, options.warehouse)
    live_tables.update_hourly_history(warehouse)
    return live_tables.apply_retention(warehouse, options.now, options.retention_hours)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a table's small files. The stop windows table is also deduplicated."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.table == STOP_WINDOWS:
        live_tables.compact_stop_windows(warehouse)
    else:
        warehouse.table(options.table).merge_files()


def publish_scores(spark: SparkSession, options: Namespace) -> DataFrame:
    """Blend each route's static score with its latest live risk."""
    warehouse = Warehouse(spark, options.warehouse)
    return live_tables.publish_live_scores(
        warehouse, warehouse.read(ROUTE_RELIABILITY), warehouse.read(ROUTE_WINDOWS)
    )


def rank(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rank the itineraries of a batch of journey requests by the published scores."""
    warehouse = Warehouse(spark, options.warehouse)
    requests = spark.read.load(options.requests, options.format, JOURNEY_REQUEST_SCHEMA)
    if options.plan_from:
        timetable = read_timetable(spark, options.plan_from)
        services = read_services(spark, options.plan_from)
        prefs = Preferences(
            max_changes=options.max_changes, horizon_days=options.horizon_days
        )
        return journeys.rank_planned(
            warehouse,
            journeys.plan_requests(warehouse, requests, timetable, services, prefs),
        )
    return journeys.answer_requests(warehouse, requests)


def sync(spark: SparkSession, options: Namespace) -> None:
    """Copy the marts and the live windows to the serving database."""
    credentials = {
        name: os.environ[env_var]
        for name, env_var in DB_CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    serving_database.sync_warehouse(
        Warehouse(spark, options.warehouse), Database(spark, options.url, credentials)
    )


def status(spark: SparkSession, options: Namespace) -> None:
    """List the published tables, and fail if requests cannot be ranked yet."""
    published_tables = Warehouse(spark, options.warehouse).all_tables()
    print(*published_tables, sep="\n")
    if ROUTE_EXPLANATIONS not in published_tables:
        raise FileNotFoundError(
            "no route scores are published; run refresh-schedule or build-marts"
        )


def show(spark: SparkSession, options: Namespace) -> DataFrame:
    """Print the first rows of a published table."""
    return Warehouse(spark, options.warehouse).read(options.table)


def obsolete(spark: SparkSession, options: Namespace) -> None:
    """List the folders of a table that its current version no longer uses."""
    for folder in (
        Warehouse(spark, options.warehouse).table(options.table).obsolete_folders()
    ):
        print(folder)


def query(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Run one of the listed queries on a folder of input tables."""
    query_fn = get_all_queries()[options.name]
    parameters = get_query_parameters(query_fn)
    kwargs = {}
    parsers = {
        date: date.fromisoformat,
        datetime: moment,
        int | None: int,
        Warehouse | None: partial(Warehouse, spark),
    }
    for assignment in options.set:
        name, _, raw_value = assignment.partition("=")
        try:
            param_type = parameters[name].annotation
            kwargs[name] = parsers.get(param_type, param_type)(raw_value)
        except (KeyError, ValueError):
            raise SystemExit(
                f"ridegauge: cannot set {assignment}; see ridegauge describe {options.name}"
            ) from None
    result = query_fn(spark, options.tables, **kwargs)
    return result.write.parquet(options.output) if options.output else result


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed.replace(tzinfo=parsed.tzinfo or UTC)


def _read_payload_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.kafka:
        return read_kafka_payloads(
            spark, options.kafka, options.topic, options.group_id
        )
    return read_folder_stream(spark, options.folder, FEED_PAYLOAD_SCHEMA)


def _run_stream(writer: DataStreamWriter, options: Namespace) -> None:
    trigger = (
        {"availableNow": True}
        if options.once
        else {"processingTime": f"{options.every} seconds"}
    )
    writer.trigger(**trigger).start().awaitTermination()
