"""Queries that replay recorded input through a streaming job and return the final state of its output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from ridegauge.operators.drift import WINDOW_MINUTES
from ridegauge.operators.sessions import SESSION_GAP_SECONDS
from ridegauge.schemas import FEED_MESSAGE_SCHEMA
from ridegauge.sources.tables import read_messages, read_staged, read_table
from ridegauge.storage import warehouse as tables
from ridegauge.storage.scratch import materialize
from ridegauge.storage.warehouse import Warehouse
from ridegauge.streaming import feed_tables, final_windows, reliability, requests
from ridegauge.streaming.replay import replay

type Job = Callable[..., DataStreamWriter]


def live_reliability_job(
    spark: SparkSession, data_dir: str, minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Run the live job on raw feed payloads and return its stop and route windows.

    Payloads are decoded, each prediction is compared with the previous one for its trip and stop, and drift is
    aggregated per event-time window. Late signals and open windows are included. ``level`` identifies the source
    table of each row.
    """
    warehouse = Warehouse.scratch(spark)
    payloads = read_table(spark, data_dir, "feed_payloads")
    _replay_job(reliability.live_reliability, warehouse, payloads, minutes=minutes)
    stop_windows = warehouse.read(tables.STOP_WINDOWS).select(
        lit("stop").alias("level"), "*"
    )
    route_windows = warehouse.read(tables.ROUTE_WINDOWS).select(
        lit("route").alias("level"), "*"
    )
    return stop_windows.unionByName(route_windows, allowMissingColumns=True).drop(
        "ingestion_time"
    )


def stream_prediction_drift(
    spark: SparkSession, data_dir: str, expiry_seconds: int = reliability.EXPIRY_SECONDS
) -> DataFrame:
    """Emit drift signals as messages arrive. Prediction state expires, so next-day trips start with no history.

    Produces the same rows as ``prediction_drift``, except those whose previous prediction is more than
    ``expiry_seconds`` older in event time.
    """
    warehouse = Warehouse.scratch(spark)
    _replay_job(
        reliability.log_signals,
        warehouse,
        read_messages(spark, data_dir),
        expiry_seconds=expiry_seconds,
    )
    return warehouse.read(tables.DRIFT_SIGNALS)


def stream_stop_windows(
    spark: SparkSession, data_dir: str, minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Stream drift per route, stop and window into an empty stop window table.

    Shows where on a route predictions are unstable. A window is served as soon as its first signal arrives and is
    updated by subsequent signals, with no lateness limit.
    """
    return _replay_and_read_table(
        Warehouse.scratch(spark), data_dir, tables.STOP_WINDOWS, minutes
    )


def upsert_route_windows(
    spark: SparkSession, data_dir: str, minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Upsert streamed windows into a copy of the stored route window table and return the result.

    This is how the live job writes to an existing table: a streamed window replaces the stored row with the same
    route and window, and all other rows are unchanged.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.table(tables.ROUTE_WINDOWS).append(
        read_table(spark, data_dir, "stored_route_windows")
    )
    return _replay_and_read_table(warehouse, data_dir, tables.ROUTE_WINDOWS, minutes)


def stream_latest_route_risk(
    spark: SparkSession, data_dir: str, minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Maintain each route's risk and warning from its latest window, whether open or closed.

    Storing one row per route avoids searching for the latest window on every request. A late message never reverts
    a route to an older window.
    """
    return _replay_and_read_table(
        Warehouse.scratch(spark), data_dir, tables.ROUTE_RISK, minutes
    )


def stream_on_time_route_windows(
    spark: SparkSession, data_dir: str, lateness_seconds: int = 0
) -> DataFrame:
    """Emit finalized route windows, dropping signals that arrive after their window has closed.

    Intended for consumers that cannot handle updates. A window closes once a signal from any feed is
    ``lateness_seconds`` past the window end. Dropped signals are counted in a separate table.
    """
    warehouse = Warehouse.scratch(spark)
    messages = read_messages(spark, data_dir)
    _replay_job(
        final_windows.final_route_windows,
        warehouse,
        messages,
        lateness_seconds=lateness_seconds,
    )
    final_windows.close_open_windows(warehouse, _checkpoint_path(warehouse))
    return warehouse.read(tables.FINAL_ROUTE_WINDOWS).drop("ingestion_time")


def stream_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode a stream of raw payloads into the full messages that all other live jobs consume.

    Returns one row per payload, with the columns of ``feed_messages``. A payload that fails to decode has a
    ``decode_error`` instead of a header and entities, so it appears as an empty poll.
    """
    warehouse = Warehouse.scratch(spark)
    _replay_job(
        feed_tables.land_messages,
        warehouse,
        read_table(spark, data_dir, "feed_payloads"),
    )
    return read_messages(
        spark, warehouse.landed(), f"{FEED_MESSAGE_SCHEMA}, decode_error string"
    )


def stream_new_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feed snapshots and return the messages that were ingested.

    Feeds are polled more often than they change. The first message per feed and feed timestamp is stored in full,
    as is every message without a feed timestamp.
    """
    warehouse = Warehouse.scratch(spark)
    _replay_job(
        feed_tables.land_new_snapshots,
        warehouse,
        read_messages(spark, data_dir, FEED_MESSAGE_SCHEMA),
    )
    return warehouse.read(tables.SNAPSHOTS).selectExpr(
        "message_id",
        "feed",
        "received_at",
        "feed_timestamp",
        "coalesce(array_size(entity.id), 0) AS entity_count",
    )


def stream_feed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track message count, entity count and maximum lag per feed and window, to detect feed failures quickly.

    Windows use the poller's receive time. A missing window indicates an outage, and a growing lag a stale feed.
    """
    warehouse = Warehouse.scratch(spark)
    _replay_job(feed_tables.monitor_feeds, warehouse, read_messages(spark, data_dir))
    return warehouse.read(tables.FEED_ACTIVITY)


def stream_trip_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each trip's predictions to show when it appeared in the feed, dropped out and reappeared.

    A gap of more than ``gap_seconds`` ends a session, and a late prediction can merge two sessions. Returns one row
    per trip and session, with its prediction, stop and route counts.
    """
    warehouse = Warehouse.scratch(spark)
    _replay_job(
        feed_tables.track_trip_sessions,
        warehouse,
        read_messages(spark, data_dir),
        gap_seconds=gap_seconds,
    )
    return warehouse.read(tables.TRIP_SESSIONS)


def stream_schedule_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted delay against the timetable per route and window.

    A route can be consistently late without any drift. Each dated prediction is compared with the nearest scheduled
    arrival for its trip and stop, and counts as late if the delay exceeds five minutes.
    """
    warehouse = Warehouse.scratch(spark)
    stop_times = read_staged(spark, data_dir, "stop_times")
    _replay_job(
        feed_tables.serve_schedule_delay,
        warehouse,
        read_messages(spark, data_dir),
        stop_times=stop_times,
    )
    return warehouse.read(tables.DELAY_WINDOWS)


def _replay_and_read_table(
    warehouse: Warehouse, data_dir: str, table: str, minutes: int
) -> DataFrame:
    _replay_job(
        reliability.serve_drift,
        warehouse,
        read_messages(warehouse.spark, data_dir),
        tables=[table],
        minutes=minutes,
    )
    return warehouse.read(table).drop("ingestion_time")


def _replay_job(
    job: Job,
    warehouse: Warehouse,
    input_df: DataFrame,
    order: str = "message_id",
    **options,
) -> None:
    replay(
        input_df,
        order,
        partial(job, warehouse, checkpoint=_checkpoint_path(warehouse), **options),
    )


def _checkpoint_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/checkpoint"
