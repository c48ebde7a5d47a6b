"""Batch queries on recorded live feeds: drift, feed quality and observed performance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridegauge.operators import delivery, drift, feed_checks, observed, sketches
from ridegauge.operators.predictions import REPORTED_DELAY_EXPRS, flatten
from ridegauge.plans import live_tables
from ridegauge.schemas import FEED_MESSAGE_SCHEMA
from ridegauge.sources.tables import (
    read_messages,
    read_staged,
    read_table,
    read_timetable,
)
from ridegauge.storage.scratch import materialize
from ridegauge.storage.warehouse import Warehouse


def decode_feed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode protobuf payloads into one predicted arrival per payload, trip and stop.

    Produces the same rows as ``flatten_predictions``, starting from the raw polled bytes. A truncated or invalid
    payload produces no rows and is quarantined with its message id.
    """
    payloads = read_table(spark, data_dir, "feed_payloads")
    return live_tables.decode_predictions(Warehouse.scratch(spark), payloads).drop(
        "start_date"
    )


def flatten_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten decoded snapshots into one predicted arrival per snapshot, trip and stop.

    All live queries build on these rows. Updates without a trip, route, stop or arrival are skipped, and a missing
    time defaults to 0. ``message_id``, ``entity_no`` and ``update_no`` uniquely identify a prediction and define
    the stream order.
    """
    return flatten(read_messages(spark, data_dir))


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each predicted arrival since the previous prediction for the same trip and stop.

    Returns one row (a drift signal) for every prediction except the first per trip and stop, in stream order. The
    input is not cleaned: a duplicate poll has a drift of 0, and a trip id reused the next day has a drift of about
    one day.
    """
    return drift.extract_drift_signals(read_messages(spark, data_dir)).select(
        *drift.SIGNAL_COLUMNS
    )


def backfill_route_windows(
    spark: SparkSession, data_dir: str, minutes: int = 10
) -> DataFrame:
    """Recompute route drift windows in one batch, with a window size independent of the live job's.

    Use this to backfill after an outage or to try a window size. Returns one row per route and event-time window,
    with the mean and standard deviation of absolute drift and exact counts. A rerun overwrites its windows.
    """
    return live_tables.backfill_route_windows(
        Warehouse.scratch(spark), read_messages(spark, data_dir), minutes
    )


def cleaned_route_windows(
    spark: SparkSession, data_dir: str, minutes: int = drift.WINDOW_MINUTES
) -> DataFrame:
    """Compute route drift windows without spurious drift from duplicate, stale, untimed and next-day predictions.

    Predictions are compared in feed timestamp order within one service day, and snapshots are deduplicated.
    Comparing the result with the live job's windows shows how much of their drift is caused by feed quality
    issues.
    """
    signals = drift.event_time_drift_signals(flatten_predictions(spark, data_dir))
    return drift.aggregate_route_windows(drift.window_sums(signals, minutes))


def late_signal_audit(
    spark: SparkSession, data_dir: str, minutes: int = drift.WINDOW_MINUTES
) -> DataFrame:
    """Count the signals per feed that arrive after their window has ended, to help choose the allowed lateness.

    A signal is late if an earlier message from any feed produced a signal at or after its window end. The counts
    are what ``stream_on_time_route_windows`` would drop with an allowed lateness of zero and of two minutes.
    """
    message_counts = drift.count_signals_per_message(
        drift.extract_predictions(read_messages(spark, data_dir))
    )
    return drift.count_late_signals_per_feed(
        drift.with_lateness(materialize(message_counts, "messages"), minutes)
    )


def approx_drift_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of absolute drift, per route and network-wide.

    Unlike the mean, percentiles are robust to a few bad timestamps. Each estimate is an observed value with a rank
    error of at most 0.1%. The network-wide row has a null route id.
    """
    return sketches.estimate_drift_percentiles(
        drift.extract_drift_signals(read_messages(spark, data_dir))
    )


def approx_distinct_live_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of live trips and stops per route and hour, per route, and overall.

    Per-window distinct counts are not additive, since a trip appears in many windows. Sketches can be merged, with
    an error of about 1%. A null hour or route marks a rollup row.
    """
    return sketches.estimate_distinct_trips_and_stops(
        flatten_predictions(spark, data_dir)
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outages, lag and anomalous snapshots per feed and day.

    Drift is unreliable while a feed is down or stale. Returns one row per feed and UTC day, with counts of empty,
    untimestamped, duplicate and out-of-order messages, the mean lag and the longest gap between messages.
    """
    return feed_checks.feed_health(read_messages(spark, data_dir))


def live_schedule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled and live trips per route, and report how well their ids match.

    A route without live data has no live risk, which does not mean that it is stable. Each live trip is classified
    as scheduled for its route, scheduled only for other routes, or unknown.
    """
    return feed_checks.schedule_coverage(
        flatten_predictions(spark, data_dir), read_table(spark, data_dir, "trips")
    )


def delay_field_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each feed's delay fields are populated and consistent with the timetable.

    Run this before relying on a feed's reported delay. A prediction is consistent if its time minus that delay
    exactly matches a scheduled arrival for its trip and stop.
    """
    predictions = flatten(
        read_messages(spark, data_dir, FEED_MESSAGE_SCHEMA),
        ["feed", *REPORTED_DELAY_EXPRS],
    )
    return feed_checks.delay_field_validation(
        predictions, read_staged(spark, data_dir, "stop_times")
    )


def observed_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each arrival's delay against the timetable from the last prediction made before it.

    Feeds do not report actual arrivals, so the last prediction is used as a proxy if its horizon is at most two
    minutes. It is compared with the nearest scheduled time. Returns one row per service date, trip and stop.
    """
    stop_times = read_staged(spark, data_dir, "stop_times")
    return observed.observed_arrivals(flatten_predictions(spark, data_dir), stop_times)


def route_punctuality(
    spark: SparkSession,
    data_dir: str,
    early: int = observed.EARLY_THRESHOLD_SECONDS,
    late: int = observed.LATE_THRESHOLD_SECONDS,
) -> DataFrame:
    """Compute the on-time rate and the mean and median delay per route and service date.

    An observed arrival is on time if its delay is between ``early`` and ``late`` seconds, by default from one
    minute early to five minutes late.
    """
    return observed.punctuality(observed_arrival_delays(spark, data_dir), early, late)


def observed_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and scheduled headways per route, and measure how often vehicles bunch.

    Two consecutive arrivals at a stop are bunched if they are within a quarter of their scheduled headway, which
    causes a long wait for the next vehicle. Scheduled headways under a minute or over two hours are excluded.
    """
    return observed.bunching(observed_arrival_delays(spark, data_dir))


def segment_time_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time lost or recovered against the timetable on each route segment.

    Returns one row per route and pair of stops at which a trip was observed consecutively. The loss is the increase
    in delay between the two stops. A consistent loss suggests that the timetable is too tight on that segment,
    while a rare large loss suggests disruptions.
    """
    return observed.compute_segment_delays(observed_arrival_delays(spark, data_dir))


def prediction_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prediction errors by route and prediction horizon.

    Each earlier prediction is compared with the observed arrival; a positive error means that the vehicle arrived
    later than predicted. The horizon buckets start at 0, 2, 5 and 10 minutes.
    """
    arrivals = materialize(observed_arrival_delays(spark, data_dir), "observed")
    return observed.aggregate_errors_by_horizon(
        observed.prediction_errors(flatten_predictions(spark, data_dir), arrivals)
    )


def missed_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed miss rate of scheduled connections per route and risk band.

    Use this to validate the heuristic risk bands. A connection is counted on each date when both of its trips were
    observed, and is missed if their delays use up its slack.
    """
    arrivals = materialize(observed_arrival_delays(spark, data_dir), "observed")
    return observed.count_missed_transfers(
        observed.label_transfer_outcomes(read_timetable(spark, data_dir), arrivals)
    )
