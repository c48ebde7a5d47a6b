"""Prediction drift: the change in a predicted arrival time between consecutive polls.

Drift measures the instability of a feed's predictions, not vehicle delay.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    greatest,
    lag,
    lit,
    struct,
    try_add,
    try_subtract,
    try_sum,
)

from ridegauge.functions.clock import SECONDS_PER_MINUTE, floor_to, window_bounds
from ridegauge.functions.moments import to_exact_decimal, population_stddev, square
from ridegauge.operators.ordering import (
    ORDER_BLOCK_COLUMN,
    with_order_blocks,
    with_lag_columns,
    with_running_aggregate,
)
from ridegauge.operators.predictions import ARRIVAL_ORDER, flatten

WINDOW_MINUTES = 2
MEAN_DRIFT = "avg_abs_prediction_drift_seconds"
DRIFT_STDDEV = "stddev_prediction_drift_seconds"
ROUTE_WINDOW_KEY = ("route_id", "window_start", "window_end")
STOP_WINDOW_KEY = ("route_id", "stop_id", "window_start", "window_end")
SIGNAL_COLUMNS = (
    *ARRIVAL_ORDER,
    "trip_id",
    "route_id",
    "stop_id",
    "feed_timestamp",
    "arrival_time",
    "previous_arrival_time",
    "prediction_drift_seconds",
)


def drift_signals(
    predictions: DataFrame, expiry_seconds: int | None = None
) -> DataFrame:
    """Compute each prediction's drift from the previous one for the same trip and stop, in arrival order.

    ``predictions`` must have order blocks over ``message_id``. If ``expiry_seconds`` is set, a previous prediction
    older than that in feed time produces no signal, so a trip id reused the next day starts a new series.
    """
    lag_cols = {
        "previous_arrival_time": "arrival_time",
        "previous_feed_timestamp": "feed_timestamp",
    }
    signals = with_lag_columns(
        predictions, ["trip_id", "stop_id"], ARRIVAL_ORDER, lag_cols
    )
    if expiry_seconds is not None:
        signals = signals.filter(
            try_subtract("feed_timestamp", "previous_feed_timestamp") <= expiry_seconds
        )
    return _with_drift(signals.drop("previous_feed_timestamp"))


def extract_predictions(messages: DataFrame) -> DataFrame:
    """Flatten messages into predictions, keeping ``feed`` and adding order blocks over ``message_id``."""
    return flatten(
        with_order_blocks(messages, "message_id"), ["feed", ORDER_BLOCK_COLUMN]
    )


def extract_drift_signals(
    messages: DataFrame, expiry_seconds: int | None = None
) -> DataFrame:
    """Compute :func:`drift_signals` from messages, keeping the ``feed`` column."""
    return drift_signals(extract_predictions(messages), expiry_seconds)


def event_time_drift_signals(predictions: DataFrame) -> DataFrame:
    """Compute drift in event-time (feed timestamp) order within each service day of a trip.

    Missing times are dropped and snapshots are deduplicated, regardless of when or how often they arrive.
    This bounds each window partition to one row per second in which the trip is live.
    """
    series_key = ["trip_id", "stop_id", "start_date"]
    first_received = F.min(struct(*ARRIVAL_ORDER, "route_id", "arrival_time"))
    previous_arrival = lag("arrival_time").over(
        Window.partitionBy(*series_key).orderBy("feed_timestamp")
    )
    return _with_drift(
        predictions.filter("arrival_time != 0 AND feed_timestamp != 0")
        .groupBy(*series_key, "feed_timestamp")
        .agg(first_received.alias("kept"))
        .select(*series_key, "feed_timestamp", "kept.*")
        .withColumn("previous_arrival_time", previous_arrival)
    )


def window_sums(
    signals: DataFrame,
    minutes: int = WINDOW_MINUTES,
    keys: Sequence[str] = ("route_id", "stop_id", "trip_id"),
) -> DataFrame:
    """Compute the count, sum and sum of squares of absolute drift per window and ``keys``.

    These partial aggregates can be merged across batches. Keyed by trip and stop, they still give exact distinct counts.
    """
    abs_drift = F.abs(to_exact_decimal(col("prediction_drift_seconds")))
    return (
        signals.withColumns(window_bounds(col("feed_timestamp"), minutes))
        .groupBy(*keys, "window_start", "window_end")
        .agg(
            F.count("*").alias("update_count"),
            try_sum(abs_drift).alias("drift_sum"),
            try_sum(square(abs_drift)).alias("drift_squares"),
        )
    )


def merge_sums_exprs() -> list[Column]:
    """Return aggregate expressions that merge rows from :func:`window_sums`."""
    return [
        try_sum(name).alias(name)
        for name in ("update_count", "drift_sum", "drift_squares")
    ]


def drift_stats_exprs() -> dict[str, Column]:
    """Return mean and population standard deviation expressions for a row from :func:`window_sums`."""
    count = col("update_count")
    total = col("drift_sum")
    sum_squares = col("drift_squares")
    return {
        MEAN_DRIFT: total.cast("double") / count,
        DRIFT_STDDEV: population_stddev(count, total, sum_squares),
    }


def aggregate_stop_windows(window_sums: DataFrame) -> DataFrame:
    """Roll up :func:`window_sums` output into drift statistics per route, stop and window."""
    return _aggregate_windows(window_sums, STOP_WINDOW_KEY, {"trip_count": "trip_id"})


def aggregate_route_windows(window_sums: DataFrame) -> DataFrame:
    """Roll up :func:`window_sums` output into drift statistics per route and window."""
    return _aggregate_windows(
        window_sums,
        ROUTE_WINDOW_KEY,
        {"trip_count": "trip_id", "stop_count": "stop_id"},
    )


def count_signals_per_message(predictions: DataFrame) -> DataFrame:
    """Return ``signal_count`` for each message that has signals. ``predictions`` must have order blocks and is read twice.

    Every prediction except the first for its trip and stop is a signal, so counting them does not require a lag.
    """
    first_counts = (
        predictions.groupBy("trip_id", "stop_id")
        .agg(F.min("message_id").alias("message_id"))
        .groupBy("message_id")
        .agg(F.count("*").alias("first_count"))
    )
    message_cols = ["message_id", "feed", "feed_timestamp", ORDER_BLOCK_COLUMN]
    return (
        predictions.groupBy(message_cols)
        .count()
        .join(first_counts, "message_id", "left")
        .selectExpr(*message_cols, "count - coalesce(first_count, 0) AS signal_count")
        .filter("signal_count > 0")
    )


def with_lateness(
    messages: DataFrame,
    minutes: int = WINDOW_MINUTES,
    initial_watermark: int | None = None,
) -> DataFrame:
    """Add ``lateness_seconds`` to :func:`count_signals_per_message` output: the watermark on arrival minus the window end.

    The watermark is the maximum feed timestamp of earlier messages across all feeds, starting at
    ``initial_watermark``. ``lateness_seconds`` is negative while the window is open, and null without a watermark.
    """
    with_max_timestamp = with_running_aggregate(
        messages, [], ["message_id"], "clock", F.max, "feed_timestamp"
    )
    watermark = greatest("clock", lit(initial_watermark).cast("long"))
    window_end = try_add(
        floor_to(col("feed_timestamp"), minutes * SECONDS_PER_MINUTE),
        lit(minutes * SECONDS_PER_MINUTE),
    )
    return with_max_timestamp.withColumn(
        "lateness_seconds", try_subtract(watermark, window_end)
    )


def count_late_signals_per_feed(lateness: DataFrame) -> DataFrame:
    """Count the signals per feed that closed windows would drop as late data, given :func:`with_lateness` output."""
    return lateness.groupBy("feed").agg(
        expr("sum(signal_count) AS signal_count"),
        expr("sum(if(lateness_seconds >= 0, signal_count, 0)) AS late_count"),
        expr(
            "sum(if(lateness_seconds >= 120, signal_count, 0)) AS late_over_120_count"
        ),
        expr(
            "max(lateness_seconds) FILTER (WHERE lateness_seconds >= 0) AS max_lateness_seconds"
        ),
    )


def _with_drift(lagged: DataFrame) -> DataFrame:
    drift = try_subtract("arrival_time", "previous_arrival_time")
    return lagged.filter("previous_arrival_time IS NOT NULL").withColumn(
        "prediction_drift_seconds", drift
    )


def _aggregate_windows(
    window_sums: DataFrame, keys: Sequence[str], distinct_cols: dict[str, str]
) -> DataFrame:
    distinct_counts = [
        count_distinct(column).alias(alias) for alias, column in distinct_cols.items()
    ]
    merged = (
        window_sums.groupBy(*keys)
        .agg(*merge_sums_exprs(), *distinct_counts)
        .withColumns(drift_stats_exprs())
    )
    return merged.select(
        *keys, MEAN_DRIFT, DRIFT_STDDEV, "update_count", *distinct_cols
    )
