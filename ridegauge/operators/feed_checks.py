"""Data quality checks for realtime feeds: feed health and consistency with the timetable."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    floor,
    lit,
    nullif,
    try_subtract,
    unix_micros,
    when,
)

from ridegauge.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    date_to_epoch_seconds,
    utc_date,
    window_bounds,
)
from ridegauge.functions.text import parse_date
from ridegauge.operators.observed import scheduled_arrivals, with_nearest_scheduled
from ridegauge.operators.ordering import (
    ORDER_BLOCK_COLUMN,
    with_order_blocks,
    with_lag_columns,
    with_running_aggregate,
)
from ridegauge.operators.predictions import feed_timestamp
from ridegauge.session import estimate_partition_count
from ridegauge.storage.scratch import materialize


def feed_health(messages: DataFrame) -> DataFrame:
    """Compute health metrics per feed and UTC day.

    Reports counts of empty, untimestamped, duplicate and out-of-order snapshots, the average lag,
    and the longest gap between polls.
    """
    feed_day_key = ["feed", "day"]
    polls = messages.select(
        "feed",
        utc_date(col("received_at")).alias("day"),
        "message_id",
        unix_micros("received_at").alias("received"),
        nullif(feed_timestamp(), lit(0)).alias("stamp"),
        (coalesce(array_size("entity.id"), lit(0)) == 0).alias("empty"),
    )
    lag_micros = col("received") - col("stamp").cast("double") * MICROS_PER_SECOND
    counts = (
        with_running_aggregate(
            with_order_blocks(polls, "message_id"),
            feed_day_key,
            ["message_id"],
            "newest",
            F.max,
            "stamp",
        )
        .groupBy(*feed_day_key)
        .agg(
            F.expr("count(*) AS message_count"),
            F.expr("count_if(empty) AS empty_count"),
            F.expr("count_if(stamp IS NULL) AS unstamped_count"),
            F.expr("count(stamp) - count(DISTINCT stamp) AS repeated_count"),
            F.expr("count_if(stamp < newest) AS out_of_order_count"),
            (avg(lag_micros) / MICROS_PER_SECOND).alias("avg_lag_seconds"),
        )
    )
    poll_times = polls.select(*feed_day_key, "received").distinct()
    by_minute = poll_times.withColumn(
        ORDER_BLOCK_COLUMN,
        floor(col("received") / (SECONDS_PER_MINUTE * MICROS_PER_SECOND)),
    )
    gaps = (
        with_lag_columns(
            by_minute, feed_day_key, ["received"], {"received_before": "received"}
        )
        .groupBy(*feed_day_key)
        .agg(
            (F.max(col("received") - col("received_before")) / MICROS_PER_SECOND).alias(
                "max_gap_seconds"
            )
        )
    )
    default_gap = when(col("message_count") > 1, 0.0)
    return counts.join(gaps, feed_day_key).withColumn(
        "max_gap_seconds", coalesce("max_gap_seconds", default_gap)
    )


def poll_activity(messages: DataFrame, minutes: int) -> DataFrame:
    """Return per-message activity metrics, assigned to ``received_at`` windows. Supports batch and streaming input."""
    received_seconds = floor(unix_micros("received_at") / MICROS_PER_SECOND)
    return messages.select(
        "feed",
        *(
            bound.alias(name)
            for name, bound in window_bounds(received_seconds, minutes).items()
        ),
        F.expr("1L AS message_count"),
        F.expr("coalesce(array_size(entity), 0L) AS entity_count"),
        try_subtract(received_seconds, nullif(feed_timestamp(), lit(0))).alias(
            "max_lag_seconds"
        ),
    )


def feed_activity(partials: DataFrame) -> DataFrame:
    """Aggregate message count, entity count and max lag per feed and window, from :func:`poll_activity` or earlier results."""
    return partials.groupBy("feed", "window_start", "window_end").agg(
        F.sum("message_count").alias("message_count"),
        F.sum("entity_count").alias("entity_count"),
        F.max("max_lag_seconds").alias("max_lag_seconds"),
    )


def schedule_coverage(predictions: DataFrame, trips: DataFrame) -> DataFrame:
    """Count scheduled and live trips per route, and how many of the live trips match the timetable.

    Both are unioned and shuffled once by trip. The partition count scales with the input to keep task size bounded.
    """
    scheduled_trips = trips.filter("route_id IS NOT NULL AND trip_id IS NOT NULL")
    route_trips = (
        predictions.selectExpr(
            "route_id", "trip_id", "true AS live", "false AS scheduled"
        )
        .distinct()
        .unionByName(
            scheduled_trips.selectExpr(
                "route_id", "trip_id", "false AS live", "true AS scheduled"
            )
        )
    )
    return (
        route_trips.repartition(estimate_partition_count(route_trips), "trip_id")
        .groupBy("route_id", "trip_id")
        .agg(F.max("live").alias("live"), F.max("scheduled").alias("scheduled"))
        .withColumn("known", F.max("scheduled").over(Window.partitionBy("trip_id")))
        .groupBy("route_id")
        .agg(
            F.expr("count_if(scheduled) AS scheduled_trips"),
            F.expr("count_if(live) AS live_trips"),
            F.expr("count_if(live AND scheduled) AS matched_trips"),
            F.expr("count_if(known AND NOT scheduled) AS other_route_trips"),
            F.expr("count_if(NOT known) AS unknown_trips"),
        )
    )


def delay_field_validation(predictions: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Count per feed how often the delay fields are populated, and how often arrival time minus delay matches the schedule.

    ``predictions`` must include the reported delay columns and ``feed``.
    """
    implied_scheduled_time = when(
        col("arrival_time") != 0, try_subtract("arrival_time", "arrival_delay")
    )
    count_exprs = {
        "prediction_count": "count(*)",
        "with_arrival_delay": "count(arrival_delay)",
        "with_departure_delay": "count(departure_delay)",
        "nonzero_arrival_delay": "count_if(arrival_delay != 0)",
    }
    delay_counts = materialize(
        predictions.groupBy(
            "feed",
            "trip_id",
            "stop_id",
            "start_date",
            implied_scheduled_time.alias("claimed"),
        )
        .agg(*(F.expr(expr).alias(name) for name, expr in count_exprs.items()))
        .withColumn(
            "day_seconds",
            try_subtract("claimed", date_to_epoch_seconds(parse_date("start_date"))),
        ),
        "delay-claims",
    )
    checkable = delay_counts.filter("day_seconds IS NOT NULL")
    match_counts = with_nearest_scheduled(
        checkable, scheduled_arrivals(stop_times, checkable)
    ).selectExpr(
        "feed",
        "prediction_count AS checkable_count",
        "if(scheduled_seconds = day_seconds, prediction_count, 0) AS agreeing_count",
    )
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in (*count_exprs, *match_counts.columns[1:])
    ]
    return (
        delay_counts.unionByName(match_counts, allowMissingColumns=True)
        .groupBy("feed")
        .agg(*totals)
    )
