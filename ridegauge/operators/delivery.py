"""Detection of scheduled trips that are missing from the realtime feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, floor, struct, unix_micros

from ridegauge.functions.clock import MICROS_PER_SECOND, date_to_epoch_seconds
from ridegauge.functions.text import parse_date
from ridegauge.operators.joins import LOW_SKEW_SALTS, lookup_join
from ridegauge.operators.ordering import with_order_blocks, with_running_aggregate
from ridegauge.operators.predictions import flatten
from ridegauge.storage.scratch import materialize

DATED_TRIP_KEY = ["trip_id", "service_date"]
REPORT_COLUMNS = [
    "feed_id",
    *DATED_TRIP_KEY,
    "route_id",
    "line",
    "scheduled_start",
    "scheduled_end",
]


def find_undelivered_trips(
    dated_trips: DataFrame, stop_times: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return ``dated_trips`` with no prediction, along with the ``poll_count`` of the feeds expected to report them.

    A realtime feed is expected to cover a timetable's route if it has reported any of that route's trips.
    ``dated_trips`` is read twice.
    """
    reported_trips = (
        flatten(messages, ["feed"])
        .select("feed", "route_id", "trip_id", "start_date")
        .distinct()
    )
    reported_trips = materialize(
        reported_trips.withColumn("service_date", parse_date("start_date")),
        "named-trips",
    )
    matched_trips = lookup_join(
        dated_trips,
        reported_trips,
        [*DATED_TRIP_KEY, "route_id"],
        ["feed_id"],
        salts=LOW_SKEW_SALTS,
    )
    route_feeds = materialize(
        matched_trips.select("feed_id", "route_id", "feed").distinct(), "covering-feeds"
    )

    trip_spans = stop_times.groupBy("feed_id", "trip_id").agg(
        F.min("arrival_seconds").alias("scheduled_start"),
        F.max("arrival_seconds").alias("scheduled_end"),
    )
    expected_trips = lookup_join(
        dated_trips, route_feeds, ["feed_id", "route_id"], ["trip_id"]
    )
    missing_trips = (
        lookup_join(
            expected_trips,
            reported_trips.select(*DATED_TRIP_KEY).distinct(),
            DATED_TRIP_KEY,
            ["feed_id"],
            "left_anti",
            LOW_SKEW_SALTS,
        )
        .join(trip_spans.dropna(), ["feed_id", "trip_id"])
        .withColumns(
            {
                name: date_to_epoch_seconds(col("service_date")) + col(name)
                for name in trip_spans.columns[2:]
            }
        )
    )
    return _with_poll_counts(missing_trips, messages).filter("poll_count > 0")


def _with_poll_counts(trips: DataFrame, messages: DataFrame) -> DataFrame:
    """Count polls during each trip as the cumulative count at its end minus that before its start, avoiding a range join."""
    # Use half-second units so that a poll between two whole seconds sorts between them.
    received_micros = unix_micros("received_at")
    polled_at = floor(received_micros / MICROS_PER_SECOND) + ceil(
        received_micros / MICROS_PER_SECOND
    )
    polls = messages.groupBy("feed", polled_at.alias("moment")).agg(
        count("*").alias("polls")
    )
    trip_bounds = trips.select(
        "feed",
        struct(*REPORT_COLUMNS).alias("trip"),
        expr(
            "stack(2, 2 * scheduled_start - 1, -1, 2 * scheduled_end, 1) AS (moment, sign)"
        ),
    )
    events = with_order_blocks(
        materialize(polls.unionByName(trip_bounds, allowMissingColumns=True), "events"),
        "moment",
    )
    # Polls have a null sign, so they sort before a trip end with the same timestamp.
    cumulative = with_running_aggregate(
        events, ["feed"], ["moment", "sign"], "so_far", F.sum, "polls"
    ).filter("sign IS NOT NULL")
    return (
        cumulative.groupBy("trip")
        .agg(expr("sum(sign * so_far) AS poll_count"))
        .select("trip.*", "poll_count")
    )
