"""Flatten nested feed snapshots into one row per predicted arrival."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, posexplode_outer

ARRIVAL_ORDER = ("message_id", "entity_no", "update_no")

# Delays as reported by the feed, for use as ``extra_exprs`` in :func:`flatten`.
REPORTED_DELAY_EXPRS = (
    "stop.arrival.delay AS arrival_delay",
    "stop.departure.delay AS departure_delay",
)


def feed_timestamp() -> Column:
    """Return the message header timestamp in epoch seconds, or 0 (the wire format default) if it is missing."""
    return coalesce("header.timestamp", lit(0))


def flatten(
    messages: DataFrame, extra_exprs: Sequence[str] = (), blank_row_if: str = "false"
) -> DataFrame:
    """Return one row per stop time update that has trip, route and stop ids and an arrival.

    Supports batch and streaming input. ``entity_no`` and ``update_no`` are 1-based positions in the message,
    counting skipped entries. Missing times default to 0. ``extra_exprs`` are additional SQL expressions over
    the message columns and the update, aliased as ``stop``. A message with no entities that matches the
    ``blank_row_if`` condition produces one row with null ids.
    """
    return (
        messages.withColumn("feed_timestamp", feed_timestamp())
        .select(
            "*",
            posexplode_outer("entity.trip_update").alias("entity_index", "trip_update"),
        )
        .filter(
            f"trip_update.trip.trip_id != '' AND trip_update.trip.route_id != '' OR {blank_row_if}"
        )
        .select("*", "trip_update.trip.*")
        .select(
            "*",
            posexplode_outer("trip_update.stop_time_update").alias(
                "update_index", "stop"
            ),
        )
        .filter(f"stop.stop_id != '' AND stop.arrival IS NOT NULL OR {blank_row_if}")
        .selectExpr(
            "message_id",
            "entity_index + 1 AS entity_no",
            "update_index + 1 AS update_no",
            "trip_id",
            "route_id",
            "stop.stop_id",
            "coalesce(stop.arrival.time, 0) AS arrival_time",
            "feed_timestamp",
            "start_date",
            *extra_exprs,
        )
    )
