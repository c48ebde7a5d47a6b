"""Reachability from the busiest station: minimum number of rides and earliest arrival times.

Each iteration adds one ride from the stations improved in the previous iteration, as in RAPTOR (Delling,
Pajor and Werneck, 2012). Rides are computed per trip, as a boarding followed by an alighting, so a trip's
station pairs are never materialized or shuffled.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, expr, lit, struct

from ridegauge.network.calls import (
    TRIP,
    busiest_station,
    placed_calls,
    stopping_patterns,
    with_station,
)
from ridegauge.operators.joins import LOW_SKEW_SALTS, fits_broadcast, lookup_join
from ridegauge.operators.ordering import integer_order_block
from ridegauge.operators.transfers import DEFAULT_TRANSFER_SECONDS
from ridegauge.storage.scratch import materialize, materialized, iterate_until_converged

MORNING_START_SECONDS = 7 * 3600
CAN_ALIGHT = "stop_sequence > boarded_at AND arrival_seconds >= left_at"
# Trips with up to this many calls are packed into one row and processed without a shuffle.
SHORT_TRIP_MAX_CALLS = 256


def fewest_rides(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Return the minimum number of ``rides`` to every station with a call, or null if it is unreachable."""
    calls = materialize(stopping_patterns(stop_times, stops), "patterns")

    def expand_frontier(reached: DataFrame) -> DataFrame:
        boardings = (
            lookup_join(calls, reached.filter("improved"), ["station_id"], TRIP)
            .groupBy(*TRIP)
            .agg(
                F.min("stop_sequence").alias("boarded_at"), F.min("cost").alias("cost")
            )
        )
        boarded_trip_calls = lookup_join(
            calls, boardings, TRIP, ["station_id"], salts=LOW_SKEW_SALTS
        )
        return boarded_trip_calls.filter("stop_sequence > boarded_at").selectExpr(
            "station_id", "cost + 1 AS cost"
        )

    reached = _relax_until_converged(
        busiest_station(calls, "sum(trip_count)").withColumn("cost", lit(0)),
        expand_frontier,
    )
    return (
        calls.select("station_id")
        .distinct()
        .join(reached, "station_id", "left")
        .withColumnRenamed("cost", "rides")
    )


def earliest_arrivals(
    stop_times: DataFrame,
    stops: DataFrame,
    start_seconds: int = MORNING_START_SECONDS,
    transfer_seconds: int = DEFAULT_TRANSFER_SECONDS,
) -> DataFrame:
    """Return the earliest ``arrival_seconds`` at every station reachable when departing at ``start_seconds``."""
    timed_calls = with_station(placed_calls(stop_times), stops).select(
        *TRIP, "stop_sequence", "station_id", "arrival_seconds", "departure_seconds"
    )
    # A station's cost is its earliest boarding time, so each ride includes the transfer time.
    with materialized(timed_calls, "calls") as calls:
        upcoming_calls = calls.filter(
            f"arrival_seconds >= {start_seconds} OR departure_seconds >= {start_seconds}"
        ).dropna(subset=TRIP)
        long_trips = (
            upcoming_calls.groupBy(*TRIP)
            .count()
            .filter(col("count") > SHORT_TRIP_MAX_CALLS)
        )
        flagged_calls = lookup_join(
            upcoming_calls,
            materialize(long_trips, "long-trips"),
            TRIP,
            ["station_id"],
            "left",
        )
        call_struct = struct(
            "stop_sequence", "station_id", "arrival_seconds", "departure_seconds"
        )
        packed_trips = (
            flagged_calls.filter("count IS NULL")
            .groupBy(*TRIP)
            .agg(collect_list(call_struct).alias("calls"))
        )
        with (
            materialized(packed_trips.select("calls"), "short-trips") as short_trips,
            materialized(
                flagged_calls.filter("count IS NOT NULL").drop("count"), "long-calls"
            ) as long_trip_calls,
        ):
            has_long_trips = not long_trip_calls.isEmpty()

            def expand_frontier(reached: DataFrame) -> DataFrame:
                improved = materialize(
                    reached.filter("improved").drop("improved"), "improved"
                )
                if not fits_broadcast(improved):
                    arrivals = _ride_by_joins(upcoming_calls, improved)
                elif has_long_trips:
                    arrivals = _relax_trips_with_broadcast(short_trips, improved).union(
                        _ride_by_joins(long_trip_calls, improved)
                    )
                else:
                    arrivals = _relax_trips_with_broadcast(short_trips, improved)
                return arrivals.selectExpr(
                    "station_id", f"arrival_seconds + {transfer_seconds} AS cost"
                )

            boarding_times = _relax_until_converged(
                busiest_station(calls).withColumn(
                    "cost", lit(start_seconds).cast("long")
                ),
                expand_frontier,
            )
    return boarding_times.selectExpr(
        "station_id",
        f"greatest(cost - {transfer_seconds}, {start_seconds}) AS arrival_seconds",
    )


def _relax_trips_with_broadcast(trips: DataFrame, improved: DataFrame) -> DataFrame:
    """Return the arrivals one ride from the ``improved`` stations, which must be few enough to broadcast.

    Each row of ``trips`` holds the ``calls`` of a whole trip.
    """
    return (
        trips.selectExpr("calls", "inline(calls)")
        .join(broadcast(improved), "station_id")
        .filter("departure_seconds >= cost")
        .selectExpr(
            "stop_sequence AS boarded_at",
            "departure_seconds AS left_at",
            "inline(calls)",
        )
        .filter(CAN_ALIGHT)
        .select("station_id", "arrival_seconds")
    )


def _ride_by_joins(calls: DataFrame, improved: DataFrame) -> DataFrame:
    """Return the arrivals one ride from the ``improved`` stations.

    Handles any number of stations and trips of any length, at the cost of shuffling their calls.
    """
    # This window only prunes redundant boardings, so it can be limited to one block of a very long trip.
    block_window = Window.partitionBy(*TRIP, integer_order_block("boarded_at")).orderBy(
        "boarded_at"
    )
    preceding_stops = block_window.rowsBetween(Window.unboundedPreceding, -1)
    # If a trip's times are not monotonic, boarding at a later stop can give an earlier departure.
    boardings = (
        lookup_join(calls, improved, ["station_id"], TRIP)
        .filter("departure_seconds >= cost")
        .groupBy(*TRIP, col("stop_sequence").alias("boarded_at"))
        .agg(F.min("departure_seconds").alias("left_at"))
        .withColumn("left_before", F.min("left_at").over(preceding_stops))
        .filter("left_before IS NULL OR left_at < left_before")
        .drop("left_before")
    )
    # Materialize the boardings to get accurate size statistics; if they are small, the calls are not shuffled.
    return (
        lookup_join(
            calls,
            materialize(boardings, "boarded"),
            TRIP,
            ["station_id"],
            salts=LOW_SKEW_SALTS,
        )
        .filter(CAN_ALIGHT)
        .select("station_id", "arrival_seconds")
    )


def _relax_until_converged(
    origin: DataFrame, expand_frontier: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Relax each station's ``cost`` with the candidates from ``expand_frontier`` until no cost improves."""

    def relax(reached: DataFrame) -> DataFrame:
        return (
            reached.selectExpr("station_id", "cost", "cost AS cost_before")
            .unionByName(expand_frontier(reached), allowMissingColumns=True)
            .groupBy("station_id")
            .agg(
                F.min("cost").alias("cost"),
                expr("NOT min(cost) <=> min(cost_before) AS improved"),
            )
        )

    initial_state = origin.withColumn("improved", lit(True))
    return iterate_until_converged(
        initial_state,
        relax,
        lambda reached: reached.filter("improved").isEmpty(),
        "reached",
    ).drop("improved")
