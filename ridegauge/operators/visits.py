"""Stop times joined to their route and station, the input to most timetable features.

Ids are not namespaced by feed, so a trip id may belong to several routes and a stop id to several stations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
)

from ridegauge.operators.joins import LOW_SKEW_SALTS, HASHED_ROW_BYTES, lookup_join
from ridegauge.operators.timelines import collect_timeline
from ridegauge.session import estimate_partition_count
from ridegauge.storage.scratch import materialize

CALL_COLUMNS = ("trip_id", "stop_id", "arrival_seconds", "departure_seconds")
# A platform with more stop times than this is split across several partitions.
CALLS_PER_PARTITION = 1 << 16


def resolve_station_id() -> Column:
    """Return a stop's parent station, or its own id if it has none."""
    return expr("if(parent_station != '', parent_station, stop_id)")


def join_trips(
    stop_times: DataFrame, trips: DataFrame, salt_columns: Sequence[str] = ("stop_id",)
) -> DataFrame:
    return lookup_join(
        stop_times,
        trips,
        ["trip_id"],
        salt_columns,
        salts=LOW_SKEW_SALTS,
        row_bytes=HASHED_ROW_BYTES,
    )


def trip_routes(trips: DataFrame) -> DataFrame:
    """Return one row per trip and route, with the source row count as ``weight``."""
    if "trip_no" in trips.columns:
        return trips.select("trip_id", "route_id", "weight")
    return (
        trips.filter("trip_id IS NOT NULL")
        .groupBy("trip_id", "route_id")
        .agg(count("*").alias("weight"))
    )


def materialize_numbered_trips(trips: DataFrame) -> DataFrame:
    """Materialize :func:`trip_routes` with a surrogate key ``trip_no`` per trip id, for use in place of ``trips``.

    Trip ids compress poorly once stop times are shuffled by stop, and an integer key identifies trips just as well.
    """
    numbered = _with_ambiguous_flag(trip_routes(trips)).withColumn(
        "trip_no", monotonically_increasing_id()
    )
    return materialize(
        numbered.withColumn(
            "trip_no", expr("min(trip_no) OVER (PARTITION BY trip_id)")
        ),
        "trip-routes",
    )


def route_visits(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Return one row per stop time and route of its trip.

    Duplicate trips rows increase ``weight`` instead of fanning out the join. ``ambiguous`` flags stop times that
    appear under more than one route. With :func:`materialize_numbered_trips`, ``trip_id`` holds the surrogate key.
    """
    if "trip_no" in trips.columns:
        joined = join_trips(stop_times, trips).withColumn("trip_id", col("trip_no"))
    else:
        joined = join_trips(stop_times, _with_ambiguous_flag(trip_routes(trips)))
    return joined.select(*CALL_COLUMNS, "route_id", "weight", "ambiguous")


def build_station_visits(
    stop_times: DataFrame, trips: DataFrame, stops: DataFrame
) -> DataFrame:
    """Return :func:`route_visits` with one row for each station of the stop.

    A visit to a stop with several stations is also ``ambiguous`` and has a nonzero weight only at the first
    station, so the result can be used in place of the route visits. ``listings`` is the number of trips rows
    times the number of stops rows that map the stop time to this route and station.
    """
    visits = route_visits(stop_times, trips)
    return _select_station_visits(
        lookup_join(
            visits, _build_station_lookup(stops), ["stop_id"], ["trip_id"], "left"
        )
    )


def build_platform_visits(
    stop_times: DataFrame, trips: DataFrame, stops: DataFrame
) -> DataFrame:
    """Return the rows of :func:`sort_visits_by_arrival` by platform, route and arrival, using one shuffle fewer.

    The shuffle that co-locates a platform's stop times also serves the station join, regardless of the number of
    stops. Skewed platforms are salted by arrival time into as many buckets as their row count requires.
    """
    salt_count = expr(f"ceil(count(*) / {CALLS_PER_PARTITION}) AS parts")
    skewed_platforms = materialize(
        stop_times.groupBy(_platform_key()).agg(salt_count).filter("parts > 1"),
        "busy-stops",
    )
    join_key = ["stop_id", "part"]
    num_partitions = estimate_partition_count(stop_times)

    def repartition_with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_counts = lookup_join(
            df.select("*", _platform_key()),
            skewed_platforms,
            ["platform"],
            df.columns,
            "left",
        )
        return (
            with_counts.fillna({"parts": 1})
            .selectExpr(*df.columns, f"{salt_expr} AS part")
            .repartition(num_partitions, *join_key)
        )

    visit_salt = "pmod(nvl2(arrival_seconds, xxhash64(arrival_seconds), xxhash64(trip_id)), parts)"
    stations = repartition_with_salt(
        _build_station_lookup(stops), "explode(sequence(0L, parts - 1))"
    ).hint("shuffle_hash")
    # Delta-encode departures against arrivals for the shuffle: dwell times barely vary, so they compress well.
    delta_encoded = stop_times.withColumn(
        "departure_seconds", expr("departure_seconds - coalesce(arrival_seconds, 0)")
    )
    joined = (
        repartition_with_salt(route_visits(delta_encoded, trips), visit_salt)
        .join(stations, join_key, "left")
        .withColumn(
            "departure_seconds",
            expr("departure_seconds + coalesce(arrival_seconds, 0)"),
        )
    )
    arrival_key = [*join_key, "route_id", "station_id", "arrival_seconds", "trip_id"]
    return _with_repeated_flag(
        _select_station_visits(joined, "part"), arrival_key
    ).drop("part")


def sort_visits_by_arrival(visits: DataFrame) -> DataFrame:
    """Sort station visits by route, platform and arrival, flagging duplicates of a trip's arrival as ``repeated``.

    Storing visits in this order co-locates the rows of each timeline. Tasks can then partially aggregate them
    before any later shuffle, and deduplicating arrivals needs no shuffle.
    """
    arrival_key = ["route_id", "station_id", "stop_id", "arrival_seconds", "trip_id"]
    return _with_repeated_flag(
        visits.repartitionByRange(estimate_partition_count(visits), *arrival_key),
        arrival_key,
    )


def route_stops(visits: DataFrame) -> DataFrame:
    """Aggregate the ``visit_count`` and the timeline of ``arrivals`` per route and stop."""
    return visits.groupBy("route_id", "stop_id").agg(
        F.sum("weight").alias("visit_count"),
        collect_timeline("arrival_seconds").alias("arrivals"),
    )


def transfer_events(visits: DataFrame) -> DataFrame:
    """Explode :func:`build_station_visits` to one row per stop time, matching trips row and matching stops row."""
    exploded = visits.withColumn("listing", explode(sequence(lit(1), "listings")))
    return exploded.select(
        "route_id",
        "trip_id",
        "stop_id",
        "station_id",
        "arrival_seconds",
        "departure_seconds",
    )


def _with_ambiguous_flag(routes: DataFrame) -> DataFrame:
    return routes.selectExpr(
        "*", "count(*) OVER (PARTITION BY trip_id) > 1 AS ambiguous"
    )


def _build_station_lookup(stops: DataFrame) -> DataFrame:
    """Map stops to stations. Stops listed once as their own station are omitted and treated like unlisted stops."""
    return (
        stops.filter("stop_id IS NOT NULL")
        .groupBy("stop_id", resolve_station_id().alias("station_id"))
        .agg(count("*").alias("stop_rows"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY stop_id ORDER BY station_id) AS station_no",
            "count(*) OVER (PARTITION BY stop_id) AS station_count",
        )
        .filter("station_id != stop_id OR stop_rows > 1 OR station_count > 1")
    )


def _select_station_visits(joined: DataFrame, *extra_columns: str) -> DataFrame:
    return joined.selectExpr(
        *CALL_COLUMNS,
        "route_id",
        "coalesce(station_id, stop_id) AS station_id",
        "if(station_no > 1, 0, weight) AS weight",
        "weight * coalesce(stop_rows, 1) AS listings",
        "ambiguous OR coalesce(station_count, 1) > 1 AS ambiguous",
        *extra_columns,
    )


def _with_repeated_flag(visits: DataFrame, arrival: Sequence[str]) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*arrival).orderBy("departure_seconds")
    )
    return visits.withColumn("repeated", row_number > 1)


def _platform_key() -> Column:
    """Return a non-null platform key, so stop times with a null ``stop_id`` can also be counted and joined."""
    return expr("coalesce(stop_id, '') AS platform")
