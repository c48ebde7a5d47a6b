"""Queries on the timetable: staging, route features, static scores and data quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, count, desc

from ridegauge.operators import frequency, headways, quality, transfers, visits
from ridegauge.plans import marts
from ridegauge.sources.tables import (
    read_raw_timetable,
    read_services,
    read_staged,
    read_table,
    read_timetable,
)
from ridegauge.storage.scratch import materialize
from ridegauge.storage.warehouse import ROUTE_EXPLANATIONS, Warehouse


def stage_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage typed stop times, with times as seconds and hours of the service day, stored by arrival hour.

    Returns one row per raw row. A service day extends past midnight, so ``25:03:09`` is hour 25. Unparseable
    numbers and times become null; ``quarantine_bad_numbers`` quarantines such rows instead.
    """
    return _stage_input_table(spark, data_dir, "stop_times")


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage trips, casting direction and accessibility codes to integers.

    Returns one row per raw row, including duplicates and null ids. Non-integer codes become null.
    """
    return _stage_input_table(spark, data_dir, "trips")


def stage_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage stops, casting coordinates and codes to numeric types.

    Returns one row per raw row, whether station, platform or street stop. Unparseable numbers, including those
    with decimal commas, become null. Ranges are not validated.
    """
    return _stage_input_table(spark, data_dir, "stops")


def stage_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage transfer rules, casting the transfer type and minimum time to numeric types.

    Returns one row per raw row; a pair of stops may have several rules. Unparseable numbers become null, and no
    defaults are applied.
    """
    return _stage_input_table(spark, data_dir, "transfers")


def quarantine_bad_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unparseable numbers and times quarantined by strict staging, by table, column and value.

    Default staging silently converts them to null. Here each raw row is either staged or written unchanged to a
    quarantine table, and the counts show what to report to the transit operator.
    """
    return marts.stage_with_quarantine(
        Warehouse.scratch(spark), read_raw_timetable(spark, data_dir)
    )


def route_hourly_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trip starts per route and hour of the service day, across all service days.

    A trip starts at its stop time with the lowest sequence number, and all ties are counted. Hours without a start
    are omitted, and hours after midnight are numbered from 24.
    """
    return frequency.hourly_frequency(*_read_stop_times_and_trips(spark, data_dir))


def route_frequency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, peak and minimum hourly trip starts per route.

    Only hours with service are included. The mean and minimum are inputs to the static score, since missing a
    vehicle on a frequent route costs a rider little time.
    """
    return frequency.frequency_summary(route_hourly_frequency(spark, data_dir))


def service_date_frequency(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2026, 5, 11),
    last: date = date(2026, 5, 17),
) -> DataFrame:
    """Count trip starts per route and clock hour on each service date in the calendar.

    Separates weekday and weekend service, which ``route_hourly_frequency`` combines. A trip counts once per service
    date from ``first`` to ``last``, and one that starts after 24:00 is assigned to the next day.
    """
    calendars = read_table(spark, data_dir, "calendars")
    return frequency.dated_frequency(
        *_read_stop_times_and_trips(spark, data_dir), calendars, first, last
    )


def route_headway_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each route's headways.

    Headways between consecutive arrivals are pooled across the route's stops, excluding those under a minute or
    over two hours. The coefficient of variation is an input to the static score; lower means more regular service.
    """
    return headways.route_headways(
        visits.route_stops(_load_route_visits(spark, data_dir))
    )


def stop_direction_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headway statistics per route, direction, service and stop.

    Route-level headways mix directions and service days, and can hide a poorly served stop. This query uses the
    same headway definition and also reports the maximum.
    """
    return headways.stop_direction_headways(
        *_read_stop_times_and_trips(spark, data_dir)
    )


def transfer_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every stop time with its route and station, stored by hour and station.

    Intended for ad hoc transfer lookups. A stop's station is its parent station, falling back to the stop itself.
    Inputs are not deduplicated, so a duplicate trip or stop also duplicates its stop times.
    """
    events = visits.transfer_events(_load_station_visits(spark, data_dir))
    return marts.publish_feature(Warehouse.scratch(spark), "transfer_events", events)


def transfer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each arrival's next connection to every other route and platform at its station, based on slack.

    A connection departs within 15 minutes. Its slack is the wait minus the minimum transfer time, which is 3
    minutes unless a rule overrides it. Risk ranges from 0.9 for negative slack to 0.1 for 5 minutes or more.
    Returns one row per connection and transfer rule that permits it.
    """
    connections = transfers.build_connections(*_load_visits_and_rules(spark, data_dir))
    return marts.publish_feature(
        Warehouse.scratch(spark), "transfer_risk", transfers.transfer_risk(connections)
    )


def station_transfer_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each station's route pairs by their number of connections with insufficient slack.

    Shows planners where moving a departure by a minute or two would help most. Returns one row per station,
    arriving route and departing route.
    """
    return transfers.rank_transfer_hotspots(
        transfers.build_connections(
            *_load_visits_and_rules(spark, data_dir), name_trips=False
        )
    )


def build_reliability_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every staged, feature and mart table, and return each route's features and static score.

    The score combines connectivity, mean and minimum frequency, transfer risk and headway regularity. It is meant
    for comparing routes and has no upper bound. A route without transfers or headways is scored using neutral
    defaults.
    """
    return marts.build_marts(
        Warehouse.scratch(spark), read_raw_timetable(spark, data_dir)
    )


def schedule_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each feed that violate each data quality rule the timetable models rely on.

    The rules cover unknown trips, stops and parent stations, trips without a route or stop times, unparseable
    times, duplicate sequence numbers and decreasing times. Returns one row per feed and violated rule.
    """
    return quality.count_rule_violations(read_timetable(spark, data_dir))


def feed_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find route, trip and stop ids that appear in more than one feed.

    The models merge equal ids, which is correct for a shared station but wrong for two towns that each have a
    route 1. Returns one row per id type and id, with the feeds that use it.
    """
    return quality.find_id_collisions(
        read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "stops")
    )


def dashboard_trips_per_route(
    spark: SparkSession, data_dir: str, routes: int = 50
) -> DataFrame:
    """Return the routes with the most scheduled trips, for a dashboard tile.

    Every row of the trips table is counted. Ties are broken by ascending route id.
    """
    trip_counts = (
        read_table(spark, data_dir, "trips")
        .groupBy("route_id")
        .agg(count("*").alias("trips"))
    )
    return trip_counts.orderBy(desc("trips"), asc_nulls_last("route_id")).limit(routes)


def _stage_input_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return marts.publish_staged(
        Warehouse.scratch(spark), read_table(spark, data_dir, table), table
    )


def _read_stop_times_and_trips(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_staged(spark, data_dir, "stop_times"), read_staged(
        spark, data_dir, "trips"
    )


def _load_route_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.route_visits(*_read_stop_times_and_trips(spark, data_dir))


def _load_station_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.build_station_visits(
        *_read_stop_times_and_trips(spark, data_dir),
        read_staged(spark, data_dir, "stops")
    )


def _load_visits_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    station_visits = _load_station_visits(spark, data_dir).drop("weight", "listings")
    return materialize(
        visits.sort_visits_by_arrival(station_visits), "visits"
    ), read_staged(spark, data_dir, "transfers")
