"""Service frequency metrics per route."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    expr,
    isnull,
    rank,
    spark_partition_id,
    struct,
    timestamp_seconds,
)

from ridegauge.functions.clock import SECONDS_PER_HOUR, floor_to, date_to_epoch_seconds
from ridegauge.operators.joins import lookup_join
from ridegauge.operators.service_days import date_range, regular_dates
from ridegauge.operators.visits import join_trips, trip_routes


def hourly_frequency(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Count trip starts per route and departure hour. Every stop time tied for a trip's lowest sequence is a start."""

    def filter_min_sequence(df: DataFrame, *keys: str) -> DataFrame:
        sequence_rank = rank().over(Window.partitionBy(*keys).orderBy("stop_sequence"))
        return df.withColumn("place", sequence_rank).filter("place = 1")

    # Filter within each partition first, so that only its earliest stop times per trip are passed on.
    valid_stop_times = stop_times.filter(
        "trip_id IS NOT NULL AND stop_sequence IS NOT NULL"
    )
    valid_stop_times = valid_stop_times.select(
        "trip_id", "stop_sequence", "departure_hour"
    )
    candidates = filter_min_sequence(
        valid_stop_times.withColumn("part", spark_partition_id()), "trip_id", "part"
    )
    trip_starts = filter_min_sequence(
        candidates.groupBy(*valid_stop_times.columns, "part").count(), "trip_id"
    )
    # There are few starts per trip and they are already sorted by trip, so a sort-merge join avoids reshuffling them.
    return (
        trip_starts.join(trip_routes(trips).hint("merge"), "trip_id")
        .groupBy("route_id", col("departure_hour").alias("hour_of_day"))
        .agg(expr("sum(count * weight) AS trips_per_hour"))
    )


def frequency_summary(hourly_counts: DataFrame) -> DataFrame:
    """Compute the mean, peak and minimum hourly trip starts per route, over the hours in which it runs."""
    return hourly_counts.groupBy("route_id").agg(
        avg("trips_per_hour").alias("avg_trips_per_hour"),
        F.max("trips_per_hour").alias("peak_trips_per_hour"),
        F.min("trips_per_hour").alias("min_trips_per_hour"),
    )


def dated_frequency(
    stop_times: DataFrame,
    trips: DataFrame,
    calendars: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Count trip starts per route and clock hour on calendar dates. A trip departs at most once per service date."""
    sort_key = struct(
        "stop_sequence",
        isnull("departure_seconds").alias("untimed"),
        "departure_seconds",
    )
    trip_starts = (
        stop_times.filter("trip_id IS NOT NULL AND stop_sequence IS NOT NULL")
        .groupBy("trip_id")
        .agg(F.min(sort_key)["departure_seconds"].alias("start_seconds"))
        .filter("start_seconds IS NOT NULL")
    )
    trip_services = (
        trips.filter("route_id IS NOT NULL")
        .select("trip_id", "route_id", "service_id")
        .distinct()
    )
    timed_trips = join_trips(trip_services, trip_starts, ["route_id", "service_id"])
    service_dates = regular_dates(
        calendars, date_range(calendars.sparkSession, start_date, end_date)
    ).distinct()
    departures = lookup_join(timed_trips, service_dates, ["service_id"], ["trip_id"])
    hour_start = floor_to(
        date_to_epoch_seconds(col("service_date")) + col("start_seconds"),
        SECONDS_PER_HOUR,
    )
    return departures.groupBy(
        "route_id", timestamp_seconds(hour_start).alias("hour_start")
    ).agg(count_distinct("trip_id").alias("trip_starts"))
