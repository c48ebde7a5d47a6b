"""Graph queries on the timetable's transit network."""

from pyspark.sql import DataFrame, SparkSession

from ridegauge.network import centrality, complexes, reach, similarity
from ridegauge.operators.visits import build_station_visits
from ridegauge.sources.tables import (
    read_services,
    read_staged,
    read_table,
    read_timetable,
)
from ridegauge.storage.scratch import materialize


def transfer_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stop to a transfer complex: a connected component of parent-station and permitted-transfer edges.

    A large interchange is often listed as several stations. Edges are undirected, connectivity is transitive, and
    each complex is identified by its lowest stop id.
    """
    stops = read_staged(spark, data_dir, "stops")
    transfer_rules = read_staged(spark, data_dir, "transfers")
    return complexes.transfer_complexes(stops, transfer_rules)


def rides_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of rides from the busiest station to every other, since each transfer adds risk.

    Scheduled times are ignored, and walking between stations is not modeled. The ride count is null for
    unreachable stations.
    """
    return reach.fewest_rides(*_read_stop_times_and_stops(spark, data_dir))


def earliest_arrivals_from_hub(
    spark: SparkSession, data_dir: str, start: int = reach.MORNING_START_SECONDS
) -> DataFrame:
    """Compute the earliest scheduled arrival at every station when departing from the busiest station.

    ``start`` and the arrival times are seconds since the start of the service day. Each transfer takes three
    minutes, and the number of transfers is unlimited. Stations that are unreachable that day are omitted.
    """
    return reach.earliest_arrivals(*_read_stop_times_and_stops(spark, data_dir), start)


def station_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's PageRank centrality in the scheduled network.

    Edges connect consecutive stations and are weighted by trip count. Scores are accurate to 1%. Disruptions at a
    central station propagate the furthest.
    """
    return centrality.station_centrality(*_read_stop_times_and_stops(spark, data_dir))


def approx_similar_routes(
    spark: SparkSession, data_dir: str, least: float = similarity.MIN_SIMILARITY
) -> DataFrame:
    """Find pairs of routes that share enough stations to substitute for each other.

    Uses the Jaccard similarity of the routes' station sets. Every pair with a similarity of at least ``least`` is
    returned, with exact values.
    """
    timetable = read_timetable(spark, data_dir)
    return similarity.find_similar_routes(
        build_station_visits(timetable.stop_times, timetable.trips, timetable.stops),
        least,
    )


def _read_stop_times_and_stops(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_staged(spark, data_dir, "stop_times"), read_staged(
        spark, data_dir, "stops"
    )
