"""Data quality checks for the assumptions made by the timetable models."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    sort_array,
    when,
)

from ridegauge.operators.joins import DEFAULT_SALTS, LOW_SKEW_SALTS, lookup_join
from ridegauge.operators.ordering import integer_order_block, with_running_aggregate
from ridegauge.operators.staging import Timetable
from ridegauge.session import estimate_partition_count
from ridegauge.storage.scratch import materialize

# Trips with more calls than this are sorted in blocks rather than in a single task.
LONG_TRIP_CALLS = 1 << 16


def count_rule_violations(staged: Timetable) -> DataFrame:
    """Count the rows that violate each rule, per feed. Ids are looked up across all feeds; nulls never match."""
    stop_times, trips, stops, transfers = staged
    row_count, one = col("count"), lit(1)

    calls_per_trip = stop_times.groupBy("feed_id", "trip_id").count()
    calls_per_stop = stop_times.groupBy("feed_id", "stop_id").count()
    flagged_trips = _with_found_flag(
        trips, "trip_id", calls_per_trip.select("trip_id"), "route_id", LOW_SKEW_SALTS
    )
    stop_ids = stops.select("stop_id")
    flagged_transfers = _with_found_flag(
        _with_found_flag(transfers, "from_stop_id", stop_ids, "to_stop_id"),
        "to_stop_id",
        stop_ids,
        "from_stop_id",
    )

    violations = [
        _count_call_order_violations(stop_times, calls_per_trip),
        _aggregate_violations(
            _with_found_flag(
                calls_per_trip,
                "trip_id",
                trips.select("trip_id"),
                "feed_id",
                LOW_SKEW_SALTS,
            ),
            unknown_trip=when(isnull("trip_id_found"), row_count),
        ),
        _aggregate_violations(
            _with_found_flag(calls_per_stop, "stop_id", stop_ids, "feed_id"),
            unknown_stop=when(isnull("stop_id_found"), row_count),
        ),
        _aggregate_violations(
            flagged_trips,
            no_route=when(expr("coalesce(route_id, '') = ''"), one),
            no_stop_times=when(isnull("trip_id_found"), one),
        ),
        _aggregate_violations(
            _with_found_flag(
                stops.filter("parent_station != ''"),
                "parent_station",
                stop_ids,
                "stop_id",
            ),
            unknown_parent=when(isnull("parent_station_found"), one),
        ),
        _aggregate_violations(
            flagged_transfers,
            unknown_transfer_stop=when(
                isnull("from_stop_id_found") | isnull("to_stop_id_found"), one
            ),
        ),
    ]
    return (
        reduce(DataFrame.unionByName, violations)
        .groupBy("feed_id", "rule")
        .agg(F.sum("rows").alias("violations"))
    )


def find_id_collisions(trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Find route, trip and stop ids that appear in multiple feeds and are therefore merged by the models."""
    id_occurrences = trips.selectExpr(
        "feed_id", "stack(2, 'route', route_id, 'trip', trip_id) AS (kind, id)"
    ).unionByName(stops.selectExpr("feed_id", "'stop' AS kind", "stop_id AS id"))
    return (
        id_occurrences.filter("id IS NOT NULL")
        .groupBy("kind", "id", "feed_id")
        .count()
        .groupBy("kind", "id")
        .agg(
            count("*").alias("feed_count"),
            sort_array(collect_list("feed_id")).alias("feed_ids"),
            F.sum("count").alias("row_count"),
        )
        .filter("feed_count > 1")
    )


def _count_call_order_violations(
    stop_times: DataFrame, calls_per_trip: DataFrame
) -> DataFrame:
    """Count time and sequence violations. Regular trips are checked in one pass over fixed-size partitions."""
    trip_key = ["feed_id", "trip_id"]
    long_trips = materialize(
        calls_per_trip.filter(col("count") > LONG_TRIP_CALLS), "long-trips"
    )
    joined = lookup_join(
        stop_times, long_trips, trip_key, ["stop_sequence", "arrival_seconds"], "left"
    )
    is_regular = expr(
        "count IS NULL AND feed_id IS NOT NULL AND trip_id IS NOT NULL AND stop_sequence IS NOT NULL"
    )
    trip_window = Window.partitionBy(*trip_key).orderBy("place")
    max_prior_departure = F.max("departure_seconds").over(
        trip_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    regular_calls = (
        joined.filter(is_regular)
        .repartition(estimate_partition_count(stop_times), *trip_key)
        .withColumn("place", col("stop_sequence").cast("long"))
        .withColumns(
            {
                "left_at": max_prior_departure,
                "ties": count("*").over(trip_window.rangeBetween(0, 0)),
            }
        )
    )
    violations = _aggregate_violations(
        regular_calls,
        bad_time=expr("arrival_seconds IS NULL OR departure_seconds IS NULL"),
        departs_before_arrival=expr("departure_seconds < arrival_seconds"),
        repeated_sequence=expr("ties > 1"),
        runs_backwards=expr("arrival_seconds < left_at"),
    )
    return violations.union(
        _count_violations_in_blocks(
            materialize(joined.filter(~is_regular).drop("count"), "other-calls")
        )
    )


def _count_violations_in_blocks(stop_times: DataFrame) -> DataFrame:
    """Count time and sequence violations for arbitrary calls, including long trips and null keys.

    Each trip is aggregated to one row per stop sequence and sorted in blocks.
    """
    sequence_key = ["feed_id", "trip_id", "stop_sequence"]
    has_sequence_key = "trip_id IS NOT NULL AND stop_sequence IS NOT NULL"
    sequence_stats = stop_times.groupBy(
        *sequence_key, integer_order_block("stop_sequence")
    ).agg(
        expr(
            "count_if(arrival_seconds IS NULL OR departure_seconds IS NULL) AS untimed"
        ),
        expr("count_if(departure_seconds < arrival_seconds) AS leaving_early"),
        expr(f"if({has_sequence_key} AND count(*) > 1, count(*), 0) AS repeated"),
        expr(f"if({has_sequence_key}, max(departure_seconds), NULL) AS last_departure"),
        expr("min(arrival_seconds) AS first_arrival"),
    )
    sequence_stats = with_running_aggregate(
        sequence_stats,
        ["feed_id", "trip_id"],
        ["stop_sequence"],
        "left_at",
        F.max,
        "last_departure",
    )
    invalid_sequences = sequence_stats.filter(
        "untimed + leaving_early + repeated > 0 OR first_arrival < left_at"
    )
    invalid_sequences = materialize(invalid_sequences, "faulty-calls")
    violations = _aggregate_violations(
        invalid_sequences,
        bad_time=col("untimed"),
        departs_before_arrival=col("leaving_early"),
        repeated_sequence=col("repeated"),
    )
    candidate_calls = lookup_join(
        stop_times,
        invalid_sequences.filter("first_arrival < left_at"),
        sequence_key,
        ["stop_id"],
        salts=LOW_SKEW_SALTS,
    )
    return violations.union(
        _aggregate_violations(
            candidate_calls, runs_backwards=expr("arrival_seconds < left_at")
        )
    )


def _with_found_flag(
    df: DataFrame,
    column: str,
    ids: DataFrame,
    salt_column: str,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Add ``<column>_found``: true if the column's value exists in ``ids``, otherwise null."""
    lookup_df = ids.toDF(column).distinct().withColumn(f"{column}_found", lit(True))
    return lookup_join(df, lookup_df, [column], [salt_column], "left", salts)


def _aggregate_violations(df: DataFrame, **counts_by_rule: Column) -> DataFrame:
    counts = df.select(
        "feed_id",
        *(
            row_count.cast("long").alias(rule)
            for rule, row_count in counts_by_rule.items()
        ),
    )
    return counts.unpivot("feed_id", list(counts_by_rule), "rule", "rows").filter(
        col("rows") > 0
    )
