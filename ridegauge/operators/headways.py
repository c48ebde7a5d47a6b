"""Scheduled headways and their variability."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, when

from ridegauge.functions.clock import SECONDS_PER_MINUTE
from ridegauge.functions.moments import sample_stddev, scaled_variance, square
from ridegauge.operators.timelines import collect_timeline
from ridegauge.operators.visits import join_trips

# Shorter gaps are treated as duplicate entries for one vehicle, longer ones as a break in service.
MIN_HEADWAY_SECONDS = 60
MAX_HEADWAY_SECONDS = 7200


def headway_gaps(
    timelines: DataFrame,
    min_seconds: int = MIN_HEADWAY_SECONDS,
    max_seconds: int = MAX_HEADWAY_SECONDS,
) -> DataFrame:
    """Return one row per ``gap``, in seconds, between consecutive ``arrivals``, keeping only gaps within the bounds."""
    arrival_pairs = "arrays_zip(arrivals, slice(arrivals, 2, size(arrivals)))"
    return (
        timelines.selectExpr(
            "* EXCEPT (arrivals)", f"inline({arrival_pairs}) AS (earlier, later)"
        )
        .selectExpr("*", "later - earlier AS gap")
        .filter(f"gap BETWEEN {min_seconds} AND {max_seconds}")
    )


def route_headways(timelines: DataFrame) -> DataFrame:
    """Compute the headway mean, sample standard deviation and coefficient of variation per route, across all its stops."""
    return _gap_statistics(headway_gaps(timelines), ["route_id"]).select(
        "route_id",
        "avg_headway_minutes",
        "headway_stddev_minutes",
        "headway_variability_ratio",
    )


def stop_direction_headways(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute headways per route, direction, service and stop, exposing variation that route averages hide."""
    trip_cols = ["route_id", "direction_id", "service_id"]
    keys = [*trip_cols, "stop_id"]
    visits = join_trips(stop_times, trips.select("trip_id", *trip_cols).distinct())
    timelines = visits.groupBy(keys).agg(
        collect_timeline("arrival_seconds").alias("arrivals")
    )
    return _gap_statistics(headway_gaps(timelines), keys).select(
        *keys,
        "gap_count",
        "avg_headway_minutes",
        "max_headway_minutes",
        "headway_variability_ratio",
    )


def _gap_statistics(gaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    count = F.count("*")
    total = F.sum("gap")
    sum_squares = F.sum(col("gap") * col("gap"))
    # Divide whole numbers only once to limit rounding error, so a ratio of exactly one half evaluates to 0.5.
    squared_ratio = (
        scaled_variance(count, total, sum_squares)
        * count
        / (square(total).cast("double") * (count - 1))
    )
    return gaps.groupBy(*keys).agg(
        count.alias("gap_count"),
        (total / count / SECONDS_PER_MINUTE).alias("avg_headway_minutes"),
        (F.max("gap") / SECONDS_PER_MINUTE).alias("max_headway_minutes"),
        (sample_stddev(count, total, sum_squares) / SECONDS_PER_MINUTE).alias(
            "headway_stddev_minutes"
        ),
        when(count > 1, sqrt(squared_ratio)).alias("headway_variability_ratio"),
    )
