"""Sessionization of the live feed into periods during which a trip is present.

A session is stored as one row per stop and route seen in it, rather than as a single row of sets.
This keeps distinct counts exact when a late-arriving prediction merges two sessions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from ridegauge.functions.clock import epoch_to_timestamp, floor_to
from ridegauge.operators.intervals import with_run_start
from ridegauge.operators.joins import lookup_join

# A trip with no predictions for longer than this has dropped out of the feed, which ends its session.
SESSION_GAP_SECONDS = 600

SESSION_SLOT_SCHEMA = "trip_id string, stop_id string, route_id string, span_start bigint, span_end bigint, predictions bigint"


def aggregate_session_slots(
    predictions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count predictions per trip, stop, route and time slot. Slots are too short to contain a session break."""
    return (
        predictions.filter("feed_timestamp != 0")
        .groupBy(
            "trip_id", "stop_id", "route_id", _time_slot("feed_timestamp", gap_seconds)
        )
        .agg(
            F.min("feed_timestamp").alias("span_start"),
            F.max("feed_timestamp").alias("span_end"),
            count("*").alias("predictions"),
        )
        .drop("slot")
    )


def compute_affected_ranges(
    predictions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return the range, ``reach_start`` to ``reach_end``, in which each trip's predictions can affect a session."""
    return (
        predictions.filter("feed_timestamp != 0")
        .groupBy("trip_id")
        .agg(
            expr(
                f"coalesce(try_subtract(min(feed_timestamp), {gap_seconds}), min(feed_timestamp)) AS reach_start"
            ),
            expr(
                f"coalesce(try_add(max(feed_timestamp), {gap_seconds}), max(feed_timestamp)) AS reach_end"
            ),
        )
    )


def filter_by_affected_ranges(
    session_rows: DataFrame, affected_ranges: DataFrame, inside: bool = True
) -> DataFrame:
    """Keep the rows of sessions that overlap their trip's range from :func:`compute_affected_ranges`.

    If ``inside`` is false, keep all other rows instead.
    """
    overlaps = expr("(span_end >= reach_start AND span_start <= reach_end) IS TRUE")
    return (
        lookup_join(session_rows, affected_ranges, ["trip_id"], ["stop_id"], "left")
        .filter(overlaps == inside)
        .select(session_rows.columns)
    )


def sessionize(df: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge new or previously sessionized rows into sessions, extending each row's span to its whole session."""
    slotted = df.select("*", _time_slot("span_end", gap_seconds))
    spans = slotted.groupBy("trip_id", "slot").agg(
        F.min("span_start").alias("span_start"), F.max("span_end").alias("span_end")
    )
    run_end = F.max("span_end").over(Window.partitionBy("trip_id", "run_start"))
    session_bounds = with_run_start(spans, ["trip_id"], gap_seconds).select(
        "trip_id", "slot", "run_start", run_end.alias("run_end")
    )
    return (
        lookup_join(
            slotted, session_bounds, ["trip_id", "slot"], ["stop_id", "route_id"]
        )
        .groupBy("trip_id", "stop_id", "route_id", "run_start", "run_end")
        .agg(F.sum("predictions").alias("predictions"))
        .withColumnsRenamed({"run_start": "span_start", "run_end": "span_end"})
    )


def aggregate_trip_sessions(session_rows: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`sessionize` to one row per session."""
    first_seen = epoch_to_timestamp(col("span_start"))
    last_seen = epoch_to_timestamp(col("span_end"))
    return session_rows.groupBy(
        "trip_id", first_seen.alias("first_seen"), last_seen.alias("last_seen")
    ).agg(
        F.sum("predictions").alias("prediction_count"),
        count_distinct("stop_id").alias("stop_count"),
        count_distinct("route_id").alias("route_count"),
    )


def _time_slot(time_col: str, gap_seconds: int) -> Column:
    return floor_to(col(time_col), gap_seconds + 1).alias("slot")
