"""Queries and maintenance for the drift windows in the serving tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    covar_pop,
    desc_nulls_last,
    expr,
    greatest,
    isnull,
    lit,
    sqrt,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from ridegauge.functions.clock import SECONDS_PER_HOUR, MICROS_PER_SECOND, hour_start
from ridegauge.functions.scoring import (
    UNSTABLE_LABEL,
    UNSTABLE_RISK_THRESHOLD,
    live_risk,
)
from ridegauge.operators.drift import (
    DRIFT_STDDEV,
    MEAN_DRIFT,
    ROUTE_WINDOW_KEY,
    STOP_WINDOW_KEY,
)
from ridegauge.operators.intervals import with_run_start
from ridegauge.operators.ordering import with_order_blocks, with_running_aggregate

RETENTION_HOURS = 24


def window_risk() -> Column:
    return live_risk(col(MEAN_DRIFT), col(DRIFT_STDDEV))


def is_unstable() -> Column:
    return (
        (window_risk() > UNSTABLE_RISK_THRESHOLD)
        & (col("update_count") > 0)
        & (col("stop_count") > 0)
    )


def risk_and_warning_columns() -> list[Column]:
    return [
        window_risk().alias("risk"),
        when(is_unstable(), UNSTABLE_LABEL).alias("explanation"),
    ]


def get_latest_risk(route_windows: DataFrame) -> DataFrame:
    """Return each route's live risk and warning from its latest window, regardless of the window's age."""
    risk_struct = struct("window_end", "window_start", *risk_and_warning_columns())
    latest = route_windows.groupBy("route_id").agg(F.max(risk_struct).alias("newest"))
    return latest.select(
        "route_id", "newest.window_end", "newest.risk", "newest.explanation"
    )


def with_risk_as_of(
    df: DataFrame,
    time_col: str,
    route_windows: DataFrame,
    max_age_hours: int = RETENTION_HOURS,
) -> DataFrame:
    """Add ``window_end`` and ``risk`` from the route's latest window that ended at or before ``time_col``.

    Both are null if there is no such window or it is older than ``max_age_hours``. This as-of join unions rows
    and windows into one timeline per route, which avoids join fan-out. ``df`` is read several times.
    """
    risk_struct = struct("window_end", "window_start", window_risk().alias("risk"))
    windows = route_windows.select(
        "route_id", unix_micros("window_end").alias("at"), risk_struct.alias("reading")
    )
    timeline = df.withColumn("at", unix_micros(time_col)).unionByName(
        windows, allowMissingColumns=True
    )
    bucketed = with_order_blocks(timeline.withColumn("asks", isnull("reading")), "at")
    forward_filled = with_running_aggregate(
        bucketed, ["route_id"], ["at", "asks"], "known", F.max, "reading"
    ).filter("asks")
    fresh_window = when(
        col("at") - unix_micros("known.window_end")
        <= max_age_hours * SECONDS_PER_HOUR * MICROS_PER_SECOND,
        col("known"),
    )
    return forward_filled.select(
        *df.columns,
        fresh_window["window_end"].alias("window_end"),
        fresh_window["risk"].alias("risk")
    )


def find_instability_episodes(route_windows: DataFrame) -> DataFrame:
    """Merge contiguous unstable windows into episodes, first within each hour and then across hours."""

    def merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
        return (
            with_run_start(spans, keys)
            .groupBy(*keys, col("run_start").alias("span_start"))
            .agg(
                F.max("span_end").alias("span_end"),
                F.sum("window_count").alias("window_count"),
                F.max("peak_risk").alias("peak_risk"),
            )
        )

    unstable = route_windows.filter(is_unstable()).select(
        "route_id",
        hour_start(col("window_start")).alias("hour"),
        unix_micros("window_start").alias("span_start"),
        unix_micros("window_end").alias("span_end"),
        lit(1).alias("window_count"),
        window_risk().alias("peak_risk"),
    )
    return merge_spans(merge_spans(unstable, "route_id", "hour"), "route_id").select(
        "route_id",
        timestamp_micros("span_start").alias("episode_start"),
        timestamp_micros("span_end").alias("episode_end"),
        "window_count",
        "peak_risk",
    )


def aggregate_hourly_drift(route_windows: DataFrame) -> DataFrame:
    """Roll windows up to hourly drift per route, plus network-wide rows with a null ``route_id``."""
    weight = col("update_count")
    mean = col(MEAN_DRIFT)
    stddev = col(DRIFT_STDDEV)
    # Express weighted moments as co-moments, which Spark merges without the catastrophic cancellation of raw squares.
    mean_weight = avg(weight)
    pooled_mean = avg(mean) + covar_pop(weight, mean) / mean_weight
    between_variance = (
        covar_pop(weight * mean, mean) - pooled_mean * covar_pop(weight, mean)
    ) / mean_weight
    within_variance = (
        avg(stddev * stddev) + covar_pop(weight, stddev * stddev) / mean_weight
    )
    return (
        route_windows.filter((weight > 0) & mean.isNotNull() & stddev.isNotNull())
        .withColumn("hour_start", hour_start(col("window_start")))
        .groupingSets(
            [["route_id", "hour_start"], ["hour_start"]], "route_id", "hour_start"
        )
        .agg(
            pooled_mean.alias(MEAN_DRIFT),
            sqrt(greatest(within_variance + between_variance, lit(0.0))).alias(
                DRIFT_STDDEV
            ),
            F.sum(weight).alias("update_count"),
            count("*").alias("window_count"),
        )
    )


def deduplicate_stop_windows(stop_windows: DataFrame) -> DataFrame:
    """Keep the most recently ingested row for each stop window, with the original row count as ``copies``."""
    sort_key = struct(
        "ingestion_time", "update_count", "trip_count", MEAN_DRIFT, DRIFT_STDDEV
    )
    latest = stop_windows.groupBy(*STOP_WINDOW_KEY).agg(
        F.max(sort_key).alias("kept"), count("*").alias("copies")
    )
    return latest.select(*STOP_WINDOW_KEY, "kept.*", "copies").select(
        *stop_windows.columns, "copies"
    )


def find_window_mismatches(
    stop_windows: DataFrame, route_windows: DataFrame
) -> DataFrame:
    """Find windows whose stop totals do not reconcile with their route row, or that exist in only one table."""
    join_keys = list(ROUTE_WINDOW_KEY)
    stop_totals = (
        deduplicate_stop_windows(stop_windows.dropna(subset=join_keys))
        .groupBy(join_keys)
        .agg(
            expr("count(*) AS stop_rows"),
            expr("sum(coalesce(update_count, 0)) AS stop_updates"),
        )
    )
    route_totals = route_windows.selectExpr(
        *join_keys,
        "stop_count AS route_stops",
        "update_count AS route_updates",
        "true AS has_route_row"
    )
    mismatch_reason = (
        when(isnull("has_route_row"), "no_route_row")
        .when(isnull("stop_rows"), "no_stop_rows")
        .when(
            expr("NOT (stop_rows <=> route_stops AND stop_updates <=> route_updates)"),
            "counts_differ",
        )
    )
    return (
        stop_totals.join(route_totals, join_keys, "full")
        .select(
            *join_keys,
            mismatch_reason.alias("problem"),
            "stop_rows",
            "stop_updates",
            "route_stops",
            "route_updates"
        )
        .filter("problem IS NOT NULL")
    )


def compute_drift_time_series(
    stop_windows: DataFrame, num_points: int, newest: bool = False
) -> DataFrame:
    """Return the unweighted mean stop drift for each of the oldest or newest ``num_points`` window ends."""
    sort_order = (
        desc_nulls_last("window_end") if newest else asc_nulls_last("window_end")
    )
    return (
        stop_windows.groupBy("window_end")
        .agg(avg(MEAN_DRIFT).alias("drift"))
        .orderBy(sort_order)
        .limit(num_points)
    )
