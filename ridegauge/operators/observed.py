"""What really happened, estimated from the last prediction made before each arrival."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    percentile,
    struct,
    try_subtract,
    when,
)

from ridegauge.functions.clock import (
    SECONDS_PER_MINUTE,
    date_to_epoch_seconds,
    window_bounds,
)
from ridegauge.functions.moments import to_exact_decimal
from ridegauge.functions.text import parse_date
from ridegauge.operators.drift import ROUTE_WINDOW_KEY
from ridegauge.operators.headways import MAX_HEADWAY_SECONDS, MIN_HEADWAY_SECONDS
from ridegauge.operators.joins import LOW_SKEW_SALTS, lookup_join
from ridegauge.operators.ordering import ORDER_BLOCK_COLUMN, with_lag_columns
from ridegauge.operators.predictions import ARRIVAL_ORDER
from ridegauge.operators.staging import Timetable
from ridegauge.operators.timelines import collect_timeline, with_next_time_index
from ridegauge.operators.transfers import build_connections
from ridegauge.operators.visits import build_station_visits
from ridegauge.storage.scratch import materialize

# A last prediction that looked further ahead than this says that the trip left the feed, not that it arrived.
OBSERVATION_HORIZON_SECONDS = 120

# An arrival is on time from this early to this late.
EARLY_THRESHOLD_SECONDS = -60
LATE_THRESHOLD_SECONDS = 300

# Vehicles are bunched when their gap is below this share of the scheduled one.
BUNCHING_HEADWAY_RATIO = 0.25

# Lower ends of the look-ahead bands by which prediction errors are reported.
HORIZON_BANDS = (0, 120, 300, 600)

CALL_KEY = ("trip_id", "stop_id")


def arrival_timelines(stop_times: DataFrame) -> DataFrame:
    """Per trip and stop, the timeline of ``scheduled`` arrivals."""
    return (
        stop_times.groupBy(*CALL_KEY)
        .agg(collect_timeline("arrival_seconds").alias("scheduled"))
        .filter("size(scheduled) > 0")
    )


def scheduled_arrivals(stop_times: DataFrame, wanted: DataFrame) -> DataFrame:
    """The :func:`arrival_timelines` of the trips that appear in ``wanted``."""
    trips = wanted.select("trip_id").distinct()
    return arrival_timelines(
        lookup_join(
            stop_times, trips, ["trip_id"], ["stop_id"], "left_semi", LOW_SKEW_SALTS
        )
    )


def with_nearest_scheduled(rows: DataFrame, scheduled: DataFrame) -> DataFrame:
    """Add the ``scheduled_seconds`` of the trip and stop nearest to ``day_seconds``, the earlier on ties.

    Rows without either are left out.
    """
    met = lookup_join(
        rows.filter("day_seconds IS NOT NULL"),
        scheduled,
        CALL_KEY,
        ["day_seconds"],
        salts=LOW_SKEW_SALTS,
    )
    earlier = "get(scheduled, greatest(passed - 1, 0))"
    later = "get(scheduled, passed)"
    nearest = f"if(day_seconds > ({earlier} + {later}) / 2, {later}, {earlier}) AS scheduled_seconds"
    return with_next_time_index(met, "scheduled", "day_seconds").selectExpr(
        *rows.columns, nearest
    )


def filter_timed_predictions(predictions: DataFrame) -> DataFrame:
    """The predictions that have both an arrival time and a feed time."""
    return predictions.filter("arrival_time != 0 AND feed_timestamp != 0")


def with_service_day(predictions: DataFrame) -> DataFrame:
    """Add ``service_date`` and the arrival as ``day_seconds``; both are null without a valid date."""
    dated = predictions.withColumn("service_date", parse_date("start_date"))
    return dated.withColumn(
        "day_seconds",
        try_subtract("arrival_time", date_to_epoch_seconds(col("service_date"))),
    )


def with_delay(dated: DataFrame, scheduled: DataFrame) -> DataFrame:
    """Add to :func:`with_service_day` the ``delay_seconds`` against the nearest scheduled arrival."""
    matched = with_nearest_scheduled(dated, scheduled)
    return matched.withColumn(
        "delay_seconds", try_subtract("day_seconds", "scheduled_seconds")
    )


def aggregate_delay_sums(
    predictions: DataFrame,
    scheduled: DataFrame,
    minutes: int,
    late: int = LATE_THRESHOLD_SECONDS,
) -> DataFrame:
    """Delay against :func:`scheduled_arrivals` per route and window, in a form that :func:`delay_windows` pools."""
    delayed = with_delay(
        with_service_day(filter_timed_predictions(predictions)), scheduled
    )
    return (
        delayed.withColumns(window_bounds(col("feed_timestamp"), minutes))
        .groupBy(*ROUTE_WINDOW_KEY)
        .agg(
            count("*").alias("prediction_count"),
            F.sum(to_exact_decimal(col("delay_seconds"))).alias("delay_sum"),
            F.max("delay_seconds").alias("max_delay_seconds"),
            count_if(col("delay_seconds") > late).alias("late_count"),
        )
    )


def aggregate_delay_windows(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*ROUTE_WINDOW_KEY).agg(
        expr("sum(prediction_count) AS prediction_count"),
        expr("double(sum(delay_sum)) / sum(prediction_count) AS avg_delay_seconds"),
        expr("max(max_delay_seconds) AS max_delay_seconds"),
        expr("sum(late_count) AS late_count"),
    )


def observed_arrivals(predictions: DataFrame, stop_times: DataFrame) -> DataFrame:
    """One row per service date, trip and stop whose last prediction was made shortly before the arrival."""
    last_word = F.max(
        struct("feed_timestamp", *ARRIVAL_ORDER, "route_id", "arrival_time")
    )
    imminent = (
        filter_timed_predictions(predictions)
        .groupBy("start_date", *CALL_KEY)
        .agg(last_word.alias("last_word"))
        .select("start_date", *CALL_KEY, "last_word.*")
        .filter(
            try_subtract("arrival_time", "feed_timestamp")
            <= OBSERVATION_HORIZON_SECONDS
        )
    )
    arrived = materialize(with_service_day(imminent), "arrivals")
    return with_delay(arrived, scheduled_arrivals(stop_times, arrived)).selectExpr(
        "service_date",
        *CALL_KEY,
        "route_id",
        "feed_timestamp",
        "arrival_time - delay_seconds AS scheduled_time",
        "arrival_time AS observed_time",
        "delay_seconds",
    )


def punctuality(
    observed: DataFrame,
    early: int = EARLY_THRESHOLD_SECONDS,
    late: int = LATE_THRESHOLD_SECONDS,
) -> DataFrame:
    """On-time share and typical delay per route and service date.

    The exact median comes from a count per second of delay, not from the arrivals themselves.
    """
    delay = col("delay_seconds")
    arrivals = col("count")

    def arrivals_where(condition: Column) -> Column:
        return F.sum(when(condition, arrivals).otherwise(0))

    return (
        observed.groupBy("route_id", "service_date", delay)
        .count()
        .groupBy("route_id", "service_date")
        .agg(
            F.sum(arrivals).alias("arrival_count"),
            arrivals_where(delay < early).alias("early_count"),
            arrivals_where(delay > late).alias("late_count"),
            (arrivals_where(delay.between(early, late)) / F.sum(arrivals)).alias(
                "on_time_share"
            ),
            (F.sum(delay.cast("double") * arrivals) / F.sum(arrivals)).alias(
                "avg_delay_seconds"
            ),
            percentile(delay, 0.5, arrivals).alias("median_delay_seconds"),
        )
    )


def bunching(observed: DataFrame) -> DataFrame:
    """Per route, the observed and scheduled gaps between successive vehicles, and how many have bunched."""
    blocked = observed.withColumn(
        ORDER_BLOCK_COLUMN, floor(col("observed_time") / SECONDS_PER_MINUTE)
    )
    before = {"observed_before": "observed_time", "scheduled_before": "scheduled_time"}
    pairs = with_lag_columns(
        blocked,
        ["route_id", "stop_id", "service_date"],
        ["observed_time", "trip_id"],
        before,
    )
    observed_gap = col("observed_time") - col("observed_before")
    scheduled_gap = F.abs(col("scheduled_time") - col("scheduled_before"))
    return (
        pairs.filter(scheduled_gap.between(MIN_HEADWAY_SECONDS, MAX_HEADWAY_SECONDS))
        .groupBy("route_id")
        .agg(
            count("*").alias("pair_count"),
            count_if(observed_gap < BUNCHING_HEADWAY_RATIO * scheduled_gap).alias(
                "bunched_count"
            ),
            (avg(observed_gap) / SECONDS_PER_MINUTE).alias(
                "avg_observed_headway_minutes"
            ),
            (avg(scheduled_gap) / SECONDS_PER_MINUTE).alias(
                "avg_scheduled_headway_minutes"
            ),
        )
    )


def compute_segment_delays(observed: DataFrame) -> DataFrame:
    """Per route and pair of successive observed stops of a trip, the delay that vehicles pick up between them."""
    blocked = observed.withColumn(
        ORDER_BLOCK_COLUMN, floor(col("scheduled_time") / (10 * SECONDS_PER_MINUTE))
    )
    before = {
        "from_stop_id": "stop_id",
        "scheduled_before": "scheduled_time",
        "delay_before": "delay_seconds",
    }
    lost = try_subtract("delay_seconds", "delay_before")
    return (
        with_lag_columns(
            blocked, ["service_date", "trip_id"], ["scheduled_time", "stop_id"], before
        )
        .filter("from_stop_id IS NOT NULL")
        .groupBy("route_id", "from_stop_id", col("stop_id").alias("to_stop_id"))
        .agg(
            count("*").alias("run_count"),
            avg(col("scheduled_time") - col("scheduled_before")).alias(
                "avg_scheduled_seconds"
            ),
            avg(lost).alias("avg_lost_seconds"),
            F.max(lost).alias("max_lost_seconds"),
        )
    )


def prediction_errors(predictions: DataFrame, observed: DataFrame) -> DataFrame:
    """The predictions made before the last one for an observed arrival, with their ``error_seconds``.

    The error is positive if the vehicle came later than predicted. If ``observed`` is a stored table, its true
    size can spare the predictions a shuffle.
    """
    outcomes = observed.selectExpr(
        "replace(string(service_date), '-') AS start_date",
        *CALL_KEY,
        "feed_timestamp AS observed_at",
        "observed_time",
    )
    return (
        lookup_join(
            filter_timed_predictions(predictions),
            outcomes,
            ["start_date", *CALL_KEY],
            ARRIVAL_ORDER,
        )
        .filter("feed_timestamp < observed_at")
        .withColumn("error_seconds", try_subtract("observed_time", "arrival_time"))
        .drop("observed_at", "observed_time")
    )


def horizon_seconds() -> Column:
    """How far ahead a prediction looks."""
    return try_subtract("arrival_time", "feed_timestamp")


def aggregate_errors_by_horizon(errors: DataFrame) -> DataFrame:
    """Signed and absolute mean of :func:`prediction_errors` per route and look-ahead band."""
    reached = [when(horizon_seconds() >= band, band) for band in HORIZON_BANDS[1:]]
    band = greatest(lit(HORIZON_BANDS[0]), *reached)
    return errors.groupBy("route_id", band.alias("horizon_from_seconds")).agg(
        count("*").alias("prediction_count"),
        avg("error_seconds").alias("mean_error_seconds"),
        avg(F.abs("error_seconds")).alias("mean_abs_error_seconds"),
    )


def label_transfer_outcomes(staged: Timetable, observed: DataFrame) -> DataFrame:
    """Scheduled connections on the dates when both ends were observed, and whether they were ``missed``.

    The departing trip is taken to leave as late as it arrived. ``observed`` is read several times, so
    it should be a stored table. Each row stands for ``weight`` cases.
    """
    live_stops = observed.select("stop_id").distinct()
    watched = lookup_join(
        staged.stop_times, live_stops, ["stop_id"], ["trip_id"], "left_semi"
    )
    visits = materialize(
        build_station_visits(watched, staged.trips, staged.stops), "visits"
    )
    seen = lookup_join(
        visits,
        observed.select(*CALL_KEY).distinct(),
        CALL_KEY,
        ["arrival_seconds"],
        "left_semi",
        LOW_SKEW_SALTS,
    )

    def delays(end: str) -> DataFrame:
        renamed = (f"{name} AS {end}_{name}" for name in (*CALL_KEY, "delay_seconds"))
        return observed.selectExpr("service_date", *renamed)

    scheduled = build_connections(visits, staged.transfers, arriving=seen)
    arrived = lookup_join(
        scheduled, delays("from"), ["from_trip_id", "from_stop_id"], ["to_trip_id"]
    )
    both = lookup_join(
        arrived,
        delays("to"),
        ["service_date", "to_trip_id", "to_stop_id"],
        ["from_trip_id"],
    )
    return both.withColumn(
        "missed", expr("slack_seconds + to_delay_seconds - from_delay_seconds < 0")
    )


def count_missed_transfers(cases: DataFrame) -> DataFrame:
    """How many of the :func:`transfer_cases` were missed, per arriving route and scheduled risk band."""
    counted = cases.groupBy("route_id", "risk_percent").agg(
        expr("sum(weight) AS case_count"),
        expr("sum(if(missed, weight, 0)) AS missed_count"),
    )
    return counted.withColumn("missed_share", col("missed_count") / col("case_count"))
