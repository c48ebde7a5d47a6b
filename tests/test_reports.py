"""Tests for the timetable, live feed and serving reports against hand-computed results."""

import math
from datetime import date
from ridegauge.queries import live, serving, timetable
from tests.compare import assert_same_rows
from tests.samples import (
    utc_datetime,
    make_stop_time,
    entity,
    make_message,
    make_route_window,
    make_transfer_rule,
    make_stop,
    trip,
    write_tables,
)


def test_quality_report_counts_violations_per_feed(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        stop_times=[
            *(
                make_stop_time("t", "s", 100, 1, dwell=50),
                make_stop_time("t", "s", 120, 2),
                make_stop_time("t", "gone", 300, 2, dwell=-1),
            ),
            make_stop_time("ghost", "s", None, feed_id="g"),
        ],
        trips=[trip("t", ""), trip("idle", "A"), trip("idle", "A")],
        stops=[make_stop("s", "no station")],
        transfers=[make_transfer_rule("s", "s"), make_transfer_rule("s", "gone")],
    )
    single_violation_checks = "runs_backwards unknown_stop departs_before_arrival no_route unknown_parent unknown_transfer_stop".split()
    expected = [("f", check, 1) for check in single_violation_checks] + [
        ("f", "repeated_sequence", 2),
        ("f", "no_stop_times", 2),
    ]
    result_df = timetable.schedule_quality_report(spark, data_dir)
    assert_same_rows(
        result_df, [*expected, ("g", "unknown_trip", 1), ("g", "bad_time", 1)]
    )


def test_detects_out_of_order_stop_times_across_large_sequence_gaps(spark, tmp_path):
    times_by_sequence = {
        -70_000: 100,
        3: 500,
        65_536: 400,
        65_537: 450,
        900_000: None,
        2**31 - 2: 499,
        2**31 - 1: 500,
        None: 0,
    }
    stop_times = [
        make_stop_time("t", "s", seconds, sequence)
        for sequence, seconds in times_by_sequence.items()
    ]
    data_dir = write_tables(
        tmp_path, stop_times=stop_times, trips=[trip("t", "A")], stops=[make_stop("s")]
    )
    assert_same_rows(
        timetable.schedule_quality_report(spark, data_dir),
        [("f", "runs_backwards", 3), ("f", "bad_time", 1)],
    )


def test_id_collisions_require_same_id_type_in_different_feeds(spark, tmp_path):
    trips = [
        trip("t", "A"),
        trip("t", "A"),
        trip("u", "A", feed_id="e"),
        trip(None, "a"),
        trip(None, "s", feed_id="e"),
    ]
    data_dir = write_tables(
        tmp_path,
        trips=trips,
        stops=[make_stop("s"), make_stop("p"), make_stop("p", feed_id="g")],
    )
    expected = [("route", "A", 2, ["e", "f"], 3), ("stop", "p", 2, ["f", "g"], 2)]
    assert_same_rows(timetable.feed_id_collisions(spark, data_dir), expected)


def test_busiest_routes_break_ties_by_id_with_nulls_last(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        trips=[trip(None, route_id) for route_id in ("b", None, "B", "z", "z")],
    )
    assert timetable.dashboard_trips_per_route(spark, data_dir, routes=3).collect() == [
        ("z", 2),
        ("B", 1),
        ("b", 1),
    ]


def test_headways_are_computed_per_direction(spark, tmp_path):
    arrivals_by_direction = {"0": (0, 600, 630, 1830), "1": (300, 7500, 14_701)}
    trip_arrivals = [
        (f"{direction}-{seconds}", direction, seconds)
        for direction, times in arrivals_by_direction.items()
        for seconds in times
    ]
    data_dir = write_tables(
        tmp_path,
        trips=[
            trip(trip_id, "A", direction_id=direction)
            for trip_id, direction, _ in trip_arrivals
        ],
        stop_times=[
            make_stop_time(trip_id, "s", seconds)
            for trip_id, _, seconds in trip_arrivals
        ],
    )
    expected = [
        ("A", 0, None, "s", 2, 15.0, 20.0, math.sqrt(50) / 15),
        ("A", 1, None, "s", 1, 120.0, 120.0, None),
    ]
    assert_same_rows(timetable.stop_direction_headways(spark, data_dir), expected)


def test_hotspots_rank_route_pairs_by_tight_connections(spark, tmp_path):
    times_by_trip = {"A1": 0, "A2": 600, "B1": 500, "C1": 660}
    data_dir = write_tables(
        tmp_path,
        trips=[trip(trip_id, trip_id[0]) for trip_id in times_by_trip],
        stop_times=[
            make_stop_time(trip_id, "s", seconds)
            for trip_id, seconds in times_by_trip.items()
        ],
    )
    expected = [
        ("s", "A", "C", 2, 1, 0.5, 6.0, 1),
        ("s", "B", "A", 1, 1, 0.9, 100 / 60, 2),
        ("s", "B", "C", 1, 1, 0.9, 160 / 60, 3),
        ("s", "A", "B", 1, 0, 0.1, 500 / 60, 4),
    ]
    assert_same_rows(timetable.station_transfer_hotspots(spark, data_dir), expected)


def test_feed_health_counts_each_fault_type(spark, tmp_path):
    trip_entity = entity("t", "A", [])
    messages = [
        make_message(10, 8, trip_entity),
        make_message(20, 15, trip_entity),
        make_message(50, 8, trip_entity),
        make_message(55, 0),
    ]
    result_df = live.feed_health(
        spark,
        write_tables(
            tmp_path, feed_messages=[*messages, make_message(86400, None, trip_entity)]
        ),
    )
    first_day = ("f", date(1970, 1, 1), 4, 1, 1, 1, 1, 49 / 3, 30.0)
    assert_same_rows(
        result_df, [first_day, ("f", date(1970, 1, 2), 1, 0, 1, 0, 0, None, None)]
    )


def test_coverage_classifies_live_trips_as_matched_wrong_route_or_unknown(
    spark, tmp_path
):
    entities = [entity(trip_id, "A", [("s", 1)]) for trip_id in ("a", "a", "b", "new")]
    trips = [trip("a", "A"), trip("a", "B"), trip("b", "B"), trip("idle", "A")]
    data_dir = write_tables(
        tmp_path, trips=trips, feed_messages=[make_message(1, 1, *entities)]
    )
    assert_same_rows(
        live.live_schedule_coverage(spark, data_dir),
        [("A", 2, 3, 1, 1, 1), ("B", 2, 0, 0, 0, 0)],
    )


def test_reported_delay_is_valid_if_it_matches_any_scheduled_stop_time(spark, tmp_path):
    predictions = [
        ("s", 1030, 30),
        ("s", 2000, 1000),
        ("s", 1040, 0),
        ("s", 1000, None),
        ("unknown", 5, 5),
        ("s", None, 9),
    ]
    trip_entity = entity("t", "A", [prediction[:2] for prediction in predictions])
    for update, (*_, delay) in zip(
        trip_entity["trip_update"]["stop_time_update"], predictions
    ):
        update["arrival"]["delay"], update["departure"] = delay, {
            "delay": 0 if delay == 30 else None
        }
    data_dir = write_tables(
        tmp_path,
        stop_times=[make_stop_time("t", "s", 1000), make_stop_time("t", "s", 1990)],
        feed_messages=[make_message(1, 1, trip_entity)],
    )
    assert_same_rows(
        live.delay_field_validation(spark, data_dir), [("f", 6, 5, 1, 4, 3, 2)]
    )


def test_cleaned_drift_is_ordered_by_feed_timestamp_within_service_day(spark, tmp_path):
    predictions = [
        (10, 500, "19700101"),
        (50, 560, "19700101"),
        (30, 520, "19700101"),
        (50, 999, "19700101"),
    ]
    predictions += [
        (60, None, "19700101"),
        (None, 1, "19700101"),
        (70, 90_000, "19700102"),
    ]
    messages = [
        make_message(i, timestamp, entity("t", "A", [("s", time)], day))
        for i, (timestamp, time, day) in enumerate(predictions)
    ]
    result_df = live.cleaned_route_windows(
        spark, write_tables(tmp_path, feed_messages=messages)
    )
    assert_same_rows(
        result_df, [("A", utc_datetime(0), utc_datetime(120), 30.0, 10.0, 2, 1, 1)]
    )


def test_prediction_errors_are_bucketed_by_horizon(spark, tmp_path):
    predictions = [(300, 900), (800, 1040), (850, 970), (901, 1020), (950, 1000)]
    messages = [
        make_message(i, timestamp, entity("t", "A", [("s", time)]))
        for i, (timestamp, time) in enumerate(predictions)
    ]
    data_dir = write_tables(
        tmp_path, feed_messages=messages, stop_times=[make_stop_time("t", "s", 990)]
    )
    expected = [
        ("A", 600, 1, 100.0, 100.0),
        ("A", 120, 2, -5.0, 35.0),
        ("A", 0, 1, -20.0, 20.0),
    ]
    assert_same_rows(live.prediction_error_by_horizon(spark, data_dir), expected)


def test_reconciliation_reports_mismatches_between_stop_and_route_windows(
    spark, tmp_path
):
    stop_updates = [
        ("fine", "a", 1),
        ("fine", "a", 1),
        ("off", "a", 1),
        ("off", None, 2),
        ("orphan", "a", None),
    ]
    data_dir = write_tables(
        tmp_path,
        stored_stop_windows=[
            make_route_window(route_id, 0, 1.0, updates=count, stop_id=stop_id)
            for route_id, stop_id, count in stop_updates
        ],
        stored_route_windows=[
            make_route_window(route_id, 0, 1.0) for route_id in ("fine", "off", "bare")
        ],
    )
    columns = (
        "route_id",
        "problem",
        "stop_rows",
        "stop_updates",
        "route_stops",
        "route_updates",
    )
    expected = [
        ("off", "counts_differ", 2, 3, 1, 1),
        ("orphan", "no_route_row", 1, 0, None, None),
        ("bare", "no_stop_rows", None, None, 1, 1),
    ]
    assert_same_rows(
        serving.reconcile_stored_windows(spark, data_dir).select(*columns), expected
    )
