"""Tests for timetable features on inputs small enough to verify by hand."""

import random

import pytest
from ridegauge.operators.visits import build_station_visits
from ridegauge.plans.marts import build_marts
from ridegauge.queries import timetable
from ridegauge.queries.definitions import build_definition_sql
from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import (
    make_stop_time,
    make_transfer_rule,
    make_stop,
    trip,
    write_tables,
)


def test_all_stop_times_tied_for_lowest_sequence_count_as_trip_starts(spark, tmp_path):
    stop_times = [
        make_stop_time("t", "s", 7 * 3600, 9),
        make_stop_time("t", "s", 25 * 3600, 9),
        make_stop_time("t", "s", 0, 10),
        make_stop_time("t", "s", 0, None),
    ]
    trips = [trip("t", "A"), trip("t", "A"), trip("u", "A")]
    data_dir = write_tables(
        tmp_path, stop_times=[*stop_times, make_stop_time("u", "s", None)], trips=trips
    )
    assert_same_rows(
        timetable.route_hourly_frequency(spark, data_dir),
        [("A", 7, 2), ("A", 25, 2), ("A", None, 1)],
    )
    assert_same_rows(
        timetable.route_frequency_summary(spark, data_dir), [("A", 5 / 3, 2, 1)]
    )


def test_headways_include_only_gaps_from_one_minute_to_two_hours(spark, tmp_path):
    stop_times = [
        make_stop_time("a", "s", time) for time in (0, 59, 119, 119, 7319, 14520)
    ] + [make_stop_time("b", "s", 0), make_stop_time("b", "s", 600)]
    data_dir = write_tables(
        tmp_path, stop_times=stop_times, trips=[trip("a", "A"), trip("b", "B")]
    )
    stddev = 119 / 2**0.5
    expected = [("A", 60.5, stddev, stddev / 60.5), ("B", 10.0, None, None)]
    assert_same_rows(timetable.route_headway_stability(spark, data_dir), expected)


def test_transfer_risk_is_bucketed_by_whole_seconds_of_slack(spark, tmp_path):
    risk_by_wait = {
        0: None,
        1: 0.9,
        179: 0.9,
        180: 0.7,
        299: 0.7,
        300: 0.4,
        479: 0.4,
        480: 0.1,
        900: 0.1,
        901: None,
    }
    stop_times = [make_stop_time("in", "s", 35_900)] + [
        make_stop_time(f"{wait}", "s", 35_900 + wait) for wait in risk_by_wait
    ]
    trips = [trip("in", "A")] + [trip(f"{wait}", f"{wait}") for wait in risk_by_wait]
    result_df = timetable.transfer_risk(
        spark, write_tables(tmp_path, stop_times=stop_times, trips=trips)
    )
    expected = [(f"{wait}", risk) for wait, risk in risk_by_wait.items() if risk]
    assert_same_rows(
        result_df.filter("route_id = 'A'").select("to_route_id", "risk_score"), expected
    )


def test_transfer_risk_returns_one_row_per_allowed_transfer_rule(spark, tmp_path):
    departures = [
        make_stop_time("b2", "q", 122),
        make_stop_time("b1", "q", 122),
        make_stop_time("b0", "q", 200),
        make_stop_time("b0", "r", 9),
    ]
    data_dir = write_tables(
        tmp_path,
        stop_times=[make_stop_time("in", "p", 0), *departures],
        trips=[trip("in", "A"), trip("b0", "B"), trip("b1", "B"), trip("b2", "B")],
        stops=[make_stop(stop_id, "station") for stop_id in "pqr"],
        transfers=[
            make_transfer_rule("p", "q", 2, 2),
            make_transfer_rule("p", "q", 2, 2),
            make_transfer_rule("p", "q"),
            make_transfer_rule("p", "q", 3),
            make_transfer_rule("p", "r", 3),
        ],
    )
    result_df = timetable.transfer_risk(spark, data_dir).select(
        "to_trip_id", "required_minutes", "risk_score"
    )
    assert_same_rows(
        result_df, [("b1", 2 / 60, 0.4), ("b1", 2 / 60, 0.4), ("b1", 3.0, 0.9)]
    )


def make_edge_case_timetable() -> dict[str, list[dict]]:
    """Generate two feeds with overlapping IDs, trips on multiple routes, stops in multiple stations and a hot stop."""
    rng = random.Random(3)
    choice = rng.choice
    trip_ids = [None, *(f"t{n}" for n in range(40))]
    stop_ids = [None, "", *["hub"] * 5, *"abcdef"]

    def generate_rows(count, make_row):
        return [
            make_row() | {"feed_id": rng.choice(["x", "y:%"])} for _ in range(count)
        ]

    def make_random_stop_time():
        time = choice([None] + [rng.randrange(5400, 16_000, 30)] * 30)
        return make_stop_time(
            choice(trip_ids),
            choice(stop_ids),
            time,
            choice([None, 1, 2, 3]),
            choice([0, 30]),
        )

    return {
        "stop_times": generate_rows(900, make_random_stop_time),
        "trips": generate_rows(
            70, lambda: trip(choice(trip_ids), choice([None, *"ABCD"]))
        ),
        "stops": generate_rows(
            14, lambda: make_stop(choice(stop_ids), choice([None, "", "P", "Q"]))
        ),
        "transfers": generate_rows(
            40,
            lambda: make_transfer_rule(
                choice(stop_ids),
                choice(stop_ids),
                choice([None, 2, 3]),
                choice([None, 0, 240]),
            ),
        ),
    }


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("query", [timetable.schedule_quality_report])
def test_queries_match_sql_with_broadcast_joins_disabled(spark, tmp_path, query):
    assert_matches_sql(
        query, spark, write_tables(tmp_path, **make_edge_case_timetable())
    )
