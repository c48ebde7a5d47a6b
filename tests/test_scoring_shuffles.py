"""Tests that scoring minimizes shuffled and stored data without changing the scores."""

import re

import pytest

from ridegauge.operators import transfers, visits
from ridegauge.queries.definitions import build_definition_sql
from ridegauge.sources.tables import read_timetable
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import make_stop_time, trip, write_tables
from tests.test_route_features import make_edge_case_timetable

pytestmark = pytest.mark.usefixtures("no_broadcasts")


@pytest.fixture
def data(tmp_path) -> str:
    tables = make_edge_case_timetable()
    return write_tables(
        tmp_path,
        **tables | {"stop_times": tables["stop_times"] + tables["stop_times"][::3]},
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_trip_id_maps_to_unique_surrogate_key(spark, tmp_path):
    trips = [trip(f"{i % 50}", "AB"[i % 3 % 2]) for i in range(120)] + [trip(None, "A")]
    numbered_df = visits.materialize_numbered_trips(
        read_timetable(spark, write_tables(tmp_path, trips=trips)).trips
    )
    trip_ids, trip_numbers = zip(
        *set(collect_sorted_rows(numbered_df.select("trip_id", "trip_no")))
    )
    assert len(trip_ids) == len(set(trip_ids)) == len(set(trip_numbers)) == 50


def test_timelines_store_departures_as_smallint_offsets(spark, tmp_path):
    stop_times = [
        make_stop_time("t", "s", seconds) for seconds in (93_600, 93_700, 100_000)
    ]
    *staged_dfs, _ = read_timetable(
        spark, write_tables(tmp_path, stop_times=stop_times, trips=[trip("t", "A")])
    )
    result_df = transfers.build_departure_timelines(
        visits.build_station_visits(*staged_dfs), 900, name_trips=False
    )
    assert dict(result_df.dtypes)["times"] == "array<smallint>"
    assert {row.period: row.times for row in result_df.collect()} == {
        12: [7200, 7300],
        13: [100, 6400],
    }


@pytest.mark.parametrize("max_wait", [25_567, 25_568, 50_000])
def test_finds_max_wait_connection_from_last_second_of_period(
    spark, tmp_path, max_wait
):
    stop_times = [
        make_stop_time("a", "s", 93_599),
        make_stop_time("b", "s", 93_599 + max_wait),
    ]
    data_dir = write_tables(
        tmp_path, stop_times=stop_times, trips=[trip("a", "A"), trip("b", "B")]
    )
    *staged_dfs, rules_df = read_timetable(spark, data_dir)
    result_df = transfers.build_connections(
        visits.build_station_visits(*staged_dfs), rules_df, max_wait
    )
    assert_same_rows(
        result_df.select("route_id", "to_trip_id", "wait_seconds"),
        [("A", "b", max_wait)],
    )


def test_departures_are_encoded_as_dwell_times_for_shuffle_and_restored(
    spark, tmp_path, monkeypatch
):
    captured_dfs = []
    original_route_visits = visits.route_visits

    def capture_departures(stop_times, trips):
        captured_dfs.append(stop_times.select("departure_seconds"))
        return original_route_visits(stop_times, trips)

    monkeypatch.setattr(visits, "route_visits", capture_departures)
    times = [
        ("1:00:00", "1:00:30"),
        ("2:00:00", "1:59:00"),
        (None, "3:00:00"),
        ("4:00:00", None),
        (None, None),
    ]
    stop_time_rows = [
        make_stop_time("t", "s", 0)
        | {"arrival_time": arrival, "departure_time": departure}
        for arrival, departure in times
    ]
    *staged_dfs, _ = read_timetable(
        spark, write_tables(tmp_path, stop_times=stop_time_rows, trips=[trip("t", "A")])
    )
    result_df = visits.build_platform_visits(*staged_dfs).select(
        "arrival_seconds", "departure_seconds"
    )
    assert_same_rows(
        result_df,
        [(3600, 3630), (7200, 7140), (None, 10_800), (14_400, None), (None, None)],
    )
    assert_same_rows(captured_dfs[0], [(30,), (-60,), (10_800,), (None,), (None,)])
