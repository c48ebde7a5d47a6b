"""Tests that scoring grades connections in the stage that finds them and ranking sorts bounded-size partitions."""

import re

import pytest

from ridegauge.operators import transfers, visits
from ridegauge.sources.tables import read_timetable
from ridegauge.storage.scratch import materialize
from tests.samples import (
    make_stop_time,
    make_transfer_rule,
    make_stop,
    trip,
    write_tables,
)
from tests.test_scoring_shuffles import get_executed_plan

pytestmark = pytest.mark.usefixtures("no_broadcasts")


@pytest.fixture
def data(tmp_path) -> str:
    """Write tables where route A arrives 300 s before departures from platforms with mixed, forbid-only and no rules."""
    platforms = ("a", "mixed", "closed", "free")
    mixed_rules = [
        make_transfer_rule("a", "mixed", transfer_type, seconds)
        for transfer_type, seconds in ((2, 400), (2, 400), (None, None), (3, 0))
    ]
    return write_tables(
        tmp_path,
        stop_times=[
            make_stop_time(platform, platform, 7000 if platform == "a" else 7300)
            for platform in platforms
        ],
        trips=[trip(platform, platform.upper()) for platform in platforms],
        stops=[make_stop(platform, "P") for platform in platforms],
        transfers=[
            *mixed_rules,
            make_transfer_rule("a", "closed", 3, None),
            make_transfer_rule("elsewhere", "free", 3, None),
            make_transfer_rule(None, "free", 3, 0),
        ],
    )


def materialize_station_visits(spark, data_dir: str):
    *staged_dfs, rules_df = read_timetable(spark, data_dir)
    return materialize(visits.build_station_visits(*staged_dfs), "visits"), rules_df


def test_departures_are_split_into_periods_without_shuffling_by_period(spark, tmp_path):
    stop_times = [
        make_stop_time("t", "s", seconds) for seconds in (0, 7200, 7201, 8099, 8100)
    ]
    visits_df, _ = materialize_station_visits(
        spark, write_tables(tmp_path, stop_times=stop_times, trips=[trip("t", "A")])
    )
    timelines_df = transfers.build_departure_timelines(visits_df, 900, name_trips=False)
    expected = {-1: [7200], 0: [7200, 7201, 8099], 1: [1, 899, 900]}
    assert {row.period: row.times for row in timelines_df.collect()} == expected
    assert not re.search(r"hashpartitioning\(.*period", get_executed_plan(timelines_df))
