"""Stop visits are sorted once, and downstream features do not trigger another full shuffle."""

import pytest

from ridegauge.operators import frequency, transfers
from ridegauge.queries.definitions import build_definition_sql
from ridegauge.sources.tables import read_timetable
from tests.samples import write_tables
from tests.test_route_features import make_edge_case_timetable


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def data(tmp_path) -> str:
    tables = make_edge_case_timetable()
    return write_tables(
        tmp_path,
        **tables | {"stop_times": tables["stop_times"] + tables["stop_times"][::3]}
    )


@pytest.fixture
def arrivals_shuffled(monkeypatch) -> list[bool]:
    shuffle_flags = []
    original_distinct_arrivals = transfers.distinct_arrivals

    def spy_distinct_arrivals(visits):
        arrivals_df = original_distinct_arrivals(visits)
        shuffle_flags.append("Exchange" in get_executed_plan(arrivals_df))
        return arrivals_df

    monkeypatch.setattr(transfers, "distinct_arrivals", spy_distinct_arrivals)
    return shuffle_flags


@pytest.mark.usefixtures("no_broadcasts")
def test_trip_start_count_and_join_reuse_trip_id_partitioning(spark, data):
    stop_times_df, trips_df, *_ = read_timetable(spark, data)
    plan_above_scan = get_executed_plan(
        frequency.hourly_frequency(stop_times_df, trips_df)
    ).split("FileScan")[0]
    assert plan_above_scan.count("Exchange hashpartitioning(trip_id") == 2
