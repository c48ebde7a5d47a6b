"""Tests that the quality report gives the same counts whether a trip is validated in one pass or in blocks."""

import re

from ridegauge import session
from ridegauge.operators import quality
from ridegauge.queries.timetable import schedule_quality_report
from tests.compare import assert_matches_sql
from tests.samples import make_stop_time, write_tables
from tests.test_route_features import make_edge_case_timetable


def test_report_matches_sql_for_mix_of_long_and_regular_trips(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(quality, "LONG_TRIP_CALLS", 10)
    tables = make_edge_case_timetable()
    tables["stop_times"] += [
        make_stop_time("extreme", "a", 50, -(2**31)),
        make_stop_time("extreme", "b", 40, 2**31 - 1),
    ]
    assert_matches_sql(schedule_quality_report, spark, write_tables(tmp_path, **tables))


def test_sort_partition_count_scales_with_stop_times_size(spark, tmp_path, monkeypatch):
    data_dir = write_tables(tmp_path, **make_edge_case_timetable())
    monkeypatch.setattr(
        session,
        "STORED_BYTES_PER_TASK",
        (tmp_path / "stop_times.parquet").stat().st_size // 20,
    )
    plan = (
        schedule_quality_report(spark, data_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.search(
        r"hashpartitioning\(feed_id#\d+, trip_id#\d+, 20\), REPARTITION_BY_NUM", plan
    )
