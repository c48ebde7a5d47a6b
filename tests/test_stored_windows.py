import statistics

from ridegauge.operators import stored_windows
from ridegauge.plans import live_tables
from ridegauge.storage.warehouse import HOURLY_DRIFT, ROUTE_WINDOWS, STOP_WINDOWS
from tests.compare import assert_same_rows
from tests.samples import utc_datetime, make_df, make_route_window


def test_latest_risk_uses_only_most_recent_window(spark):
    windows = [
        make_route_window("shaky", 0, 0.0),
        make_route_window("shaky", 120, 450.0, 60.0),
        make_route_window("edge", 0, 300.0),
        make_route_window("blank", 0, 450.0),
        make_route_window("blank", 120, None),
        make_route_window("idle", 0, 450.0, 450.0, updates=0),
    ]
    result_df = stored_windows.get_latest_risk(
        make_df(spark, "stored_route_windows", windows)
    ).drop("window_end")
    warning_row = ("shaky", 0.6, "unstable realtime predictions")
    assert_same_rows(
        result_df,
        [warning_row, ("edge", 0.5, None), ("blank", None, None), ("idle", 1.0, None)],
    )


def test_retention_keeps_rows_at_cutoff_or_with_null_window_end(spark, warehouse):
    window_ends = [
        utc_datetime(100),
        utc_datetime(5399),
        utc_datetime(5400),
        utc_datetime(5400),
        utc_datetime(9000),
        None,
    ]
    rows = [make_route_window("A", 0, 1.0, window_end=end) for end in window_ends]
    warehouse.table(STOP_WINDOWS).append(make_df(spark, "stored_stop_windows", rows))
    warehouse.table(ROUTE_WINDOWS).append(
        make_df(spark, "stored_route_windows", rows[:1])
    )
    for deleted_stop_rows, deleted_route_rows in ((2, 1), (0, 0)):
        expected = [
            ("stored_stop_windows", deleted_stop_rows, 4, utc_datetime(5400)),
            ("stored_route_windows", deleted_route_rows, 0, None),
        ]
        assert_same_rows(
            live_tables.apply_retention(warehouse, utc_datetime(86400 + 5400)), expected
        )


def test_compaction_keeps_latest_ingested_row_without_merging_columns(spark, warehouse):
    rows = [
        make_route_window("A", 0, 9.0, updates=9, ingestion_time=None),
        make_route_window("A", 0, 1.0, updates=2, ingestion_time=utc_datetime(5)),
        make_route_window("A", 0, 5.0, updates=None, ingestion_time=utc_datetime(5)),
    ]
    warehouse.table(STOP_WINDOWS).append(make_df(spark, "stored_stop_windows", rows))
    for expected_copies in (3, 1):
        assert (
            live_tables.compact_stop_windows(warehouse).first().copies
            == expected_copies
        )
        assert_same_rows(
            warehouse.read(STOP_WINDOWS),
            make_df(spark, "stored_stop_windows", rows[1:2]),
        )


def test_hourly_rollup_matches_statistics_of_raw_signals(spark):
    drifts = [[1e6 + 1, 1e6 + 3], [1e6 + 10], [1e6, 1e6 + 2, 1e6 + 40]]
    windows = [
        make_route_window(
            "A",
            120 * i,
            statistics.mean(window_drifts),
            statistics.pstdev(window_drifts),
            len(window_drifts),
        )
        for i, window_drifts in enumerate(drifts)
    ]
    expected_stats = (
        utc_datetime(0),
        statistics.mean(sum(drifts, [])),
        statistics.pstdev(sum(drifts, [])),
        6,
        3,
    )
    result_df = stored_windows.aggregate_hourly_drift(
        make_df(spark, "stored_route_windows", windows)
    )
    assert_same_rows(result_df, [("A", *expected_stats), (None, *expected_stats)])


def test_history_preserves_partially_expired_hour_until_recomputed(spark, warehouse):
    def read_window_counts():
        return (
            warehouse.read(HOURLY_DRIFT)
            .filter("route_id = 'A'")
            .select("hour_start", "window_count")
        )

    windows = [make_route_window("A", start, 1.0) for start in (0, 1800, 3600, 3720)]
    for retained_windows in (windows[:3], windows[1:]):
        warehouse.table(ROUTE_WINDOWS).replace(
            make_df(spark, "stored_route_windows", retained_windows)
        )
        live_tables.update_hourly_history(warehouse)
    assert_same_rows(
        read_window_counts(), [(utc_datetime(0), 2), (utc_datetime(3600), 2)]
    )

    live_tables.roll_up_hourly_drift(
        warehouse, make_df(spark, "stored_route_windows", windows[:1])
    )
    assert_same_rows(
        read_window_counts(), [(utc_datetime(0), 1), (utc_datetime(3600), 2)]
    )


def test_episodes_merge_adjacent_or_overlapping_windows_across_hours(spark):
    intervals = [
        (3480, 120),
        (3600, 120),
        (3660, 7200),
        (7200, 120),
        (10860, 120),
        (10981, 120),
    ]
    windows = [
        make_route_window("A", start, 300.0, 60.0, seconds=duration)
        for start, duration in intervals
    ]
    result_df = stored_windows.find_instability_episodes(
        make_df(spark, "stored_route_windows", windows)
    )
    assert_same_rows(
        result_df,
        [
            ("A", utc_datetime(3480), utc_datetime(10980), 5, 0.6),
            ("A", utc_datetime(10981), utc_datetime(11101), 1, 0.6),
        ],
    )


def test_drift_time_series_returns_earliest_or_latest_windows(spark):
    windows_df = make_df(
        spark,
        "stored_stop_windows",
        [make_route_window("A", 120 * n, float(n)) for n in range(3)],
    )
    assert_same_rows(
        stored_windows.compute_drift_time_series(windows_df, 1),
        [(utc_datetime(120), 0.0)],
    )
    assert_same_rows(
        stored_windows.compute_drift_time_series(windows_df, 1, newest=True),
        [(utc_datetime(360), 2.0)],
    )
