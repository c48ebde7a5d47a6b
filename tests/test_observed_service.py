import pytest

from ridegauge.queries import live
from tests.compare import assert_same_rows
from tests.samples import make_stop_time, entity, make_message, trip, write_tables


@pytest.mark.usefixtures("no_broadcasts")
def test_delay_uses_nearest_stop_time_and_prefers_earlier_on_ties(spark, tmp_path):
    delays = {
        900: -100,
        1000: 0,
        1500: 500,
        1501: -499,
        2500: 500,
        2501: -500,
        9000: 5999,
    }
    stop_times = [
        make_stop_time(f"{arrival}", "loop", time)
        for arrival in delays
        for time in (1000, 2000, 2000, 3001, None)
    ]
    messages = [
        make_message(arrival, arrival, entity(f"{arrival}", "A", [("loop", arrival)]))
        for arrival in delays
    ]
    result_df = live.observed_arrival_delays(
        spark, write_tables(tmp_path, stop_times=stop_times, feed_messages=messages)
    )
    assert_same_rows(
        result_df.select("observed_time", "delay_seconds"), list(delays.items())
    )


def test_observed_arrival_requires_latest_prediction_with_short_horizon(
    spark, tmp_path
):
    messages = [
        make_message(
            1,
            1000,
            entity("near", "A", [("s", 1120)]),
            entity("left", "A", [("s", 1010)]),
        ),
        make_message(
            2,
            1020,
            entity("left", "A", [("s", 1141)]),
            entity("undated", "A", [("s", 1030)], "1970-01-01"),
        ),
        make_message(3, 900, entity("near", "A", [("s", 950)])),
    ]
    stop_times = [
        make_stop_time(trip_id, "s", 1000) for trip_id in ("near", "left", "undated")
    ]
    result_df = live.observed_arrival_delays(
        spark, write_tables(tmp_path, stop_times=stop_times, feed_messages=messages)
    )
    assert_same_rows(result_df.select("trip_id", "delay_seconds"), [("near", 120)])


def write_observed_day_tables(output_dir, *arrivals: tuple[str, int, int]) -> str:
    """Write input tables with one trip per (route_id, scheduled time, delay) tuple, all arriving at the same stop."""
    return write_tables(
        output_dir,
        stop_times=[
            make_stop_time(f"{i}", "s", time) for i, (_, time, _) in enumerate(arrivals)
        ],
        trips=[trip(f"{i}", route_id) for i, (route_id, _, _) in enumerate(arrivals)],
        feed_messages=[
            make_message(
                i, time + delay, entity(f"{i}", route_id, [("s", time + delay)])
            )
            for i, (route_id, time, delay) in enumerate(arrivals)
        ],
    )


def test_punctuality_uses_inclusive_thresholds_and_exact_median(spark, tmp_path):
    data_dir = write_observed_day_tables(
        tmp_path, *(("A", 1000, delay) for delay in (-61, -60, 0, 5, 300, 301))
    )
    assert_same_rows(
        live.route_punctuality(spark, data_dir).drop("service_date"),
        [("A", 6, 1, 1, 4 / 6, 485 / 6, 2.5)],
    )


def test_detects_bunching_below_quarter_of_scheduled_headway(spark, tmp_path):
    data_dir = write_observed_day_tables(
        tmp_path, ("A", 1000, 601), ("A", 1400, 301), ("A", 1800, 0), ("A", 1859, 0)
    )
    assert_same_rows(
        live.observed_bunching(spark, data_dir), [("A", 2, 1, 99.5 / 60, 400 / 60)]
    )


def test_transfer_is_missed_when_delay_exceeds_slack(spark, tmp_path):
    data_dir = write_observed_day_tables(
        tmp_path, ("A", 1000, 80), ("B", 1200, 60), ("A", 5000, 81), ("B", 5200, 60)
    )
    assert_same_rows(live.missed_transfers(spark, data_dir), [("A", 70, 2, 1, 0.5)])


def test_segment_time_loss_is_delay_change_between_stops(spark, tmp_path):
    scheduled_times = {"a": 1000, "b": 1300, "c": 5000}
    delays = {"t1": (0, 100, 70), "t2": (50, 70, None)}
    observations = [
        (trip_id, *visit)
        for trip_id, trip_delays in delays.items()
        for visit in zip(scheduled_times, trip_delays)
        if visit[1] is not None
    ]
    messages = [
        make_message(
            message_id,
            scheduled_times[stop_id] + delay,
            entity(trip_id, "A", [(stop_id, scheduled_times[stop_id] + delay)]),
        )
        for message_id, (trip_id, stop_id, delay) in enumerate(observations)
    ]
    stop_times = [
        make_stop_time(trip_id, *visit)
        for trip_id in delays
        for visit in scheduled_times.items()
    ]
    result_df = live.segment_time_losses(
        spark, write_tables(tmp_path, stop_times=stop_times, feed_messages=messages)
    )
    assert_same_rows(
        result_df,
        [("A", "a", "b", 2, 300, 60, 100), ("A", "b", "c", 1, 3700, -30, -30)],
    )
