"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

import time
from functools import partial
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ridegauge.plans.marts import publish_staged
from ridegauge.queries import live, streams
from ridegauge.queries.definitions import build_definition_sql
from ridegauge.session import create_literal_df
from ridegauge.sources.streams import read_folder_stream
from ridegauge.sources.tables import INPUT_SCHEMAS
from ridegauge.storage import warehouse as names
from ridegauge.storage.table import Table
from ridegauge.streaming import (
    feed_tables,
    final_windows,
    memory,
    reliability,
    requests,
)
from ridegauge.streaming.batches import for_each_batch
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.samples import (
    make_arrow_table,
    utc_datetime,
    make_stop_time,
    entity,
    make_df,
    make_itinerary,
    make_message,
    make_request,
    make_transit_leg,
    make_edge_case_messages,
    write_tables,
)
from tests.wire import as_payload

POLL_MESSAGES = make_edge_case_messages(90)
POLL_BATCHES = list(batched(POLL_MESSAGES, 31))
STOP_TIMES = [
    make_stop_time(trip_id, stop_id, scheduled_time)
    for trip_id in ("busy", "t1")
    for stop_id in "hp"
    for scheduled_time in (3000, 5000)
]


class StreamingJobHarness:
    """Writes one file per batch to the landing directory and restarts the job from its checkpoint to process it."""

    def __init__(self, warehouse, folder, monkeypatch):
        self.warehouse = warehouse
        self.monkeypatch = monkeypatch
        self.landing = folder / "landing"
        self.checkpoint = str(folder / "checkpoint")
        self.landing.mkdir()

    def run(
        self, job, batches, table_name="feed_messages", stop_after: str | None = None
    ) -> None:
        """Run the job per batch. With ``stop_after``, the second batch fails once, right after committing that table."""
        for batch_index, rows in enumerate(batches):
            pq.write_table(
                make_arrow_table(table_name, rows),
                self.landing / f"{time.time_ns()}.parquet",
            )
            if stop_after and batch_index == 1:
                with self.monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    patch.setattr(Table, "_publish", self._stopping_after(stop_after))
                    self._start(job, table_name)
            self._start(job, table_name)

    def _start(self, job, table_name: str) -> None:
        stream_df = read_folder_stream(
            self.warehouse.spark, self.landing, INPUT_SCHEMAS[table_name]
        )
        job(self.warehouse, stream_df, self.checkpoint).trigger(
            availableNow=True
        ).start().awaitTermination()

    @staticmethod
    def _stopping_after(table_name: str, original_publish=Table._publish):
        def publish_then_fail(table, version):
            original_publish(table, version)
            if table.path.endswith(table_name):
                raise RuntimeError("stopped")
            return version

        return publish_then_fail


@pytest.fixture
def feeder(warehouse, tmp_path, monkeypatch) -> StreamingJobHarness:
    return StreamingJobHarness(warehouse, tmp_path, monkeypatch)


@pytest.fixture
def expected(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "input", feed_messages=POLL_MESSAGES, stop_times=STOP_TIMES
    )
    return lambda query_name: run_sql(build_definition_sql(query_name), data_dir)


@pytest.fixture
def stored(warehouse):
    return lambda table_name: warehouse.read(table_name).drop("ingestion_time")


def test_stateful_query_micro_batches_run_with_adaptive_execution(feeder):
    aqe_settings = []

    def job(_, messages_df, checkpoint):
        def record_aqe_setting(batch_df, _):
            aqe_settings.append(
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
            )

        return for_each_batch(
            messages_df.dropDuplicates(["feed"]), checkpoint, record_aqe_setting
        )

    feeder.run(job, POLL_BATCHES[:1])
    assert aqe_settings == ["true"]


def test_new_snapshots_are_written_intact_exactly_once(spark, feeder, stored, expected):
    feeder.run(feed_tables.land_new_snapshots, POLL_BATCHES, stop_after=names.SNAPSHOTS)
    new_message_ids = set(expected("stream_new_snapshots")["message_id"].to_pylist())
    assert len(new_message_ids) < len(POLL_MESSAGES)
    expected_df = make_df(
        spark,
        "feed_messages",
        [
            message
            for message in POLL_MESSAGES
            if message["message_id"] in new_message_ids
        ],
    )
    assert_same_rows(stored(names.SNAPSHOTS).drop("feed_timestamp"), expected_df)


@pytest.mark.parametrize("stop_after", ["window_sums", names.FINAL_ROUTE_WINDOWS])
def test_final_windows_are_immutable_and_late_signals_are_counted(
    feeder, warehouse, stored, expected, stop_after
):
    feeder.run(
        final_windows.final_route_windows, POLL_BATCHES[:2], stop_after=stop_after
    )
    initial_rows = set(collect_sorted_rows(warehouse.read(names.FINAL_ROUTE_WINDOWS)))
    feeder.run(final_windows.final_route_windows, POLL_BATCHES[2:])
    for _ in range(2):
        final_windows.close_open_windows(warehouse, feeder.checkpoint)

    assert initial_rows and initial_rows < set(
        collect_sorted_rows(warehouse.read(names.FINAL_ROUTE_WINDOWS))
    )
    assert_same_rows(
        stored(names.FINAL_ROUTE_WINDOWS), expected("stream_on_time_route_windows")
    )
    late_count = sum(expected("late_signal_audit")["late_count"].to_pylist())
    assert_same_rows(
        stored(names.DROPPED_SIGNALS).selectExpr("sum(signal_count)"), [(late_count,)]
    )


def make_polls_at(*timestamps: int, first_id: int = 0) -> list[dict]:
    return [
        make_message(message_id, timestamp, entity("t", "A", [("s", timestamp)]))
        for message_id, timestamp in enumerate(timestamps, first_id)
    ]


def test_allowed_lateness_keeps_window_open(feeder, stored):
    job = partial(final_windows.final_route_windows, lateness_seconds=60)
    feeder.run(
        job, [make_polls_at(10, 20, 179), make_polls_at(30, 180, 40, first_id=3)]
    )
    assert_same_rows(
        stored(names.FINAL_ROUTE_WINDOWS).select("window_end", "update_count"),
        [(utc_datetime(120), 2)],
    )
    assert_same_rows(stored(names.DROPPED_SIGNALS), [(5, "f", 40, 60, 1)])


def test_late_prediction_merges_sessions_across_hours(feeder, stored):
    feeder.run(
        feed_tables.track_trip_sessions,
        [make_polls_at(3100, 4300, 4901), make_polls_at(3700, first_id=3)],
    )
    expected = [
        ("t", utc_datetime(3100), utc_datetime(4300), 3, 1, 1),
        ("t", utc_datetime(4901), utc_datetime(4901), 1, 1, 1),
    ]
    assert_same_rows(stored(names.TRIP_SESSIONS), expected)


def test_feed_activity_counts_all_messages_after_far_future_timestamp(feeder, stored):
    def make_messages_received_at(*timestamps: int) -> list[dict]:
        return [make_message(timestamp, 1) for timestamp in timestamps]

    future_timestamp = 3 * 86400
    feeder.run(
        feed_tables.monitor_feeds,
        [
            make_messages_received_at(10, 610, future_timestamp),
            make_messages_received_at(20, 620),
        ],
        stop_after="window_sums",
    )
    result_df = stored(names.FEED_ACTIVITY).select(
        "window_start", "message_count", "max_lag_seconds"
    )
    assert_same_rows(
        result_df,
        [
            (utc_datetime(0), 2, 19),
            (utc_datetime(600), 2, 619),
            (utc_datetime(future_timestamp), 1, future_timestamp - 1),
        ],
    )


def test_small_batch_changelog_does_not_grow_with_total_state_size(feeder):
    large_message = make_message(
        0, 10, *(entity(f"t{i}", "A", [("s", 50), ("p", 60)]) for i in range(1000))
    )
    feeder.run(
        reliability.log_signals,
        [[large_message], [make_message(1, 20, entity("t7", "A", [("s", 55)]))]],
    )
    first_batch_bytes, second_batch_bytes = (
        sum(
            file.stat().st_size
            for file in Path(feeder.checkpoint).rglob(f"{version}.changelog")
        )
        for version in (1, 2)
    )
    assert 0 < second_batch_bytes < first_batch_bytes / 50


def test_single_route_batch_leaves_other_routes_and_windows_unchanged(
    feeder, warehouse
):
    def make_poll(message_id: int, timestamp: int, route_ids: str) -> dict:
        return make_message(
            message_id,
            timestamp,
            *(entity(route_id, route_id, [("s", timestamp)]) for route_id in route_ids),
        )

    job = partial(reliability.serve_drift, tables=[names.ROUTE_WINDOWS])
    feeder.run(
        job,
        [
            [
                make_poll(message_id, timestamp, "ABCDEFGHIJKL")
                for message_id, timestamp in enumerate((10, 20, 130))
            ]
        ],
    )
    before_df = warehouse.read(names.ROUTE_WINDOWS)
    feeder.run(job, [[make_poll(3, 140, "A")]])
    after_df = warehouse.read(names.ROUTE_WINDOWS)

    assert (
        len(set(before_df.inputFiles()) - set(after_df.inputFiles()))
        == 1
        < len(before_df.inputFiles()) / 2
    )
    assert_same_rows(
        after_df.exceptAll(before_df).select("route_id", "window_end", "update_count"),
        [("A", utc_datetime(240), 2)],
    )
    warehouse.table(names.ROUTE_WINDOWS).merge_files()
    assert len(warehouse.read(names.ROUTE_WINDOWS).inputFiles()) == 1
    assert_same_rows(warehouse.read(names.ROUTE_WINDOWS), after_df)


def test_late_message_rewrites_only_affected_sessions(feeder, warehouse):
    hourly_timestamps = range(3000, 20_000, 3600)
    messages = [
        make_message(
            timestamp,
            timestamp,
            *(entity(trip_id, "A", [("s", 1)]) for trip_id in "tuvwxyz"),
        )
        for timestamp in hourly_timestamps
    ]
    feeder.run(feed_tables.track_trip_sessions, [messages])
    before_df = warehouse.read(names.TRIP_SESSIONS)
    feeder.run(feed_tables.track_trip_sessions, [make_polls_at(3100, first_id=30_000)])
    after_df = warehouse.read(names.TRIP_SESSIONS)
    assert (
        len(set(before_df.inputFiles()) - set(after_df.inputFiles())) == 1
        and after_df.count() == before_df.count()
    )
    assert_same_rows(
        after_df.exceptAll(before_df),
        [("t", utc_datetime(3000), utc_datetime(3100), 2, 1, 1)],
    )


def test_timelines_are_materialized_once_per_timetable_version(
    spark, warehouse, feeder, stored
):
    for scheduled_time, batches in (
        (0, [make_polls_at(10), make_polls_at(130, first_id=1)]),
        (50, [make_polls_at(250, first_id=2)]),
    ):
        publish_staged(
            warehouse,
            make_df(spark, "stop_times", [make_stop_time("t", "s", scheduled_time)]),
            "stop_times",
        )
        feeder.run(feed_tables.serve_schedule_delay, batches)
    assert len(list(Path(feeder.checkpoint).glob("timelines/*/data/*"))) == 2
    assert_same_rows(
        stored(names.DELAY_WINDOWS).select("max_delay_seconds"), [(10,), (130,), (200,)]
    )


def test_landed_payloads_are_readable_by_batch_queries_and_downstream_streams(
    spark, warehouse, feeder, stored, expected
):
    feeder.run(
        feed_tables.land_messages,
        [list(map(as_payload, messages)) for messages in POLL_BATCHES],
        "feed_payloads",
    )
    assert_same_rows(
        live.feed_health(spark, warehouse.landed()), expected("feed_health")
    )
    assert_same_rows(
        live.backfill_route_windows(spark, warehouse.landed()),
        expected("backfill_route_windows"),
    )

    landed_df = read_folder_stream(
        spark,
        f"{warehouse.landed()}/feed_messages.parquet",
        INPUT_SCHEMAS["feed_messages"],
    )
    writer = feed_tables.monitor_feeds(
        warehouse, landed_df, f"{feeder.checkpoint}-activity"
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert_same_rows(stored(names.FEED_ACTIVITY), expected("stream_feed_activity"))


def test_malformed_payload_yields_empty_message_with_decode_error(spark, tmp_path):
    first_payload, second_payload = map(as_payload, make_polls_at(10, 20))
    # Simulate an HTML error page returned instead of a feed.
    data_dir = write_tables(
        tmp_path,
        feed_payloads=[
            first_payload,
            second_payload | {"payload": b"<html>503</html>"},
        ],
    )
    decoded_df = streams.stream_decoded_messages(spark, data_dir)
    result_df = decoded_df.selectExpr(
        "header.timestamp", "array_size(entity)", "decode_error IS NULL"
    )
    assert_same_rows(result_df, [(10, 1, True), (None, None, False)])


def test_out_of_range_timestamps_do_not_fail_stream(feeder, stored):
    feeder.run(
        reliability.serve_drift,
        [
            make_polls_at(10, 20, 2**63 - 1),
            make_polls_at(-(2**63), 200, 210, first_id=3),
        ],
    )
    assert (
        stored(names.ROUTE_WINDOWS)
        .filter("unix_seconds(window_end) = 120")
        .first()
        .update_count
        == 1
    )


def test_state_ttl_evicts_old_predictions_and_windows(feeder, stored):
    now = int(time.time())
    job = partial(reliability.serve_drift, tables=[names.ROUTE_WINDOWS], memory_hours=1)
    feeder.run(
        job,
        [
            make_polls_at(now - 9000, now - 8000),
            make_polls_at(now, first_id=2),
            make_polls_at(now + 7, first_id=3),
        ],
    )
    assert_same_rows(
        stored(names.ROUTE_WINDOWS).select(
            "avg_abs_prediction_drift_seconds", "update_count"
        ),
        [(7.0, 1)],
    )


def test_requests_are_logged_exactly_once_using_published_scores(
    spark, warehouse, feeder, stored
):
    scores_df = create_literal_df(
        spark,
        [("A", 80.0, "")],
        "route_id string, reliability_score double, explanation string",
    )
    warehouse.table(names.ROUTE_EXPLANATIONS).replace(scores_df)
    itineraries = make_itinerary(60, make_transit_leg("Z")), make_itinerary(
        120, make_transit_leg("A")
    )
    batches = [
        [make_request(2)],
        [make_request(1, *itineraries), make_request(3, response="?")],
    ]
    feeder.run(
        requests.log_outcomes,
        batches,
        "journey_requests",
        stop_after=names.JOURNEY_OUTCOMES,
    )
    empty_outcome = (0, None, None, None, None, None)
    expected = [
        (1, "ok", 2, 2, 2, 80.0, False, None),
        (2, "no_routes", *empty_outcome),
        (3, "router_error", *empty_outcome),
    ]
    assert_same_rows(stored(names.JOURNEY_OUTCOMES), expected)


@pytest.mark.parametrize("series", [7, 100_000])
def test_prededuplication_bounds_buffer_and_emits_latest_prediction_per_key(
    monkeypatch, series
):
    row_ids = range(250_000)
    buffer_sizes = []
    original_newest = memory._newest
    columns = dict.fromkeys([*memory.STATE_COLUMNS, *memory.ARRIVAL_ORDER], row_ids)
    predictions = pa.table(
        columns
        | dict.fromkeys(memory.STATE_KEY, [f"{row_id % series}" for row_id in row_ids])
    )
    monkeypatch.setattr(
        memory,
        "_newest",
        lambda rows: buffer_sizes.append(len(rows)) or original_newest(rows),
    )
    output_table = pa.Table.from_batches(
        memory._prededuplicate_predictions(iter(predictions.to_batches(90_000)))
    )
    assert max(buffer_sizes) < 70_000 and len(output_table) <= 3 * series
    assert original_newest(output_table).sort_by("message_id") == predictions[-series:]


def test_prededuplication_merges_buffer_with_non_nullable_batches(monkeypatch):
    monkeypatch.setattr(memory, "COMBINED_ROWS", 4)
    schema = pa.schema(
        pa.field(name, pa.int64(), False)
        for name in (*memory.STATE_COLUMNS, *memory.ARRIVAL_ORDER)
    )
    batch = pa.record_batch([[1] * 9] * len(schema), schema=schema)
    assert sum(map(len, memory._prededuplicate_predictions(iter([batch])))) == 1


def test_prededuplication_preserves_schema_when_buffer_overflows(monkeypatch):
    monkeypatch.setattr(memory, "COMBINED_ROWS", 4)
    schema = pa.schema(
        pa.field(name, pa.int64(), False)
        for name in (*memory.STATE_COLUMNS, *memory.ARRIVAL_ORDER)
    )
    batch = pa.record_batch([list(range(9))] * len(schema), schema=schema)
    output_batches = list(memory._prededuplicate_predictions(iter([batch])))
    assert [output_batch.schema for output_batch in output_batches] == [schema] * 3
    assert pa.Table.from_batches(output_batches).sort_by("message_id") == pa.table(
        batch
    )
