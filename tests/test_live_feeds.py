"""Tests for decoding, flattening and computing metrics on recorded realtime feeds."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from ridegauge.plans import live_tables
from ridegauge.queries import live
from ridegauge.queries.definitions import build_definition_sql
from ridegauge.session import create_literal_df
from ridegauge.sources.payloads import (
    DECODE_BATCH_BYTES,
    _split_batches_by_size,
    decode_payloads,
)
from ridegauge.sources.streams import kafka_records_to_payloads
from ridegauge.storage.warehouse import UNDECODABLE_PAYLOADS
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.samples import (
    utc_datetime,
    entity,
    make_df,
    make_message,
    make_edge_case_messages,
    write_tables,
)
from tests.wire import as_payload, decode_field_values

FOUR_POLLS = [
    make_message(message_id, timestamp, entity("t", "A", [("s", arrival)]))
    for message_id, (timestamp, arrival) in enumerate(
        [(0, 1000), (10, 1003), (119, 997), (120, 997)]
    )
]


def test_flatten_preserves_positions_when_skipping_entries(spark, tmp_path):
    mixed_entity = entity("t", "A", [("", 1), (None, 1), ("s", None)])
    mixed_entity["trip_update"]["stop_time_update"] += [
        None,
        {"stop_id": "s", "departure": {"time": 5}},
    ]
    skipped_entities = [None, {"id": "alert"}, entity("t", "", [("s", 1)])]
    messages = [
        make_message(1, None, *skipped_entities, mixed_entity),
        make_message(2, 5) | {"entity": None},
    ]
    result_df = live.flatten_predictions(
        spark, write_tables(tmp_path, feed_messages=messages)
    )
    assert_same_rows(result_df, [(1, 4, 3, "t", "A", "s", 0, 0, "19700101")])


def test_drift_is_signed_and_windows_are_half_open(spark, tmp_path):
    data_dir = write_tables(tmp_path, feed_messages=FOUR_POLLS)
    drift_df = live.prediction_drift(spark, data_dir).select(
        "message_id", "prediction_drift_seconds"
    )
    assert_same_rows(drift_df, [(1, 3), (2, -6), (3, 0)])
    expected = [
        ("A", utc_datetime(0), utc_datetime(120), 4.5, 1.5, 2, 1, 1),
        ("A", utc_datetime(120), utc_datetime(240), 0.0, 0.0, 1, 1, 1),
    ]
    assert_same_rows(live.backfill_route_windows(spark, data_dir, minutes=2), expected)


def test_backfill_rerun_overwrites_existing_windows(spark, warehouse):
    live_tables.backfill_route_windows(
        warehouse, make_df(spark, "feed_messages", FOUR_POLLS[:2]), 10
    )
    windows_df = live_tables.backfill_route_windows(
        warehouse, make_df(spark, "feed_messages", FOUR_POLLS), 10
    )
    assert_same_rows(windows_df.select("update_count"), [(3,)])


def test_order_dependent_metrics_match_sql_with_irregular_timestamps(spark, tmp_path):
    data_dir = write_tables(tmp_path, feed_messages=make_edge_case_messages(200))
    for query in (
        live.prediction_drift,
        live.late_signal_audit,
        live.cleaned_route_windows,
        live.feed_health,
    ):
        assert_matches_sql(query, spark, data_dir)


def test_encode_decode_round_trip_preserves_predictions(spark, tables, tmp_path):
    messages = pq.read_table(f"{tables}/feed_messages.parquet").to_pylist()
    decoded_df = live.decode_feed_payloads(
        spark, write_tables(tmp_path, feed_payloads=list(map(as_payload, messages)))
    )
    assert_same_rows(
        decoded_df,
        run_sql(build_definition_sql("flatten_predictions"), tables).drop_columns(
            "start_date"
        ),
    )


def test_recorded_payload_arrivals_match_reference_decoder(spark, warehouse, tables):
    def get_last_value(data: bytes, *field_path: str):
        for field_name in field_path:
            data = [None, *decode_field_values(data or b"", field_name)][-1]
        return data

    result_df = live_tables.decode_predictions(
        warehouse, spark.read.parquet(f"{tables}/feed_payloads.parquet")
    )
    rejected_ids = {
        message_id
        for message_id, *_ in collect_sorted_rows(warehouse.read(UNDECODABLE_PAYLOADS))
    }
    payloads = collect_sorted_rows(
        pq.read_table(
            f"{tables}/feed_payloads.parquet", columns=["message_id", "payload"]
        )
    )
    expected = [
        (
            message_id,
            *(raw_id.decode() for raw_id in ids),
            get_last_value(stop_update, "arrival", "time") or 0,
            timestamp or 0,
        )
        for message_id, payload in payloads
        if message_id not in rejected_ids
        for timestamp in [get_last_value(payload, "header", "timestamp")]
        for trip_update in (
            get_last_value(raw_entity, "trip_update") or b""
            for raw_entity in decode_field_values(payload, "entity")
        )
        for stop_update in decode_field_values(trip_update, "stop_time_update")
        for ids in [
            (
                get_last_value(trip_update, "trip", "trip_id"),
                get_last_value(trip_update, "trip", "route_id"),
                get_last_value(stop_update, "stop_id"),
            )
        ]
        if all(ids) and get_last_value(stop_update, "arrival") is not None
    ]
    assert len(rejected_ids) < len(payloads) / 10
    columns = (
        "message_id",
        "trip_id",
        "route_id",
        "stop_id",
        "arrival_time",
        "feed_timestamp",
    )
    assert_same_rows(result_df.select(*columns), expected)


def test_invalid_utf8_byte_does_not_drop_message(spark, tmp_path):
    # Simulate a feed that encodes its strings as Latin-1.
    latin1_text = "é".encode("latin1").decode(errors="surrogateescape")
    message = make_message(
        1, 5, entity("t", "A", [("s", 7), (latin1_text, 8)]) | {"id": latin1_text}
    )
    result_df = live.decode_feed_payloads(
        spark, write_tables(tmp_path, feed_payloads=[as_payload(message)])
    )
    assert_same_rows(
        result_df.select("stop_id", "arrival_time"), [("s", 7), (r"\xe9", 8)]
    )


def test_decoding_distinguishes_zero_from_unset_and_skips_unknown_fields(spark):
    trip_entity = entity("t", "A", []) | {"id": "e", "extension": "skipped"}
    stop_update = {
        "stop_id": "駅",
        "arrival": {},
        "departure": {"time": 0, "delay": -30},
    }
    trip_entity["trip_update"]["stop_time_update"] = [stop_update]
    message = make_message(1, 5, trip_entity)
    decoded_df = decode_payloads(make_df(spark, "feed_payloads", [as_payload(message)]))
    assert_same_rows(
        decoded_df.drop("decode_error", "payload"),
        make_df(spark, "feed_messages", [message]),
    )


def test_undecodable_payloads_are_quarantined_intact(spark, warehouse):
    valid_row = as_payload(
        make_message(0, 5, entity("t", "A", [("s", 1)]), entity("u", "A", [("s", 2)]))
    )
    # Synthetic cases: a truncated download, an HTML error page and an empty response.
    edge_cases = {1: valid_row["payload"][:-3], 2: b"<html>503</html>", 3: b""}
    payloads = [valid_row] + [
        valid_row | {"message_id": message_id, "payload": content}
        for message_id, content in edge_cases.items()
    ]
    predictions_df = live_tables.decode_predictions(
        warehouse, make_df(spark, "feed_payloads", payloads)
    )
    assert_same_rows(
        predictions_df.select("message_id", "trip_id"), [(0, "t"), (0, "u")]
    )
    assert_same_rows(
        warehouse.read(UNDECODABLE_PAYLOADS).select("message_id", "payload"),
        [(1, edge_cases[1]), (2, edge_cases[2])],
    )


def test_kafka_records_preserve_order_and_feed_name(spark):
    schema = (
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "headers array<struct<key:string,value:binary>>"
    )
    records = [
        (
            b"key",
            b"1",
            "polls",
            3,
            7,
            utc_datetime(1),
            [("trace", b"x"), ("feed", b"named")],
        ),
        (b"key", b"2", "polls", 3, 8, utc_datetime(2), None),
        (None, b"3", "polls", 3, 9, utc_datetime(3), []),
    ]
    payloads = collect_sorted_rows(
        kafka_records_to_payloads(create_literal_df(spark, records, schema))
    )
    assert [(feed, payload) for _, feed, _, payload in payloads] == [
        ("named", b"1"),
        ("key", b"2"),
        ("polls", b"3"),
    ]


def test_drift_percentile_rank_error_is_within_half_a_percent(spark, tables):
    drift_pdf = run_sql(build_definition_sql("prediction_drift"), tables).to_pandas()
    abs_drifts = drift_pdf.prediction_drift_seconds.abs()
    drifts_by_route = dict(list(abs_drifts.groupby(drift_pdf.route_id))) | {
        None: abs_drifts
    }
    for route_id, count, *estimates in collect_sorted_rows(
        live.approx_drift_percentiles(spark, tables)
    ):
        values = drifts_by_route.pop(route_id).to_numpy()
        assert count == len(values) and np.isin(estimates, values).all()
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            tolerance = 0.005 * count + 1
            assert (
                (values < estimate).sum() - tolerance
                <= quantile * count
                <= (values <= estimate).sum() + tolerance
            )
    assert not drifts_by_route


def test_approx_distinct_counts_are_within_six_percent(spark, tables):
    counts = Counter()
    trips = defaultdict(set)
    stops = defaultdict(set)
    for row in run_sql(build_definition_sql("flatten_predictions"), tables).to_pylist():
        hour = utc_datetime(row["feed_timestamp"] // 3600 * 3600).replace(tzinfo=None)
        for group_key in (
            (row["route_id"], hour),
            (row["route_id"], None),
            (None, None),
        ):
            counts[group_key] += 1
            trips[group_key].add(row["trip_id"])
            stops[group_key].add(row["stop_id"])
    for route_id, hour, count, *estimates in collect_sorted_rows(
        live.approx_distinct_live_trips(spark, tables)
    ):
        assert count == counts.pop((route_id, hour))
        for estimate, ids in zip(
            estimates, (trips[route_id, hour], stops[route_id, hour])
        ):
            assert abs(estimate - len(ids)) <= max(2, 0.06 * len(ids))
    assert not counts


def test_large_payloads_are_decoded_in_size_limited_batches(spark, tmp_path):
    long_id = "s" * (DECODE_BATCH_BYTES // 3)
    payloads = [
        as_payload(make_message(i, 5, entity("t", "A", [(long_id, i)])))
        for i in range(10)
    ]
    batch = pa.record_batch({"payload": [None, *(row["payload"] for row in payloads)]})
    assert [
        len(chunk) for chunk in _split_batches_by_size(iter([batch, batch[:0]]))
    ] == [4, 3, 3, 1]
    result_df = live.decode_feed_payloads(
        spark, write_tables(tmp_path, feed_payloads=payloads)
    )
    assert_same_rows(
        result_df.select("message_id", "arrival_time"), [(i, i) for i in range(10)]
    )
