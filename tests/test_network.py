import random
from itertools import pairwise

import numpy as np
import pytest

from ridegauge.network import reach
from ridegauge.network.centrality import build_station_edges
from ridegauge.network.complexes import EDGE_SCHEMA, link_to_component_roots
from ridegauge.queries import network
from ridegauge.queries.definitions import build_definition_sql
from ridegauge.session import create_literal_df
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.samples import (
    make_stop_time,
    make_transfer_rule,
    make_stop,
    trip,
    write_tables,
)

SEVEN_AM_SECONDS = 7 * 3600


def make_trip_stop_times(
    trip_id: str, stop_ids, start_seconds: int = SEVEN_AM_SECONDS, **overrides
) -> list[dict]:
    return [
        make_stop_time(trip_id, stop_id, start_seconds + 60 * i, i, **overrides)
        for i, stop_id in enumerate(stop_ids)
    ]


def test_complexes_ignore_forbidden_transfers_and_unknown_stops(spark, tmp_path):
    stops = [
        make_stop("a", "ghost"),
        make_stop("b", "ghost"),
        make_stop("c", "c"),
        make_stop("\uffff", "\U0001f68c"),
        make_stop("\U0001f68c"),
    ]
    rules = [
        make_transfer_rule("a", "b", 3),
        make_transfer_rule("c", "b"),
        make_transfer_rule("b", "c", 3),
        make_transfer_rule("a", None),
    ]
    result_df = network.transfer_complexes(
        spark, write_tables(tmp_path, stops=stops, transfers=rules)
    )
    code_point_order_rows = [("\uffff", "\uffff", 2), ("\U0001f68c", "\uffff", 2)]
    assert_same_rows(
        result_df, [("a", "a", 1), ("b", "b", 2), ("c", "b", 2), *code_point_order_rows]
    )


def test_long_uncompressed_chain_links_to_single_component_root(spark):
    chain = [f"{i:03}" for i in random.Random(0).sample(range(300), 300)]
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)] + [
        ("z", "x"),
        ("z", "y"),
    ]
    expected = [(stop_id, "000") for stop_id in chain if stop_id != "000"] + [
        ("y", "x"),
        ("z", "x"),
    ]
    assert_same_rows(
        link_to_component_roots(create_literal_df(spark, edges, EDGE_SCHEMA)), expected
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_rides_only_go_forward_and_stay_within_a_feed(spark, tmp_path):
    stop_times = (
        make_trip_stop_times("1", "uHaH") * 2
        + make_trip_stop_times("2", "abc")
        + make_trip_stop_times("3", "cd")
    )
    stop_times += make_trip_stop_times("2", "xy", feed_id="g") + [
        make_stop_time("tied", "d", SEVEN_AM_SECONDS),
        make_stop_time("tied", "t", SEVEN_AM_SECONDS),
    ]
    result_df = network.rides_from_hub(
        spark, write_tables(tmp_path, stop_times=stop_times)
    )
    assert dict(collect_sorted_rows(result_df)) == {
        "H": 0,
        "a": 1,
        "b": 2,
        "c": 2,
        "d": 3,
    } | dict.fromkeys("uxyt")


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("stride", [1, 40_000])
def test_earliest_arrivals_handle_transfer_time_and_non_monotonic_times(
    spark, tmp_path, stride
):
    non_monotonic_stops = enumerate(zip("adbe", (900, 800, 400, 500)))
    stop_times = [
        *make_trip_stop_times("gone", "Hz", SEVEN_AM_SECONDS - 1) * 3,
        *make_trip_stop_times("out", "Hab"),
        *make_trip_stop_times("too tight", "ac", SEVEN_AM_SECONDS + 239),
        *make_trip_stop_times("caught", "ac", SEVEN_AM_SECONDS + 240),
        *(
            make_stop_time("odd", stop_id, SEVEN_AM_SECONDS + offset, stride * i)
            for i, (stop_id, offset) in non_monotonic_stops
        ),
    ]
    result_df = network.earliest_arrivals_from_hub(
        spark, write_tables(tmp_path, stop_times=stop_times)
    )
    travel_times = {
        station: time - SEVEN_AM_SECONDS
        for station, time in collect_sorted_rows(result_df)
    }
    assert travel_times == {"H": 0, "a": 60, "b": 120, "c": 300, "e": 500}


def assert_centrality_converged(spark, data_dir: str) -> None:
    stations = sorted(
        set(
            run_sql(build_definition_sql("station_calls"), data_dir)[
                "station_id"
            ].to_pylist()
        )
    )
    weights = np.zeros((len(stations), len(stations)))
    for source, target, trip_count in collect_sorted_rows(
        run_sql(build_definition_sql("station_hops"), data_dir)
    ):
        weights[stations.index(target), stations.index(source)] = trip_count
    weights[:, weights.sum(axis=0) == 0] = 1
    exact_ranks = np.linalg.solve(
        np.eye(len(stations)) - 0.85 * weights / weights.sum(axis=0),
        [0.15] * len(stations),
    )

    actual_ranks = dict(
        collect_sorted_rows(network.station_centrality(spark, data_dir))
    )
    assert actual_ranks == pytest.approx(
        dict(zip(stations, exact_ranks / len(stations))), rel=0.01
    )
    assert sum(actual_ranks.values()) == pytest.approx(1)


def test_centrality_converges_on_full_network(spark, rough_tables):
    assert_centrality_converged(spark, rough_tables)


@pytest.mark.usefixtures("no_broadcasts")
def test_centrality_converges_with_dangling_nodes_cycles_and_tied_sequences(
    spark, tmp_path
):
    stop_times = (
        make_trip_stop_times("1", "ababc")
        + make_trip_stop_times("2", "aad")
        + make_trip_stop_times("3", "aad")
        + [make_stop_time("3", "e", 0, 2)]
    )
    assert_centrality_converged(
        spark,
        write_tables(
            tmp_path, stop_times=[*stop_times, make_stop_time("alone", "z", 0)]
        ),
    )


def test_station_edges_span_stop_sequence_buckets(spark):
    sequences = (-(2**31), -1, 0, 65_535, 65_536, 9_000_000, 2**31 - 1)
    stop_times = [
        ("f", "t", sequence, station, 2)
        for sequence, station in zip(sequences, "abcdefg")
    ]
    schema = "feed_id string, trip_id string, stop_sequence int, station_id string, trip_count long"
    assert_same_rows(
        build_station_edges(create_literal_df(spark, stop_times, schema)),
        [(*pair, 2) for pair in pairwise("abcdefg")],
    )


def test_only_long_trips_are_joined_in_each_iteration(spark, tmp_path, monkeypatch):
    non_monotonic_stop_times = [
        make_stop_time("odd", stop_id, SEVEN_AM_SECONDS + offset, i)
        for i, (stop_id, offset) in enumerate(zip("axy", (900, 800, 950)))
    ]
    stop_times = [
        *make_trip_stop_times("gone", "H", 0) * 9,
        *make_trip_stop_times("out", "Hab"),
        *non_monotonic_stop_times,
    ]
    stop_times += [
        *make_trip_stop_times(
            "long", ["b", *map(str, range(300))], SEVEN_AM_SECONDS + 300
        ),
        *make_trip_stop_times("on", "7z", SEVEN_AM_SECONDS + 2000),
    ]
    joined_trip_ids = set()
    original_ride_by_joins = reach._ride_by_joins

    def spy_ride_by_joins(stop_times_df, improved_df):
        joined_trip_ids.update(collect_sorted_rows(stop_times_df.select("trip_id")))
        return original_ride_by_joins(stop_times_df, improved_df)

    monkeypatch.setattr(reach, "_ride_by_joins", spy_ride_by_joins)
    assert_matches_sql(
        network.earliest_arrivals_from_hub,
        spark,
        write_tables(tmp_path, stop_times=stop_times),
    )
    assert joined_trip_ids == {("long",)}
