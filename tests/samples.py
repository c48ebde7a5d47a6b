"""Builders for small synthetic test inputs."""

import io
import json
import random
import zipfile
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridegauge.operators.staging import RAW_COLUMNS
from ridegauge.schemas import WEEKDAYS
from ridegauge.sources.tables import INPUT_SCHEMAS

# Input table name -> (non-nullable columns, whether duplicate rows are allowed).
TABLE_CONSTRAINTS = {
    **dict.fromkeys(RAW_COLUMNS, ({"feed_id"}, True)),
    "calendars": (set(), True),
    "calendar_dates": (set(), True),
    "routes": ({"feed_id"}, True),
    "stored_stop_windows": (set(), True),
    "stored_route_windows": ({"route_id", "window_start", "window_end"}, False),
    "feed_messages": ({"message_id", "feed", "received_at"}, False),
    "journey_requests": ({"request_id", "requested_at"}, False),
}


def write_tables(folder: Path, **rows_by_table: Sequence[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Tables not passed in are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    )


def make_df(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_dirty_tables(source_dir: str, folder: Path) -> str:
    rng = random.Random(1)
    for name, (non_null_columns, allow_duplicates) in TABLE_CONSTRAINTS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        row_indices = list(range(len(table)))
        row_indices += (
            rng.sample(row_indices, len(row_indices) // 20) if allow_duplicates else []
        )
        table = table.take(rng.sample(row_indices, len(row_indices)))
        for index, column in enumerate(table.column_names):
            if column not in non_null_columns:
                null_mask = pa.array([rng.random() < 0.02 for _ in row_indices])
                table = table.set_column(
                    index, column, pc.if_else(null_mask, None, table[column])
                )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def utc_datetime(epoch_seconds: float) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, UTC)


def format_gtfs_time(seconds: int | None) -> str | None:
    return (
        None
        if seconds is None
        else f"{seconds // 3600}:{seconds // 60 % 60:02}:{seconds % 60:02}"
    )


def make_stop_time(
    trip_id, stop_id, arrival_seconds, sequence=1, dwell=0, **overrides
) -> dict:
    return {
        "feed_id": "f",
        "trip_id": trip_id,
        "stop_id": stop_id,
        "arrival_time": format_gtfs_time(arrival_seconds),
        "departure_time": (
            None
            if arrival_seconds is None
            else format_gtfs_time(arrival_seconds + dwell)
        ),
        "stop_sequence": None if sequence is None else str(sequence),
    } | overrides


def trip(trip_id, route_id, **overrides) -> dict:
    return {"feed_id": "f", "trip_id": trip_id, "route_id": route_id} | overrides


def make_stop(stop_id, parent=None, lat=None, lon=None, **overrides) -> dict:
    coordinates = {"stop_lat": f"{lat}", "stop_lon": f"{lon}"}
    return (
        {"feed_id": "f", "stop_id": stop_id, "parent_station": parent}
        | coordinates
        | overrides
    )


def make_transfer_rule(
    from_stop, to_stop, rule_type=None, seconds=None, **overrides
) -> dict:
    endpoints = {"feed_id": "f", "from_stop_id": from_stop, "to_stop_id": to_stop}
    return (
        endpoints
        | {"transfer_type": f"{rule_type}", "min_transfer_time": f"{seconds}"}
        | overrides
    )


def make_calendar(service_id: str, weekdays: str) -> dict:
    """Build a calendar row covering 1970. ``weekdays`` has one 0/1 service flag per day, starting on Monday."""
    return {
        "service_id": service_id,
        "start_date": "19700101",
        "end_date": "19701231",
    } | dict(zip(WEEKDAYS, weekdays))


def entity(trip_id, route_id, arrivals: Sequence[tuple], start_date="19700101") -> dict:
    """Build a trip update entity from ``arrivals``, a sequence of (stop ID, predicted arrival time) pairs."""
    updates = [
        {"stop_id": stop_id, "arrival": {"time": time}} for stop_id, time in arrivals
    ]
    trip_descriptor = {
        "trip_id": trip_id,
        "route_id": route_id,
        "start_date": start_date,
    }
    return {"trip_update": {"trip": trip_descriptor, "stop_time_update": updates}}


def make_message(
    message_id: int, timestamp: int | None, *entities: dict | None, feed="f"
) -> dict:
    metadata = {
        "message_id": message_id,
        "feed": feed,
        "received_at": utc_datetime(message_id),
    }
    return metadata | {"header": {"timestamp": timestamp}, "entity": list(entities)}


def make_edge_case_messages(count: int, seed: int = 0) -> list[dict]:
    """Generate messages for two feeds with stale, duplicate, null and future timestamps.

    The data is skewed towards one trip and one stop.
    """
    rng = random.Random(seed)

    def make_arrival(now: int) -> tuple:
        return rng.choice("hhhpq"), (
            None if rng.random() < 0.05 else now + rng.randrange(500)
        )

    messages = []
    for i in range(count):
        now = 3000 + 50 * i + (30_000 if i > 0.8 * count else 0)
        entities = [
            entity(
                rng.choice(["busy", "busy", "busy", "t1", "t2", f"rare{i % 14}", ""]),
                rng.choice("AAB"),
                [make_arrival(now) for _ in range(3)],
            )
            for _ in range(rng.randrange(4))
        ]
        timestamp = rng.choice(
            [now] * 6 + [now - 50, now - 150, now - 700, now + 100, None]
        )
        messages.append(
            make_message(7 * i, timestamp, *entities, feed=rng.choice("fg"))
        )
    return messages


def make_route_window(
    route_id, start: int, mean, stddev=0.0, updates=1, seconds=120, **overrides
) -> dict:
    return {
        "route_id": route_id,
        "window_start": utc_datetime(start),
        "window_end": utc_datetime(start + seconds),
        "avg_abs_prediction_drift_seconds": mean,
        "stddev_prediction_drift_seconds": stddev,
        "update_count": updates,
        "trip_count": 1,
        "stop_count": 1,
    } | overrides


def make_transit_leg(route_id, from_name="a", to_name="b", **overrides) -> dict:
    route = {
        "mode": "BUS",
        "transitLeg": True,
        "routeId": f"agency:1:{route_id}",
        "routeShortName": route_id,
    }
    return route | {"from": {"name": from_name}, "to": {"name": to_name}} | overrides


def make_itinerary(seconds, *legs: dict, **overrides) -> dict:
    return {
        "duration": seconds,
        "transfers": max(len(legs) - 1, 0),
        "legs": list(legs),
    } | overrides


def make_request(request_id: int, *itineraries: dict, **overrides) -> dict:
    coordinates = dict.fromkeys(("from_lat", "from_lon", "to_lat", "to_lon"), 1.0)
    response = json.dumps({"plan": {"itineraries": list(itineraries)}})
    return (
        {
            "request_id": request_id,
            "requested_at": utc_datetime(0),
            "response": response,
        }
        | coordinates
        | overrides
    )


def make_zip_archive(members: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_archive_rows(*archives: tuple[str, str, bytes]) -> list[dict]:
    """Build ``schedule_archives`` rows from (run ID, file name, content) tuples."""
    columns = ("archive_id", "run_id", "file_name", "content")
    return [
        dict(zip(columns, (archive_id, *archive)))
        for archive_id, archive in enumerate(archives)
    ]
