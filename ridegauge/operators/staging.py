"""Parse raw, all-string timetable tables into typed staging tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, split, when

from ridegauge.functions.text import (
    has_invalid_time_part,
    parse_decimal,
    parse_int,
    parse_service_hour,
    parse_service_seconds,
)

# The raw columns that staging reads from each table, mapped to a parser if numeric and to None otherwise.
RAW_COLUMNS: dict[str, dict[str, Callable[[str], Column] | None]] = {
    "stop_times": {
        "trip_id": None,
        "arrival_time": None,
        "departure_time": None,
        "stop_id": None,
        "stop_sequence": parse_int,
        "pickup_type": parse_int,
        "drop_off_type": parse_int,
        "timepoint": parse_int,
        "track": None,
        "note_id": None,
    },
    "trips": {
        "route_id": None,
        "service_id": None,
        "trip_id": None,
        "trip_headsign": None,
        "direction_id": parse_int,
        "block_id": None,
        "shape_id": None,
        "trip_short_name": None,
        "wheelchair_accessible": parse_int,
        "peak_offpeak": None,
    },
    "stops": {
        "stop_id": None,
        "stop_name": None,
        "stop_desc": None,
        "stop_lat": parse_decimal,
        "stop_lon": parse_decimal,
        "zone_id": None,
        "stop_url": None,
        "location_type": parse_int,
        "parent_station": None,
        "stop_code": None,
        "wheelchair_boarding": parse_int,
    },
    "transfers": {
        "from_stop_id": None,
        "to_stop_id": None,
        "transfer_type": parse_int,
        "min_transfer_time": parse_int,
        "from_route_id": None,
        "to_route_id": None,
        "from_trip_id": None,
        "to_trip_id": None,
    },
}
TIME_COLUMNS = ("arrival_time", "departure_time")


class Timetable(NamedTuple):
    """The four tables of a timetable, either all raw or all staged."""

    stop_times: DataFrame
    trips: DataFrame
    stops: DataFrame
    transfers: DataFrame


def stage(raw_df: DataFrame, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse a raw table into typed columns. Missing columns are null; ``keep`` lists extra columns to pass through.

    For stop times, also add the arrival and departure times as seconds and hours of the service day.
    """
    columns = [
        parse(name).alias(name) if parse else name
        for name, parse in RAW_COLUMNS[table].items()
    ]
    if table == "stop_times":
        arrival, departure = TIME_COLUMNS
        columns[3:3] = [
            parse_service_seconds(arrival).alias("arrival_seconds"),
            parse_service_seconds(departure).alias("departure_seconds"),
            parse_service_hour(arrival).alias("arrival_hour"),
            parse_service_hour(departure).alias("departure_hour"),
        ]
    return _add_missing_columns(raw_df, table).select(*columns, *keep)


def stage_timetable(raw: Timetable, keep: tuple[str, ...] = ()) -> Timetable:
    return Timetable(*(stage(df, table, keep) for table, df in raw._asdict().items()))


def split_valid_invalid(raw_df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split a raw table into rows that parse fully and invalid rows annotated with their ``failing_columns``."""
    failure_exprs = []
    for name in raw_df.columns:
        if table == "stop_times" and name in TIME_COLUMNS:
            failure_exprs.append(when(has_invalid_time_part(name), name))
        elif parse := RAW_COLUMNS[table].get(name):
            failure_exprs.append(when((col(name) != "") & parse(name).isNull(), name))
    failing_names = concat_ws(",", *failure_exprs)
    return raw_df.filter(failing_names == ""), raw_df.filter(
        failing_names != ""
    ).withColumn("failing_columns", split(failing_names, ","))


def _add_missing_columns(raw_df: DataFrame, table: str) -> DataFrame:
    missing = RAW_COLUMNS[table].keys() - set(raw_df.columns)
    return (
        raw_df.withColumns({name: lit(None).cast("string") for name in missing})
        if missing
        else raw_df
    )
