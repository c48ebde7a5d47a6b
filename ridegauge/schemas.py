"""DDL schemas for the input and serving tables."""


def build_string_schema(*columns: str) -> str:
    return ", ".join(f"{name} string" for name in columns)


def _entity_array_type(stop_update_fields: str) -> str:
    trip_type = "struct<trip_id:string,route_id:string,start_date:string>"
    updates_type = f"array<struct<stop_id:string,{stop_update_fields}>>"
    return f"array<struct<id:string,trip_update:struct<trip:{trip_type},stop_time_update:{updates_type}>>>"


WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
CALENDAR_SCHEMA = build_string_schema("service_id", *WEEKDAYS, "start_date", "end_date")
CALENDAR_DATE_SCHEMA = build_string_schema("service_id", "date", "exception_type")
ROUTE_SCHEMA = build_string_schema(
    "route_id", "route_short_name", "route_type", "feed_id"
)
SCHEDULE_ARCHIVE_SCHEMA = (
    "archive_id bigint, run_id string, file_name string, content binary"
)

_POLL_FIELDS = "message_id bigint, feed string, received_at timestamp"
_STOP_EVENT_TYPE = "struct<time:bigint,delay:int>"

FEED_HEADER_TYPE = "struct<timestamp:bigint>"
FEED_ENTITIES_TYPE = _entity_array_type(
    f"arrival:{_STOP_EVENT_TYPE},departure:{_STOP_EVENT_TYPE}"
)
ARRIVAL_ENTITIES_TYPE = _entity_array_type("arrival:struct<time:bigint>")

# One poll of a GTFS-Realtime feed: raw bytes, decoded, and pruned to the fields needed for arrival predictions.
FEED_PAYLOAD_SCHEMA = f"{_POLL_FIELDS}, payload binary"
FEED_MESSAGE_SCHEMA = (
    f"{_POLL_FIELDS}, header {FEED_HEADER_TYPE}, entity {FEED_ENTITIES_TYPE}"
)
ARRIVAL_MESSAGE_SCHEMA = (
    f"{_POLL_FIELDS}, header {FEED_HEADER_TYPE}, entity {ARRIVAL_ENTITIES_TYPE}"
)

_WINDOW_METRIC_FIELDS = (
    "window_start timestamp, window_end timestamp, avg_abs_prediction_drift_seconds double, "
    "stddev_prediction_drift_seconds double, update_count bigint, trip_count bigint"
)
STOP_WINDOW_SCHEMA = f"route_id string, stop_id string, {_WINDOW_METRIC_FIELDS}, ingestion_time timestamp"
ROUTE_WINDOW_SCHEMA = f"route_id string, {_WINDOW_METRIC_FIELDS}, stop_count bigint, ingestion_time timestamp"
ROUTE_RISK_SCHEMA = "route_id string, window_end timestamp, update_count bigint, risk double, explanation string"
DELAY_WINDOW_SCHEMA = (
    "route_id string, window_start timestamp, window_end timestamp, "
    "prediction_count bigint, avg_delay_seconds double, max_delay_seconds bigint, late_count bigint"
)
DRIFT_SIGNAL_SCHEMA = (
    "message_id bigint, entity_no int, update_no int, trip_id string, route_id string, stop_id string, "
    "feed_timestamp bigint, arrival_time bigint, previous_arrival_time bigint, prediction_drift_seconds bigint"
)
TRIP_SESSION_SCHEMA = (
    "trip_id string, first_seen timestamp, last_seen timestamp, "
    "prediction_count bigint, stop_count bigint, route_count bigint"
)

JOURNEY_OUTCOME_SCHEMA = (
    "request_id bigint, status string, option_count int, position int, "
    "duration_min bigint, reliability_score double, fastest boolean, explanation string"
)
JOURNEY_REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp, from_place string, to_place string, "
    "from_lat double, from_lon double, to_lat double, to_lon double, response string"
)
