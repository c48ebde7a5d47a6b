"""Decode GTFS-Realtime protobuf payloads into nested feed messages on the executors."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ridegauge.schemas import (
    ARRIVAL_ENTITIES_TYPE,
    FEED_ENTITIES_TYPE,
    FEED_HEADER_TYPE,
)

try:
    from google.protobuf import descriptor_pb2, message, message_factory
except ImportError:
    descriptor_pb2 = message = message_factory = None

# GTFS-Realtime fields to decode, per message type: (field number, name, type). All others are skipped.
# String fields are read as bytes because the format does not enforce valid UTF-8.
PROTOBUF_FIELDS = {
    "Snapshot": [(1, "header", "Header"), (2, "entity", "repeated Entity")],
    "Header": [(3, "timestamp", "int64")],
    "Entity": [(1, "id", "bytes"), (3, "trip_update", "TripUpdate")],
    "TripUpdate": [(1, "trip", "Trip"), (2, "stop_time_update", "repeated StopUpdate")],
    "Trip": [
        (1, "trip_id", "bytes"),
        (3, "start_date", "bytes"),
        (5, "route_id", "bytes"),
    ],
    "StopUpdate": [
        (2, "arrival", "StopEvent"),
        (3, "departure", "StopEvent"),
        (4, "stop_id", "bytes"),
    ],
    "StopEvent": [(1, "delay", "int32"), (2, "time", "int64")],
}

# Payload bytes to decode per batch. The decoded Python objects use many times more memory.
DECODE_BATCH_BYTES = 1 << 20


def decode_payloads(payloads: DataFrame, arrivals_only: bool = False) -> DataFrame:
    """Decode ``payload`` into ``header`` and ``entity`` in a batch or streaming DataFrame.

    Other columns pass through. Missing fields and empty strings become null, and invalid UTF-8 bytes are
    backslash-escaped. A malformed payload yields no entities; it keeps its raw bytes and gets a
    ``decode_error`` so that it can be quarantined. ``arrivals_only`` skips departures and delays, which
    dominate decoding time and are not needed to compute drift.
    """
    if descriptor_pb2 is None:
        raise ImportError(
            "decoding payloads needs the protobuf package: install ridegauge[realtime]"
        )
    entities_type, parse_stop = (
        (ARRIVAL_ENTITIES_TYPE, _parse_arrival_only)
        if arrivals_only
        else (FEED_ENTITIES_TYPE, _parse_stop_update)
    )
    passthrough_schema = payloads.drop("payload").schema
    decoded_schema = StructType.fromDDL(
        f"header {FEED_HEADER_TYPE}, entity {entities_type}, decode_error string, payload binary"
    )
    schema = StructType(passthrough_schema.fields + decoded_schema.fields)
    row_type = to_arrow_type(decoded_schema[:3])

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        snapshot_type = _build_snapshot_type()
        for batch in _split_batches_by_size(batches):
            raw_payloads = batch.column("payload")
            rows = [
                _decode_payload(snapshot_type, payload or b"", parse_stop)
                for payload in raw_payloads.to_pylist()
            ]
            header, entity, error = pa.array(rows, row_type).flatten()
            undecodable = pc.if_else(error.is_valid(), raw_payloads, None)
            columns = [
                *batch.select(passthrough_schema.names).columns,
                header,
                entity,
                error,
                undecodable,
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return payloads.mapInArrow(decode_batches, schema)


def get_undecodable_payloads(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter("decode_error IS NOT NULL").select(
        "message_id", "feed", "decode_error", "payload"
    )


def _split_batches_by_size(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches each time their payloads reach ``DECODE_BATCH_BYTES``, since Spark sizes them by row count."""
    for batch in batches:
        start = size_bytes = 0
        for end, length in enumerate(
            pc.binary_length(batch.column("payload")).to_pylist(), 1
        ):
            size_bytes += length or 0
            if size_bytes >= DECODE_BATCH_BYTES or end == len(batch):
                yield batch.take(pa.array(range(start, end)))
                start, size_bytes = end, 0


def _build_snapshot_type() -> type:
    field_proto = descriptor_pb2.FieldDescriptorProto
    proto_file = descriptor_pb2.FileDescriptorProto(
        name="snapshot.proto", syntax="proto2"
    )
    for type_name, fields in PROTOBUF_FIELDS.items():
        message_type = proto_file.message_type.add(name=type_name)
        for number, name, type_spec in fields:
            repeated, _, field_type = type_spec.rpartition(" ")
            label = (
                field_proto.LABEL_REPEATED if repeated else field_proto.LABEL_OPTIONAL
            )
            field = message_type.field.add(name=name, number=number, label=label)
            if field_type in PROTOBUF_FIELDS:
                field.type, field.type_name = field_proto.TYPE_MESSAGE, f".{field_type}"
            else:
                field.type = field_proto.Type.Value(f"TYPE_{field_type.upper()}")
    return message_factory.GetMessages([proto_file])["Snapshot"]


def _decode_payload(snapshot_type: type, payload: bytes, parse_stop: Callable) -> tuple:
    try:
        snapshot = snapshot_type.FromString(payload)
    except message.DecodeError as error:
        return None, None, str(error)
    header = (
        (_get_optional_int(snapshot.header, "timestamp"),)
        if snapshot.HasField("header")
        else None
    )
    entities = [
        (
            _decode_text(entity.id),
            (
                _parse_trip_update(entity.trip_update, parse_stop)
                if entity.HasField("trip_update")
                else None
            ),
        )
        for entity in snapshot.entity
    ]
    return header, entities, None


def _parse_trip_update(update, parse_stop: Callable) -> tuple:
    trip = update.trip
    stops = list(map(parse_stop, update.stop_time_update))
    return (
        _decode_text(trip.trip_id),
        _decode_text(trip.route_id),
        _decode_text(trip.start_date),
    ), stops


def _parse_stop_update(stop) -> tuple:
    return (
        _decode_text(stop.stop_id),
        _parse_stop_event(stop, "arrival"),
        _parse_stop_event(stop, "departure"),
    )


def _parse_arrival_only(stop) -> tuple:
    return _decode_text(stop.stop_id), (
        (_get_optional_int(stop.arrival, "time"),) if stop.HasField("arrival") else None
    )


def _parse_stop_event(stop, field_name: str) -> tuple | None:
    if not stop.HasField(field_name):
        return None
    event = getattr(stop, field_name)
    return _get_optional_int(event, "time"), _get_optional_int(event, "delay")


def _decode_text(raw: bytes) -> str | None:
    return raw.decode("utf-8", "backslashreplace") or None


def _get_optional_int(proto_message, field_name: str) -> int | None:
    return getattr(proto_message, field_name) or (
        0 if proto_message.HasField(field_name) else None
    )
