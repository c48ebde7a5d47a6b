"""A minimal protobuf encoder and decoder for converting between binary payloads and decoded messages."""

from io import BytesIO

# GTFS-Realtime field numbers by field name.
FIELD_NUMBERS = {
    "header": 1,
    "timestamp": 3,
    "entity": 2,
    "id": 1,
    "trip_update": 3,
    "trip": 1,
    "trip_id": 1,
    "start_date": 3,
    "route_id": 5,
    "stop_time_update": 2,
    "arrival": 2,
    "departure": 3,
    "stop_id": 4,
    "delay": 1,
    "time": 2,
    "extension": 1001,
}


def encode(fields: dict) -> bytes:
    parts = []
    for field_name, values in fields.items():
        for value in values if isinstance(values, list) else [values]:
            if isinstance(value, int):
                parts.append(
                    _encode_varint(FIELD_NUMBERS[field_name] << 3)
                    + _encode_varint(value % 2**64)
                )
            elif value is not None:
                body = (
                    value.encode(errors="surrogateescape")
                    if isinstance(value, str)
                    else encode(value)
                )
                parts.append(
                    _encode_varint(FIELD_NUMBERS[field_name] << 3 | 2)
                    + _encode_varint(len(body))
                    + body
                )
    return b"".join(parts)


def as_payload(message: dict) -> dict:
    return message | {
        "payload": encode({"header": message["header"], "entity": message["entity"]})
    }


def decode_field_values(data: bytes, field_name: str) -> list[int | bytes]:
    """Return all values of a field in a well-formed message: varints as unsigned ints, other wire types as bytes."""
    stream, values = BytesIO(data), []
    while stream.tell() < len(data):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        value = (
            _read_varint(stream)
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or _read_varint(stream))
        )
        values += [value] if field_number == FIELD_NUMBERS[field_name] else []
    return values


def _read_varint(stream: BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 128 else byte - 128 + (_read_varint(stream) << 7)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
