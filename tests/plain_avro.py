"""Scalar reference implementation of the Avro specification, used to verify the batch codec."""

import io
import struct


def encode_long(number: int) -> bytes:
    remaining = 2 * number if number >= 0 else -2 * number - 1
    encoded = b""
    while remaining >= 128:
        remaining, low_bits = divmod(remaining, 128)
        encoded += bytes([128 + low_bits])
    return encoded + bytes([remaining])


def encode(schema, record: dict) -> bytes:
    message = struct.pack(">bi", 0, schema.schema_id)
    for name, field_type in schema.fields.items():
        if field_type == "string":
            message += encode_long(len(record[name].encode())) + record[name].encode()
        else:
            message += (
                struct.pack("<f", record[name])
                if field_type == "float"
                else encode_long(record[name])
            )
    return message


def decode(schema, message: bytes | None) -> dict | None:
    """Return the decoded record, or None if the message is not exactly one valid framed record."""
    if message is None or message[:5] != struct.pack(">bi", 0, schema.schema_id):
        return None
    body = io.BytesIO(message[5:])
    try:
        record = {
            name: _read_field(body, field_type)
            for name, field_type in schema.fields.items()
        }
    except ValueError:
        return None
    return None if body.read() else record


def _read_field(body: io.BytesIO, field_type: str):
    if field_type == "string":
        return _read_bytes(body, _read_number(body, 32)).decode()
    if field_type == "float":
        return struct.unpack("<f", _read_bytes(body, 4))[0]
    return _read_number(body, 64 if field_type == "bigint" else 32)


def _read_bytes(body: io.BytesIO, length: int) -> bytes:
    content = body.read(length)
    if len(content) != length:
        raise ValueError("cut short")
    return content


def _read_number(body: io.BytesIO, bit_width: int) -> int:
    zigzag = 0
    for byte_index in range(10):
        continuation_bit, low_bits = divmod(_read_bytes(body, 1)[0], 128)
        zigzag += low_bits * 128**byte_index
        if not continuation_bit and zigzag < 2**bit_width:
            return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
        if not continuation_bit:
            break
    raise ValueError("out of range")
