"""Flat Avro records in the schema registry wire format: magic byte 0, a four-byte schema id, then the payload.

Spark's built-in `from_avro` requires a separate package, ignores trailing bytes and accepts
invalid UTF-8, so it cannot reliably detect corrupt messages. These functions are vectorised
over Arrow batches, processing one field at a time across all messages.
"""

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FRAME_BYTES = 5
_MAX_VARINT_BYTES = 10
_AVRO_TYPES = {"bigint": "long", "int": "int", "float": "float", "string": "string"}


@dataclass(frozen=True)
class AvroSchema:
    """An Avro record schema without unions: its name, registry id and the Spark type of each field."""

    name: str
    schema_id: int
    fields: Mapping[str, str]

    @property
    def frame(self) -> bytes:
        return b"\x00" + self.schema_id.to_bytes(4, "big")

    def definition(self) -> dict:
        """Return the schema in Avro's JSON format."""
        fields = [
            {"name": name, "type": _AVRO_TYPES[dtype]}
            for name, dtype in self.fields.items()
        ]
        return {
            "type": "record",
            "name": self.name,
            "namespace": "promolake",
            "fields": fields,
        }

    @classmethod
    def parse(cls, schema_id: int, definition: object) -> "AvroSchema | None":
        """Parse an Avro schema definition. Return None unless it is a flat record of supported types."""
        dtypes = {avro_type: dtype for dtype, avro_type in _AVRO_TYPES.items()}
        if not isinstance(definition, dict) or definition.get("type") != "record":
            return None
        fields = {
            field["name"]: dtypes.get(str(field["type"]))
            for field in definition["fields"]
        }
        return (
            cls(definition["name"], schema_id, fields) if all(fields.values()) else None
        )

    def provides(self, reader: "AvroSchema") -> bool:
        """Check that this schema has every reader field, ignoring case and order. Allows int-to-long promotion."""
        writer_types = {name.lower(): dtype for name, dtype in self.fields.items()}
        type_pairs = [
            (writer_types.get(name.lower()), dtype)
            for name, dtype in reader.fields.items()
        ]
        return all(
            actual == expected or (actual, expected) == ("int", "bigint")
            for actual, expected in type_pairs
        )


def encode(schema: AvroSchema) -> Column:
    """Serialise the schema's columns into a wire-format message. The columns must not contain nulls."""
    header = schema.frame
    dtypes = list(schema.fields.values())

    @F.arrow_udf("binary")
    def encode_avro(*columns: pa.Array) -> pa.Array:
        parts = [
            part
            for column, dtype in zip(columns, dtypes)
            for part in _encode_field(column, dtype)
        ]
        return pc.binary_join_element_wise(header, *parts, b"")

    return encode_avro(
        *[F.col(name).cast(dtype) for name, dtype in schema.fields.items()]
    )


def decode(message: Column, schema: AvroSchema) -> Column:
    """Deserialise a message into a struct, or null unless it has the schema's header and exactly one record.

    String fields are returned as raw bytes; use `has_valid_text` to check that they are valid UTF-8.
    """
    fields = dict(schema.fields)
    output_ddl = ", ".join(
        f"`{name}` {'binary' if dtype == 'string' else dtype}"
        for name, dtype in fields.items()
    )

    @F.arrow_udf(output_ddl)
    def decode_avro(payloads: pa.Array) -> pa.Array:
        reader = _BodyReader(payloads)
        columns = [reader.read(dtype) for dtype in fields.values()]
        return pa.StructArray.from_arrays(
            columns, list(fields), mask=pa.array(~reader.finished())
        )

    payload = F.when(
        F.startswith(message, F.lit(schema.frame)),
        F.substr(message, F.lit(FRAME_BYTES + 1)),
    )
    return decode_avro(F.coalesce(payload, F.lit(b"")))


def decode_with_reader_schema(
    message: Column, writers: Sequence[AvroSchema], reader: AvroSchema
) -> Column:
    """Decode a message with the writer schema matching its schema id, then project it onto the reader schema."""
    dtypes = {
        name: "binary" if dtype == "string" else dtype
        for name, dtype in reader.fields.items()
    }

    def decode_and_resolve(writer: AvroSchema) -> Column:
        decoded = decode(message, writer)
        writer_names = {name.lower(): name for name in writer.fields}
        if list(writer.fields.items()) == list(reader.fields.items()):
            return decoded
        fields = [
            decoded[writer_names[name.lower()]].cast(dtype).alias(name)
            for name, dtype in dtypes.items()
        ]
        return F.when(decoded.isNotNull(), F.struct(*fields))

    null_struct = F.lit(None).cast(
        f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in dtypes.items())}>"
    )
    return F.coalesce(*map(decode_and_resolve, writers), null_struct)


def has_valid_text(decoded: Column, schema: AvroSchema) -> Column:
    """Check that every string field of a decoded record is valid UTF-8."""
    string_fields = [
        decoded[name].cast("string")
        for name, dtype in schema.fields.items()
        if dtype == "string"
    ]
    return F.is_valid_utf8(F.concat_ws(" ", *string_fields))


def _encode_field(column: pa.Array, dtype: str) -> list[pa.Array]:
    if column.null_count:
        raise ValueError("An Avro field without a union cannot be null")
    if dtype == "string":
        return [
            _encode_varints(pc.binary_length(column).to_numpy()),
            column.cast(pa.binary()),
        ]
    if dtype == "float":
        return [
            _binary_array(
                column.to_numpy().astype("<f4").view(np.uint8), np.full(len(column), 4)
            )
        ]
    return [_encode_varints(column.to_numpy())]


def _encode_varints(numbers: np.ndarray) -> pa.Array:
    """Encode each number as a zigzag varint: seven bits per byte, least significant group first."""
    signed = numbers.astype(np.int64)
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    shifts = np.arange(0, int(zigzag.max(initial=1)).bit_length(), 7, dtype=np.uint64)
    remaining = zigzag[:, None] >> shifts
    write_mask = (remaining != 0) | (shifts == 0)
    octets = (remaining & 0x7F).astype(np.uint8) | (
        (remaining > 0x7F).astype(np.uint8) << 7
    )
    return _binary_array(octets[write_mask], write_mask.sum(axis=1))


def _binary_array(octets: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(octets)]
    )


class _BodyReader:
    """Vectorised payload reader with one cursor per message. Each cursor stays within its message's bounds."""

    def __init__(self, payloads: pa.Array):
        payloads = payloads.cast(pa.large_binary())
        _, offsets, self._buffer = payloads.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            payloads.offset : payloads.offset + len(payloads) + 1
        ]
        self._octets = np.frombuffer(self._buffer, np.uint8)
        self._at = bounds[:-1].copy()
        self._end = bounds[1:]
        self._sound = np.ones(len(payloads), bool)

    def read(self, dtype: str) -> pa.Array:
        return {
            "bigint": self._long,
            "int": self._int,
            "float": self._float,
            "string": self._bytes,
        }[dtype]()

    def finished(self) -> np.ndarray:
        """Return a mask of the messages that were fully consumed without errors."""
        return self._sound & (self._at == self._end)

    def _long(self) -> pa.Array:
        return pa.array(self._varint())

    def _int(self) -> pa.Array:
        int64_values = self._varint()
        int32_values = int64_values.astype(np.int32)
        self._sound &= int32_values == int64_values
        return pa.array(int32_values)

    def _float(self) -> pa.Array:
        start = self._skip(4)
        values = np.zeros(len(start), np.float32)
        values[self._sound] = (
            self._octets[start[self._sound, None] + np.arange(4)].view("<f4").ravel()
        )
        return pa.array(values)

    def _bytes(self) -> pa.Array:
        start = self._skip(self._varint())
        # With these offsets, even slices are the field values and odd slices are the gaps between them.
        offsets = np.append(np.column_stack([start, self._at]), len(self._octets))
        slices = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), self._buffer],
        )
        return slices.take(np.arange(0, len(slices), 2)).cast(pa.binary())

    def _skip(self, length: np.ndarray | int) -> np.ndarray:
        start = self._at
        self._sound &= (length >= 0) & (length <= self._end - start)
        self._at = start + np.where(self._sound, length, 0)
        return start

    def _varint(self) -> np.ndarray:
        zigzag = np.zeros(len(self._at), np.uint64)
        active_rows = np.flatnonzero(self._sound)
        for byte_index in range(_MAX_VARINT_BYTES):
            is_truncated = self._at[active_rows] == self._end[active_rows]
            self._sound[active_rows[is_truncated]] = False
            active_rows = active_rows[~is_truncated]
            octet = self._octets[self._at[active_rows]]
            self._at[active_rows] += 1
            zigzag[active_rows] |= (octet & 0x7F).astype(np.uint64) << np.uint64(
                7 * byte_index
            )
            if byte_index == _MAX_VARINT_BYTES - 1:
                self._sound[active_rows[octet > 1]] = False
            active_rows = active_rows[octet > 0x7F]
            if not len(active_rows):
                break
        return (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag & np.uint64(1)).view(
            np.int64
        )
