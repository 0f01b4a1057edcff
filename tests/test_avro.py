import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from promolake.functions import avro
from promolake.schema import ddl
from promolake.session import create_local_dataframe
from tests import plain_avro
from tests.helpers import assert_same_rows

SCHEMA = avro.AvroSchema(
    "Sample", 258, {"id": "bigint", "name": "string", "rate": "float", "count": "int"}
)


def sample_records() -> list[dict]:
    boundary_values = [
        sign * 2**bits + offset
        for bits in range(63)
        for sign in (1, -1)
        for offset in (0, -1)
    ]
    return [
        {
            "id": value,
            "name": "é😀," * index,
            "rate": index / 4,
            "count": max(min(value, 2**31 - 1), -(2**31)),
        }
        for index, value in enumerate([*boundary_values, 2**63 - 1, -(2**63)])
    ]


def decoded(spark, messages: list):
    messages_df = create_local_dataframe(
        spark, list(enumerate(messages)), "no int, message binary"
    )
    record = F.col("record")
    return (
        messages_df.withColumn("record", avro.decode(F.col("message"), SCHEMA))
        .filter(record.isNotNull() & avro.has_valid_text(record, SCHEMA))
        .select(
            "no",
            *[record[name].cast(data_type) for name, data_type in SCHEMA.fields.items()]
        )
    )


def test_encode_matches_avro_spec_example(spark):
    schema = avro.AvroSchema("test", 1, {"a": "bigint", "b": "string"})
    message = (
        create_local_dataframe(spark, [(27, "foo")], "a bigint, b string")
        .select(avro.encode(schema))
        .first()[0]
    )
    assert message.hex() == "0000000001" + "3606666f6f"


def test_encode_matches_reference_encoder(spark):
    records = sample_records()
    df = create_local_dataframe(
        spark, [tuple(record.values()) for record in records], ddl(SCHEMA.fields)
    )
    assert_same_rows(
        df.select(avro.encode(SCHEMA)),
        [(plain_avro.encode(SCHEMA, record),) for record in records],
    )


def test_decode_matches_reference_decoder_on_valid_and_corrupt_messages(spark):
    rng = random.Random(3)
    valid_messages = [plain_avro.encode(SCHEMA, record) for record in sample_records()]
    messages = [None, b"", SCHEMA.frame, SCHEMA.frame + b"\xff" * 30, *valid_messages]
    # Simulate corruption by truncating messages, appending bytes or replacing bytes.
    for message in valid_messages * 10:
        offset = (
            rng.randrange(min(len(message), 25))
            if rng.random() < 0.5
            else len(message) - rng.randint(1, 6)
        )
        noise = rng.randbytes(rng.randint(1, 2))
        messages += [
            message[:offset],
            message + noise,
            message[:offset] + noise + message[offset + 1 :],
        ]
    rng.shuffle(messages)
    records = [plain_avro.decode(SCHEMA, message) for message in messages]
    expected = [
        (index, *record.values()) for index, record in enumerate(records) if record
    ]
    assert len(valid_messages) < len(expected) < len(messages) / 2
    assert_same_rows(decoded(spark, messages), expected)


def test_decode_handles_batch_of_null_and_empty_messages(spark):
    assert decoded(spark, [None, b"", None]).isEmpty()


def test_encode_rejects_null_fields(spark):
    df = create_local_dataframe(spark, [(None, "a", 1.0, 1)], ddl(SCHEMA.fields))
    with pytest.raises(PythonException, match="cannot be null"):
        df.select(avro.encode(SCHEMA)).collect()
