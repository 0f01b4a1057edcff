"""Consumer that validates topic records against their schemas, decodes them and lands them as CSV."""

import json
import logging
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from promolake.functions import avro
from promolake.functions.avro import AvroSchema
from promolake.functions.rows import evaluate_once
from promolake.schema import STREAM_RECORD_SCHEMA, ddl
from promolake.session import create_local_dataframe
from promolake.sources import inputs
from promolake.sources.csv_files import csv_table, export_csv
from promolake.sources.files import HadoopFileSystem
from promolake.sources.registry import load_folder_schemas
from promolake.sources.topics import KEY_SCHEMA, NARROW_VALUE_SCHEMA, VALUE_SCHEMA
from promolake.sources.warehouse import Table, Warehouse
from promolake.streaming.sinks import (
    append_batch,
    build_append_sink,
    cached,
    build_foreach_batch_sink,
    run_streams,
)

log = logging.getLogger(__name__)

DRAINED_CAMPAIGNS = csv_table("drained_campaigns", "raw")
DRAINED_CAMPAIGNS_FILE = csv_table("drained_campaigns_file", "raw")
DECODED_CAMPAIGNS = Table("decoded_campaigns", "raw")
UNREADABLE_RECORDS = Table("unreadable_records", "quarantine")
FAULTY_RECORDS = Table("faulty_records", "quarantine")

_QUARANTINE_COLUMNS = (*inputs.TOPIC_RECORDS.columns, "reason")


def decode_values(
    records: DataFrame, writer_schemas: Sequence[AvroSchema]
) -> DataFrame:
    """Decode each value by its schema ID into `record`, and set `reason` if it cannot be decoded."""
    value = F.col("msg_value")
    record = F.col("record")
    reason = (
        F.when(value.isNull(), "no_value")
        .when(
            (F.length(value) < avro.FRAME_BYTES) | ~F.startswith(value, F.lit(b"\x00")),
            "bad_frame",
        )
        .when(
            ~value.substr(1, avro.FRAME_BYTES).isin(
                [schema.frame for schema in writer_schemas]
            ),
            "unknown_schema",
        )
        .when(record.isNull() | ~avro.has_valid_text(record, VALUE_SCHEMA), "bad_body")
    )
    decoded = evaluate_once(
        avro.decode_with_reader_schema(value, writer_schemas, VALUE_SCHEMA)
    )
    return records.withColumn("record", decoded).withColumn("reason", reason)


def faulty_records(
    records: DataFrame,
    key_schemas: Sequence[AvroSchema] = (KEY_SCHEMA,),
    value_schemas: Sequence[AvroSchema] = (VALUE_SCHEMA,),
) -> DataFrame:
    """Return the raw records whose value cannot be decoded or whose key doesn't match the value's campaign_id."""
    key = avro.decode_with_reader_schema(F.col("msg_key"), key_schemas, KEY_SCHEMA)
    key_error = F.when(
        ~key["campaign_id"].eqNullSafe(F.col("record.campaign_id")), "bad_key"
    )
    return (
        decode_values(records, value_schemas)
        .withColumn("reason", F.coalesce("reason", key_error))
        .filter(F.col("reason").isNotNull())
        .select(*_QUARANTINE_COLUMNS)
    )


def build_quarantine_job(
    warehouse: Warehouse, records: DataFrame, *schemas: Sequence[AvroSchema]
) -> DataStreamWriter:
    return build_append_sink(
        warehouse, FAULTY_RECORDS, faulty_records(records, *schemas)
    )


def drain(
    warehouse: Warehouse,
    records: DataFrame,
    get_schemas: Callable[[], Sequence[AvroSchema]] = lambda: [VALUE_SCHEMA],
    every: str | None = None,
) -> Counter:
    """Write valid topic records as CSV, quarantine the rest, and return 'fetched' and 'landed' counts.

    `get_schemas` is called for every micro-batch, since a producer may have changed its writer schema.
    """
    counts: Counter = Counter()
    is_valid = F.col("reason").isNull()
    # Only invalid records need their original bytes in the cache.
    raw_record = F.when(~is_valid, F.struct(*_QUARANTINE_COLUMNS)).alias("as_sent")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            decode_values(batch_df, get_schemas()).select(
                *_record_columns(), "reason", raw_record
            )
        ) as decoded_df:
            n_fetched, n_valid = decoded_df.agg(
                F.count("*"), F.count_if(is_valid)
            ).first()
            if n_valid:
                append_batch(
                    warehouse,
                    DRAINED_CAMPAIGNS,
                    decoded_df.filter(is_valid).select(*STREAM_RECORD_SCHEMA),
                    batch_id,
                )
            if n_valid < n_fetched:
                append_batch(
                    warehouse,
                    UNREADABLE_RECORDS,
                    decoded_df.filter(~is_valid).select("as_sent.*"),
                    batch_id,
                )
        counts.update(fetched=n_fetched, landed=n_valid)

    run_streams(
        build_foreach_batch_sink(warehouse, DRAINED_CAMPAIGNS, records, process_batch),
        every=every,
    )
    log.info("Fetched %d records and landed %d", counts["fetched"], counts["landed"])
    return counts


def build_decoding_job(
    warehouse: Warehouse,
    records: DataFrame,
    get_schemas: Callable[[], Sequence[AvroSchema]],
) -> DataStreamWriter:
    """Build a stream that appends valid records to Parquet with record_id and schema_id, and quarantines the rest."""
    is_valid = F.col("reason").isNull()
    schema_id = (
        F.conv(F.hex(F.substring("msg_value", 2, 4)), 16, 10)
        .cast("int")
        .alias("schema_id")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(decode_values(batch_df, get_schemas())) as decoded_df:
            valid_df = decoded_df.filter(is_valid).select(
                "record_id", schema_id, *_record_columns()
            )
            append_batch(warehouse, DECODED_CAMPAIGNS, valid_df, batch_id)
            invalid_df = decoded_df.filter(~is_valid).select(*_QUARANTINE_COLUMNS)
            warehouse.append(
                UNREADABLE_RECORDS, invalid_df, f"{DECODED_CAMPAIGNS.name}-{batch_id}"
            )

    return build_foreach_batch_sink(
        warehouse, DECODED_CAMPAIGNS, records, process_batch
    )


def read_drained_records(warehouse: Warehouse) -> DataFrame:
    """Read the landed CSV. Topic records have no nulls, so empty fields are read as empty strings."""
    if not warehouse.exists(DRAINED_CAMPAIGNS):
        return create_local_dataframe(warehouse.spark, [], ddl(STREAM_RECORD_SCHEMA))
    return warehouse.read(DRAINED_CAMPAIGNS).select(*STREAM_RECORD_SCHEMA).fillna("")


def export_drained(warehouse: Warehouse) -> str | None:
    """Export all landed records to a single CSV file and return its folder, or None if there are no records."""
    return export_csv(
        warehouse,
        DRAINED_CAMPAIGNS_FILE,
        read_drained_records(warehouse),
        single_file=True,
    )


def stream_drain_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the earliest offset into CSV in the raw zone, and return the landed records."""
    warehouse = Warehouse.temporary(spark)
    drain(warehouse, inputs.TOPIC_RECORDS.stream(spark, data_dir))
    return read_drained_records(warehouse)


def stream_decode_by_schema_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic record by its schema ID, using a file-based registry with two schemas."""
    warehouse = Warehouse.temporary(spark)
    registry = HadoopFileSystem(spark, f"{warehouse.base}/registry")
    for schema in (VALUE_SCHEMA, NARROW_VALUE_SCHEMA):
        registry.create_text(
            f"{registry.root}/{schema.schema_id}.avsc", json.dumps(schema.definition())
        )
    source = inputs.Input(
        inputs.TOPIC_RECORDS.name,
        {"record_id": "bigint", **inputs.TOPIC_RECORDS.columns},
    )
    run_streams(
        build_decoding_job(
            warehouse,
            source.stream(spark, data_dir),
            lambda: load_folder_schemas(registry, VALUE_SCHEMA),
        )
    )
    return warehouse.read(DECODED_CAMPAIGNS)


def stream_topic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine topic records with an invalid key or value, and return their partition, offset, reason and size."""
    warehouse = Warehouse.temporary(spark)
    run_streams(
        build_quarantine_job(warehouse, inputs.TOPIC_RECORDS.stream(spark, data_dir))
    )
    return warehouse.read(FAULTY_RECORDS).select(
        "partition_no",
        "offset_no",
        "reason",
        F.length("msg_value").alias("value_bytes"),
    )


def _record_columns() -> list[Column]:
    return [
        F.col("record")[name].cast(data_type).alias(name)
        for name, data_type in STREAM_RECORD_SCHEMA.items()
    ]
