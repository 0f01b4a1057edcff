"""Producer that parses incoming CSV lines, encodes them as Avro and publishes them keyed by campaign."""

import logging
from collections import Counter
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.functions import avro
from promolake.functions.text import strip_currency
from promolake.plans.ingest import (
    ACCEPTED,
    REJECTION_COLUMNS,
    is_record_line,
    validate_lines,
)
from promolake.schema import RECORD_SCHEMA
from promolake.session import map_concurrently
from promolake.sources import inputs
from promolake.sources.csv_files import with_line_numbers
from promolake.sources.topics import TOPIC_PARTITIONS, Topic, folder_topic
from promolake.sources.warehouse import Table, Warehouse
from promolake.streaming.sinks import cached, with_checkpoint_location, run_streams

log = logging.getLogger(__name__)

UNPUBLISHED_LINES = Table("unpublished_lines", "quarantine")


def campaign_partition_column() -> Column:
    return F.pmod(F.hash("campaign_id"), F.lit(TOPIC_PARTITIONS))


def encode_records(records: DataFrame, topic: Topic) -> DataFrame:
    """Encode each record as an Avro key and value, and assign its topic partition."""
    return records.withColumn(
        "acquisition_cost", strip_currency("acquisition_cost")
    ).select(
        campaign_partition_column().alias("partition_no"),
        avro.encode(topic.key_schema).alias("msg_key"),
        avro.encode(topic.value_schema).alias("msg_value"),
    )


def publish(
    warehouse: Warehouse, lines: DataFrame, topic: Topic, every: str | None = None
) -> Counter:
    """Publish a stream of lines, quarantine unparseable ones, and return 'delivered' and 'failed' counts.

    Lines are numbered and validated once, as in the batch ingest, but empty numeric fields are rejected
    because the Avro schema is non-nullable. Every task writes to all topic partitions, so parallelism
    is independent of the topic's partition count.
    """
    counts: Counter = Counter()
    job_name = f"{topic.transport}_producer"
    is_accepted = F.isnull("refusal")
    rejection = F.when(
        F.col("outcome") != ACCEPTED, F.struct(*REJECTION_COLUMNS)
    ).alias("refusal")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = validate_lines(
            with_line_numbers(batch_df).filter(is_record_line()), numbers_required=True
        )
        with cached(validated_df.select(*RECORD_SCHEMA, rejection)) as validated_df:
            n_delivered, n_failed = validated_df.agg(
                F.count_if(is_accepted), F.count("refusal")
            ).first()
            writes = [
                partial(
                    topic.send,
                    encode_records(validated_df.filter(is_accepted), topic),
                    batch_id,
                )
            ]
            if n_failed:
                rejected_df = validated_df.filter(~is_accepted).select("refusal.*")
                writes.append(
                    partial(
                        warehouse.append,
                        UNPUBLISHED_LINES,
                        rejected_df,
                        f"{job_name}-{batch_id}",
                    )
                )
            map_concurrently(warehouse.spark, lambda write: write(), writes)
        counts.update(delivered=n_delivered, failed=n_failed)

    run_streams(
        with_checkpoint_location(
            lines.writeStream.foreachBatch(process_batch), warehouse, job_name
        ),
        every=every,
    )
    log.info(
        "Delivered %d records; %d lines failed", counts["delivered"], counts["failed"]
    )
    return counts


def stream_publish_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the input files into a file-based topic and return its keys and values in hex."""
    warehouse = Warehouse.temporary(spark)
    topic = folder_topic(warehouse)
    publish(warehouse, inputs.DELIVERY_LINES.stream(spark, data_dir), topic)
    return topic.read(spark).select(
        avro.decode(F.col("msg_key"), topic.key_schema)["campaign_id"].alias(
            "campaign_id"
        ),
        "partition_no",
        F.lower(F.hex("msg_key")).alias("key_hex"),
        F.lower(F.hex("msg_value")).alias("value_hex"),
    )
