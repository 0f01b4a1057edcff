"""End-to-end streaming pipeline: CSV lines through the keyed Avro topic and back to CSV."""

import logging
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.plans.cleaning import run_cleaning
from promolake.plans.ingest import run_ingest
from promolake.schema import RECORD_SCHEMA
from promolake.session import ConfigurationError
from promolake.sources import inputs
from promolake.sources.topics import (
    SERVERS_SETTING,
    FolderTopic,
    Topic,
    get_configured_topic,
    folder_topic,
)
from promolake.sources.warehouse import Warehouse
from promolake.streaming.consumer import drain, read_drained_records
from promolake.streaming.producer import campaign_partition_column, publish

log = logging.getLogger(__name__)

EXCHANGE_FOLDER_SETTING = "spark.promolake.kafka.exchangeFolder"


def run_stream_pipeline(
    warehouse: Warehouse, lines: DataFrame, topic: Topic
) -> Counter:
    """Publish new lines, then consume new records. The producer and consumer resume from separate checkpoints."""
    counts = publish(warehouse, lines, topic) + drain(
        warehouse, topic.stream(warehouse.spark), topic.value_schemas
    )
    log.info(
        "Published %d records and landed %d", counts["delivered"], counts["landed"]
    )
    return counts


def stream_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered files through a folder-backed topic and return the CSV records written by the consumer."""
    warehouse = Warehouse.temporary(spark)
    run_stream_pipeline(
        warehouse,
        inputs.DELIVERY_LINES.stream(spark, data_dir),
        folder_topic(warehouse),
    )
    return read_drained_records(warehouse)


def clean_batch_and_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the batch deliveries, drain the topic, and return the cleaned union of both sources."""
    warehouse = Warehouse.temporary(spark)
    landed = run_ingest(warehouse, inputs.DELIVERY_LINES.read(spark, data_dir))
    drain(warehouse, inputs.TOPIC_RECORDS.stream(spark, data_dir))
    return run_cleaning(
        warehouse, landed.select(*RECORD_SCHEMA).union(read_drained_records(warehouse))
    )


def stream_broker_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered files through the configured broker and return published and landed counts per partition.

    The producer and consumer checkpoint to the exchange folder, so a second call processes only new data.
    Falls back to a folder-backed topic if no broker is configured; the `transport` column shows which was used.
    """
    folder = spark.conf.get(EXCHANGE_FOLDER_SETTING, None)
    if spark.conf.get(SERVERS_SETTING, None) and not folder:
        raise ConfigurationError(
            f"{SERVERS_SETTING} is set, but {EXCHANGE_FOLDER_SETTING} is not"
        )
    warehouse = (
        Warehouse(spark, folder, "promolake_exchange")
        if folder
        else Warehouse.temporary(spark)
    )
    topic = get_configured_topic(warehouse)
    if isinstance(topic, FolderTopic):
        log.warning(
            "%s is not set; exchanging through %s instead", SERVERS_SETTING, topic.path
        )
    run_stream_pipeline(warehouse, inputs.DELIVERY_LINES.stream(spark, data_dir), topic)

    published = topic.read(spark).select(
        "partition_no", F.lit(False).alias("is_landed")
    )
    landed = read_drained_records(warehouse).select(
        campaign_partition_column(), F.lit(True)
    )
    return (
        published.union(landed)
        .groupBy(F.lit(topic.transport).alias("transport"), "partition_no")
        .agg(
            F.count_if(~F.col("is_landed")).alias("n_published"),
            F.count_if("is_landed").alias("n_landed"),
        )
    )
