"""The campaign topic, backed by Kafka or by a directory when no broker is configured.

Both implementations read and write the columns of `inputs.TOPIC_RECORDS`, so producers and
consumers are independent of the transport.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.functions.avro import AvroSchema
from promolake.schema import STREAM_RECORD_SCHEMA
from promolake.session import ConfigurationError
from promolake.sources.files import HadoopFileSystem
from promolake.sources.inputs import BATCH_SIZE_OPTIONS, TOPIC_RECORDS
from promolake.sources.registry import register_schema, fetch_writer_schemas
from promolake.sources.warehouse import Warehouse

TOPIC_PARTITIONS = 10
KEY_SCHEMA = AvroSchema("CampaignKey", 1, {"campaign_id": "bigint"})
VALUE_SCHEMA = AvroSchema("CampaignRecord", 2, STREAM_RECORD_SCHEMA)

# The schema used by legacy producers: capitalised field names and a 32-bit campaign id.
NARROW_VALUE_SCHEMA = AvroSchema(
    "CampaignRecord",
    7,
    {
        name.title(): dtype
        for name, dtype in {**STREAM_RECORD_SCHEMA, "campaign_id": "int"}.items()
    },
)

SERVERS_SETTING = "spark.promolake.kafka.bootstrapServers"
REGISTRY_SETTING = "spark.promolake.kafka.schemaRegistryUrl"
TOPIC_SETTING = "spark.promolake.kafka.topic"

# The producer waits for the partition leader's ack, retries failed sends, and batches records.
_PRODUCER_OPTIONS = {
    "kafka.acks": "1",
    "kafka.retries": "15",
    "kafka.retry.backoff.ms": "100",
    "kafka.linger.ms": "100",
    "kafka.batch.size": "131072",
}
_RECORDS_PER_BATCH = 200_000_000


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as one Parquet directory per partition. Writes are idempotent if a batch is replayed.

    Consumers track their progress by file, so records have no offsets.
    """

    path: str
    batch_size: Mapping[str, str] = field(default_factory=BATCH_SIZE_OPTIONS.copy)
    key_schema: AvroSchema = KEY_SCHEMA
    value_schema: AvroSchema = VALUE_SCHEMA
    transport = "folder"

    def key_schemas(self) -> list[AvroSchema]:
        return [self.key_schema]

    def value_schemas(self) -> list[AvroSchema]:
        return [self.value_schema]

    def send(self, messages: DataFrame, batch_id: int) -> None:
        writer = messages.withColumn(
            "sent_at", F.current_timestamp()
        ).write.partitionBy("partition_no")
        staging_dir = f"{self.path}-loads/batch-{batch_id}"
        HadoopFileSystem(messages.sparkSession, self.path).add_once(
            self.path, staging_dir, writer.parquet, "partition_no=*/part-*"
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return (
            spark.readStream.schema(TOPIC_RECORDS.ddl)
            .options(**self.batch_size)
            .parquet(self._folder(spark))
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(TOPIC_RECORDS.ddl).parquet(self._folder(spark))

    def _folder(self, spark: SparkSession) -> str:
        """Return the topic directory, creating it in case a consumer starts before the producer."""
        HadoopFileSystem(spark, self.path).create_folder(self.path)
        return self.path


@dataclass(frozen=True)
class KafkaTopic:
    """An existing Kafka topic with ten partitions. Requires Spark's `spark-sql-kafka-0-10` package.

    Spark's Kafka sink has at-least-once semantics: a retried task resends its records.
    """

    bootstrap_servers: str
    registry_url: str
    name: str
    key_schema: AvroSchema = KEY_SCHEMA
    value_schema: AvroSchema = VALUE_SCHEMA
    transport = "kafka"

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
            **_PRODUCER_OPTIONS,
        }

    def reader_options(self, spark: SparkSession) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Without this, each Kafka partition is read by a single task regardless of its size.
            "minPartitions": spark.conf.get("spark.sql.shuffle.partitions"),
        }

    def key_schemas(self) -> list[AvroSchema]:
        return fetch_writer_schemas(self.registry_url, f"{self.name}-key", KEY_SCHEMA)

    def value_schemas(self) -> list[AvroSchema]:
        return fetch_writer_schemas(
            self.registry_url, f"{self.name}-value", VALUE_SCHEMA
        )

    def send(self, messages: DataFrame, batch_id: int) -> None:
        to_kafka_columns(messages).write.format("kafka").options(
            **self.writer_options()
        ).save()

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.reader_options(spark))
        return from_kafka_columns(
            reader.option("maxOffsetsPerTrigger", _RECORDS_PER_BATCH).load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_columns(
            spark.read.format("kafka").options(**self.reader_options(spark)).load()
        )


Topic = FolderTopic | KafkaTopic


def to_kafka_columns(messages: DataFrame) -> DataFrame:
    return messages.select("partition_no", "msg_key", "msg_value").toDF(
        "partition", "key", "value"
    )


def from_kafka_columns(records: DataFrame) -> DataFrame:
    return records.select("partition", "offset", "timestamp", "key", "value").toDF(
        *TOPIC_RECORDS.columns
    )


def folder_topic(warehouse: Warehouse) -> FolderTopic:
    return FolderTopic(f"{warehouse.base}/topics/campaigns")


def get_configured_topic(warehouse: Warehouse, publishing: bool = True) -> Topic:
    """Return the Kafka topic from the session config, or the warehouse's `FolderTopic` if no broker is set.

    The key and value schemas are registered only when `publishing` is true.
    """
    conf = warehouse.spark.conf
    servers = conf.get(SERVERS_SETTING, None)
    registry_url = conf.get(REGISTRY_SETTING, None)
    if not servers:
        return folder_topic(warehouse)
    if not registry_url:
        raise ConfigurationError(
            f"{SERVERS_SETTING} is set, but {REGISTRY_SETTING} is not"
        )
    name = conf.get(TOPIC_SETTING, "campaigns")
    schemas = {"key": KEY_SCHEMA, "value": VALUE_SCHEMA} if publishing else {}
    registered = [
        register_schema(registry_url, f"{name}-{suffix}", schema)
        for suffix, schema in schemas.items()
    ]
    return KafkaTopic(servers, registry_url, name, *registered)
