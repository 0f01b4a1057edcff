"""Input tables, each stored as `<name>.parquet` (a file or a directory) under one data directory."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from promolake import schema

# A backlog is processed in micro-batches of about this size, each committed separately.
BATCH_SIZE_OPTIONS = {"maxBytesPerTrigger": str(64 << 30)}


@dataclass(frozen=True)
class Input:
    """A Parquet table with an explicit schema, which avoids a schema inference job."""

    name: str
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        return schema.ddl(self.columns)

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.ddl).parquet(self.path(data_dir))

    def stream(
        self,
        spark: SparkSession,
        data_dir: str,
        batch_size: Mapping[str, str] = BATCH_SIZE_OPTIONS,
    ) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        # The file source accepts a single file only if its path is a glob pattern.
        return (
            spark.readStream.schema(self.ddl)
            .options(**batch_size)
            .parquet(f"{data_dir}/{{{self.name}.parquet}}")
        )


# The raw batch export: one row per campaign report, not yet cleaned.
RAW_CAMPAIGNS = Input("campaigns_raw", schema.RECORD_SCHEMA)

# The delivered CSV files, one row per line; `line_no` starts at 1 in each file.
DELIVERY_LINES = Input(
    "campaign_csv_lines",
    {
        "file_name": "string",
        "delivered_on": "date",
        "line_no": "bigint",
        "line_text": "string",
    },
)

# The log of the campaign topic, with keys and values as framed Avro.
TOPIC_RECORDS = Input(
    "campaign_topic",
    {
        "partition_no": "int",
        "offset_no": "bigint",
        "sent_at": "timestamp",
        "msg_key": "binary",
        "msg_value": "binary",
    },
)

# Decoded reports of active campaigns; clicks and impressions are cumulative.
MESSAGES = Input(
    "campaign_messages",
    {
        "message_id": "bigint",
        "sent_at": "timestamp",
        "received_at": "timestamp",
        **schema.STREAM_RECORD_SCHEMA,
    },
)

# The fact table from previous loads, and the dimension members that its foreign keys reference.
FACTS = Input("campaign_facts", schema.FACT_SCHEMA)
MEMBERS = Input(
    "dimension_members",
    {"dimension": "string", "member_id": "bigint", "member_name": "string"},
)

# A bank's term deposit marketing calls; `y` is the outcome, null for a planned call.
DEPOSIT_CALLS = Input(
    "deposit_calls",
    {
        "call_id": "bigint",
        "client_id": "bigint",
        "age": "int",
        "job": "string",
        "marital": "string",
        "education": "string",
        "credit": "string",
        "housing": "string",
        "loan": "string",
        "contact": "string",
        "day_of_week": "string",
        "duration": "int",
        "campaign": "int",
        "pdays": "int",
        "previous": "int",
        "poutcome": "string",
        "emp_var_rate": "double",
        "cons_price_idx": "double",
        "cons_conf_idx": "double",
        "euribor3m": "double",
        "nr_employed": "double",
        "y": "string",
        "date": "date",
    },
)
