"""Job input resolution: read each input from the data directory if present, or fall back to the warehouse tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from promolake.operators.members import build_seed_members, with_member_ids
from promolake.plans import (
    cleaning,
    header_ingest,
    incremental,
    ingest,
    remote_landing,
    staging,
    star,
    weekly_load,
)
from promolake.schema import FACT_SCHEMA, RECORD_SCHEMA
from promolake.session import ConfigurationError
from promolake.sources import csv_files, inputs
from promolake.sources.files import HadoopFileSystem
from promolake.sources.small_files import TARGET_FILE_BYTES
from promolake.sources.topics import Topic
from promolake.sources.warehouse import Table, View, Warehouse
from promolake.streaming import (
    archive,
    campaign_activity,
    consumer,
    feed_monitors,
    live_warehouse,
    producer,
    scoring,
)

log = logging.getLogger(__name__)

# Available landing tables and fact tables. The first entry in each tuple is the default.
LANDED_TABLES = (
    ingest.LANDED_CAMPAIGNS,
    ingest.LANDED_DELIVERIES,
    header_ingest.LANDED_BY_HEADER,
    remote_landing.LANDED_EXPORT,
    consumer.DRAINED_CAMPAIGNS,
)
FACT_TABLES = (
    star.FACT_TABLE,
    incremental.FACTS_BY_CAMPAIGN,
    incremental.FACTS_BY_MONTH,
    incremental.FACTS_BY_LOAD,
    weekly_load.FACTS_BY_DELIVERY,
    live_warehouse.LIVE_FACTS,
)

# Changelogs backing the live tables, each paired with its current state, followed by all append-only tables.
LIVE_CHANGELOGS = (
    *live_warehouse.COMPACTED,
    *campaign_activity.COMPACTION_TARGETS,
    *feed_monitors.COMPACTED,
)
APPENDED_TABLES = (
    archive.MESSAGE_ARCHIVE,
    consumer.DRAINED_CAMPAIGNS,
    consumer.DECODED_CAMPAIGNS,
    consumer.UNREADABLE_RECORDS,
    consumer.FAULTY_RECORDS,
    producer.UNPUBLISHED_LINES,
    scoring.CONVERSION_SCORES,
    ingest.DELIVERY_RECEIPTS,
    incremental.FACTS_WITHOUT_ID,
    incremental.FACTS_WITHOUT_DATE,
    *[table for table, _ in LIVE_CHANGELOGS],
)


class MissingInputError(ConfigurationError):
    """Raised when a job is started without a required input."""


@dataclass(frozen=True)
class Run:
    """The warehouse, inputs and options for a job run."""

    warehouse: Warehouse
    data_dir: str | None = None
    deliveries: str | None = None
    landed_tables: Sequence[Table | View] = LANDED_TABLES[:1]
    fact_table: Table | View = FACT_TABLES[0]
    growing_members: bool = False
    run_id: str | None = None
    every: str | None = None
    single_file: bool = False
    appended_tables: Sequence[Table] = APPENDED_TABLES
    target_bytes: int = TARGET_FILE_BYTES

    def is_given(self, source: inputs.Input) -> bool:
        """Return whether the input is in the data directory. A nonexistent directory raises MissingInputError."""
        if self.data_dir is None:
            return False
        fs = HadoopFileSystem(self.warehouse.spark, self.data_dir)
        if not fs.exists(self.data_dir):
            raise MissingInputError(f"The data folder {self.data_dir} doesn't exist")
        input_exists = fs.exists(source.path(self.data_dir))
        log.info(
            "%s %s in the data folder", source.name, "is" if input_exists else "is not"
        )
        return input_exists

    def table(self, source: inputs.Input) -> DataFrame:
        return source.read(self.warehouse.spark, self.folder_of(source))

    def stream(self, source: inputs.Input) -> DataFrame:
        return source.stream(self.warehouse.spark, self.folder_of(source))

    def folder_of(self, source: inputs.Input) -> str:
        if not self.is_given(source):
            raise MissingInputError(
                f"This job needs a data folder that holds {source.name}.parquet"
            )
        return self.data_dir

    def lines(self) -> DataFrame:
        if self.deliveries:
            return csv_files.read_delivery_lines(self.warehouse.spark, self.deliveries)
        return self.table(inputs.DELIVERY_LINES)

    def line_stream(self) -> DataFrame:
        if self.deliveries:
            return csv_files.stream_delivery_lines(
                self.warehouse.spark, self.deliveries
            )
        return self.stream(inputs.DELIVERY_LINES)

    def topic_stream(self, topic: Topic) -> DataFrame:
        if self.is_given(inputs.TOPIC_RECORDS):
            return self.stream(inputs.TOPIC_RECORDS)
        return topic.stream(self.warehouse.spark)

    def landed(self) -> DataFrame:
        """Return the raw records. Multiple landing tables are unioned so one cleaning job covers batch and stream."""
        if self.is_given(inputs.RAW_CAMPAIGNS):
            return self.table(inputs.RAW_CAMPAIGNS)
        return reduce(DataFrame.union, map(self._landed_in, self.landed_tables))

    def incoming_facts(self) -> DataFrame:
        cleaned_df = cleaning.clean(self.landed())
        if self.growing_members:
            return with_member_ids(cleaned_df, self.members()).select(*FACT_SCHEMA)
        return star.fact_rows(cleaned_df)

    def facts(self) -> DataFrame:
        if self.is_given(inputs.FACTS):
            return self.table(inputs.FACTS)
        return self.warehouse.read(self.fact_table).select(*FACT_SCHEMA)

    def members(self) -> DataFrame:
        return self.warehouse.spark.table(self._members_table()).select(
            *inputs.MEMBERS.columns
        )

    def first_members(self) -> DataFrame:
        """Return the seed members for incremental loads. Predefined names keep their ids even if not yet used."""
        return (
            self.table(inputs.MEMBERS)
            if self.is_given(inputs.MEMBERS)
            else build_seed_members(self.warehouse.spark)
        )

    def star_tables(self) -> staging.StarTables:
        if self.is_given(inputs.FACTS):
            return staging.StarTables(
                self.warehouse.attach(inputs.FACTS, self.data_dir),
                self._members_table(),
            )
        return staging.StarTables(
            self.warehouse.refresh(self.fact_table), self._members_table()
        )

    def _members_table(self) -> str:
        if self.growing_members:
            return self.warehouse.refresh(incremental.INCREMENTAL_MEMBERS)
        if self.is_given(inputs.MEMBERS):
            return self.warehouse.attach(inputs.MEMBERS, self.data_dir)
        return star.publish_members(self.warehouse)

    def _landed_in(self, table: Table | View) -> DataFrame:
        if table is consumer.DRAINED_CAMPAIGNS:
            return consumer.read_drained_records(self.warehouse)
        return self.warehouse.read(table).select(*RECORD_SCHEMA)
