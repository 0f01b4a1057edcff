"""Weekly incremental load: merge only new and late-arriving files, then run the quality checks and marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.dimensions import DIMENSIONS, Dimension
from promolake.operators.joins import lookup_join
from promolake.operators.members import count_categories
from promolake.operators.partitions import partition_filter, get_partition_values
from promolake.plans import ingest, star
from promolake.plans.campaign_marts import run_campaign_marts
from promolake.plans.cleaning import clean_without_dedup
from promolake.plans.incremental import (
    DEDUP_ORDER_COLUMNS,
    FACTS_WITHOUT_ID,
    quarantine_rows,
)
from promolake.plans.monthly_marts import run_monthly_marts
from promolake.quality.suites import run_tests
from promolake.schema import FACT_SCHEMA, RECORD_SCHEMA
from promolake.session import checkpoint_reliably, map_concurrently
from promolake.sources import inputs
from promolake.sources.buckets import bucketed_table, campaign_bucket
from promolake.sources.warehouse import Warehouse

FACTS_BY_DELIVERY = bucketed_table("facts_by_delivery", "star")


def load_new_files(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Ingest unprocessed files and upsert their records, keeping the latest delivery for each campaign.

    Returns all facts with the action taken on each. The fact table stores the last merged load number
    as a high-water mark, so a run interrupted at any point is completed by the next one.
    """
    ingest.ingest_new_deliveries(warehouse, lines)
    facts_version = warehouse.version(FACTS_BY_DELIVERY)
    is_new = (F.col("load_no") > int(facts_version.label if facts_version else 0)) & (
        F.col("outcome") == ingest.ACCEPTED
    )
    cleaned_df = clean_without_dedup(
        warehouse.read(ingest.DELIVERED_LINES)
        .filter(is_new)
        .select(*RECORD_SCHEMA, "delivered_on")
    )
    incoming_df = star.fact_rows(cleaned_df, "delivered_on")

    quarantine_rows(
        warehouse,
        FACTS_WITHOUT_ID,
        incoming_df.filter(F.isnull("campaign_id")).distinct().select(*FACT_SCHEMA),
    )
    _extend_dimensions(warehouse, cleaned_df)
    facts = _upsert_facts(warehouse, incoming_df.filter(F.isnotnull("campaign_id")))
    run_tests(warehouse, facts, star.read_dimensions(warehouse))
    tables = warehouse.refresh(FACTS_BY_DELIVERY), star.publish_members(warehouse)
    run_campaign_marts(warehouse, *tables)
    run_monthly_marts(warehouse, *tables)
    return facts


def weekly_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries in two runs. The second loads the latest week and one late-arriving file per earlier week."""
    warehouse = Warehouse.temporary(spark)
    lines = inputs.DELIVERY_LINES.read(spark, data_dir)
    late_files = checkpoint_reliably(
        lines.groupBy("delivered_on").agg(F.min("file_name").alias("late_file"))
    )
    latest_date = late_files.agg(F.max("delivered_on")).first()[0]
    in_second_run = (F.col("delivered_on") == latest_date) | (
        F.col("file_name") == F.col("late_file")
    )
    lines = lookup_join(lines, late_files, ["delivered_on"])
    load_new_files(warehouse, lines.filter(~in_second_run))
    return load_new_files(warehouse, lines.filter(in_second_run))


def _extend_dimensions(warehouse: Warehouse, cleaned_df: DataFrame) -> None:
    categories = checkpoint_reliably(count_categories(cleaned_df))

    def extend_dimension(dimension: Dimension) -> None:
        table = star.DIMENSION_TABLES[dimension]
        df = star.build_dimension_rows(
            categories.filter(F.col("dimension") == dimension.name).select("value"),
            dimension,
        )
        warehouse.replace(
            table,
            (
                df.union(warehouse.read(table)).distinct()
                if warehouse.exists(table)
                else df
            ),
        )

    map_concurrently(warehouse.spark, extend_dimension, DIMENSIONS)


def _upsert_facts(warehouse: Warehouse, incoming_df: DataFrame) -> DataFrame:
    """Upsert facts, keeping the latest row per campaign and rewriting only the buckets with incoming rows."""
    candidates = incoming_df.withColumns(
        {"campaign_bucket": campaign_bucket(), "is_stored": F.lit(False)}
    )
    in_affected_bucket = partition_filter(
        "campaign_bucket", get_partition_values(candidates, "campaign_bucket")
    )
    if warehouse.exists(FACTS_BY_DELIVERY):
        existing_df = (
            warehouse.read(FACTS_BY_DELIVERY).filter(in_affected_bucket).drop("action")
        )
        candidates = candidates.unionByName(
            existing_df.withColumn("is_stored", F.lit(True))
        )

    sort_key = F.struct("delivered_on", *DEDUP_ORDER_COLUMNS)
    latest_row = F.max(sort_key)
    existing_row = F.max(F.when(F.col("is_stored"), sort_key))
    action = (
        F.when(existing_row.isNull(), "inserted")
        .when(existing_row == latest_row, "kept")
        .otherwise("updated")
    )
    merged_df = candidates.groupBy("campaign_id", "campaign_bucket").agg(
        latest_row.alias("winner"), action.alias("action")
    )
    merged_df = merged_df.select("campaign_id", "winner.*", "action", "campaign_bucket")
    facts = warehouse.replace_partitions(
        FACTS_BY_DELIVERY, merged_df, warehouse.version(ingest.DELIVERED_LINES).label
    )
    return facts.select(
        *FACT_SCHEMA,
        "delivered_on",
        F.when(in_affected_bucket, F.col("action")).otherwise("kept").alias("action")
    )
