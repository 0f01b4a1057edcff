"""The star schema: six dimension tables and the fact table, rebuilt from the cleaned records.

Dimension ids are derived from the category name alone, so the fact table needs no join or shuffle.
This also avoids broadcasting unmapped values, which make a dimension grow with the data.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake import dimensions
from promolake.dimensions import DIMENSIONS, Dimension
from promolake.operators.members import count_categories
from promolake.operators.ordering import sort_evenly
from promolake.plans.cleaning import (
    CLEANED_CAMPAIGNS,
    clean,
    filter_and_normalise,
    run_cleaning,
)
from promolake.quality.suites import run_tests
from promolake.schema import FACT_SCHEMA
from promolake.session import checkpoint_reliably, map_concurrently
from promolake.sources import inputs
from promolake.sources.warehouse import Table, Warehouse

FACT_TABLE = Table("fact_marketing", "star")
DIMENSION_TABLES = {
    dimension: Table(dimension.table, "star") for dimension in DIMENSIONS
}


def build_dimension_rows(names_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Build dimension rows from a column of distinct cleaned names. Unmapped names are kept as is, with a null id."""
    name_col = names_df[0]
    return names_df.select(
        dimension.listed_id(name_col).alias(dimension.id_column),
        F.coalesce(dimension.listed_name(name_col), name_col).alias(
            dimension.name_column
        ),
    )


def fact_rows(cleaned_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one fact per cleaned record, replacing the six category names with ids and keeping `extra_columns`."""
    id_columns = {
        dimension.id_column: dimension.listed_id(F.col(dimension.record_column))
        for dimension in DIMENSIONS
    }
    return cleaned_df.withColumns(id_columns).select(*FACT_SCHEMA, *extra_columns)


def rebuild_dimension(
    warehouse: Warehouse, cleaned_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Overwrite one dimension table and return it sorted by id."""
    dimension_df = build_dimension_rows(
        cleaned_df.select(dimension.record_column).distinct(), dimension
    )
    stored_df = warehouse.replace(DIMENSION_TABLES[dimension], dimension_df)
    return stored_df.orderBy(
        F.asc_nulls_last(dimension.id_column), dimension.name_column
    )


def rebuild_facts(warehouse: Warehouse, cleaned_df: DataFrame) -> DataFrame:
    """Overwrite the fact table. Each file is sorted by campaign id so that campaign lookups skip most pages."""
    return warehouse.replace(
        FACT_TABLE, fact_rows(cleaned_df).sortWithinPartitions("campaign_id")
    )


def rebuild_star(warehouse: Warehouse) -> None:
    """Rebuild the six dimensions from a single scan of the cleaned table, then rebuild the fact table."""
    cleaned_df = warehouse.read(CLEANED_CAMPAIGNS)
    categories = checkpoint_reliably(count_categories(cleaned_df))

    def write_dimension(dimension: Dimension) -> None:
        names_df = categories.filter(F.col("dimension") == dimension.name).select(
            "value"
        )
        warehouse.replace(
            DIMENSION_TABLES[dimension], build_dimension_rows(names_df, dimension)
        )

    map_concurrently(warehouse.spark, write_dimension, DIMENSIONS)
    rebuild_facts(warehouse, cleaned_df)


def read_dimensions(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read each dimension table as (member_id, member_name), keyed by dimension name."""
    return {
        dimension.name: warehouse.read(table).toDF("member_id", "member_name")
        for dimension, table in DIMENSION_TABLES.items()
    }


def check_star(warehouse: Warehouse) -> bool:
    """Run the data quality checks on the stored star schema. Failures are reported, but no rows are dropped."""
    return run_tests(warehouse, warehouse.read(FACT_TABLE), read_dimensions(warehouse))


def publish_members(warehouse: Warehouse) -> str:
    """Publish the members of all six dimensions as one lookup view for the marts, excluding null ids."""
    selects = [
        f"SELECT '{dimension.name}' AS dimension, {dimension.id_column} AS member_id,"
        f" {dimension.name_column} AS member_name"
        f" FROM {warehouse.refresh(table)} WHERE {dimension.id_column} IS NOT NULL"
        for dimension, table in DIMENSION_TABLES.items()
    ]
    return warehouse.publish_view("star_members", " UNION ALL ".join(selects))


def compute_member_usage(warehouse: Warehouse) -> DataFrame:
    """Return the fact row count and total clicks for each dimension member."""
    members = reduce(
        DataFrame.union,
        (
            warehouse.read(table).select(
                F.lit(table.name), dimension.name_column, dimension.id_column
            )
            for dimension, table in DIMENSION_TABLES.items()
        ),
    ).toDF("dim_table", "member_name", "member_id")

    # Safe to broadcast: facts only reference predefined ids, so there is at most one row per accepted value.
    id_columns = [
        F.col(dimension.id_column).alias(dimension.table) for dimension in DIMENSIONS
    ]
    usage = (
        warehouse.read(FACT_TABLE)
        .unpivot("clicks", id_columns, "dim_table", "member_id")
        .groupBy("dim_table", "member_id")
        .agg(F.count("*").alias("fact_rows"), F.sum("clicks").alias("total_clicks"))
    )
    return (
        members.join(F.broadcast(usage), ["dim_table", "member_id"], "left")
        .select(*members.columns, "fact_rows", "total_clicks")
        .fillna(0, ["fact_rows", "total_clicks"])
    )


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw records, rebuild and validate the star schema, and return usage per dimension member."""
    warehouse = Warehouse.temporary(spark)
    run_cleaning(warehouse, inputs.RAW_CAMPAIGNS.read(spark, data_dir))
    rebuild_star(warehouse)
    check_star(warehouse)
    return compute_member_usage(warehouse)


def fact_marketing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from the raw records and return it sorted by campaign id."""
    facts = rebuild_facts(
        Warehouse.temporary(spark), clean(inputs.RAW_CAMPAIGNS.read(spark, data_dir))
    )
    return sort_evenly(facts, [F.asc_nulls_last("campaign_id")])


def dim_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the campaign type dimension from the cleaned records."""
    return _rebuild_from_landed(spark, data_dir, dimensions.CAMPAIGN_TYPE)


def dim_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the channel dimension from the cleaned records."""
    return _rebuild_from_landed(spark, data_dir, dimensions.CHANNEL)


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the company dimension from the cleaned records."""
    return _rebuild_from_landed(spark, data_dir, dimensions.COMPANY)


def dim_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer segment dimension from the cleaned records."""
    return _rebuild_from_landed(spark, data_dir, dimensions.CUSTOMER_SEGMENT)


def dim_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the language dimension from the cleaned records."""
    return _rebuild_from_landed(spark, data_dir, dimensions.LANGUAGE)


def dim_target_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the target audience dimension from the cleaned records."""
    return _rebuild_from_landed(spark, data_dir, dimensions.AUDIENCE)


def _rebuild_from_landed(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    # Duplicates add no new names, so skip deduplication to avoid a shuffle.
    records = filter_and_normalise(inputs.RAW_CAMPAIGNS.read(spark, data_dir))
    return rebuild_dimension(Warehouse.temporary(spark), records, dimension)
