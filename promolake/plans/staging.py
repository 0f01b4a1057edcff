"""Staging layer for the marts: facts with dimension ids resolved to member names."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from promolake.dimensions import DIMENSIONS, Dimension
from promolake.operators.members import with_member_names
from promolake.sources import inputs
from promolake.sources.warehouse import Warehouse

CAMPAIGN_MART_COLUMNS = (
    "campaign_id",
    "campaign_type_name",
    "company_name",
    "audience_type",
    "duration",
    "channel_type",
    "conversion_rate",
    "acquisition_cost",
    "roi",
    "language_type",
    "clicks",
    "impressions",
    "engagement_score",
    "customer_segment_type",
    "date",
)

MONTHLY_MART_COLUMNS = (
    "campaign_id",
    "company_name",
    "audience_type",
    "duration",
    "channel_type",
    "conversion_rate",
    "acquisition_cost",
    "roi",
    "language_type",
    "clicks",
    "location",
    "impressions",
    "engagement_score",
    "customer_segment_type",
    "date",
)


class StarTables(NamedTuple):
    """Qualified names of the fact and member tables, for use in view definitions."""

    facts: str
    members: str


def get_dimensions_for_columns(columns: Collection[str]) -> list[Dimension]:
    return [dimension for dimension in DIMENSIONS if dimension.name_column in columns]


def build_staged_facts(
    facts: DataFrame, members: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per fact with the requested fact columns and dimension name columns."""
    return with_member_names(
        facts, members, get_dimensions_for_columns(columns)
    ).select(*columns)


def publish_staged_facts(
    warehouse: Warehouse, facts_table: str, members_table: str
) -> str:
    """Publish the staging view for the monthly marts and return its name.

    Grouping each dimension by id tells Catalyst that the join key is unique, so it can eliminate
    joins whose name columns a query doesn't use. There is no broadcast hint because the members
    table may grow after the view is published; the join strategy is chosen per query.
    """
    required_dimensions = get_dimensions_for_columns(MONTHLY_MART_COLUMNS)
    joins = "".join(
        f"""
        LEFT JOIN (
            SELECT member_id AS {dimension.id_column}, max(member_name) AS {dimension.name_column}
            FROM {members_table} WHERE dimension = '{dimension.name}' GROUP BY member_id
        ) AS {dimension.table} USING ({dimension.id_column})"""
        for dimension in required_dimensions
    )
    query = f"SELECT {', '.join(MONTHLY_MART_COLUMNS)} FROM {facts_table}{joins}"
    return warehouse.publish_view("stg_fact_subs", query)


def register_star_tables(warehouse: Warehouse, data_dir: str) -> StarTables:
    """Register the stored facts and members as tables and return their names."""
    return StarTables(
        warehouse.attach(inputs.FACTS, data_dir),
        warehouse.attach(inputs.MEMBERS, data_dir),
    )


def read_star(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the stored facts and dimension members."""
    return inputs.FACTS.read(spark, data_dir), inputs.MEMBERS.read(spark, data_dir)


def stg_fact_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged facts for the campaign marts, with all six dimension names and without location."""
    return build_staged_facts(*read_star(spark, data_dir), CAMPAIGN_MART_COLUMNS)


def stg_fact_subs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the monthly marts' staged facts, with location and all dimensions except campaign type."""
    warehouse = Warehouse.temporary(spark)
    return spark.table(
        publish_staged_facts(warehouse, *register_star_tables(warehouse, data_dir))
    )
