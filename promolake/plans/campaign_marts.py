"""Campaign marts: staged facts partitioned by month, and five views counting high- and low-performing campaigns."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.functions.periods import month_start
from promolake.plans.mart import Mart
from promolake.plans.staging import (
    CAMPAIGN_MART_COLUMNS,
    register_star_tables,
    read_star,
    build_staged_facts,
)
from promolake.sources.warehouse import DETAIL_SALT_BUCKETS, Table, Warehouse

PERFORMANCE_BY_MONTH = Table(
    "time_partitioned_campaign_performance",
    "marts",
    ("month_date",),
    lanes=DETAIL_SALT_BUCKETS,
)

# Values strictly above these thresholds count as high conversion and high engagement.
HIGH_CONVERSION_RATE = 0.05
HIGH_ENGAGEMENT_SCORE = 50


def _build_count_mart(name: str, keys: tuple[str, ...], **conditions: str) -> Mart:
    """Build a mart that counts rows matching each condition, sorted by descending counts. Null measures never match."""
    count_exprs = {
        alias: f"count_if({condition})" for alias, condition in conditions.items()
    }
    return Mart(
        name, keys, count_exprs, tuple(f"{alias} DESC" for alias in count_exprs)
    )


CAMPAIGN_OVERVIEW_MART = _build_count_mart(
    "marketing_campaign_overview",
    ("campaign_type_name", "company_name", "audience_type"),
    successful_campaigns="clicks > 0",
    unsuccessful_campaigns="clicks = 0",
)
AUDIENCE_REACH_MART = _build_count_mart(
    "audience_channel_performance",
    ("channel_type", "audience_type"),
    campaigns_with_impressions="impressions > 0",
    campaigns_without_impressions="impressions = 0",
)
SEGMENT_CONVERSION_MART = _build_count_mart(
    "customer_segmentation_insights",
    ("customer_segment_type", "language_type"),
    high_conversion_campaigns=f"conversion_rate > {HIGH_CONVERSION_RATE}",
    low_conversion_campaigns=f"conversion_rate <= {HIGH_CONVERSION_RATE}",
)
CAMPAIGN_ROI_MART = _build_count_mart(
    "campaign_effectiveness_roi",
    ("campaign_type_name", "company_name"),
    positive_roi_campaigns="roi > 0",
    negative_roi_campaigns="roi <= 0",
)
DAILY_ENGAGEMENT_MART = _build_count_mart(
    "time_based_campaign_insights",
    ("campaign_id", "date"),
    high_engagement_campaigns=f"engagement_score > {HIGH_ENGAGEMENT_SCORE}",
    low_engagement_campaigns=f"engagement_score <= {HIGH_ENGAGEMENT_SCORE}",
)

CAMPAIGN_MARTS = (
    CAMPAIGN_OVERVIEW_MART,
    AUDIENCE_REACH_MART,
    SEGMENT_CONVERSION_MART,
    CAMPAIGN_ROI_MART,
    DAILY_ENGAGEMENT_MART,
)


def write_staged_facts_by_month(
    warehouse: Warehouse, facts: DataFrame, members: DataFrame
) -> DataFrame:
    """Overwrite the staged facts table, partitioned by month_date to allow partition pruning."""
    staged_facts = build_staged_facts(facts, members, CAMPAIGN_MART_COLUMNS)
    return warehouse.replace(
        PERFORMANCE_BY_MONTH, staged_facts.withColumn("month_date", month_start("date"))
    )


def publish_campaign_marts(warehouse: Warehouse) -> None:
    """Publish the five marts as views over the staged facts table, which is denormalised and needs no joins."""
    staged_table = warehouse.refresh(PERFORMANCE_BY_MONTH)
    for mart in CAMPAIGN_MARTS:
        mart.publish(warehouse, staged_table)


def run_campaign_marts(
    warehouse: Warehouse, facts_table: str, members_table: str
) -> None:
    write_staged_facts_by_month(
        warehouse,
        warehouse.spark.table(facts_table),
        warehouse.spark.table(members_table),
    )
    publish_campaign_marts(warehouse)


def union_campaign_marts(warehouse: Warehouse) -> DataFrame:
    """Union the five published marts using a common schema: up to three string keys and two counts."""

    def to_common_schema(mart: Mart) -> DataFrame:
        group_keys = [*map(F.col, mart.keys), F.lit(None)][:3]
        return mart.published(warehouse).select(
            F.lit(mart.name),
            *[key.cast("string") for key in group_keys],
            *mart.measures,
        )

    combined = reduce(DataFrame.union, map(to_common_schema, CAMPAIGN_MARTS))
    return combined.toDF(
        "mart", "group_1", "group_2", "group_3", "first_count", "second_count"
    )


def build_campaign_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five campaign marts from the stored star schema and return their union."""
    warehouse = Warehouse.temporary(spark)
    run_campaign_marts(warehouse, *register_star_tables(warehouse, data_dir))
    return union_campaign_marts(warehouse)


def time_partitioned_campaign_performance(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Write the staged facts partitioned by month and return the resulting table."""
    return write_staged_facts_by_month(
        Warehouse.temporary(spark), *read_star(spark, data_dir)
    )


def marketing_campaign_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count campaigns with and without clicks, by campaign type, company and audience."""
    return CAMPAIGN_OVERVIEW_MART.compute(*read_star(spark, data_dir))


def audience_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count campaigns with and without impressions, by channel and audience."""
    return AUDIENCE_REACH_MART.compute(*read_star(spark, data_dir))


def customer_segmentation_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high- and low-converting campaigns, by customer segment and language."""
    return SEGMENT_CONVERSION_MART.compute(*read_star(spark, data_dir))


def campaign_effectiveness_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count campaigns with and without a positive ROI, by campaign type and company."""
    return CAMPAIGN_ROI_MART.compute(*read_star(spark, data_dir))


def time_based_campaign_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high- and low-engagement records, by campaign and day."""
    return DAILY_ENGAGEMENT_MART.compute(*read_star(spark, data_dir))
