"""Monthly marts: distinct campaign counts, averages and totals by month and one or two dimensions.

Distinct counts are exact. Each range of 64 campaign ids is encoded as a bitmap with one bit per id, and
a group's count is the number of set bits in its bitmaps. Campaign ids are clustered by month, so far
fewer rows are shuffled than with `count(DISTINCT)`, and never more. A large group's bitmaps are distributed
across all tasks, and a campaign with many rows is partially aggregated before the shuffle.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.plans.mart import Mart, PreAggregation
from promolake.plans.staging import (
    register_star_tables,
    publish_staged_facts,
    read_star,
)
from promolake.schema import MEASURES
from promolake.sources.warehouse import Warehouse

_SUM_COLUMNS = (*MEASURES, "acquisition_cost")

# Catalyst prunes the columns that a mart doesn't use.
_BITMAP_PRE_AGGREGATION = PreAggregation(
    also_by="shiftright(campaign_id, 6)",
    columns={
        "campaign_bits": "bit_or(shiftleft(1L, int(campaign_id & 63)))",
        **{f"sum_{name}": f"sum({name})" for name in _SUM_COLUMNS},
        **{f"n_{name}": f"count({name})" for name in _SUM_COLUMNS},
    },
)


def _build_mean_sql(column: str) -> str:
    """Build the SQL for a mean using double division, because `avg` of a decimal would round the result."""
    return f"try_divide(double(sum(sum_{column})), sum(n_{column}))"


MONTHLY_MEASURES = {
    "total_campaigns": "coalesce(sum(bit_count(campaign_bits)), 0)",
    "avg_conversion_rate": _build_mean_sql("conversion_rate"),
    "avg_engagement_score": _build_mean_sql("engagement_score"),
    "avg_roi": _build_mean_sql("roi"),
    "avg_acquisition_cost": _build_mean_sql("acquisition_cost"),
    "total_clicks": "sum(sum_clicks)",
    "total_impressions": "sum(sum_impressions)",
}


def _build_monthly_mart(
    name: str, keys: tuple[str, ...], measures: tuple[str, ...]
) -> Mart:
    measure_exprs = {
        measure: MONTHLY_MEASURES[measure] for measure in ("total_campaigns", *measures)
    }
    return Mart(
        name,
        ("month_date", *keys),
        measure_exprs,
        ("month_date NULLS LAST",),
        _BITMAP_PRE_AGGREGATION,
    )


BY_CHANNEL = _build_monthly_mart(
    "subs_by_channel",
    ("channel_type",),
    (
        "avg_conversion_rate",
        "avg_engagement_score",
        "avg_roi",
        "total_clicks",
        "total_impressions",
    ),
)
BY_SEGMENT = _build_monthly_mart(
    "subs_by_customer_segment",
    ("customer_segment_type",),
    ("avg_roi", "avg_acquisition_cost", "total_clicks"),
)
BY_DURATION = _build_monthly_mart(
    "subs_by_date_duration",
    ("duration_bucket",),
    ("avg_conversion_rate", "total_clicks"),
)
BY_LOCATION = _build_monthly_mart(
    "subs_by_location_language",
    ("location", "language_type"),
    ("avg_roi", "avg_conversion_rate", "total_impressions", "total_clicks"),
)
BY_AUDIENCE = _build_monthly_mart(
    "subs_by_target_audience",
    ("audience_type",),
    ("avg_conversion_rate", "avg_engagement_score", "total_clicks"),
)

MONTHLY_MARTS = (BY_CHANNEL, BY_SEGMENT, BY_DURATION, BY_LOCATION, BY_AUDIENCE)


def run_monthly_marts(
    warehouse: Warehouse, facts_table: str, members_table: str
) -> None:
    """Publish the staged facts view and the five marts built on it."""
    staged_view = publish_staged_facts(warehouse, facts_table, members_table)
    for mart in MONTHLY_MARTS:
        mart.publish(warehouse, staged_view)


def union_monthly_marts(warehouse: Warehouse) -> DataFrame:
    """Union the five published marts into a common schema, with nulls for missing keys and measures."""

    def align_schema(mart: Mart) -> DataFrame:
        keys = [*mart.keys, F.lit(None)][:3]
        measures = [
            name if name in mart.measures else F.lit(None) for name in MONTHLY_MEASURES
        ]
        return mart.published(warehouse).select(F.lit(mart.name), *keys, *measures)

    unioned = reduce(DataFrame.union, map(align_schema, MONTHLY_MARTS))
    return unioned.toDF("mart", "month_date", "group_1", "group_2", *MONTHLY_MEASURES)


def build_monthly_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five monthly marts from the stored warehouse, and return their union."""
    warehouse = Warehouse.temporary(spark)
    run_monthly_marts(warehouse, *register_star_tables(warehouse, data_dir))
    return union_monthly_marts(warehouse)


def subs_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly campaign count, conversion rate, engagement, ROI, clicks and impressions by channel."""
    return BY_CHANNEL.compute(*read_star(spark, data_dir))


def subs_by_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly campaign count, ROI, acquisition cost and clicks by customer segment."""
    return BY_SEGMENT.compute(*read_star(spark, data_dir))


def subs_by_date_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly campaign count, conversion rate and clicks by duration bucket."""
    return BY_DURATION.compute(*read_star(spark, data_dir))


def subs_by_location_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly campaign count, ROI, conversion rate, impressions and clicks by location and language."""
    return BY_LOCATION.compute(*read_star(spark, data_dir))


def subs_by_target_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly campaign count, conversion rate, engagement and clicks by target audience."""
    return BY_AUDIENCE.compute(*read_star(spark, data_dir))
