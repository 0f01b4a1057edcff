"""Campaign performance by gender and age group, both parsed from the target audience during cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.plans.cleaning import clean
from promolake.sources import inputs


def aggregate_demographics(cleaned: DataFrame) -> DataFrame:
    """Aggregate reach and ROI by gender and age group. Unlike in the marts, audiences without an ID keep their group."""
    return cleaned.groupBy("gender", "age_group").agg(
        F.count_distinct("campaign_id").alias("total_campaigns"),
        F.sum("clicks").alias("total_clicks"),
        F.try_divide(F.sum("clicks"), F.sum("impressions")).alias("click_through_rate"),
        F.avg("conversion_rate").alias("avg_conversion_rate"),
        F.avg("roi").alias("avg_roi"),
    )


def audience_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign count, reach, conversion rate and ROI by gender and age group from the raw records."""
    return aggregate_demographics(clean(inputs.RAW_CAMPAIGNS.read(spark, data_dir)))
