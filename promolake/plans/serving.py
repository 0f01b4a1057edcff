"""Serving layer for batch and streaming data: a unified raw table, a serving view and reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.functions.rows import latest_message_struct
from promolake.functions.text import ISO_DATE_PATTERN, strip_currency
from promolake.plans.staging import register_star_tables
from promolake.schema import MEASURES, RECORD_SCHEMA
from promolake.sources import inputs
from promolake.sources.catalog import quote_sql_string
from promolake.sources.warehouse import Warehouse

# Pre-aggregate both sides so that campaigns with many rows cannot skew the join: the stream to
# one row per campaign, and the facts to one row per campaign, month and channel.
_SERVING_VIEW_SQL = """
WITH channels AS (
    SELECT member_id, member_name FROM {members} WHERE dimension = 'channel'
),
channels_by_name AS (
    SELECT trim(lower(member_name)) AS name, min_by(member_name, member_id) AS member_name
    FROM channels GROUP BY trim(lower(member_name))
),
latest AS (
    SELECT campaign_id,
           max_by(struct(date, channel_used, clicks, impressions, roi), struct(sent_at, message_id)) AS report
    FROM {messages} WHERE {is_valid} GROUP BY campaign_id
),
stored AS (
    SELECT campaign_id, trunc(date, 'month') AS month_date, channel_id, count(*) AS n_rows,
           sum(clicks) AS clicks, sum(impressions) AS impressions, sum(roi) AS roi, count(roi) AS n_roi
    FROM {facts} GROUP BY campaign_id, trunc(date, 'month'), channel_id
),
both_sides AS (
    SELECT month_date, member_name AS channel_type, n_rows AS batch_rows, 0 AS stream_rows,
           clicks, impressions, roi, n_roi
    FROM stored
    LEFT ANTI JOIN latest USING (campaign_id)
    LEFT JOIN channels ON channel_id = member_id
    UNION ALL
    SELECT trunc(CASE WHEN report.date RLIKE {iso_date} THEN try_cast(report.date AS date) END, 'month'),
           member_name, 0, 1, report.clicks, report.impressions, double(report.roi), 1
    FROM latest
    LEFT JOIN channels_by_name ON trim(lower(report.channel_used)) = name
)
SELECT month_date, channel_type, sum(batch_rows) AS batch_rows, sum(stream_rows) AS stream_rows,
       sum(clicks) AS total_clicks, sum(impressions) AS total_impressions,
       try_divide(sum(roi), sum(n_roi)) AS avg_roi
FROM both_sides GROUP BY month_date, channel_type
"""

_RECONCILIATION_COLUMNS = ("clicks", "impressions", "engagement_score")


def union_sources(raw_df: DataFrame, messages: DataFrame) -> DataFrame:
    """Union batch and streaming records into a common schema so that one cleaning job can process both."""
    return (
        raw_df.withColumn("origin", F.lit("batch"))
        .unionByName(
            messages.withColumn("origin", F.lit("stream")), allowMissingColumns=True
        )
        .select("origin", "message_id", "sent_at", *RECORD_SCHEMA)
        .withColumn("acquisition_cost", strip_currency("acquisition_cost"))
    )


def publish_serving_view(
    warehouse: Warehouse, facts_table: str, members_table: str, messages_table: str
) -> str:
    """Publish a view of monthly channel metrics. A campaign's latest valid message overrides its batch rows."""
    query = _SERVING_VIEW_SQL.format(
        facts=facts_table,
        members=members_table,
        messages=messages_table,
        is_valid=" AND ".join(f"{name} >= 0" for name in MEASURES),
        iso_date=quote_sql_string(ISO_DATE_PATTERN),
    )
    return warehouse.publish_view("lambda_serving_view", query)


def reconcile(raw_df: DataFrame, messages: DataFrame) -> DataFrame:
    """Check whether the metrics in each campaign's latest message match any of its batch rows.

    The sources are unioned and grouped by campaign and metrics, so a match is a group with rows
    from both. Unlike a join, this allows map-side aggregation of a campaign's rows before the shuffle.
    """
    has_id = F.col("campaign_id").isNotNull()
    latest_messages = (
        messages.filter(has_id)
        .groupBy("campaign_id")
        .agg(
            latest_message_struct(_RECONCILIATION_COLUMNS).alias("latest"),
            F.count("*").alias("stream_rows"),
        )
        .select("campaign_id", "latest.*", F.lit(0).alias("batch_rows"), "stream_rows")
    )
    batch_df = raw_df.filter(has_id).select(
        "campaign_id", *_RECONCILIATION_COLUMNS, F.lit(1), F.lit(0)
    )
    row_counts = [
        F.sum("batch_rows").alias("batch_rows"),
        F.sum("stream_rows").alias("stream_rows"),
    ]
    in_batch = F.col("batch_rows") > 0
    in_stream = F.col("stream_rows") > 0
    status = (
        F.when(~F.bool_or(in_stream), "batch_only")
        .when(~F.bool_or(in_batch), "stream_only")
        .when(F.bool_or(in_batch & in_stream), "match")
        .otherwise("mismatch")
    )
    return (
        latest_messages.union(batch_df)
        .groupBy("campaign_id", *_RECONCILIATION_COLUMNS)
        .agg(*row_counts)
        .groupBy("campaign_id")
        .agg(
            status.alias("status"),
            *row_counts,
            F.max(F.when(in_batch, F.col("clicks"))).alias("batch_clicks"),
            F.max(F.when(in_stream, F.col("clicks"))).alias("stream_clicks"),
        )
    )


def union_batch_and_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the batch export and the streaming records into one raw table."""
    return union_sources(
        inputs.RAW_CAMPAIGNS.read(spark, data_dir),
        inputs.MESSAGES.read(spark, data_dir),
    )


def lambda_serving_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return monthly channel metrics from the warehouse and stream without double-counting campaigns."""
    warehouse = Warehouse.temporary(spark)
    messages_table = warehouse.attach(inputs.MESSAGES, data_dir)
    return spark.table(
        publish_serving_view(
            warehouse, *register_star_tables(warehouse, data_dir), messages_table
        )
    )


def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the batch export and the stream report the same metrics for each campaign."""
    return reconcile(
        inputs.RAW_CAMPAIGNS.read(spark, data_dir),
        inputs.MESSAGES.read(spark, data_dir),
    )
