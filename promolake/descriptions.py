"""Catalog descriptions for the published tables and their columns."""

from pyspark.sql.types import StructField, StructType

TABLE_DESCRIPTIONS = {
    "landed_campaigns": "The accepted lines of the latest ingest, typed but not cleaned.",
    "landed_deliveries": "The accepted lines of all deliveries, typed but not cleaned.",
    "rejected_lines": "The lines that the latest ingest refused, with their place and cause.",
    "rejected_delivery_lines": "The refused lines of all deliveries, with their place and cause.",
    "skipped_files": "The files that the latest ingest left out because they aren't CSV.",
    "skipped_delivery_files": "The files of all deliveries that were left out because they aren't CSV.",
    "delivery_receipts": "One row per delivered file, accounting for each of its lines.",
    "drained_campaigns": "The topic's readable records, as sent.",
    "cleaned_campaigns": "The distinct valid reports, with typed costs, durations and dates and normalised names.",
    "dim_campaign": "The campaign types that occur. An unlisted one has no id.",
    "dim_channel": "The channels that occur. An unlisted one has no id.",
    "dim_company": "The companies that occur. An unlisted one has no id.",
    "dim_customer_segment": "The customer segments that occur. An unlisted one has no id.",
    "dim_language": "The languages that occur. An unlisted one has no id.",
    "dim_target_audience": "The target audiences that occur. An unlisted one has no id.",
    "fact_marketing": "One row per cleaned report of a campaign, with ids in place of its six categories.",
    "live_facts": "The facts, with each streamed campaign's latest valid report in place of its stored rows.",
    "test_results": "The number of failures of each declared data test in the latest run.",
    "stg_fact_subs": "The facts with member names, as the monthly marts read them.",
    "time_partitioned_campaign_performance": "The facts with member names, stored by month.",
    "marketing_campaign_overview": "Campaigns with and without clicks, by type, company and audience.",
    "audience_channel_performance": "Campaigns with and without impressions, by channel and audience.",
    "customer_segmentation_insights": "Campaigns converting above and up to five percent, by segment and language.",
    "campaign_effectiveness_roi": "Campaigns with and without a positive return, by type and company.",
    "time_based_campaign_insights": "Reports with engagement above and up to 50, by campaign and day.",
    "subs_by_channel": "Monthly campaigns, conversion, engagement, return and reach by channel.",
    "subs_by_customer_segment": "Monthly campaigns, return, cost and clicks by customer segment.",
    "subs_by_date_duration": "Monthly campaigns, conversion and clicks by length of campaign.",
    "subs_by_location_language": "Monthly campaigns, return, conversion and reach by location and language.",
    "subs_by_target_audience": "Monthly campaigns, conversion, engagement and clicks by audience.",
    "lambda_serving_view": "Monthly channel figures from warehouse and stream, counting no campaign from both.",
}

COLUMN_DESCRIPTIONS = {
    "campaign_id": "The campaign. Meant to be unique among the facts, which the data tests check.",
    "campaign_type_id": "Refers to dim_campaign; null for an unlisted type.",
    "company_id": "Refers to dim_company; null for an unlisted company.",
    "audience_id": "Refers to dim_target_audience; null for an unlisted audience.",
    "channel_id": "Refers to dim_channel; null for an unlisted channel.",
    "language_id": "Refers to dim_language; null for an unlisted language.",
    "customer_segment_id": "Refers to dim_customer_segment; null for an unlisted segment.",
    "duration": "How many days the campaign runs.",
    "conversion_rate": "Conversions per click. Before cleaning it may be a percentage.",
    "acquisition_cost": "What the campaign cost, in dollars.",
    "roi": "The return on that cost.",
    "location": "Where the campaign runs.",
    "clicks": "Clicks so far.",
    "impressions": "Times shown so far.",
    "engagement_score": "Engagement, from 0 to 100.",
    "date": "The day on which the campaign starts.",
    "month_date": "The first day of the month in which the campaign starts.",
    "campaign_type_name": "The kind of campaign, such as Search.",
    "company_name": "The company that runs the campaign.",
    "audience_type": "The gender and age group aimed at.",
    "channel_type": "Where the campaign is shown, such as Email.",
    "language_type": "The language in which the campaign runs.",
    "customer_segment_type": "The interest group aimed at.",
    "duration_bucket": "Short, Medium, Long or Extra-long for 15, 30, 45 or 60 days; else Undefined.",
    "total_campaigns": "The number of different campaigns.",
    "total_clicks": "The sum of their clicks.",
    "total_impressions": "The sum of their impressions.",
    "successful_campaigns": "The number of facts with clicks.",
    "unsuccessful_campaigns": "The number of facts with zero clicks.",
    "campaigns_with_impressions": "The number of facts with impressions.",
    "campaigns_without_impressions": "The number of facts with zero impressions.",
    "high_conversion_campaigns": "The number of facts converting above five percent.",
    "low_conversion_campaigns": "The number of facts converting at most five percent.",
    "positive_roi_campaigns": "The number of facts with a positive return.",
    "negative_roi_campaigns": "The number of facts with a return of zero or less.",
    "high_engagement_campaigns": "The number of facts with engagement above 50.",
    "low_engagement_campaigns": "The number of facts with engagement of at most 50.",
    "avg_conversion_rate": "The mean conversion rate of the facts that have one.",
    "avg_engagement_score": "The mean engagement score of the facts that have one.",
    "avg_roi": "The mean return of the facts that have one.",
    "avg_acquisition_cost": "The mean acquisition cost of the facts that have one.",
}


def add_column_comments(schema: StructType) -> StructType:
    """Return a nullable copy of the schema with a comment on each column that has a description."""
    comments = (
        {"comment": COLUMN_DESCRIPTIONS[name]} if name in COLUMN_DESCRIPTIONS else {}
        for name in schema.names
    )
    return StructType(
        [
            StructField(field.name, field.dataType, True, metadata)
            for field, metadata in zip(schema, comments)
        ]
    )
