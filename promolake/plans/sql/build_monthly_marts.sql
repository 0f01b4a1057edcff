SELECT mart, month_date, group_1, language_type AS group_2, total_campaigns, avg_conversion_rate,
       avg_engagement_score, avg_roi, avg_acquisition_cost, total_clicks, total_impressions
FROM (
    SELECT 'subs_by_channel' AS mart, #2 AS group_1, * FROM {{subs_by_channel}}
    UNION ALL BY NAME SELECT 'subs_by_customer_segment' AS mart, #2 AS group_1, * FROM {{subs_by_customer_segment}}
    UNION ALL BY NAME SELECT 'subs_by_date_duration' AS mart, #2 AS group_1, * FROM {{subs_by_date_duration}}
    UNION ALL BY NAME SELECT 'subs_by_location_language' AS mart, #2 AS group_1, * FROM {{subs_by_location_language}}
    UNION ALL BY NAME SELECT 'subs_by_target_audience' AS mart, #2 AS group_1, * FROM {{subs_by_target_audience}}
)
