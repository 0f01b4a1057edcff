SELECT month_date, channel_type, count(DISTINCT campaign_id) AS total_campaigns,
       avg(conversion_rate) AS avg_conversion_rate, avg(engagement_score) AS avg_engagement_score, avg(roi) AS avg_roi,
       sum(clicks)::BIGINT AS total_clicks, sum(impressions)::BIGINT AS total_impressions
FROM {{named_facts}} GROUP BY ALL
