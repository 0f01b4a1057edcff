SELECT month_date, audience_type, count(DISTINCT campaign_id) AS total_campaigns,
       avg(conversion_rate) AS avg_conversion_rate, avg(engagement_score) AS avg_engagement_score,
       sum(clicks)::BIGINT AS total_clicks
FROM {{named_facts}} GROUP BY ALL
